"""Spark ML building blocks: text features and model fitting.

Features are built with DataFrame functions (word tokens plus character
trigrams of each word), hashed into a fixed-width vector, so training and
scoring are distributed and the feature space does not grow with the data.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

HASH_FEATURES = 1 << 18


def text_tokens(text: Column) -> Column:
    """Lower-cased words (mentions and links removed) and the character trigrams
    of each word padded with spaces, as one array of feature tokens."""
    cleaned = F.regexp_replace(F.lower(text), r"(@\w+|https?://\S+|^rt\b)", " ")
    words = F.filter(F.split(F.trim(cleaned), r"\s+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    trigrams = F.flatten(F.transform(
        padded, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 2),
                                      lambda i: F.substring(w, i, 3))))
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), trigrams)


def fit_text_classifier(train: DataFrame, tokens: str, label: str) -> PipelineModel:
    """Multinomial naive Bayes over hashed token counts, predicting ``label`` text.

    The model needs only ``tokens``: it scores rows with an unknown or null label too.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(train)
    tf = HashingTF(inputCol=tokens, outputCol="_features", numFeatures=HASH_FEATURES)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                    smoothing=0.1, modelType="multinomial")
    to_text = IndexToString(inputCol="_prediction", outputCol="predicted",
                            labels=indexer.labels)
    return PipelineModel([tf, nb.fit(tf.transform(indexer.transform(train))), to_text])


def fit_kmeans(points: DataFrame, cols: list[str], k: int, seed: int = 7):
    """k-means (k-means|| initialisation, Lloyd iterations run by Spark) on ``cols``.

    The assembled points are persisted for the fit, since every iteration
    reads them, and released afterwards.
    """
    assembled = VectorAssembler(inputCols=cols, outputCol="_point").transform(points)
    cached = assembled.select("_point").persist()
    try:
        model = KMeans(k=k, seed=seed, featuresCol="_point", predictionCol="cluster",
                       maxIter=50).fit(cached)
    finally:
        cached.unpersist()
    return model, model.transform(assembled)
