"""Models learned from the archive: a language identifier and geographic hotspots."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window, functions as F

from ..operators.learning import fit_kmeans, fit_text_classifier, text_tokens
from .reports import geo_points

HOLDOUT_MODULUS = 10


def language_examples(tweets: DataFrame) -> DataFrame:
    """Original (non-retweet) tweets with text and a determined language code."""
    return (tweets.where(F.col("text").isNotNull() & F.col("lang").isNotNull()
                         & (F.col("lang") != "und") & F.col("retweeted_status").isNull())
            .select(F.col("id").alias("tweet_id"), "text", "lang"))


def train_language_identifier(tweets: DataFrame, model_path: str) -> PipelineModel:
    """Fit the identifier on examples whose id is not held out, and save it."""
    train = (language_examples(tweets)
             .where(F.col("tweet_id") % HOLDOUT_MODULUS != 0)
             .withColumn("tokens", text_tokens(F.col("text"))))
    model = fit_text_classifier(train, "tokens", "lang")
    model.write().overwrite().save(model_path)
    return model


def score_languages(model_path: str, tweets: DataFrame) -> DataFrame:
    """Predict languages with a saved identifier (no retraining)."""
    model = PipelineModel.load(model_path)
    rows = tweets.withColumn("tokens", text_tokens(F.col("text")))
    return model.transform(rows)


def lang_identifier(tweets: DataFrame, model_path: str) -> DataFrame:
    """Train on non-held-out ids, save the model, and predict every held-out id once.

    Held-out ids are scored with the fitted model; the saved copy serves later
    batches (:func:`score_languages`).
    """
    model = train_language_identifier(tweets, model_path)
    held_out = language_examples(tweets).where(F.col("tweet_id") % HOLDOUT_MODULUS == 0)
    first = held_out.withColumn(
        "_n", F.row_number().over(Window.partitionBy("tweet_id").orderBy("text", "lang")))
    evaluation = first.where("_n = 1").drop("_n").withColumn("tokens", text_tokens(F.col("text")))
    return model.transform(evaluation).select("tweet_id", "lang", "predicted")


def geo_hotspot_clusters(topic: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Hotspots of geotagged topic tweets by k-means on (lon, lat).

    Returns one row per cluster: its centre, the number of points and the mean
    distance (in degrees) of its points to the centre, largest clusters first.
    """
    points = geo_points(topic).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    if points.isEmpty():
        return points.sparkSession.createDataFrame(
            [], "cluster int, center_lon double, center_lat double, tweet_count bigint, mean_distance double")
    model, assigned = fit_kmeans(points, ["lon", "lat"], k, seed)
    centers = model.clusterCenters()
    center_rows = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
        "cluster int, center_lon double, center_lat double")
    stats = (assigned.join(F.broadcast(center_rows), "cluster")
             .groupBy("cluster", "center_lon", "center_lat")
             .agg(F.count(F.lit(1)).alias("tweet_count"),
                  F.avg(F.sqrt((F.col("lon") - F.col("center_lon")) ** 2
                               + (F.col("lat") - F.col("center_lat")) ** 2)).alias("mean_distance")))
    return stats.orderBy(F.desc("tweet_count"), "cluster")
