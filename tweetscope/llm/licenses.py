"""Finding licence notices and the family they belong to.

A logistic regression over hashed word n-grams reads the paragraphs. It is trained on
the notices below against ordinary paragraphs, some of them from the corpus, which form the class of unknown text. Its probability must exceed what
unknown text reaches, and the paragraph must share enough word pairs with a notice of the
family before the prediction counts.
"""

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.relational import with_column_once

#: Notices by family, as projects print them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"],
    "bsd": [
        "Licensed under the BSD License.",
        "This software is released under the 3-clause BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
        "CC BY-NC 4.0", "CC BY-SA 4.0", "CC BY 4.0", "CC0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPL version 2 or later.", "GPLv2", "GPLv3", "LGPLv3", "AGPLv3", "GPL-2.0", "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"],
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction"],
    "mozilla": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": [
        "This work has been released into the public domain.",
        "This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved.", "Copyright by the authors. All rights reserved."],
}
#: Ordinary sentences with the same words.
ORDINARY = [
    "Her driving licence had expired in spring.", "The council granted a licence to sell food on the square.",
    "Copyright law has changed several times since then.",
    "They asked for permission to enter the building.", "The warranty covers repairs for two years.",
    "The software was released in version 3 last year.", "The club is licensed to serve drinks until midnight.",
    "He works under the general terms of the contract.", "The domain was open to the public.",
]
UNKNOWN = "unknown"
#: Paragraphs with these words are listed even if no family fits.
SPEAKS_OF_LICENCES = r"(?i)licen[cs]|copyright|permi(?:ssion|tted)|warrant|redistribut|public domain|rights reserved|\b[al]?gpl|\bcc(?:0|[ -]by)\b"
FEATURES = 1 << 14


@dataclass
class LicenceModel:
    """The fitted classifier, its classes in order, and the probability to exceed."""

    model: PipelineModel
    families: list[str]
    floor: float


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
                                        lambda at: F.array_join(F.slice(words, at, 2), " ")))


def _notice_pairs(notice: str) -> list[str]:
    words = re.findall(r"[^\W_]+", notice.lower())
    return sorted({" ".join(pair) for pair in zip(words, words[1:])})


def _share(notice: str) -> Column:
    """How much of ``notice`` or of the paragraph, whichever is shorter, the other one has."""
    if notice.isalnum():
        return F.array_contains("words", notice.lower()).cast("double")
    pairs = _notice_pairs(notice)
    return F.size(F.array_intersect("shared", F.lit(pairs))) / F.least(F.size("pairs"), F.lit(len(pairs)))


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, paragraph, body``: the non-blank lines, numbered from 0."""
    lines = F.split(F.col(text).cast("string"), "\n")
    return docs.select(key, F.posexplode(lines).alias("paragraph", "body")).where(F.col("body").rlike(r"\S"))


def train_licences(docs: DataFrame, text: str = "text", sample: int = 500) -> LicenceModel:
    """Fit the classifier on the notices, parts of them, and unknown text.

    Unknown text is the ordinary sentences and the first paragraphs of at most ``sample``
    documents, those with the least hashes among texts that do not speak of licences.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *NOTICES]
    rows = [(families.index(family), " ".join(notice.split()[start:start + size]))
            for family, notices in NOTICES.items() for notice in notices
            for size in (6, 12, 99) for start in range(0, max(1, len(notice.split()) - size + 1), 3)]
    rows += [(0, sentence) for sentence in ORDINARY for _ in range(5)]
    body = F.col(text).cast("string")
    plain = docs.where(~body.rlike(SPEAKS_OF_LICENCES)).select(
        F.xxhash64(body).alias("order"), F.left(F.split_part(body, F.lit("\n"), F.lit(1)), F.lit(300)).alias("body"))
    plain = plain.orderBy("order", "body").limit(sample).select(F.lit(0).alias("label"), "body")
    training = spark.createDataFrame(rows, "label int, body string").unionByName(plain).coalesce(1).cache()
    steps = [RegexTokenizer(inputCol="body", outputCol="words", pattern=r"[^\p{L}\p{N}]+")]
    for size in (1, 2, 3):
        steps += [NGram(n=size, inputCol="words", outputCol=f"runs{size}"),
                  HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"runs{size}", outputCol=f"counts{size}")]
    steps += [VectorAssembler(inputCols=["counts1", "counts2", "counts3"], outputCol="features"),
              LogisticRegression(regParam=0.002, maxIter=60, family="multinomial")]
    model = Pipeline(stages=steps).fit(training)
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES)))
    reached = model.transform(training.where("label = 0")).agg(F.max(best)).first()[0]
    training.unpersist()
    return LicenceModel(model, families, max(0.5, reached))


def find_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text",
                  overlap: float = 0.5) -> DataFrame:
    """The licence notices among all paragraphs, and their families.

    Returns ``key, paragraph, family, probability, overlap``: the line's number from 0,
    its family or ``unknown``, the classifier's probability of its best family, and the
    share of word pairs in common with that family's closest notice, of the shorter of the
    two; a notice of one word is shared whole or not at all. A family is named if the
    probability exceeds the model's floor and the overlap is at least ``overlap``.
    Paragraphs without a family are listed if they speak of licences. Null and empty texts
    have no paragraphs; repeated rows each give theirs. One pass without a shuffle.
    """
    speaks = F.col("body").rlike(SPEAKS_OF_LICENCES)
    notices = [notice for family in NOTICES.values() for notice in family]
    known = sorted({pair for notice in notices for pair in _notice_pairs(notice)})
    # A paragraph that has no words of a notice in common gets no family, whatever its probabilities.
    common = [n.lower() for n in notices if n.isalnum()] + [pair.replace(" ", r"[^\p{L}\p{N}]+") for pair in known]
    near = F.lower("body").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(common)})(?![\p{{L}}\p{{N}}])")
    rows = paragraphs(docs, key, text).where(speaks | near | F.lit(overlap <= 0))
    rows = with_column_once(rows, "words", _words(F.col("body")))
    rows = with_column_once(rows, "pairs", _pairs(F.col("words")))
    rows = with_column_once(rows, "shared", F.array_intersect("pairs", F.lit(known)))
    rows = with_column_once(rows, "shares", F.array(
        *[F.greatest(*map(_share, family), F.lit(0.0)) for family in NOTICES.values()]))
    rows = rows.where(speaks | (F.array_max("shares") >= overlap)).select(key, "paragraph", "body", "shares")
    chances = F.slice(vector_to_array("probability"), 2, len(NOTICES))
    scored = with_column_once(model.model.transform(rows), "chances", chances)
    scored = scored.withColumn("probability", F.array_max("chances")).withColumn(
        "best", F.array_position("chances", F.col("probability")).cast("int")).withColumn(
        "overlap", F.element_at("shares", F.col("best")))
    named = (F.col("probability") > model.floor) & (F.col("overlap") >= overlap)
    family = F.element_at(F.array(*map(F.lit, NOTICES)), F.col("best"))
    return scored.where(speaks | named).select(
        key, "paragraph", F.when(named, family).otherwise(UNKNOWN).alias("family"), "probability", "overlap")
