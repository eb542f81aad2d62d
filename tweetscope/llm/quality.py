"""Document quality by a conditional random field over lines.

Every line of a document is labelled good or bad. The field sees the features of a
line and of its neighbours, and a transition weight ties adjacent labels together;
forward-backward gives each line's probability of being good. A document's score is
their mean, weighted by line length. The field is fitted on a bounded sample of
labelled documents whose lines all take their document's label; scoring is one pass
without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..operators.shipping import ship_by_value

ship_by_value(__name__)

#: Character classes counted in a line: upper case, lower case (and all bytes beyond
#: ASCII), digits, sentence signs, and four kinds of other signs.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
           b"0123456789", b".,;?'\"-", b"!", b"|", b"#*$%&@^~=+<>", b"_/\\[]{}()"]
OWN_FEATURES = len(CLASSES) + 6
FEATURES = 3 * OWN_FEATURES + 3


def _own_features(line: bytes) -> list[float]:
    size = len(line)
    words = line.split()
    if not words:
        return [0.0] * OWN_FEATURES
    counts = [size - len(line.translate(None, signs)) for signs in CLASSES]
    count, distinct = len(words), len(set(words))
    return [*(n / size for n in counts), distinct / count, np.log1p(count) * (1 - distinct / count),
            np.log1p(size) / 8, min(size / count, 30) / 10, float(words[-1][-1:] in b".!?"), float(count < 4)]


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line, with those of its neighbours, and the lines' lengths.

    An empty text is one empty line.
    """
    lines = (text or "").encode("utf-8", "replace").split(b"\n")
    own = np.array([_own_features(line) for line in lines])
    edge = np.zeros((1, OWN_FEATURES))
    again = 1 - len(set(lines)) / len(lines)
    extra = np.column_stack((np.ones(len(lines)), np.full(len(lines), again), np.full(len(lines), len(lines) == 1)))
    return (np.hstack((own, np.vstack((edge, own[:-1])), np.vstack((own[1:], edge)), extra)),
            np.array([len(line) + 1 for line in lines], "f8"))


@dataclass
class LineField:
    """Weights of the evidence for a good line, and of two adjacent lines being alike.

    ``scale`` and ``shift`` turn the log odds of a document's share of good lines into
    those of the document being good.
    """

    weights: np.ndarray
    alike: float
    scale: float = 1.0
    shift: float = 0.0

    def good_lines(self, features: np.ndarray) -> np.ndarray:
        """Probability of each line being good, by forward-backward."""
        evidence = (features @ self.weights).tolist()
        forward, backward = [0.0] * len(evidence), [0.0] * len(evidence)
        for at in range(1, len(evidence)):
            forward[at] = self._passed(forward[at - 1] + evidence[at - 1])
            backward[-at - 1] = self._passed(backward[-at] + evidence[-at])
        return _sigmoid(np.array(forward) + np.array(backward) + np.array(evidence))

    def _passed(self, odds: float) -> float:
        """Log odds that a neighbour's log odds lend to a line."""
        return float(np.logaddexp(self.alike + odds, 0) - np.logaddexp(odds, self.alike))

    def score(self, text: str | None) -> float:
        return float(_sigmoid(self.scale * self.odds(*line_features(text)) + self.shift))

    def odds(self, features: np.ndarray, lengths: np.ndarray) -> float:
        """Log odds of the share of good lines, weighted by length."""
        share = np.clip(np.average(self.good_lines(features), weights=lengths), 1e-6, 1 - 1e-6)
        return float(np.log(share / (1 - share)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_field(texts: list[np.ndarray], good: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> LineField:
    """Maximise the likelihood of all-good and all-bad line sequences, classes weighted alike.

    ``texts`` has the line features of each document. The gradient comes from the
    forward-backward marginals of all documents at once, line by line.
    """
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    lengths, good = lengths[order], good[order].astype("f8")
    steps = [int((lengths > at).sum()) for at in range(lengths[0])]  # documents that have line ``at``
    lines = np.concatenate([texts[document] for document in order]).astype("f8")
    document = np.repeat(np.arange(len(texts)), lengths)
    line = np.arange(len(lines)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    balance = np.where(good > 0, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)) / lengths
    there = np.arange(lengths[0])[:, None] < lengths
    weights, alike = np.zeros(FEATURES), 0.0
    speed, moment = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def passed(odds):
        return np.logaddexp(alike + odds, 0) - np.logaddexp(odds, alike)

    for turn in range(1, rounds + 1):
        evidence = np.zeros((lengths[0], len(texts)))
        evidence[line, document] = lines @ weights
        forward, backward = np.zeros(evidence.shape), np.zeros(evidence.shape)
        for at in range(1, len(steps)):
            on = steps[at]
            forward[at, :on] = passed(forward[at - 1, :on] + evidence[at - 1, :on])
        for at in range(len(steps) - 2, -1, -1):
            on = steps[at + 1]
            backward[at, :on] = passed(backward[at + 1, :on] + evidence[at + 1, :on])
        marginal = _sigmoid(forward + backward + evidence)
        error = np.where(there, (good - marginal) * balance, 0)
        slope = error[line, document] @ lines / len(texts) - penalty * weights
        # Adjacent labels are alike in every training document; how often the field expects it:
        left, right = forward[:-1] + evidence[:-1], backward[1:] + evidence[1:]
        same = np.logaddexp(left + right, 0) + alike
        other = np.logaddexp(left, right)
        surprise = np.where(there[1:], (1 - _sigmoid(same - other)) * balance, 0).sum() / len(texts)
        gradient = np.append(slope, surprise - penalty * 10 * alike)
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient ** 2
        step = 0.1 * (moment / (1 - 0.9 ** turn)) / (np.sqrt(speed / (1 - 0.99 ** turn)) + 1e-8)
        weights, alike = weights + step[:-1], alike + step[-1]
    return LineField(weights, alike)


def calibrate(field: LineField, odds: np.ndarray, good: np.ndarray, rounds: int = 2000) -> LineField:
    """Set ``scale`` and ``shift`` by logistic regression on documents' log odds."""
    scale, shift = 1.0, 0.0
    weight = np.where(good > 0, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)
    for _ in range(rounds):
        error = (good - _sigmoid(scale * odds + shift)) * weight
        scale += 0.05 * (error @ odds - 0.01 * (scale - 1))
        shift += 0.5 * error.sum()
    return LineField(field.weights, field.alike, float(scale), float(shift))


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = 3000, longest: int = 60) -> LineField:
    """Fit the field on at most ``sample`` documents of each label.

    The sample is the documents with the least hashes of their key among those labelled
    0 or 1; documents of more than ``longest`` lines are left out of it, so the sample
    is of bounded size. Without documents of both labels every score is one half.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.min(label).alias("good"))
    picked = [chosen.where(F.col("good") == good).orderBy(F.xxhash64("id"), "id").limit(sample) for good in (0, 1)]
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(picked[0].unionByName(picked[1])), "id")

    def featured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for good, body in zip(frame["good"], frame["text"]):
                if (body or "").count("\n") < longest:
                    features, lengths = line_features(body)
                    out.append((good, features.astype("f4").tobytes(), lengths.tobytes()))
            yield pd.DataFrame(out, columns=["good", "features", "lengths"])

    found = rows.select("good", "text").mapInPandas(featured, "good int, features binary, lengths binary").collect()
    good = np.array([row["good"] for row in found])
    if len(set(good.tolist())) < 2:
        return LineField(np.zeros(FEATURES), 0.0)
    lines = [np.frombuffer(row["features"], "f4").reshape(-1, FEATURES) for row in found]
    field = fit_field(lines, good)
    odds = [field.odds(part, np.frombuffer(row["lengths"], "f8")) for part, row in zip(lines, found)]
    return calibrate(field, np.array(odds), good.astype("f8"))


def quality_scores(docs: DataFrame, field: LineField, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the length-weighted share of good lines from 0 to 1.

    Null texts count as empty, and an empty text is one empty line. All other columns
    stay; a column already named ``out`` is replaced.
    """
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([field.score(body) for body in batch], dtype="f8")

    return docs.withColumn(out, F.pandas_udf(scores, "double")(F.col(text).cast("string")))
