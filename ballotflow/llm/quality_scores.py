"""Document quality learned from pairs of better and worse texts.

A document's score is a weighted sum of features of its whole text. The
weights follow the Bradley-Terry model: the chance that a good document beats
a bad one is the logistic function of their score difference, and its loss is
minimised over sampled pairs. The scores' quantile that best parts the two
classes becomes the threshold, and scores are reported on a scale from 0 to 1
on which it lies at a fixed value.

Features are rates of byte classes and of their transitions, word repetition
and lengths; labels, ids and other columns are never among them. A null or
empty text has the features of an empty text and so a score too. Repeated
rows are scored alike. Without labels of both kinds nothing can be learned,
which raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.llm import wordscan
from ballotflow.tables import read_table

#: Labelled documents that the model is fitted on at most, and the pairs drawn from them.
SAMPLE = 12_000
PAIRS = 60_000
THRESHOLD = 0.3

#: Lower and upper case, digits, white space, line ends, sentence marks, other symbols, beyond ASCII.
CLASSES = 8
_CLASS = np.full(256, 6, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[9, 11, 12, 13, 32]], _CLASS[10], _CLASS[128:] = 0, 1, 2, 3, 4, 7
_CLASS[[ord(c) for c in ".,;:'\"()?-"]] = 5


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text."""
    parts = [np.zeros((0, CLASSES * CLASSES + 7))]
    for row, end, data, offsets in wordscan.slices(column):
        n, size = end - row, np.diff(offsets)
        owner = np.repeat(np.arange(n), size)
        kind = _CLASS[data]
        same = owner[1:] == owner[:-1]
        steps = np.bincount((owner[1:] * CLASSES * CLASSES + kind[:-1] * CLASSES + kind[1:])[same], minlength=n * CLASSES * CLASSES)
        found = wordscan.words(data, offsets, wordscan.NOT_BLANK)
        hashes, count = wordscan.word_hashes(found), found.counts
        text = np.repeat(np.arange(n), count)
        together = text[1:] == text[:-1]
        order = np.lexsort((hashes, text))
        known = (hashes[order][1:] == hashes[order][:-1]) & together
        length = found.end - found.start
        next_to = np.bincount(text[1:], weights=(hashes[1:] == hashes[:-1]) & together, minlength=n)
        repeated = np.bincount(text[1:], weights=known, minlength=n)
        words = np.maximum(count, 1)
        extra = [
            np.log1p(size), np.log1p(count), np.bincount(text, weights=length, minlength=n) / words,
            np.bincount(text, weights=length > 20, minlength=n) / words,
            next_to / words, repeated / words, repeated / words * np.log1p(count),
        ]
        parts.append(np.column_stack([np.sqrt(steps.reshape(n, -1) / np.maximum(size, 1)[:, None]), *extra]))
    return np.concatenate(parts)


class PairwiseModel(NamedTuple):
    """Feature scaling, weights, and the score at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, x: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
        """Scores from 0 to 1 with the cut at ``threshold``."""
        raw = np.clip((x - self.mean) / self.scale, -10, 10) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(threshold / (1 - threshold)), -500, 500)))


def fit_pairs(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3, turns: int = 12) -> PairwiseModel:
    """Fit scores so that good rows beat bad ones, by Newton steps on the logistic loss of feature differences."""
    good = good.astype(bool)
    if good.all() or not good.any():
        raise ValueError("preference pairs need labelled documents of both kinds")
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.clip((x - mean) / scale, -10, 10)
    draw = np.random.default_rng(7)
    difference = z[draw.choice(np.flatnonzero(good), pairs)] - z[draw.choice(np.flatnonzero(~good), pairs)]
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        slope = difference.T @ p / pairs - ridge * weights
        bend = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    # The quantile of all scores at which most documents fall on their own side.
    raw = z @ weights
    order = np.argsort(raw)
    right = np.concatenate([[good.sum()], good.sum() + np.cumsum(np.where(good[order], -1, 1))])
    best = np.flatnonzero(right == right.max())
    at = int(best[len(best) // 2])
    around = raw[order][[max(at - 1, 0), min(at, len(raw) - 1)]]
    return PairwiseModel(mean, scale, weights, float(around.mean()))


def learn_quality(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> PairwiseModel:
    """A model from at most ``sample`` labelled documents, chosen by hash; rows without a label are passed over."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(id, F.col(label).alias("_label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64(id), id, "_label").limit(sample))
    found = docs.select(id, text).join(chosen, id).select(F.col(text).alias("text"), "_label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(features(batch.column("text"))), pa.list_(pa.float64())), batch.column("_label")], ["x", "label"])

    rows = found.mapInArrow(measure, "x array<double>, label int").orderBy("label", "x").toPandas()
    if not len(rows):
        raise ValueError("no labelled documents")
    return fit_pairs(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: PairwiseModel, *, text: str = "text") -> DataFrame:
    """``docs`` without its text, with a ``score`` from 0 to 1 (higher: better)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(features(texts)))

    return docs.select(*(c for c in docs.columns if c not in (text, "score")), score(text).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
