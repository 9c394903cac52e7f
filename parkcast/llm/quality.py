"""A text quality classifier: logistic regression over hashed word n-grams.

A word is a run of letters and digits or a run of other signs, so markup junk
and shouting show as words of their own.  Single words and pairs are hashed to
a fixed number of features; a text has each feature once, and all with the same
weight, so that all vectors have the same length.  Weights are learned with
follow-the-regularised-leader updates, which keep rare features at exactly 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from parkcast.llm.batches import map_texts
from parkcast.llm.words import SHAPED, ngram_hashes, word_hashes

#: Texts that a model learns from at most; a hash of their ids chooses them.
MOST_EXAMPLES = 8_000
FEATURE_BITS = 18
#: Length of a text's vector; longer ones let weights settle sooner.
SCALE = 4.0
#: Examples learned from in all; few labelled texts are read again and again.
UPDATES = 16_000


def features(texts: pa.Array, bits: int = FEATURE_BITS) -> Iterator[np.ndarray]:
    """The distinct features of each text, ascending.  All pairs of twice the same word also share feature 0."""
    words, first = word_hashes(texts, SHAPED)
    pairs, begins = ngram_hashes(words, first, 2)
    shift = np.uint64(64 - bits)
    single, double = (words >> shift).astype(np.int32), (pairs >> shift).astype(np.int32)
    same = np.flatnonzero(words[1:] == words[:-1])
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        doubled = np.searchsorted(same, a) < np.searchsorted(same, b - 1)
        yield np.unique(np.concatenate([single[a:b], double[begins[i]:begins[i + 1]], np.zeros(int(doubled), np.int32)]))


class FollowTheLeader:
    """Logistic regression with per-feature step sizes and an L1 penalty."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)  # the last one is the intercept

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.append(found, len(self.z) - 1)
        x = np.full(len(at), SCALE / np.sqrt(max(len(found), 1)))
        x[-1] = 1
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        squares = gradient**2
        self.z[at] += gradient - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += squares


def fit(examples: list[tuple[np.ndarray, int]], bits: int = FEATURE_BITS, updates: int = UPDATES) -> np.ndarray:
    """Weights for ``2**bits`` features and, at the end, the intercept."""
    model, order = FollowTheLeader(1 << bits), np.random.default_rng(7)
    for _ in range(-(-updates // len(examples)) if examples else 0):
        for i in order.permutation(len(examples)):
            model.learn(*examples[i])
    return model.weights().astype(np.float32)


def predict(texts: pa.Array, weights: np.ndarray, bits: int = FEATURE_BITS) -> np.ndarray:
    """The probability of label 1 for each text."""
    margin = np.array([SCALE * weights[found].sum(dtype=float) / np.sqrt(max(len(found), 1)) for found in features(texts, bits)])
    return 1 / (1 + np.exp(-np.clip(margin + weights[-1], -35, 35)))


def learn_quality(docs: DataFrame, labels: DataFrame, bits: int = FEATURE_BITS, most: int = MOST_EXAMPLES) -> np.ndarray:
    """Weights learned from the texts of ``docs`` that ``labels`` (``doc_id``, ``label`` 1 or 0) marks.

    About ``most`` labelled rows take part, however many there are; a hash of
    ``doc_id`` chooses them, so a rerun gives the same weights.  One task
    learns from their features, which are a few kilobytes a text.  Null labels
    don't count, of several for a document the lowest does.  Without labels all
    weights are 0, and every text scores 0.5."""
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in parts:
            yield {"doc_id": part.column("doc_id"), "label": part.column("label"),
                   "found": [found.tobytes() for found in features(part.column("text"), bits)]}

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.frombuffer(found, np.int32), label) for batch in batches
                    for found, label in zip(batch.column("found").to_pylist(), batch.column("label").to_pylist())]
        yield pa.RecordBatch.from_pydict({"weights": pa.array([fit(examples, bits).tobytes()], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    examples = map_texts(texts, extract, StructType([StructField("doc_id", LongType()), StructField("label", IntegerType()),
                                                     StructField("found", BinaryType())]))
    row = examples.repartition(1).sortWithinPartitions("doc_id", "label", "found").mapInArrow(train, "weights binary").first()
    return np.frombuffer(row.weights, np.float32) if row else np.zeros((1 << bits) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (probability of label 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; a null or empty one by the intercept alone.  Rows
    with a null or repeated ``doc_id`` are scored each.  All columns stay,
    except that ``score`` and ``predicted`` are replaced where they exist."""
    bits = (len(weights) - 1).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 1 MB at 18 bits
    kept = docs.drop("score", "predicted")

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in parts:
            yield {name: part.column(name) for name in part.schema.names} | {"score": pa.array(predict(part.column("text"), shared.value, bits))}

    schema = StructType([StructField(f.name, f.dataType) for f in kept.schema] + [StructField("score", DoubleType())])
    return map_texts(kept, score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
