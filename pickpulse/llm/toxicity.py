"""Toxicity scores from FTRL-proximal logistic regression over hashed word features.

A text's features are its distinct words and their stems, pairs of adjacent words and pairs
with one word between them (skip-grams), hashed into `2 ** BITS` slots. Follow-the-regularised-leader
with per-coordinate rates learns one pass after another; its L1 term leaves few non-zero
weights, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpulse.llm.words import ALPHANUMERIC, Words, hash_spans, in_slices, mix, release_memory, split_words

BITS = 22
#: Bytes of a word's stem, which inflected forms share.
STEM = 5
#: Bytes of text whose features are in memory at a time; they take some forty times as much.
_SLICE = 1 << 20
_FACTORS = np.array([3, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)


class ToxicityModel(NamedTuple):
    """Slots with a non-zero weight, their weights, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, slot) of all words, then of their stems, adjacent pairs and pairs around one word."""
    shift = np.uint64(64 - BITS)
    stems = hash_spans(words.data, words.start, np.minimum(words.end, words.start + STEM))
    yield words.row, (mix(words.code * _FACTORS[0]) >> shift).astype(np.int64)
    yield words.row, (mix(stems * _FACTORS[3]) >> shift).astype(np.int64)
    for gap in (1, 2):
        code = mix(words.code[:-gap] * _FACTORS[gap] + words.code[gap:])
        same = words.row[:-gap] == words.row[gap:]
        yield words.row[:-gap][same], (code[same] >> shift).astype(np.int64)


def _examples(texts: pa.Array) -> list[np.ndarray]:
    """The distinct slots of each text."""
    found = [np.concatenate(x) for x in zip(*_features(split_words(texts, ALPHANUMERIC)), strict=True)]
    pairs = np.unique((found[0].astype(np.int64) << BITS) + found[1])
    cuts = np.searchsorted(pairs, np.arange(1, len(texts)) << BITS)
    return np.split(pairs & ((1 << BITS) - 1), cuts) if len(texts) else []


class _Learner:
    """FTRL-proximal state: z and n of every slot, the last one being the bias."""

    def __init__(self, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, slots: np.ndarray) -> np.ndarray:
        z, l1 = self.z[slots], np.where(slots == 1 << BITS, 0, self.l1)
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(self.n[slots])) / self.rate + self.l2))

    def learn(self, slots: np.ndarray, label: int) -> None:
        slots = np.append(slots, 1 << BITS)
        w = self.weights(slots)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[slots]
        self.z[slots] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.rate * w
        self.n[slots] = n + slope * slope


def fit(
    labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
    passes: int = 3, rate: float = 0.3, l1: float = 2.0, l2: float = 1.0,
) -> ToxicityModel:
    """Learn from texts with a 0/1 label, in one task, in an order fixed by `key`.

    Pass a bounded sample: the task holds its examples' slots in memory. Rows without a
    label teach nothing; a null text is an empty one. Without rows every score is 0.5.
    """
    def learn(batches):
        learner, examples = _Learner(rate, l1, l2), []
        for batch in batches:
            labels, at = batch["label"].to_pylist(), 0
            for part in in_slices(batch["text"], _SLICE):
                examples += [(x.astype(np.int32), y) for x, y in zip(_examples(part), labels[at : at + len(part)], strict=True)]
                at += len(part)
        for _ in range(passes):
            for slots, y in examples:
                learner.learn(slots, y)
        slots = np.append(np.flatnonzero(np.abs(learner.z[:-1]) > l1), 1 << BITS)
        yield pa.RecordBatch.from_pydict({"slot": slots, "weight": learner.weights(slots)})
        del learner, examples
        release_memory()

    rows = labelled.where(F.col(label).isNotNull()).select(
        F.xxhash64(F.lit("order"), F.col(key)).alias("place"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    )
    found: pd.DataFrame = (
        rows.repartition(1).sortWithinPartitions("place", "text", "label")
        .mapInArrow(learn, "slot long, weight double").toPandas().sort_values("slot")
    )
    known = found[found["slot"] < 1 << BITS]
    bias = found.loc[found["slot"] == 1 << BITS, "weight"]
    return ToxicityModel(known["slot"].to_numpy(), known["weight"].to_numpy(np.float32), float(bias.sum()))


def score(df: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """`df` with the double column `into`: how likely each whole text is toxic, 0 to 1.

    A null or empty text gets the score of the bias alone. An existing column `into` is
    replaced; all other columns and repeated rows stay as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    def of_slice(texts: pa.Array, table: np.ndarray, bias: float) -> pa.Array:
        hits = []
        for row, slot in _features(split_words(texts, ALPHANUMERIC)):
            used = np.flatnonzero(table[slot])
            hits.append((row[used].astype(np.int64) << BITS) + slot[used])
        hits = np.unique(np.concatenate(hits))
        total = np.bincount(hits >> BITS, weights=table[hits & ((1 << BITS) - 1)], minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total + bias, -700, 700))))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << BITS, dtype=np.float32)
        known = ToxicityModel(*shared.value)
        table[known.slots] = known.weights
        for texts in batches:
            found = [of_slice(part, table, known.bias) for part in in_slices(texts, _SLICE)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.float64())

    return df.withColumn(into, toxicity(F.col(text)))
