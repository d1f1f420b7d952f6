"""Quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: the risk of the negative class is what the unlabelled texts
show beyond the share `prior` of positives among them, and never falls below zero
(Kiryo et al., 2017, "Positive-Unlabeled Learning with Non-Negative Risk Estimator").
The prior itself is estimated from the same two samples, so no negative label is ever needed.
The classifier is a small network over measures of a text's form: shares of letters,
capitals, digits and symbols, word and line lengths, repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpulse.llm.words import ALPHANUMERIC, in_slices, mix, split_words, text_bytes

#: Byte classes whose share of a text is measured.
CLASSES = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t\r", "line": b"\n", "full_stop": b".", "comma": b",", "mark": b"!?",
    "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~", "quote": b"\"'()-:;", "other": bytes(range(128, 256)),
}


class QualityModel(NamedTuple):
    """Centre and spread of the measures, and the network's two layers."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray


def _measures(texts: pa.Array) -> np.ndarray:
    """One row of measures per text; an empty text has zeros."""
    data, bounds = text_bytes(texts)
    size = np.diff(bounds).astype(float)
    words = split_words(texts, ALPHANUMERIC)
    count = np.bincount(words.row, minlength=len(texts)).astype(float)
    per = lambda total, by: total / np.maximum(by, 1)
    out = [np.log1p(size), np.log1p(count), per(np.bincount(words.row, weights=words.end - words.start, minlength=len(texts)), count)]
    for members in CLASSES.values():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        at = np.flatnonzero(table[data])
        out.append(np.sqrt(per(np.diff(np.searchsorted(at, bounds)), size)))
    row = words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for length in (1, 4):
        code = row.copy()[: max(0, len(row) - length + 1)]
        for k in range(length):
            code = mix(code * np.uint64(3) + words.code[k : len(row) - length + 1 + k])
        whose = words.row[: len(code)][np.unique(code, return_index=True)[1]]
        out.append(per(np.bincount(whose, minlength=len(texts)), count))
    return np.column_stack(out)


def _forward(model: QualityModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = np.column_stack([np.clip((x - model.centre) / model.spread, -8, 8), np.ones(len(x))])
    inner = np.tanh(x @ model.hidden)
    return np.column_stack([inner, np.ones(len(x))]), x


def _probability(model: QualityModel, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_forward(model, x)[0] @ model.output, -30, 30)))


def measures(df: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """`df` with the array column `into`: the form measures of each whole text."""
    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [pa.array(list(_measures(part)), pa.list_(pa.float64())) for part in in_slices(texts)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.float64()))

    return df.withColumn(into, measure(F.col(text)))


def _train(x: np.ndarray, u: np.ndarray, weight: float, share: float, steps: int, units: int, rate: float, seed: int) -> QualityModel:
    """Minimise `weight` x the positives' loss + max(0, the unlabelled texts' loss as negatives - `share` x that of the positives)."""
    random = np.random.default_rng(seed)
    model = QualityModel(
        u.mean(axis=0), u.std(axis=0) + 1e-3,
        random.normal(0, 0.3, (u.shape[1] + 1, units)), np.append(random.normal(0, 0.3, units), 0.0),
    )
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in model[2:]]
    for step in range(1, steps + 1):
        (hp, xp), (hu, xu) = _forward(model, x), _forward(model, u)
        p, q = (1 / (1 + np.exp(-np.clip(h @ model.output, -30, 30))) for h in (hp, hu))
        negative = -np.log(1 - q + 1e-12).mean() + share * np.log(1 - p + 1e-12).mean()
        # slopes of the loss by the network's output: positives as positive, and the negative part
        slope_p, slope_u = -share * p / len(p), q / len(q)
        if negative >= 0:
            slope_p = slope_p + weight * (p - 1) / len(p)
        else:  # the estimate went below zero, which only overfitting does: step back from it
            slope_p, slope_u = -slope_p, -slope_u
        slopes = [0.0, 0.0]
        for h, inputs, slope in ((hp, xp, slope_p), (hu, xu, slope_u)):
            slopes[1] = slopes[1] + h.T @ slope
            slopes[0] = slopes[0] + inputs.T @ (slope[:, None] * model.output[:-1] * (1 - h[:, :-1] ** 2))
        for weights, slope, (m, v) in zip(model[2:], slopes, moments, strict=True):
            slope = slope + 1e-4 * weights
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            weights -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def estimate_prior(x: np.ndarray, u: np.ndarray, steps: int = 100, units: int = 12, rate: float = 0.02, seed: int = 7) -> float:
    """The share of positives among unlabelled rows `u`, told from them and the positives `x` alone.

    A classifier of positives against unlabelled rows, learned on one half, orders the other half.
    Among the rows above any score the unlabelled ones hold at least `prior` x the positives' share,
    and hardly more where negatives are rare. So the least ratio of the two shares is the prior, each
    ratio taken with its sampling error (Garg et al., 2021, "Mixture Proportion Estimation and PU
    Learning"). Both halves are used in turn. Training stops early, as a classifier that knows its
    half by heart orders the other one badly. With under two rows on a side the answer is 0.5.
    """
    if min(len(x), len(u)) < 2:
        return 0.5
    found = []
    for half in (0, 1):
        model = _train(x[half::2], u[half::2], 1.0, 0.0, steps, units, rate, seed)
        p, q = (np.sort(_probability(model, rows[1 - half :: 2])) for rows in (x, u))
        above_p, above_q = (1 - np.searchsorted(scores, p) / len(scores) for scores in (p, q))
        error = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(q))
        best = np.argmin((above_q + error) / above_p)
        found.append(above_q[best] / above_p[best])
    return float(np.clip(np.mean(found), 0.01, 0.99))


def fit(
    positives: DataFrame, unlabelled: DataFrame, prior: float | None = None, text: str = "text",
    steps: int = 1500, units: int = 12, rate: float = 0.02, seed: int = 7,
) -> QualityModel:
    """Minimise the non-negative PU risk of the logistic loss over two bounded samples.

    `prior`, the share of positives among the unlabelled texts, is estimated from the samples if it
    isn't given. Only the samples' measures, some twenty numbers a text, reach the driver. Without
    positives or without unlabelled texts the model gives every text the prior (0.5 if not given).
    """
    x, u = (
        np.array([r[0] for r in measures(d.select(text), text).select("measures").toLocalIterator()])
        for d in (positives, unlabelled)
    )
    if not len(x) or not len(u):
        prior, wide = min(max(0.5 if prior is None else prior, 0.01), 0.99), 3 + len(CLASSES) + 2
        flat = np.append(np.zeros(units), np.log(prior / (1 - prior)))
        return QualityModel(np.zeros(wide), np.ones(wide), np.zeros((wide + 1, units)), flat)
    x, u = (rows[np.lexsort(rows.T)] for rows in (x, u))  # the same halves however the rows arrive
    prior = estimate_prior(x, u, units=units, rate=rate, seed=seed) if prior is None else min(max(prior, 0.01), 0.99)
    return _train(x, u, prior, prior, steps, units, rate, seed)


def score(df: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """`df` with the double column `into`: how likely each whole text is of good quality, 0 to 1.

    A null text counts as empty and has a score like any other. An existing column `into`
    is replaced; all other columns and repeated rows stay as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [pa.array(_probability(QualityModel(*shared.value), _measures(part))) for part in in_slices(texts)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.float64())

    return df.withColumn(into, quality(F.col(text)))
