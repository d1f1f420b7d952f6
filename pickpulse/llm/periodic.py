"""Stretches of text that repeat the same words over and over: found exactly, and collapsed to one period.

A run is a longest stretch of words that equal the word one period before, at least `repeats` periods
and `shortest` words long. Every word of a run thus stands in it `repeats` times or more: words that
are rarer within their segment of the text can't belong to one and split the segment, whose parts are
counted again, until nothing splits any more. What is left, next to nothing in ordinary prose, is
scanned lag by lag. A run of period p covers `repeats` multiples of p in a row, so for each lag only
the words at its multiples are compared, n / lag of them, and runs are measured from where these agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Arrow type of what is found in a text.
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Run(NamedTuple):
    start: int
    length: int
    period: int


def surviving(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int]]:
    """Segments (from, to) in which every word occurs at least `repeats` times."""
    _, codes = np.unique(words, return_inverse=True)
    at = np.arange(len(words))
    while len(at) >= shortest:
        segment = np.append(0, np.cumsum(np.diff(at) > 1))
        _, same, often = np.unique(segment * len(words) + codes[at], return_inverse=True, return_counts=True)
        keep = (often[same] >= repeats) & (np.bincount(segment)[segment] >= shortest)
        # A round that splits off next to nothing ends the recursion: the scan is exact on any segment.
        last = np.count_nonzero(~keep) <= len(keep) >> 8
        at = at[keep]
        if last and len(at):
            heads = np.flatnonzero(np.append(True, np.diff(at) > 1))
            return list(zip(at[heads].tolist(), (at[np.append(heads[1:], len(at)) - 1] + 1).tolist(), strict=True))
    return []


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch (from, to) around `at` whose words equal those one lag before."""
    start, end, step = at, at, 64
    while end + lag < len(words):
        differ = np.flatnonzero(words[end : end + step][: len(words) - lag - end] != words[end + lag : end + lag + step])
        if len(differ):
            end += int(differ[0])
            break
        end, step = min(end + step, len(words) - lag), 2 * step
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end + lag


def scan(words: np.ndarray, repeats: int, shortest: int) -> list[Run]:
    """All runs of one segment, by lag-scanning it."""
    found, reach = [], np.zeros(len(words), dtype=np.int64)  # how far the runs found so far reach from each word
    for lag in range(1, len(words) // repeats + 1):
        probes = words[::lag]
        agree = probes[1:] == probes[:-1]
        hits = agree[: len(agree) - repeats + 2].copy()
        for k in range(1, repeats - 1):
            hits &= agree[k : len(agree) - repeats + 2 + k]
        places = np.flatnonzero(hits) * lag
        # Where a shorter period reaches over all the probes, it is the smallest one of any stretch there.
        for at in places[reach[places] <= places + (repeats - 1) * lag].tolist():
            if reach[at] > at + (repeats - 1) * lag:
                continue
            start, end = _stretch(words, at, lag)
            if end - start >= max(shortest, repeats * lag) and reach[start] < end:
                found.append(Run(start, end - start, lag))
                reach[start:end] = np.maximum(reach[start:end], end)
    return found


def runs(words: np.ndarray, repeats: int = 4, shortest: int = 6) -> list[Run]:
    """All runs among word codes, in order of start, then period. `repeats` is 3 or more."""
    found = [Run(low + r.start, r.length, r.period) for low, high in surviving(words, repeats, shortest) for r in scan(words[low:high], repeats, shortest)]
    return sorted(found, key=lambda r: (r.start, r.period))


def _collapsed(text: bytes, repeats: int, shortest: int) -> tuple[list[Run], int, str]:
    words = text.split()  # of bytes: at space, tab, line feed, vertical tab, form feed and carriage return
    found = runs(np.fromiter(map(hash, words), dtype=np.int64, count=len(words)), repeats, shortest)
    n, upto, kept = len(words), 0, []
    for run in sorted(found, key=lambda r: r.start + r.period):
        first = run.start + run.period
        if first > upto:
            kept += words[upto:first]
        upto = max(upto, run.start + run.length)
    kept = kept + words[upto:] if found else words
    return found, n, b" ".join(kept).decode()


def collapse(df: DataFrame, text: str = "text", into: str = "repeats", repeats: int = 4, shortest: int = 6) -> DataFrame:
    """`df` with the struct column `into`: (runs, n_words, collapsed) of each whole text.

    `runs` lists (start, length, period) in words, by start, then period; `collapsed` is the text with every
    run cut to its first period, words joined by one space. Words are what stands between ASCII
    white space, compared exactly. A null or empty text has no words, no runs and an empty `collapsed`.
    Rows are worked off one by one, so repeated rows and other columns stay as they are; a column
    named like `into` is replaced. An empty table gives an empty result.
    """
    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, n_words: bigint, collapsed: string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [_collapsed(t.as_buffer().to_pybytes() if t.is_valid else b"", repeats, shortest) for t in batch]
            listed = pa.array([[r._asdict() for r in row[0]] for row in rows], pa.list_(_RUN))
            yield pa.StructArray.from_arrays([listed, pa.array([row[1] for row in rows], pa.int64()), pa.array([row[2] for row in rows], pa.string())], ["runs", "n_words", "collapsed"])

    return df.withColumn(into, found(text))
