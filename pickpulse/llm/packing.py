"""Packing documents into training sequences with exact complements.

Pieces are packed by length alone: a histogram of at most `capacity` lengths is planned on
the driver, whatever the number of documents. The longest length is taken first and its gap is
looked up in an index of the sums of one, two and three available lengths; a combination that fills
it exactly is used as often as the counts allow. Gaps without such a combination take the best fit,
and what is left of them is looked up again.
Pieces then find their place in the plan by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpulse.llm.rows import numbered
from pickpulse.llm.tokens import Encoder
from pickpulse.llm.words import in_slices, release_memory


class Plan(NamedTuple):
    """Slots sorted by (length, first rank): where pieces of that length and rank go."""

    code: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


class Sums:
    """Index of the sums that one, two and three available lengths give, kept while counts fall.

    `pairs[total]` and `triples[total]` hold the largest member of a combination with that sum.
    As counts only fall, a combination that ran out never comes back: its entry moves on to the
    next smaller member and stays there, so all look-ups together pass each member once.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = [counts.get(length, 0) for length in range(capacity + 1)]
        self.pairs = [max(0, total - 1) for total in range(capacity + 1)]
        self.triples = [max(0, total - 2) for total in range(capacity + 1)]

    def _is_pair(self, total: int, member: int) -> bool:
        return self.left[member] > (2 * member == total) and self.left[total - member] > 0

    def _pair(self, total: int) -> int:
        """The larger length of a pair with this sum, or 0."""
        member = self.pairs[total]
        while 2 * member >= total and member and not self._is_pair(total, member):
            member -= 1
        self.pairs[total] = member = member if 2 * member >= total else 0
        return member

    def _pair_beside(self, total: int, third: int) -> int:
        """The same with one piece of length `third` taken, without moving the entry."""
        if not self._pair(total):
            return 0
        self.left[third] -= 1
        member = self.pairs[total]
        while 2 * member >= total and not self._is_pair(total, member):
            member -= 1
        self.left[third] += 1
        return member if 2 * member >= total else 0

    def filling(self, gap: int) -> list[int]:
        """The fewest lengths, at most three, whose sum is `gap`, largest first; none if there are none."""
        if self.left[gap]:
            return [gap]
        if member := self._pair(gap):
            return [member, gap - member]
        longest = self.triples[gap]
        while 3 * longest >= gap:
            if self.left[longest] and (member := self._pair_beside(gap - longest, longest)):
                self.triples[gap] = longest
                return [longest, member, gap - longest - member]
            longest -= 1
        self.triples[gap] = 0
        return []


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Place `counts` pieces of each length, from 1 to `capacity`, into as few sequences as it can."""
    sums = Sums(counts, capacity)
    left, used, sequences, slots = sums.left, Counter(), 0, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            pattern, gap, fits = [longest], capacity - longest, longest
            left[longest] -= 1
            while gap:
                found = sums.filling(gap)
                if not found:  # best fit: the longest that still fits, then what fills the rest
                    fits = min(fits, gap)
                    while fits and not left[fits]:
                        fits -= 1
                    if not fits:
                        break
                    found = [fits]
                for length in found:
                    left[length] -= 1
                pattern += found
                gap -= sum(found)
            members = Counter(pattern)
            again = min(left[length] // n for length, n in members.items())
            at = 0
            for length in pattern:
                slots.append((length, used[length], sequences, at))
                used[length] += again + 1
                at += length
            for length, n in members.items():
                left[length] -= again * n
            sequences += again + 1
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 4)
    return Plan((table[:, 0] << 44) + table[:, 1], table[:, 1], table[:, 2], table[:, 3])


def cut(df: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, piece, start, length and the ids' CRC-32.

    A text's ids get `end_id` appended; a null text is empty. Only documents of over
    `capacity` ids are cut, all pieces but the first to exactly that length.
    """
    def pieces(batches):
        encoder = Encoder(tokenizer)
        for batch in batches:
            at, keys = 0, batch["key"].to_pylist()
            for texts in in_slices(batch["text"]):
                found, rows = encoder.encode(texts), []
                for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
                    ids = np.append(found.ids[a:b], np.uint32(end_id)).astype("<u4")
                    start, stop = 0, (len(ids) - 1) % capacity + 1
                    for piece in range(-(-len(ids) // capacity)):
                        rows.append((keys[at], piece, start, stop - start, zlib.crc32(ids[start:stop])))
                        start, stop = stop, stop + capacity
                    at += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["key", "piece", "start", "length", "ids_crc32"],
                )
        del encoder
        release_memory()

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(pieces, "key long, piece int, start long, length long, ids_crc32 long")


def pack(df: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of `cut` with their place: sequence_id and offset.

    Every row counts, repeated ones and those with a null key too. An empty table gives an
    empty result. The plan that each task gets has a slot for a length each time a
    pattern uses it up, so its size follows `capacity`, not the documents.
    """
    found = cut(df, tokenizer, end_id, capacity, key, text).checkpoint()
    shared = df.sparkSession.sparkContext.broadcast(
        tuple(plan({r["length"]: r["count"] for r in found.groupBy("length").count().collect()}, capacity))
    )
    kind = pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())])

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        known = Plan(*shared.value)
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        slot = np.searchsorted(known.code, (length << 44) + rank, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(known.sequence[slot] + rank - known.rank[slot]), pa.array(known.offset[slot])], fields=list(kind)
        )

    ranked = numbered(found, "length", ["key", "piece", "ids_crc32"], "rank")
    return ranked.withColumn("place", place("length", "rank")).select("key", "piece", "start", "length", "ids_crc32", "place.*")
