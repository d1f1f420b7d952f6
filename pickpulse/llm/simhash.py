"""SimHash near-duplicate groups found with covering locality-sensitive hashing.

A fingerprint's bits are the majority of its word shingles' hashes. For a radius r, each of the
64 positions gets a random vector of r + 1 bits; each of the 2 ** (r + 1) - 1 non-zero vectors
makes a table that keeps the positions whose inner product with it is odd. Any r positions leave
a non-zero vector orthogonal to all of theirs, so every pair within the radius agrees on all kept
bits of some table (Pagh, 2016, "Locality-sensitive Hashing without False Negatives").

Buckets aren't searched pair by pair: fingerprints at most 2 h bits apart share a middle at most
h bits from both, so within a bucket each is listed under all its middles and tied to the least one there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpulse.llm.components import components

BITS, SEED = 64, 42


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def covering_masks(radius: int, seed: int = SEED) -> list[int]:
    """The bits that each table keeps, as unsigned 64-bit masks."""
    width = radius + 1
    vectors = np.random.default_rng(seed).permutation(np.arange(BITS) % ((1 << width) - 1)) + 1
    return [sum(1 << i for i, v in enumerate(vectors.tolist()) if (v & table).bit_count() % 2) for table in range(1, 1 << width)]


def _fingerprint(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    else:
        parts = [b" ".join(words)] if words else []
    return np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts], dtype=np.uint64)


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """`df` with the long column `into`: the 64-bit SimHash of each whole text's word shingles.

    Words are runs of anything but ASCII white space, A-Z lower-cased; repeated shingles
    count each time. A text of fewer words is one shingle; one without words, or null, has
    fingerprint zero.
    """
    def majority(hashes: np.ndarray) -> int:
        total = np.zeros(BITS, dtype=np.int64)
        for at in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
            total += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([majority(_fingerprint((t.as_py() or "").encode(), shingle)) for t in texts], pa.int64())

    return df.withColumn(into, simhash(F.col(text)))


def _middles(free: int, flips: int) -> list[int]:
    """All ways to flip up to `flips` of the free bits."""
    bits = [1 << i for i in range(BITS) if free >> i & 1]
    return [_signed(sum(some)) for n in range(flips + 1) for some in combinations(bits, n)]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that join all distinct fingerprints within `radius` bits, directly or through others within it."""
    distinct = prints.select("fingerprint").distinct()
    masks = covering_masks(radius)
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("table", "kept"))
    shared = keyed.groupBy("table", "kept").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where("least != most")
    candidates = keyed.join(shared.select("table", "kept"), ["table", "kept"])
    full = (1 << BITS) - 1
    ways = F.array(*(F.array(*map(F.lit, _middles(full ^ m, (radius + 1) // 2))) for m in masks))
    listed = candidates.select("table", "fingerprint", F.explode(F.element_at(ways, F.col("table") + 1)).alias("flip"))
    middle = listed.select("table", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"), "fingerprint")
    least = middle.groupBy("table", "middle").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    return least.select(F.array_min("near").alias("b"), F.explode("near").alias("a")).where("a != b").distinct().select("a", "b")


def groups(df: DataFrame, radius: int = 2, key: str = "doc_id", into: str = "component_id") -> DataFrame:
    """`df` with the column `into`: the least `key` that each row's fingerprint can reach.

    Fingerprints of at most `radius` (an even number of) differing bits are linked. Needs the
    column `fingerprint`. All copies share one fingerprint, so the search and the
    components see each fingerprint once. A group whose keys are all null gets null.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    roots = components(links(df, radius))
    first = df.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root")
    )
    least = rooted.groupBy("_root").agg(F.min("_first").alias(into))
    named = rooted.join(least, "_root").select("fingerprint", into).checkpoint()
    return df.drop(into).join(named, "fingerprint")
