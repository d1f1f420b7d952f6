"""Approximate nearest neighbours by cosine with cross-polytope hashing.

Each table turns a unit vector by a pseudo-rotation, three rounds of random signs and a fast
Hadamard transform, and files it under the nearest signed axis. A query looks into the buckets of
its `probes` nearest axes in every table, and everything found there is ranked by its exact cosine.

Buckets are worked off in blocks of bounded size, one task group for each pair of a block of vectors
and a block of queries, and only a block's nearest few leave it. Queries whose buckets hold too few
vectors, such as those far from all others, are ranked against every vector in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of a bucket that one task group takes, on average, of vectors and of queries.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def rotate(x: np.ndarray, table: int, seed: int = 1) -> np.ndarray:
    """Pseudo-rotate rows: pad to a power of two, then thrice flip signs and transform."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    out = np.zeros((len(x), size))
    out[:, : x.shape[1]] = x
    signs = np.random.default_rng([seed, table, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out = out * flips
        half = 1
        while half < size:
            pairs = out.reshape(len(x), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
    return out


def nearest_axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The `probes` nearest signed axes of each row, nearest first; axis a's negative is a + size."""
    turned = rotate(x, table)
    both = np.hstack([turned, -turned])
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _buckets(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row per vector, table and probed axis; vectors of other lengths never share a bucket."""
    @F.arrow_udf("array<string>")
    def name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list = [None] * len(batch)
            lengths = np.array([len(v) for v in batch])
            for length in np.unique(lengths):
                some = np.flatnonzero(lengths == length)
                x = np.stack([batch[i].values.to_numpy(zero_copy_only=False) for i in some.tolist()]).astype(float)
                axes = [nearest_axes(x, t, probes) for t in range(tables)]
                for row, i in enumerate(some.tolist()):
                    found[i] = [f"{length}/{t}/{a}" for t in range(tables) for a in axes[t][row].tolist()]
            yield pa.array(found, pa.list_(pa.string()))

    return vectors.withColumn("bucket", F.explode(name("vector")))


def _block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest vectors of one block, by exact cosine, ties to the smaller id."""
    q, v = (np.stack(x["vector"].to_numpy()).astype(float) for x in (queries, vectors))
    q_norm, v_norm = (np.sqrt((x * x).sum(axis=1)) for x in (q, v))
    ids, out = vectors["id"].to_numpy(), []
    for row, name in enumerate(queries["id"].to_numpy()):
        near = (v @ q[row]) / (v_norm * q_norm[row])
        near[ids == name] = -np.inf
        if len(near) > k:  # rounding in the product may hide a tie, so keep what comes close
            keep = np.flatnonzero(near >= np.partition(near, -k)[-k] - 1e-9)
        else:
            keep = np.arange(len(near))
        keep = keep[ids[keep] != name]
        score = (v[keep] * q[row]).sum(axis=1) / (v_norm[keep] * q_norm[row])
        best = np.lexsort([ids[keep], -score])[:k]
        out.append(pd.DataFrame({"query_id": name, "vec_id": ids[keep][best], "score": score[best]}))
    return pd.concat(out)


def _ranked(filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of the vectors that share a bucket with each query."""
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # one row per bucket: tables x signed axes at most, whatever the number of vectors
    grid = blocks(filed, BLOCK_VECTORS, "v").join(blocks(asked, BLOCK_QUERIES, "q"), "bucket")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(f"{own}_block")
        return df.join(F.broadcast(grid), "bucket").select(
            "id", "vector", "bucket", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        )

    cell = ["bucket", "v_block", "q_block"]
    found = dealt(asked, "q", "v").groupBy(*cell).cogroup(dealt(filed, "v", "q").groupBy(*cell)).applyInPandas(
        lambda q, v: _block(q, v, k) if len(q) and len(v) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
        "query_id long, vec_id long, score double",
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 6, probes: int = 24, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest other vectors, ties to the smaller id.

    Vectors that are null or zero, or hold nulls or non-finite components, take no part, nor do null
    keys. Of equal vectors only the k + 1 with the smallest ids can be among a query's nearest
    or tie with them, so only those are indexed. A query with fewer candidates gets fewer rows.
    Repeated rows of one id count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col("vector")
        good = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & F.exists(x, lambda c: c != 0)
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(good & F.col("id").isNotNull())

    order = Window.partitionBy("vector").orderBy("id")
    indexed = usable(vectors).dropDuplicates(["id"]).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    filed = _buckets(indexed, tables, 1).checkpoint()
    asked = _buckets(usable(queries).dropDuplicates(["id"]), tables, probes).checkpoint()

    near = _ranked(filed, asked, k).checkpoint()
    # each vector is filed once in every table, so the first table holds them all
    first, whole = F.col("bucket").like("%/0/%"), F.size("vector").cast("string").alias("bucket")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    few = asked.where(first).dropDuplicates(["id"]).join(full, "id", "left_anti").select("id", "vector", whole).checkpoint()
    if few.isEmpty():
        return near
    rest = _ranked(filed.where(first).select("id", "vector", whole), few, k)
    return near.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(rest)
