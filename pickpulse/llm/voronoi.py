"""Exact top-k search by inner product: a join over the Voronoi cells of a few pivots.

Vectors belong to the cell of their nearest pivot. Small summaries, how many vectors lie how far from
each pivot and the range of the queries' products with it, bound what any vector can score with a
group of queries: its pivot's product give or take the query's length times the distance to the
pivot. Enough vectors that surely score t make all that can't reach t needless, so each group of
queries is sent only the rest, and finds its top k among them exactly. (After Lu et al., 2012,
"Efficient Processing of k Nearest Neighbor Joins using MapReduce", with products for distances.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpulse.llm.vectors import block, first, part, usable, whole

#: Most vectors and queries that one task group compares, on average.
BLOCK_VECTORS, BLOCK_QUERIES = 32_768, 8_192
#: Distances to a pivot are counted in rings, this many each time the distance doubles.
RINGS = 4

Pivots = dict[int, np.ndarray]
FOUND = "query_id long, vec_id long, score long"


def choose_pivots(rows: DataFrame, pivots: int) -> Pivots:
    """About `pivots` different vectors, picked by a hash of their ids, by length; the zero vector is one of each length."""
    rows = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("length", "vector").toArrow()
    found: Pivots = {}
    for length in rows["length"].unique().to_pylist():
        some = rows.filter(pa.compute.equal(rows["length"], length))["vector"].combine_chunks()
        found[length] = np.unique(np.vstack([np.zeros((1, length)), whole(some, length)]), axis=0)
    return found


def in_cells(rows: DataFrame, pivots: Pivots) -> DataFrame:
    """`rows` with each vector's cell, its distance to the cell's pivot, and its own length in space."""
    @F.arrow_udf("struct<cell: int, distance: double, norm: double>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = np.zeros((3, len(batch)))
            lengths = np.asarray(pa.compute.list_value_length(batch))
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                x = whole(batch.take(pa.array(at)), length)
                p = pivots.get(length, np.zeros((1, length)))
                squares = (x * x).sum(axis=1)[:, None] - 2 * x @ p.T + (p * p).sum(axis=1)
                out[:, at] = squares.argmin(axis=1), np.sqrt(np.maximum(squares.min(axis=1), 0)), np.sqrt((x * x).sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(out[0].astype(np.int32)), pa.array(out[1]), pa.array(out[2])], ["cell", "distance", "norm"])

    return rows.withColumn("_at", place("vector")).select("*", "_at.*").drop("_at")


def _products(queries: DataFrame, pivots: Pivots) -> DataFrame:
    """(length, cell, pivot, low, high): the range of the products of each cell's queries with each pivot."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, cells = np.asarray(batch["length"]), np.asarray(batch["cell"])
            for length, cell in sorted(set(zip(lengths.tolist(), cells.tolist(), strict=True))):
                p = pivots.get(length, np.zeros((1, length)))
                with_pivots = whole(batch["vector"].take(pa.array(np.flatnonzero((lengths == length) & (cells == cell)))), length) @ p.T
                yield pa.RecordBatch.from_pydict({
                    "length": np.full(len(p), length, np.int32), "cell": np.full(len(p), cell, np.int32), "pivot": np.arange(len(p), dtype=np.int32),
                    "low": with_pivots.min(axis=0), "high": with_pivots.max(axis=0),
                })

    found = queries.select("length", "cell", "vector").mapInArrow(ranges, "length int, cell int, pivot int, low double, high double")
    return found.groupBy("length", "cell", "pivot").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def plan(vectors: DataFrame, queries: DataFrame, pivots: Pivots, k: int) -> list[tuple]:
    """Which vectors each group of queries needs: (length, group, query_cells, parts, cell, least, blocks).

    A vector of `cell` is needed if its distance to the pivot is at least `least`. `parts` and
    `blocks` cut the group's queries and vectors to a bounded size. At most pivots x pivots rows.
    """
    ring = F.floor(RINGS * F.log2(F.col("distance") + 1)).alias("ring")
    rings = vectors.groupBy("length", "cell", ring).agg(F.count("*").alias("n"), F.max("distance").alias("far")).collect()
    asked = queries.groupBy("length", "cell").agg(F.count("*").alias("n"), F.max("norm").alias("norm")).collect()
    ranges = {(r["length"], r["cell"], r["pivot"]): (r["low"], r["high"]) for r in _products(queries, pivots).collect()}
    out, group = [], 0
    for length in sorted({r["length"] for r in asked} & {r["length"] for r in rings}):
        there = [r for r in rings if r["length"] == length]
        cell, n, far = (np.array([r[name] for r in there]) for name in ("cell", "n", "far"))
        for members in _merged([r for r in asked if r["length"] == length], pivots.get(length, np.zeros((1, length)))):
            norm = max(r["norm"] for r in members)
            low, high = (np.array([best(ranges[length, r["cell"], c][i] for r in members) for c in cell.tolist()]) for i, best in ((0, min), (1, max)))
            surely = low - norm * far
            order = np.argsort(-surely)
            enough = np.flatnonzero(np.cumsum(n[order]) >= k + 1)  # a query may be one of them itself
            bar = surely[order][enough[0]] if len(enough) else -np.inf
            bar -= 1e-9 * (np.abs(low).max() + norm * far.max()) + 1e-6  # for rounding
            needed = high + norm * far >= bar
            least = np.maximum((bar - high) / norm, 0) if norm else np.zeros(len(cell))
            blocks = int(-(-n[needed].sum() // BLOCK_VECTORS))
            parts = int(-(-sum(r["n"] for r in members) // BLOCK_QUERIES))
            for c in np.unique(cell[needed]).tolist():
                out.append((length, group, [r["cell"] for r in members], parts, c, float(least[cell == c].min()), blocks))
            group += 1
    return out


def _merged(cells: list, pivots: np.ndarray) -> list[list]:
    """Query cells in groups of up to a block's size: each group takes the nearest cells that still fit."""
    left, groups = sorted(cells, key=lambda r: (-r["n"], r["cell"])), []
    while left:
        group, left = [left[0]], left[1:]
        for r in sorted(left, key=lambda r: (((pivots[r["cell"]] - pivots[group[0]["cell"]]) ** 2).sum(), r["cell"])):
            if sum(m["n"] for m in group) + r["n"] <= BLOCK_QUERIES:
                group.append(r)
        left = [r for r in left if r not in group]
        groups.append(group)
    return groups


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The first k of a block's vectors for each query."""
    found: list[tuple] = []
    if len(queries) and len(vectors):
        (asked, q), (rows, v) = block(queries), block(vectors)
        ids = rows["id"].to_numpy()
        for at in range(0, len(q), 64):
            for name, scores in zip(asked["id"].to_numpy()[at : at + 64], q[at : at + 64] @ v.T, strict=True):
                scores[ids == name] = -np.inf
                best = first(scores, k)
                best = best[scores[best] > -np.inf]
                found.append((np.full(len(best), name), ids[best], scores[best].astype(np.int64)))
    columns = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of largest inner product with each query, but not itself.

    Components count as whole numbers floor(256 x); ties go to the smaller id. A query with fewer than k
    candidates gets them all. Rows with a null id, a null vector or a null or non-finite component take
    no part; zero vectors do. Exactly repeated rows count once. Vectors of different lengths aren't compared.
    An empty table gives an empty result.
    """
    def ready(df: DataFrame) -> DataFrame:
        return usable(df, key, vector).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("length"))

    spark = vectors.sparkSession
    chosen = choose_pivots(ready(vectors), pivots)
    placed, asked = in_cells(ready(vectors), chosen), in_cells(ready(queries), chosen)
    needs = plan(placed, asked, chosen, k)
    vector_plan = spark.createDataFrame([(n[0], n[1], *n[3:]) for n in needs], "length int, group int, parts int, cell int, least double, blocks int")
    query_plan = spark.createDataFrame(
        sorted({(length, group, c, parts, blocks) for length, group, cells, parts, _, _, blocks in needs for c in cells}),
        "length int, group int, cell int, parts int, blocks int")

    # both sides of these joins are bounded by the number of pivots, squared
    sent = placed.join(F.broadcast(vector_plan), ["length", "cell"]).where(F.col("distance") >= F.col("least")).select(
        "id", "vector", "length", "group", part("id", F.col("blocks")).alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    asking = asked.join(F.broadcast(query_plan), ["length", "cell"]).select(
        "id", "vector", "length", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), part("id", F.col("parts")).alias("part"))
    cell = ["group", "block", "part"]
    found = asking.groupBy(*cell).cogroup(sent.groupBy(*cell)).applyInArrow(lambda q, v: _search(q, v, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
