"""Hard negatives by a BOND scan: vectors stored by dimension, candidates dropped before all are read.

A block holds its vectors as one column per dimension, with each column's least and greatest value.
An anchor reads the columns in descending order of its own components, adding up partial scores. What
the columns still to come can add at least and at most bounds every score, so a bitmap of
candidates shrinks as the scan goes on, until the wanted windows of scores hold their first few
exactly. (After de Vries et al., 2002, "Efficient k-NN Search on Vertically Decomposed Data".)

Two scans make the negatives: the first finds each anchor's best vectors of its own label, the second
those of other labels whose score lies within a window below each of these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickpulse.llm.vectors import block, first, part, usable

#: Most vectors and anchors of a block, on average, and how many columns are read between two looks at the bounds.
BLOCK_VECTORS, BLOCK_ANCHORS, STEP = 16_384, 2_048, 8

#: Scores from the first to the second number, both included.
Span = tuple[float, float]


def scan(anchor: np.ndarray, columns: np.ndarray, open_: np.ndarray, spans: list[Span], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places, scores) of the first k candidates within each span, best first, ties in order of place.

    `columns` has a row per dimension; `open_` is the bitmap of candidates to begin with.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * columns.min(axis=1, initial=np.inf), anchor * columns.max(axis=1, initial=-np.inf)])[:, order] if len(open_) else np.zeros((2, len(order)))
    least, most = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in (ends.min(axis=0), ends.max(axis=0)))
    at = np.flatnonzero(open_)
    score = np.zeros(len(at))
    for done in range(0, len(order), STEP):
        read = order[done : done + STEP]
        score += anchor[read] @ (columns[read] if len(at) == len(open_) else columns[np.ix_(read, at)])
        low, high = least[min(done + STEP, len(order))], most[min(done + STEP, len(order))]
        if not len(at) or high - low > score.max() - score.min():
            continue  # what is still to come can turn any order round
        open_now = np.zeros(len(at), dtype=bool)
        for bottom, top in spans:
            sure = score[(score + low >= bottom) & (score + high <= top)]
            if len(sure) >= k:
                bottom = max(bottom, np.partition(sure, -k)[-k] + low)
            open_now |= (score + high >= bottom) & (score + low <= top)
        if 2 * np.count_nonzero(open_now) < len(at):
            at, score = at[open_now], score[open_now]
    found = []
    for bottom, top in spans:
        inside = np.flatnonzero((score >= bottom) & (score <= top))
        best = inside[first(score[inside], k)]
        found.append((at[best], score[best]))
    return found


def _scan_block(anchors: pa.Table, vectors: pa.Table, k: int, same: bool) -> pa.Table:
    """Each anchor's first k vectors of its own label, or of other labels within each of its spans."""
    out: list[tuple] = []
    if len(anchors) and len(vectors):
        (asked, q), (rows, v) = block(anchors), block(vectors)
        columns, ids, labels = np.ascontiguousarray(v.T), rows["id"].to_numpy(), rows["label"].to_numpy()
        for anchor, row in zip(q, asked.drop_columns("vector").to_pylist(), strict=True):
            open_ = (labels == row["label"]) & (ids != row["id"]) if same else labels != row["label"]
            targets = [{"positive_id": row["id"], "low": -np.inf, "high": np.inf}] if same else row["targets"]
            found = scan(anchor, columns, open_, [(t["low"], t["high"]) for t in targets], k)
            for target, (at, score) in zip(targets, found, strict=True):
                out.append((np.full(len(at), row["id"]), np.full(len(at), target["positive_id"]), ids[at], score.astype(np.int64)))
    columns = (np.concatenate(c) for c in zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor_id", "positive_id", "id", "score"), columns, strict=True)))


def _first_of_blocks(anchors: DataFrame, vectors: DataFrame, sizes: tuple[int, int], k: int, same: bool) -> DataFrame:
    """(anchor_id, positive_id, id, score, rank) over all pairs of a block of anchors and one of vectors."""
    a, v = sizes
    length = F.size("vector").alias("length")
    asked = anchors.select("*", length, part("id", a).alias("a"), F.explode(F.sequence(F.lit(0), F.lit(v - 1))).alias("v"))
    rows = vectors.select("*", length, part("id", v).alias("v"), F.explode(F.sequence(F.lit(0), F.lit(a - 1))).alias("a"))
    found = asked.groupBy("length", "a", "v").cogroup(rows.groupBy("length", "a", "v")).applyInArrow(
        lambda q, x: _scan_block(q, x, k, same), "anchor_id long, positive_id long, id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `anchors` is a condition on the rows of `vectors`. An anchor's positives are the `positives` other rows of its
    label with the largest inner products; for each, its negatives are the first `negatives` rows of other labels
    scoring between `least` and `most` percent of the positive. Ties go to the smaller id; components count as
    whole numbers floor(256 x). An anchor without positives, or a positive without negatives, has no row. Rows with a
    null id, label, vector or component, or a non-finite one, take no part. Exactly repeated rows count once. Vectors of
    different lengths aren't compared. An empty table gives an empty result.
    """
    known = usable(vectors, key, vector).where(F.col(label).isNotNull())
    asked, there = known.agg(F.count_if(anchors), F.count("*")).first()
    sizes = max(1, -(-asked // BLOCK_ANCHORS)), max(1, -(-there // BLOCK_VECTORS))
    chosen, rows = (
        df.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")) for df in (known.where(anchors), known))
    found = _first_of_blocks(chosen, rows, sizes, positives, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score"))
    low, high = F.ceil(least * F.col("score") / 100), F.floor(most * F.col("score") / 100)
    found = found.withColumns({"low": low.cast("double"), "high": high.cast("double")}).checkpoint()
    spans = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "low", "high")).alias("targets"))
    mined = _first_of_blocks(chosen.join(spans, "id"), rows, sizes, negatives, False)
    return mined.join(found.select("anchor_id", "positive_id", F.col("score").alias("positive_score")), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
