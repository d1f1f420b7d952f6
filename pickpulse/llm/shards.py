"""Balanced shards by histogram sort.

Rows are ordered by a hash of their group, then by a hash of their key. Splitters between shards are
found without sorting: every round counts the exact weight below probe keys over all partitions,
and keeps, for each splitter, the interval in which its target weight lies. A splitter is done once a
probe is within the tolerance; rows then move to their shard in one exchange. A group stays
together unless it outweighs the tolerance: only then does the search go on inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpulse.llm.rows import numbered, whole_row

#: Hashes have KEY_BITS bits; every round settles STEP of them, so it has 2 ** STEP probes per splitter.
KEY_BITS, STEP = 56, 8


def _hash(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def _search(rows: DataFrame, scope: str, column: str, wanted: dict[int, tuple[int, int]], slack: int) -> dict[int, tuple[int, int, int]]:
    """For each splitter, the key up to which its scope's rows lie below it, so that they weigh what is wanted.

    `wanted` has (scope, weight). Gives (key, left, held). Where a single key outweighs the
    slack, `held` is its weight and `left` the part of it that is wanted; both are 0 otherwise.
    """
    open_, done = {name: (of, 0, weight) for name, (of, weight) in wanted.items()}, {}
    for bits in range(KEY_BITS - STEP, -1, -STEP):
        if not open_:
            break
        cells = (
            rows.where(F.col(scope).isin(sorted({of for of, _, _ in open_.values()})))
            .where(F.shiftright(column, bits + STEP).isin(sorted({span for _, span, _ in open_.values()})))
            .groupBy(F.col(scope).alias("scope"), F.shiftright(column, bits).alias("cell")).agg(F.sum("_weight").alias("weight"))
        )
        weights = {(r["scope"], r["cell"]): int(r["weight"]) for r in cells.collect()}
        for name, (of, span, left) in list(open_.items()):
            for cell in range(span << STEP, (span + 1) << STEP):
                weight = weights.get((of, cell), 0)
                if left <= slack:
                    done[name] = ((cell << bits) - 1, 0, 0)
                elif weight <= left + slack:
                    left -= weight
                    continue
                elif bits:
                    open_[name] = (of, cell, left)
                else:
                    done[name] = (cell, left, weight)
                break
            else:
                done[name] = (((span + 1) << (bits + STEP)) - 1, 0, 0)
            if name in done:
                del open_[name]
    return done


def shard(df: DataFrame, shards: int, weight: Column, group: Column, key: Column, tolerance: float = 0.01) -> DataFrame:
    """`df` with shard (0 to shards - 1) and slot (from 0, without gaps in each shard).

    The shards' total weights differ from their mean by about `tolerance` of it, or by the
    row at a boundary. Rows of equal `group` lie in one shard or, where their weight doesn't allow
    that, in consecutive ones. Rows of equal group and key stay together. `weight` is a
    positive integer. Columns named shard or slot are replaced. Null groups are one group. An empty table gives an empty result.
    """
    ranked = df.select(
        whole_row(df, "shard", "slot").alias("row"),
        weight.cast("long").alias("_weight"), _hash(group).alias("_group_at"), _hash(key, F.lit("key")).alias("_key_at"),
    )
    rows = ranked.select("_weight", "_group_at", "_key_at", F.lit(0).alias("_all")).persist()
    total = int(rows.agg(F.coalesce(F.sum("_weight"), F.lit(0))).first()[0])
    slack = int(tolerance * total / shards)
    coarse = _search(rows, "_all", "_group_at", {s: (0, s * total // shards) for s in range(1, shards)}, slack)
    cuts = [(at, 1 << KEY_BITS) for at, _, held in coarse.values() if not held]
    heavy = {s: (at, left) for s, (at, left, held) in coarse.items() if held}
    for s, (at, left, held) in _search(rows, "_group_at", "_key_at", heavy, slack).items():
        cuts.append((heavy[s][0], at if 2 * left >= held else at - 1))
    rows.unpersist()
    above = [(F.col("_group_at") > group_at) | ((F.col("_group_at") == group_at) & (F.col("_key_at") > key_at)) for group_at, key_at in cuts]
    dealt = ranked.withColumn("shard", sum((a.cast("int") for a in above), F.lit(0)))
    return numbered(dealt, "shard", ["_group_at", "_key_at"], "slot").select("row.*", "shard", "slot")
