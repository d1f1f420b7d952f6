"""Row helpers shared by the corpus operators: folds, bounded training samples, row keys and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The row's fold, 0 to folds - 1: CRC-32 of the key as text; a null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows of `df` (all, if it has fewer), the same ones in every run.

    Rows are kept by a hash of `key`, so the sample is spread over the table and
    does not depend on its partitions.
    """
    total = df.count()
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    return df.where(share < int((1 << 30) * (rows / total)))


def whole_row(df: DataFrame, *without: str) -> Column:
    """All columns of `df` but those named, as one struct, so that working columns can't clash with them."""
    return F.struct(*(F.col(f"`{name}`") for name in df.columns if name not in without))


def row_key(key: str, text: str) -> Column:
    """Text that is equal for repeated rows only: the key and a hash of the text; never null."""
    return F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("-")), F.xxhash64(F.col(text)).cast("string"))


def numbered(df: DataFrame, group: str, by: list[str], into: str, parts: int = 64) -> DataFrame:
    """`df` with the column `into`: numbers from 0 without gaps within each `group`.

    Every group is dealt over `parts` by a hash of the `by` columns. The parts are numbered
    on their own and start where those before them end, so no task sees a whole group.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(parts)))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).count()
    starts = sizes.withColumnRenamed("_of", "_part").withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    starts = starts.select("_group", F.col("_part").alias("_of"), "_start")
    within = Window.partitionBy(group, "_part").orderBy(*by)
    return (
        dealt.withColumn(into, F.row_number().over(within).cast("long") - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(into, F.col(into) + F.col("_start"))
        .drop("_part", "_of", "_group", "_start")
    )
