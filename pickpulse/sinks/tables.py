"""Table writers that can be rerun: a repeated batch or job never duplicates rows.

Each write is a run of its own (see :mod:`pickpulse.sinks.runs`), so tables are read with the
readers below: a keyed table is its latest run, a batch table takes every batch from the latest run that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpulse.sinks.runs import finished_runs, new_run

#: Parquet options for long runs of rows that differ little from one to the next.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_batches(df: DataFrame, path: str, interval_ms: int) -> None:
    """Write rows keyed by ``batch_id``, replacing exactly the batches present in ``df``.

    Folders are dates.  Rows are rebalanced by date first: small dates get one file, large
    ones are split over several tasks.
    """
    dated = df.withColumn("batch_date", batch_date(F.col("batch_id"), interval_ms))
    dated.hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(new_run(df.sparkSession, path))


def write_spans(spans: DataFrame, run: str, interval_ms: int) -> None:
    """Write one row per batch of each span from ``batch_id`` to ``end_batch``, by date, as the run's folder ``run``.

    Spans are cut at midnight and dealt by date, eight parts each, before they become rows, so what is shuffled
    grows with the spans, not with their length.  A task keeps a file open per date, which spares sorting its rows by date.
    Rows of a span differ in their batch only, and Parquet's delta encoding takes next to no room for them.
    """
    spark = spans.sparkSession
    day = F.lit(86_400_000)
    first, last = (F.floor(F.col(c) * F.lit(interval_ms).cast("bigint") / day) for c in ("batch_id", "end_batch"))
    opens = F.ceil(F.col("_day") * day / F.lit(interval_ms)).cast("bigint")
    closes = F.ceil((F.col("_day") + 1) * day / F.lit(interval_ms)).cast("bigint") - 1
    cut = spans.withColumn("_day", F.explode(F.sequence(first, last))).withColumns({
        "batch_id": F.greatest("batch_id", opens), "end_batch": F.least("end_batch", closes),
        "batch_date": F.date_from_unix_date(F.col("_day").cast("int")),
    }).drop("_day").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch_date",
                                F.pmod(F.xxhash64("batch_id"), F.lit(8)))
    rows = cut.withColumn("batch_id", F.explode(F.sequence("batch_id", "end_batch"))).drop("end_batch")
    writers = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, "64")
    try:
        rows.write.options(**COMPACT).partitionBy("batch_date").parquet(run)
    finally:
        spark.conf.set(_OPEN_FILES, writers)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The table as its latest runs left it.

    Which run holds a batch is read from the column ``batch_id`` alone, and only if there
    are several runs.
    """
    runs = [number for _, number in finished_runs(spark, path)]
    rows = spark.read.parquet(path).where(F.col("run").isin(runs))
    if len(runs) > 1:
        latest = rows.groupBy("batch_id").agg(F.max("run").alias("run"))
        rows = rows.join(latest, ["batch_id", "run"], "left_semi")
    return rows.drop("run")


def write_keyed(df: DataFrame, path: str, key: list[str] | tuple[str, ...]) -> None:
    """Write a table with one row per ``key``, clustered and sorted by key, in place of the one before."""
    df.repartition(*key).sortWithinPartitions(*key).write.parquet(new_run(df.sparkSession, path))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table as last written."""
    return spark.read.parquet(finished_runs(spark, path)[-1][0])


def batch_date(batch_id, interval_ms: int):
    """UTC date a batch starts on: the partition column of batch-keyed tables.

    Partitioning by the date keeps a month of 15-second batches in 30 folders
    instead of 172,800.
    """
    start_ms = batch_id * F.lit(interval_ms).cast("bigint")
    return F.date_from_unix_date(F.floor(start_ms / F.lit(86_400_000)).cast("int"))
