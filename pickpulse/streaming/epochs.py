"""Per-epoch outputs and carried state for ``foreachBatch`` jobs.

A streaming job that needs every worker – not only those with new events – in
every batch keeps a small table per worker between micro-batches.  Each
micro-batch (epoch) ``N`` reads the table written by the latest completed epoch
before ``N``, and writes its own table and outputs under ``epoch=N``.  Spark
replays an interrupted epoch with the same id and the same input; the replay is a
new run (see :mod:`pickpulse.sinks.runs`) that takes the place of the first, so outputs
are neither lost nor repeated.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickpulse.sinks.runs import finished_runs, new_run
from pickpulse.sinks.tables import write_spans

_EPOCH = re.compile(r"/epoch=(\d+)/run=\d+$")


def completed_epochs(spark: SparkSession, folder: str, epoch: int | str = "*") -> dict[int, tuple[str, int]]:
    """(folder, number) of the run that counts, for each completed epoch (or for one), in order."""
    runs = finished_runs(spark, os.path.join(folder, f"epoch={epoch}"))
    latest = {int(_EPOCH.search(path)[1]): (path, number) for path, number in runs}
    return dict(sorted(latest.items()))


def previous_epoch(spark: SparkSession, folder: str, epoch: int) -> int | None:
    """The latest completed epoch before ``epoch``, if any.

    Nearly always the one just before; all are listed only when that one left nothing.
    """
    if completed_epochs(spark, folder, epoch - 1):
        return epoch - 1
    return max((e for e in completed_epochs(spark, folder) if e < epoch), default=None)


def write_epoch(df: DataFrame, folder: str, epoch: int, partition_by: tuple[str, ...] = (),
                options: dict[str, str] | None = None) -> None:
    """Write the output of one epoch, in place of what an interrupted try left."""
    run = new_run(df.sparkSession, os.path.join(folder, f"epoch={epoch}"))
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(run)


def write_epoch_spans(spans: DataFrame, folder: str, epoch: int, interval_ms: int) -> None:
    """Write one epoch's spans of batches as one row per batch, by date."""
    write_spans(spans, new_run(spans.sparkSession, os.path.join(folder, f"epoch={epoch}")), interval_ms)


def read_epoch(spark: SparkSession, folder: str, epoch: int, schema) -> DataFrame:
    """The rows of one completed epoch."""
    return spark.read.schema(schema).parquet(completed_epochs(spark, folder, epoch)[epoch][0])


def read_epochs(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """Every completed epoch's rows of an output folder, with an ``epoch`` column.

    One read of the folder: ``epoch=N`` and ``run=N`` become partition columns, and
    only the runs that count are kept, by partition pruning.
    """
    done = completed_epochs(spark, folder)
    if not done:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    # nearly every epoch up to the last has one run, so only the others are named
    others = sorted(set(range(max(done) + 1)) - {e for e, (_, run) in done.items() if run == 0})
    counts = (F.col("epoch") <= max(done)) & (F.col("run") == 0) & ~F.col("epoch").isin(others)
    for epoch, (_, run) in done.items():
        if run:
            counts |= (F.col("epoch") == epoch) & (F.col("run") == run)
    rows = reader.parquet(folder).where(counts).drop("run")
    return rows.withColumn("epoch", F.col("epoch").cast("bigint"))


def epochs_between(spark: SparkSession, folder: str, first: int, end: int) -> dict[int, tuple[str, int]]:
    """The completed epochs from ``first`` up to, but not including, ``end``; no others are listed."""
    numbers = ",".join(map(str, range(first, end)))
    return completed_epochs(spark, folder, "{" + numbers + "}") if numbers else {}


def read_runs(spark: SparkSession, folder: str, runs: dict[int, tuple[str, int]], schema) -> DataFrame | None:
    """The rows of the given completed epochs, with an ``epoch`` column; None without epochs."""
    if not runs:
        return None
    rows = spark.read.schema(_with_epoch(schema)).option("basePath", folder)
    return rows.parquet(*(path for path, _ in runs.values())).drop("run")


def _with_epoch(schema) -> T.StructType:
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return T.StructType([*fields, T.StructField("epoch", T.LongType()), T.StructField("run", T.LongType())])


def read_latest_epoch(spark: SparkSession, folder: str, schema) -> DataFrame | None:
    """The rows of the latest completed epoch."""
    done = completed_epochs(spark, folder)
    return read_epoch(spark, folder, max(done), schema) if done else None
