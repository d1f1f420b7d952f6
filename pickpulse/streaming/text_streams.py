"""Streaming text jobs: the echo job and running word counts.

A word count stores each micro-batch's own counts and adds them up when read, so there
is no state to keep in memory and no line is too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickpulse.functions.json import payload_text
from pickpulse.sources.messages import batch_of, epoch_millis, subscribe
from pickpulse.streaming import epochs as E


def start_counts(lines: DataFrame, count: Callable[[DataFrame], DataFrame], folder: str,
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store what ``count`` finds in each micro-batch: key columns and ``count``."""
    writer = lines.writeStream.foreachBatch(
        lambda df, epoch: E.write_epoch(count(df), folder, epoch)
    ).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def read_stored_counts(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Every completed micro-batch's own counts, not yet added up; ``key`` lists the key columns with their types."""
    schema = f"{key}, count bigint"
    rows = E.read_epochs(spark, folder, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.drop("epoch")


def read_counts(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Counts per key over all completed micro-batches; ``key`` lists its columns with their types."""
    rows = read_stored_counts(spark, folder, key)
    return rows.groupBy(*(c for c in rows.columns if c != "count")).agg(F.sum("count").alias("count"))


def echo_candidates(messages: DataFrame, topics: str, interval_ms: int, n: int = 10) -> DataFrame:
    """Per arrival batch, the first ``n`` messages of the chosen topics by coordinates."""
    chosen = subscribe(messages, topics).select(
        batch_of(epoch_millis(F.col("arrival_ts")), interval_ms).alias("batch_id"),
        "topic", "kafka_partition", "kafka_offset", "value",
    )
    order = Window.partitionBy("batch_id").orderBy("topic", "kafka_partition", "kafka_offset")
    first = chosen.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
    return first.select("batch_id", "topic", "kafka_partition", "kafka_offset",
                        payload_text(F.col("value")).alias("value"))


def start_echo(messages: DataFrame, topics: str, interval_ms: int, folder: str,
               checkpoint: str, trigger: dict | None = None, n: int = 10) -> StreamingQuery:
    """Echo job: per micro-batch, the first ``n`` messages of each arrival batch.

    A micro-batch boundary may split an arrival batch; readers keep the first
    ``n`` of the stored candidates, which equals the first ``n`` overall.
    """
    writer = messages.writeStream.foreachBatch(
        lambda df, epoch: E.write_epoch(echo_candidates(df, topics, interval_ms, n), folder, epoch)
    ).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": f"{interval_ms // 1000} seconds"})).start()


def read_echo(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    rows = E.read_epochs(spark, folder)
    if rows is None:
        return spark.createDataFrame(
            [], "batch_id bigint, topic string, kafka_partition int, kafka_offset bigint, value string")
    order = Window.partitionBy("batch_id").orderBy("topic", "kafka_partition", "kafka_offset")
    first = rows.drop("epoch").dropDuplicates(["topic", "kafka_partition", "kafka_offset"]) \
        .withColumn("_rn", F.row_number().over(order))
    return first.where(F.col("_rn") <= n).drop("_rn")
