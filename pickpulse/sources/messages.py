"""Reading the message bus and the sharded stream.

Live deployments subscribe through a streaming connector (``kafka`` ships with
Spark; sharded-stream connectors are third-party and named by the caller).  The
same operators accept a stored message log with the connector's columns, which is
how history is replayed and how the jobs are tested.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpulse.functions.json import payload_text


def topic_list(topics: str | list[str]) -> list[str]:
    """A comma-separated topic list, split on ',' with names kept exactly."""
    if isinstance(topics, str):
        return topics.split(",")
    return list(topics)


def topic_source(spark: SparkSession, topics: str, fmt: str = "kafka",
                 options: dict[str, str] | None = None, schema=None) -> DataFrame:
    """Subscribe a streaming DataFrame to a comma-separated list of topics.

    With the ``kafka`` format the connector columns are renamed to the stored
    log's names (``kafka_partition``, ``kafka_offset``, ``msg_key``, ``arrival_ts``).
    A file format streams a stored log, and needs its ``schema`` and a ``path`` among the options.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        raw = reader.option("subscribe", topics).load()
        return raw.select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("key").alias("msg_key"),
            "value",
            F.col("timestamp").alias("arrival_ts"),
        )
    reader = reader if schema is None else reader.schema(schema)
    return subscribe(reader.load(), topics)


def subscribe(messages: DataFrame, topics: str | list[str]) -> DataFrame:
    """Messages of the listed topics, all columns unchanged, repeats kept."""
    return messages.where(F.col("topic").isin(topic_list(topics)))


def decode_payload(messages: DataFrame, value: str = "value",
                   keep: tuple[str, ...] = ("topic", "kafka_partition", "kafka_offset")) -> DataFrame:
    """Drop the message key and decode the payload bytes as UTF-8 text."""
    return messages.select(*keep, payload_text(F.col(value)).alias("value"))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncating microseconds."""
    return F.unix_millis(ts)


def batch_of(millis: Column, interval_ms: int) -> Column:
    """Arrival batch number: floor(millis / interval_ms)."""
    interval = F.lit(interval_ms).cast("bigint")
    return ((millis - F.pmod(millis, interval)) / interval).cast("bigint")


def micro_batches(df: DataFrame, time_col: str, interval_ms: int) -> DataFrame:
    """Cut rows into fixed arrival-time batches.

    Adds ``batch_id`` and ``batch_end``, the batch's closing instant in epoch
    milliseconds (the "now" a rate computed for that batch uses).
    """
    batch = batch_of(epoch_millis(F.col(time_col)), interval_ms)
    return df.withColumn("batch_id", batch).withColumn(
        "batch_end", (F.col("batch_id") + 1) * F.lit(interval_ms).cast("bigint")
    )


def union_shards(frames: list[DataFrame]) -> DataFrame:
    """Bag union of per-shard inputs; a record delivered twice stays twice."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def sharded_source(spark: SparkSession, shards: list[str], fmt: str,
                   options: dict[str, str] | None = None, schema=None) -> DataFrame:
    """One streaming input per shard, unioned.

    Apache Spark ships no connector for sharded streams, so ``fmt`` names the
    connector in use; each entry of ``shards`` is passed as that connector's path.
    File formats need a ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return union_shards([reader.load(shard) for shard in shards])


def clock_ticks(spark: SparkSession) -> DataFrame:
    """A stream of the current time (column ``tick``), a row per second, whether or not messages arrive."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("tick"))


def with_clock(messages: DataFrame, ticks: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Messages united with a clock: rows with ``is_tick`` hold nothing but a time.

    A job reading both goes on when no message arrives, and sees how late it is.
    """
    clock = ticks.select(F.col("tick").alias(time_col), F.lit(True).alias("is_tick"))
    return messages.withColumn("is_tick", F.lit(False)).unionByName(clock, allowMissingColumns=True)


def stream_path(path: str) -> str:
    """``path`` for a streaming file source, which lists folders: a single file becomes a one-file pattern."""
    if os.path.isfile(path) or path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None):
    """A streaming read of stored Parquet files, in a folder or a single one, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))
