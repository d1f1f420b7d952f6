"""The floor board: picks, units and workers per warehouse zone and five minutes of event time.

Every micro-batch stores its own partial counts per zone, window and worker, and a replayed
micro-batch replaces its own.  The board adds them up when read, so there is no state to
keep in memory, no event is too late, and neither the order of arrival nor the way the
stream was cut into micro-batches matters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickpulse import schema as S
from pickpulse.functions.events import with_event_fields
from pickpulse.functions.json import payload_text
from pickpulse.streaming import epochs as E

WINDOW_MS = 300_000
_KEY = ("from_warehouse", "from_location_zone", "window_start")
_COORDINATES = ("topic", "kafka_partition", "kafka_offset")
_COUNTS = "from_warehouse string, from_location_zone string, window_start bigint, user_id string, picks bigint, units bigint"


def zone_counts(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Picks and units per zone, window and worker."""
    time = F.col("time_stamp")
    start = time - F.pmod(time, F.lit(window_ms).cast("bigint"))
    return events.where(F.col("event_type") == S.PICK_CONFIRM).withColumn("window_start", start).groupBy(
        *_KEY, "user_id").agg(F.count("*").alias("picks"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))


def process_epoch(messages: DataFrame, epoch: int, root: str) -> None:
    """Store one micro-batch's counts, and its unusable messages with the reason."""
    text = messages.select(*_COORDINATES, payload_text(F.col("value")).alias("_text"))
    parsed = with_event_fields(text, "_text", (*_KEY[:2], "time_stamp", "user_id", "event_type", "quantity"))
    E.write_epoch(parsed.where(F.col("reason").isNotNull()).select(*_COORDINATES, "reason", F.col("_text").alias("text")),
                  os.path.join(root, "quarantine"), epoch)
    E.write_epoch(zone_counts(parsed.where(F.col("reason").isNull())), os.path.join(root, "counts"), epoch)


def start(source: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the board under ``root`` current from a stream of pick messages."""
    writer = source.writeStream.foreachBatch(lambda df, epoch: process_epoch(df, epoch, root)).option(
        "checkpointLocation", os.path.join(root, "_checkpoint"))
    return writer.trigger(**(trigger or {"processingTime": "15 seconds"})).start()


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The board as of the latest completed micro-batch; workers are counted exactly."""
    counts = E.read_epochs(spark, os.path.join(root, "counts"))
    if counts is None:
        counts = spark.createDataFrame([], _COUNTS)
    workers = counts.groupBy(*_KEY, "user_id").agg(F.sum("picks").alias("picks"), F.sum("units").alias("units"))
    return workers.groupBy(*_KEY).agg(
        F.sum("picks").alias("picks"), F.sum("units").alias("units"), F.count("*").alias("workers"))
