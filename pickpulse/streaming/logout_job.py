"""Shift history at each logout, as a Structured Streaming query.

When a worker logs out on the live topic, their archived events are looked up, and the shift just
ended is set against their earlier ones.  The stream archives its own valid events, so that later logouts
find them, and looks up only the workers concerned (see :mod:`pickpulse.streaming.worker_archive`).

A pick or logout read late changes what was said about the worker's logouts since: those are
looked up and written again, and readers keep the latest rows per worker and batch.  So the
history doesn't depend on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickpulse import schema as S
from pickpulse.functions.events import with_event_fields
from pickpulse.functions.json import payload_text
from pickpulse.operators.activity import shifts_at_logouts
from pickpulse.sources.messages import batch_of, epoch_millis
from pickpulse.streaming import epochs as E
from pickpulse.streaming import worker_archive
from pickpulse.streaming.live_job import LiveJobConfig

LAST = "user_id string, last_logout bigint"
HISTORY = ("user_id string, logout_time bigint, batch_id bigint, shift_picks bigint, earlier_picks bigint, "
           "earlier_shifts bigint")


def take_over(events: DataFrame, cfg: LiveJobConfig) -> None:
    """Let the job find events that were archived before it first ran."""
    worker_archive.take_in(events, cfg.folder("archive"), cfg.interval_ms)


def process_epoch(spark: SparkSession, messages: DataFrame, epoch: int, cfg: LiveJobConfig) -> None:
    """Quarantine, archive and look up one micro-batch of raw messages."""
    msgs = messages.select(
        *cfg.coordinates, payload_text(F.col(cfg.value_col)).alias("_text"),
        batch_of(epoch_millis(F.col(cfg.time_col)), cfg.interval_ms).alias("batch_id"),
    )
    parsed = with_event_fields(msgs, "_text").persist()
    try:
        E.write_epoch(parsed.where(F.col("reason").isNotNull()).select(
            *cfg.coordinates, "batch_id", "reason", F.col("_text").alias("text")), cfg.folder("quarantine"), epoch)
        valid = parsed.where(F.col("reason").isNull())
        worker_archive.add(valid.select(*S.ARCHIVE_COLUMNS, "batch_id"), cfg.folder("archive"), epoch,
                           cfg.interval_ms, cfg.settle_every)
        fresh = valid.where(F.col("event_type").isin(S.PICK_CONFIRM, S.LOGGED_OUT)).select(
            "user_id", "batch_id", "time_stamp", "event_type")
        _look_up(spark, fresh, epoch, cfg)
    finally:
        parsed.unpersist()


def _look_up(spark: SparkSession, fresh: DataFrame, epoch: int, cfg: LiveJobConfig) -> None:
    last = fresh.where(F.col("event_type") == S.LOGGED_OUT).select("user_id", F.col("batch_id").alias("last_logout"))
    before = E.previous_epoch(spark, cfg.folder("last_logouts"), epoch)
    if before is not None:
        last = last.unionByName(E.read_epoch(spark, cfg.folder("last_logouts"), before, LAST))
    last = last.groupBy("user_id").agg(F.max("last_logout").alias("last_logout"))
    # workers whose picks or logouts here count towards a logout, from which batch on
    concerned = fresh.join(last, "user_id").where(F.col("batch_id") <= F.col("last_logout")).groupBy("user_id").agg(
        F.min("batch_id").alias("since")).persist()
    try:
        past = worker_archive.events_of(spark, cfg.folder("archive"), concerned, epoch, cfg.settle_every)
        events = past.unionByName(fresh.join(concerned.select("user_id"), "user_id", "left_semi").withColumn("taken_in", F.lit(False)))
        logouts = events.where((F.col("event_type") == S.LOGGED_OUT) & ~F.col("taken_in")).join(concerned, "user_id").where(
            F.col("batch_id") >= F.col("since")).select("user_id", "batch_id", F.col("time_stamp").alias("logout_time"))
        E.write_epoch(shifts_at_logouts(events, logouts), cfg.folder("history"), epoch)
    finally:
        concerned.unpersist()
    E.write_epoch(last, cfg.folder("last_logouts"), epoch)


def start(source: DataFrame, cfg: LiveJobConfig, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the job on a streaming DataFrame of raw messages."""
    spark = source.sparkSession
    writer = source.writeStream.foreachBatch(
        lambda df, epoch: process_epoch(spark, df, epoch, cfg)
    ).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": f"{cfg.interval_ms // 1000} seconds"})).start()


def read_history(spark: SparkSession, cfg: LiveJobConfig) -> DataFrame:
    """One row per logout message, as last looked up."""
    rows = E.read_epochs(spark, cfg.folder("history"), f"{HISTORY}, epoch bigint")
    if rows is None:
        return spark.createDataFrame([], HISTORY)
    latest = rows.groupBy("user_id", "batch_id").agg(F.max("epoch").alias("epoch"))
    return rows.join(latest, ["user_id", "batch_id", "epoch"], "left_semi").select(
        "user_id", "logout_time", "batch_id", "shift_picks", "earlier_picks", "earlier_shifts")
