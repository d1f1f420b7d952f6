"""Running pick counts over the live topic, as a stateful streaming aggregate.

Spark's state store holds the picks of each worker and arrival batch, and every micro-batch gives out the
counts that it changed.  A count only grows, so its largest value is the latest one, and the
running totals summed from them are the same however the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickpulse import schema as S
from pickpulse.functions.events import valid_events
from pickpulse.functions.json import payload_text
from pickpulse.streaming import epochs as E
from pickpulse.streaming.live_job import LiveJobConfig

COUNTS = "user_id string, batch_id bigint, picks bigint"


def start(source: DataFrame, cfg: LiveJobConfig, checkpoint: str, trigger: dict | None = None,
          patience: str | None = None) -> StreamingQuery:
    """Start counting picks per worker and batch on a streaming DataFrame of raw messages.

    With a ``patience`` (say ``"7 days"``) the state forgets batches that are older than that against the
    latest arrival, and messages read later still aren't counted; by default it keeps them all.
    """
    if patience:
        source = source.withWatermark(cfg.time_col, patience)
    picks = valid_events(source.select(cfg.time_col, payload_text(F.col(cfg.value_col)).alias("_text")), "_text",
                         ("user_id", "event_type")).where(F.col("event_type") == S.PICK_CONFIRM)
    batch = F.window(cfg.time_col, f"{cfg.interval_ms} milliseconds").alias("batch")
    counts = picks.groupBy("user_id", batch).count().select(
        "user_id", (F.unix_millis("batch.start") / cfg.interval_ms).cast("bigint").alias("batch_id"), F.col("count").alias("picks"))
    return counts.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: E.write_epoch(df, cfg.folder("pick_counts"), epoch)
    ).option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": f"{cfg.interval_ms // 1000} seconds"})).start()


def read_running_counts(spark: SparkSession, cfg: LiveJobConfig) -> DataFrame:
    """Each worker's picks so far, at every batch that brought some."""
    rows = E.read_epochs(spark, cfg.folder("pick_counts"), f"{COUNTS}, epoch bigint")
    if rows is None:
        rows = spark.createDataFrame([], COUNTS)
    latest = rows.groupBy("user_id", "batch_id").agg(F.max("picks").alias("picks"))
    upto = Window.partitionBy("user_id").orderBy("batch_id")
    return latest.select("user_id", "batch_id", F.sum("picks").over(upto).cast("bigint").alias("running_count"))
