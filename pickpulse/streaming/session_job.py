"""The earlier session job as a Structured Streaming query.

Per micro-batch (``foreachBatch``), on the earlier job's topic with ten-second
arrival batches:

* archive every valid event with nine columns (time, user, session, type,
  item, order, tote, quantity, location) and its batch;
* append one history row per logout with the session's final rate;
* keep the picks that each worker still holds: a new login prunes them at the next pick;
* upsert every worker's rate: the user rate table is rewritten for all workers
  holding a count, rated against the stream's clock.

Carried between micro-batches, one small table each, as of the batch before
the newest (open) one: the picks each worker still holds, each worker's login
state and the workers whose count exists; plus the open batch's own session
events, which messages of the same batch arriving later extend.  The pruning
and counting reuse :mod:`pickpulse.operators.earlier_state`; carried picks
enter as births before the open batch.  Logouts of a reopened batch are scored
again; history readers keep the latest row per id.  A worker with a message of an
older batch, read late, is replayed from the archive instead of the carried tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pickpulse import schema as S
from pickpulse.functions.events import with_event_fields
from pickpulse.functions.json import payload_text
from pickpulse.functions.rates import batch_now, row_uid, session_rate
from pickpulse.operators.earlier_state import held_counts_at, pick_lifetimes
from pickpulse.operators.live_state import batch_cells, state_after_each_cell
from pickpulse.sources.messages import batch_of, epoch_millis
from pickpulse.streaming import epochs as E
from pickpulse.streaming import worker_archive

HELD = T.StructType([T.StructField("user_id", T.StringType()),
                     T.StructField("time_stamp", T.LongType()),
                     T.StructField("n", T.LongType())])
LOGINS = T.StructType([T.StructField("user_id", T.StringType()),
                       T.StructField("login_time", T.LongType())])
HOLDERS = T.StructType([T.StructField("user_id", T.StringType())])
OPEN = T.StructType([T.StructField("user_id", T.StringType()),
                     T.StructField("batch_id", T.LongType()),
                     T.StructField("time_stamp", T.LongType()),
                     T.StructField("event_type", T.StringType())])
CLOCK = T.StructType([T.StructField("clock", T.LongType())])
RATES = T.StructType([T.StructField("user_id", T.StringType()),
                      T.StructField("pick_count", T.LongType()),
                      T.StructField("login_time", T.LongType()),
                      T.StructField("pick_rate", T.DoubleType())])


@dataclass(frozen=True)
class SessionJobConfig:
    root: str
    interval_ms: int = S.EARLIER_INTERVAL_MS
    time_col: str = "arrival_ts"
    value_col: str = "value"
    coordinates: tuple[str, ...] = ("topic", "kafka_partition", "kafka_offset")
    settle_every: int = worker_archive.SETTLE_EVERY

    def folder(self, name: str) -> str:
        return os.path.join(self.root, name)


def _previous(spark: SparkSession, cfg: SessionJobConfig, epoch: int):
    prev = E.previous_epoch(spark, cfg.folder("clock"), epoch)
    if prev is None:
        return None, None, None, None, None

    def load(name, schema):
        return E.read_epoch(spark, cfg.folder(name), prev, schema)

    clock = load("clock", CLOCK).first()["clock"]
    return (clock, load("held", HELD), load("logins", LOGINS), load("holders", HOLDERS),
            load("open_events", OPEN))


def process_epoch(spark: SparkSession, messages: DataFrame, epoch: int,
                  cfg: SessionJobConfig) -> None:
    """Process one micro-batch of raw messages into the job's tables."""
    prev_clock, held, logins, holders, open_events = _previous(spark, cfg, epoch)
    arrival = batch_of(epoch_millis(F.col(cfg.time_col)), cfg.interval_ms)
    msgs = messages.select(*cfg.coordinates, payload_text(F.col(cfg.value_col)).alias("_text"),
                           arrival.alias("batch_id"))
    parsed = with_event_fields(msgs, "_text").persist()
    try:
        _outputs(spark, parsed, epoch, cfg, prev_clock, held, logins, holders, open_events)
    finally:
        parsed.unpersist()


def _outputs(spark, parsed, epoch, cfg, prev_clock, held, logins, holders, open_events) -> None:
    E.write_epoch(parsed.where(F.col("reason").isNotNull()).select(
        *cfg.coordinates, "batch_id", "reason", F.col("_text").alias("text")),
        cfg.folder("quarantine"), epoch)
    valid = parsed.where(F.col("reason").isNull())
    worker_archive.add(valid.select(*S.EARLIER_ARCHIVE_COLUMNS, "batch_id"), cfg.folder("archive"), epoch,
                       cfg.interval_ms, cfg.settle_every)
    seen = parsed.agg(F.max("batch_id")).first()[0]
    known = [c for c in (prev_clock, seen) if c is not None]
    if not known:
        return
    clock = max(known)

    events = valid.where(F.col("event_type").isin(*S.SESSION_TYPES)).select(
        "user_id", "batch_id", "time_stamp", "event_type")
    if open_events is not None:
        late = events.where(F.col("batch_id") < prev_clock).select("user_id").distinct().persist()
        if not late.isEmpty():
            # Their events change batches that were settled before: replay them from the archive.
            archived = worker_archive.events_of(spark, cfg.folder("archive"), late, epoch, cfg.settle_every)
            events = events.unionByName(archived.where(F.col("event_type").isin(*S.SESSION_TYPES)).drop("taken_in"))
            held, logins, holders, open_events = (
                t.join(late, "user_id", "left_anti") for t in (held, logins, holders, open_events))
        events = open_events.unionByName(events)
    events = events.persist()
    cells = batch_cells(events)
    if logins is not None:
        cells = logins.select(
            "user_id", F.lit(prev_clock - 1).cast("bigint").alias("batch_id"),
            F.col("login_time").alias("login"), F.lit(0).cast("bigint").alias("picks"),
            F.lit(0).cast("bigint").alias("logouts"),
        ).unionByName(cells)
    states = state_after_each_cell(cells).persist()
    at_batch = states.where(F.col("login_time").isNotNull()).select(
        "user_id", "batch_id", "login_time", "login_batch")
    joined = events.where(F.col("event_type") == S.PICK_CONFIRM).select(
        "user_id", "batch_id", "time_stamp").join(at_batch, ["user_id", "batch_id"])
    carried = None if held is None else held.withColumn(
        "batch_id", F.lit(prev_clock - 1).cast("bigint"))
    picks = events.where(F.col("event_type") == S.PICK_CONFIRM).select("user_id", "batch_id", "time_stamp")
    lifetimes = pick_lifetimes(picks, states, carried).persist()
    try:
        def holders_until(last):
            found = joined.where(F.col("batch_id") <= last).select("user_id")
            if holders is not None:
                found = found.unionByName(holders)
            return found.distinct()

        # Final rate of every logout in the open and the new batches.
        logouts = events.where(F.col("event_type") == S.LOGGED_OUT).select(
            "user_id", "batch_id", F.col("time_stamp").alias("logout_time"))
        first_pick = joined.groupBy("user_id").agg(F.min("batch_id").alias("since"))
        if holders is not None:
            first_pick = first_pick.unionByName(
                holders.select("user_id", F.lit(prev_clock - 1).cast("bigint").alias("since"))
            ).groupBy("user_id").agg(F.min("since").alias("since"))
        closed = (logouts.join(held_counts_at(lifetimes, logouts), ["user_id", "batch_id"])
                  .join(first_pick, "user_id").where(F.col("batch_id") >= F.col("since"))
                  .join(at_batch.select("user_id", "batch_id", "login_time"),
                        ["user_id", "batch_id"]))
        repeat = Window.partitionBy("user_id", "batch_id", "logout_time").orderBy("pick_count")
        history = closed.select(
            "user_id", "batch_id", "logout_time",
            session_rate(F.col("pick_count"), F.col("login_time"), F.col("logout_time"))
            .alias("pick_rate"),
            F.row_number().over(repeat).alias("_ordinal"),
        ).select(
            row_uid(F.col("user_id"), F.col("batch_id"), F.col("logout_time"), F.col("_ordinal"))
            .alias("uid"), "user_id", "pick_rate", F.col("logout_time").alias("time_stamp"))
        E.write_epoch(history, cfg.folder("history"), epoch)

        # State as of the batch before the open one, and the open batch's events.
        before = clock - 1
        held_before = lifetimes.where(
            (F.col("batch_id") <= before)
            & (F.col("death_batch").isNull() | (F.col("death_batch") > before))
        ).groupBy("user_id", F.col("t").alias("time_stamp")).agg(
            F.sum("n").cast("bigint").alias("n"))
        E.write_epoch(held_before, cfg.folder("held"), epoch)
        logins_before = states.where(
            (F.col("batch_id") <= before) & F.col("login_time").isNotNull()
        ).groupBy("user_id").agg(F.max(F.struct("batch_id", "login_time")).alias("_l")) \
            .select("user_id", F.col("_l.login_time").alias("login_time"))
        E.write_epoch(logins_before, cfg.folder("logins"), epoch)
        E.write_epoch(holders_until(before), cfg.folder("holders"), epoch)
        E.write_epoch(events.where(F.col("batch_id") == clock), cfg.folder("open_events"), epoch)

        # Every worker's rate at the clock.
        still_held = lifetimes.where(F.col("death_batch").isNull())
        counting = holders_until(clock)
        E.write_epoch(counting.join(still_held.groupBy("user_id", "t").agg(F.sum("n").cast("bigint").alias("n")), "user_id", "left").select(
            "user_id", F.col("t").alias("time_stamp"), "n"), cfg.folder("held_picks"), epoch)
        counts = still_held.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("pick_count"))
        last_login = states.where(F.col("next_batch").isNull() & F.col("login_time").isNotNull()) \
            .select("user_id", "login_time")
        rates = (counting.join(counts, "user_id", "left").join(last_login, "user_id")
                 .select("user_id", F.coalesce("pick_count", F.lit(0)).cast("bigint")
                         .alias("pick_count"), "login_time"))
        end = batch_now(F.lit(clock).cast("bigint"), cfg.interval_ms)
        E.write_epoch(rates.withColumn(
            "pick_rate", session_rate(F.col("pick_count"), F.col("login_time"), end)),
            cfg.folder("user_rates"), epoch)
    finally:
        lifetimes.unpersist()
        states.unpersist()
        events.unpersist()
    E.write_epoch(spark.range(1).select(F.lit(clock).cast("bigint").alias("clock")),
                  cfg.folder("clock"), epoch)


def start(source: DataFrame, cfg: SessionJobConfig, checkpoint: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Start the job on a streaming DataFrame of raw messages."""
    spark = source.sparkSession
    writer = source.writeStream.foreachBatch(
        lambda df, epoch: process_epoch(spark, df, epoch, cfg)
    ).option("checkpointLocation", checkpoint)
    return writer.trigger(
        **(trigger or {"processingTime": f"{cfg.interval_ms // 1000} seconds"})).start()


def read_user_rates(spark: SparkSession, cfg: SessionJobConfig) -> DataFrame:
    """The user rate table as of the latest completed micro-batch."""
    latest = E.read_latest_epoch(spark, cfg.folder("user_rates"), RATES)
    return latest if latest is not None else spark.createDataFrame([], RATES)


def read_held_picks(spark: SparkSession, cfg: SessionJobConfig) -> DataFrame:
    """Per worker with a count, the times of the picks that no login has pruned, as of the latest micro-batch."""
    rows = E.read_latest_epoch(spark, cfg.folder("held_picks"), HELD)
    if rows is None:
        rows = spark.createDataFrame([], HELD)
    times = F.collect_list(F.array_repeat("time_stamp", F.col("n").cast("int")))  # a worker without held picks has one row of nulls
    return rows.groupBy("user_id").agg(F.sort_array(F.flatten(times)).alias("picks"))


def read_history(spark: SparkSession, cfg: SessionJobConfig) -> DataFrame:
    """The session history: per row id, the row of the latest micro-batch."""
    rows = E.read_epochs(spark, cfg.folder("history"))
    if rows is None:
        return spark.createDataFrame([], S.RATE_ROW)
    latest = rows.groupBy("uid").agg(
        F.max(F.struct("epoch", "user_id", "pick_rate", "time_stamp")).alias("_r"))
    return latest.select("uid", F.col("_r.user_id").alias("user_id"),
                         F.col("_r.pick_rate").alias("pick_rate"),
                         F.col("_r.time_stamp").alias("time_stamp"))
