"""Each worker's login and picks in Spark's keyed state store, taken over from the archive.

The job begins with the state that an event archive leaves, so a switch or a new start loses no
worker's login or picks.  From then on it holds one small state per worker: the latest login and logout
with their batches, the number of all picks, and the open picks of each batch since the last
logout.  Knowing the batches makes the state independent of the order in which messages arrive: a late
logout closes exactly the picks up to its own batch, and a late login never displaces a newer one.

After every micro-batch the new state of the workers it changed is written; readers take each worker's
latest.  A second query over the same source sets unusable messages aside and keeps the clock.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from pickpulse import schema as S
from pickpulse.functions.events import with_event_fields
from pickpulse.functions.json import payload_text
from pickpulse.functions.rates import batch_now, live_rate
from pickpulse.operators.live_state import batch_cells, latest_login
from pickpulse.sources.messages import batch_of, epoch_millis
from pickpulse.streaming import epochs as E
from pickpulse.streaming.live_job import LiveJobConfig

# The processor runs in Python workers and is sent whole, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE = "user_id string, login_time bigint, pick_count bigint, total_picks bigint"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class WorkerState(StatefulProcessor):
    """Merges cells (batch, login time, picks, logouts) of one worker into their state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState(
            "known", "login_batch bigint, login_time bigint, logout_batch bigint, pick_count bigint, total_picks bigint")
        self.open_picks = handle.getMapState("open_picks", "batch_id bigint", "picks bigint")

    def _merge(self, cells: pd.DataFrame) -> None:
        login_batch, login_time, logout_batch, count, total = self.known.get() if self.known.exists() else (-1, None, -1, 0, 0)
        logins = cells[cells["login"].notna()]
        if len(logins):
            newest = int(logins["batch_id"].max())
            time = int(logins.loc[logins["batch_id"] == newest, "login"].max())
            if newest > login_batch:
                login_batch, login_time = newest, time
            elif newest == login_batch:
                login_time = max(login_time, time)
        last_out = cells.loc[cells["logouts"] > 0, "batch_id"].max()
        if pd.notna(last_out) and last_out > logout_batch:
            logout_batch = int(last_out)
            closed = [(key[0], value[0]) for key, value in self.open_picks.iterator() if key[0] <= logout_batch]
            for batch, picks in closed:
                self.open_picks.removeKey((batch,))
                count -= picks
        total += int(cells["picks"].sum())
        fresh = cells[(cells["batch_id"] > logout_batch) & (cells["picks"] > 0)].groupby("batch_id")["picks"].sum()
        for batch, picks in fresh.items():
            held = self.open_picks.getValue((batch,))[0] if self.open_picks.containsKey((batch,)) else 0
            self.open_picks.updateValue((batch,), (held + int(picks),))
            count += int(picks)
        self.known.update((login_batch, login_time, logout_batch, count, total))

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._merge(initialState)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for cells in rows:
            self._merge(cells)
        _, login_time, _, count, total = self.known.get()
        if login_time is not None or total:
            yield pd.DataFrame({"user_id": [key[0]], "login_time": pd.array([login_time], "Int64"), "pick_count": [count], "total_picks": [total]})

    def close(self) -> None:
        pass


def cells_to_take_over(events: DataFrame) -> DataFrame:
    """The archive as few cells per worker: all up to the last logout in one, the latest login, and the open batches."""
    cells = batch_cells(events)
    last_out = F.max(F.when(F.col("logouts") > 0, F.col("batch_id"))).over(Window.partitionBy("user_id"))
    picks = cells.withColumn("batch_id", F.greatest("batch_id", last_out)).groupBy("user_id", "batch_id").agg(
        F.lit(None).cast("bigint").alias("login"), F.sum("picks").alias("picks"), F.sum("logouts").alias("logouts"))
    none = F.lit(0).cast("bigint")
    return picks.unionByName(latest_login(events).select(
        "user_id", F.col("login_batch").alias("batch_id"), F.col("login_time").alias("login"), none.alias("picks"), none.alias("logouts")))


def take_over(events: DataFrame, cfg: LiveJobConfig) -> None:
    """Store the state that archived events leave, for the job to begin with."""
    E.write_epoch(cells_to_take_over(events), cfg.folder("taken_over"), 0)
    E.write_epoch(events.agg(F.max("batch_id").alias("clock")), cfg.folder("clock_taken_over"), 0)


def _parsed(source: DataFrame, cfg: LiveJobConfig, columns: tuple[str, ...]) -> DataFrame:
    return with_event_fields(source.select(
        *cfg.coordinates, payload_text(F.col(cfg.value_col)).alias("_text"),
        batch_of(epoch_millis(F.col(cfg.time_col)), cfg.interval_ms).alias("batch_id"),
    ), "_text", columns)


def set_aside(messages: DataFrame, epoch: int, cfg: LiveJobConfig) -> None:
    """Write a micro-batch's unusable messages and its latest batch; the messages are parsed once for both."""
    latest = Observation()
    E.write_epoch(messages.observe(latest, F.max("batch_id").alias("clock")).where(F.col("reason").isNotNull()).select(
        *cfg.coordinates, "batch_id", "reason", F.col("_text").alias("text")), cfg.folder("quarantine"), epoch)
    clock = messages.sparkSession.range(0, 1, 1, 1).select(F.lit(latest.get["clock"]).cast("bigint").alias("clock"))
    E.write_epoch(clock, cfg.folder("clock"), epoch)


def start(source: DataFrame, cfg: LiveJobConfig, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start both queries of the job on a streaming DataFrame of raw messages; :func:`take_over` comes first."""
    spark, trigger = source.sparkSession, trigger or {"processingTime": f"{cfg.interval_ms // 1000} seconds"}
    parsed = _parsed(source, cfg, ("user_id", "time_stamp", "event_type"))
    kind, one, none = F.col("event_type"), F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    cells = parsed.where(F.col("reason").isNull() & kind.isin(*S.SESSION_TYPES)).select(
        "user_id", "batch_id", F.when(kind == S.LOGGED_IN, F.col("time_stamp")).alias("login"),
        F.when(kind == S.PICK_CONFIRM, one).otherwise(none).alias("picks"), F.when(kind == S.LOGGED_OUT, one).otherwise(none).alias("logouts"))
    begun = E.read_epoch(spark, cfg.folder("taken_over"), 0, cells.schema)
    states = cells.groupBy("user_id").transformWithStateInPandas(
        WorkerState(), STATE, "Update", "None", initialState=begun.groupBy("user_id"))

    provider = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # the only store that holds several state variables
    try:
        return [
            states.writeStream.outputMode("update").foreachBatch(
                lambda df, epoch: E.write_epoch(df, cfg.folder("state"), epoch)
            ).option("checkpointLocation", cfg.folder("_state_checkpoint")).trigger(**trigger).start(),
            _parsed(source, cfg, ()).writeStream.foreachBatch(lambda df, epoch: set_aside(df, epoch, cfg)).option(
                "checkpointLocation", cfg.folder("_quarantine_checkpoint")).trigger(**trigger).start(),
        ]
    finally:
        spark.conf.set(_PROVIDER, provider)


def read_states(spark: SparkSession, cfg: LiveJobConfig) -> DataFrame:
    """Every worker with a login or a pick: their state, and the rate at the close of the latest batch."""
    cells = E.read_epoch(spark, cfg.folder("taken_over"), 0, "user_id string, batch_id bigint, login bigint, picks bigint, logouts bigint")
    states = cells.groupBy("user_id").agg(
        F.max("login").alias("login_time"), F.sum(F.when(F.col("logouts") == 0, F.col("picks")).otherwise(0)).alias("pick_count"),
        F.sum("picks").alias("total_picks"),
    ).where(F.col("login_time").isNotNull() | (F.col("total_picks") > 0)).withColumn("epoch", F.lit(-1).cast("bigint"))
    changed = E.read_epochs(spark, cfg.folder("state"), f"{STATE}, epoch bigint")
    if changed is not None:
        states = states.unionByName(changed)
    clocks = E.read_epoch(spark, cfg.folder("clock_taken_over"), 0, "clock bigint")
    seen = E.read_epochs(spark, cfg.folder("clock"), "clock bigint, epoch bigint")
    clock = (clocks if seen is None else clocks.unionByName(seen.select("clock"))).agg(F.max("clock")).first()[0]
    latest = states.groupBy("user_id").agg(F.max_by(F.struct("login_time", "pick_count", "total_picks"), "epoch").alias("s")).select("user_id", "s.*")
    rate = live_rate(F.col("pick_count"), F.col("login_time"), batch_now(F.lit(clock).cast("bigint"), cfg.interval_ms))
    return latest.withColumn("pick_rate", F.when(F.col("login_time").isNotNull() & (F.col("pick_count") > 0), rate))
