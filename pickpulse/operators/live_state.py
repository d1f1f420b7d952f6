"""Replay of the live pick-rate job's per-worker state from stored events.

The live job keeps, per worker, the login time and a count of open picks, and
updates them once per arrival batch:

1. a batch with logins sets the login time to their maximum (a late, older login
   moves it back; logouts never clear it);
2. a batch with a logout deletes the count, including that batch's own picks;
   otherwise the batch's picks are added;
3. a worker with both a count and a login time has a rate.

Replaying this from a table needs no per-event ordering: events are first reduced
to one *cell* per (worker, batch) – a partial aggregate that collapses before the
shuffle – and the state after every cell is a running window over the worker's
cells.  A worker's cells are bounded by the number of batches, not by the number
of events, so a worker holding a large share of all events still yields a small
window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.functions.rates import batch_now, live_rate, row_uid


def _batch_limit(events: DataFrame, as_of) -> DataFrame:
    return events if as_of is None else events.where(F.col("batch_id") <= as_of)


def last_batch(events: DataFrame) -> Column:
    """The largest ``batch_id`` of a table, as a lazily evaluated scalar."""
    return events.select(F.max("batch_id")).scalar()


def batch_cells(events: DataFrame, as_of=None) -> DataFrame:
    """One row per (user_id, batch_id) holding session events.

    ``login`` is the batch's largest login time, ``picks`` and ``logouts`` count
    events (duplicates count twice).  Event types match exactly.
    """
    et = F.col("event_type")
    ts = F.col("time_stamp")
    session_events = _batch_limit(events, as_of).where(et.isin(*S.SESSION_TYPES))
    return session_events.groupBy("user_id", "batch_id").agg(
        F.max(F.when(et == S.LOGGED_IN, ts)).alias("login"),
        F.count(F.when(et == S.PICK_CONFIRM, True)).alias("picks"),
        F.count(F.when(et == S.LOGGED_OUT, True)).alias("logouts"),
    )


def state_after_each_cell(cells: DataFrame) -> DataFrame:
    """Add the worker's state after each cell: ``login_time``, ``login_batch``,
    ``pick_count`` and ``next_batch`` (the worker's next cell, null for the last).
    """
    by_user = Window.partitionBy("user_id").orderBy("batch_id")
    upto = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    logout = F.col("logouts") > 0
    kept = F.when(logout, F.lit(0)).otherwise(F.col("picks"))
    staged = cells.select(
        "*",
        F.last("login", ignorenulls=True).over(upto).alias("login_time"),
        F.last(F.when(F.col("login").isNotNull(), F.col("batch_id")), ignorenulls=True)
        .over(upto).alias("login_batch"),
        F.sum(kept).over(upto).alias("_opened"),
        F.lead("batch_id").over(by_user).alias("next_batch"),
    )
    at_reset = F.last(F.when(logout, F.col("_opened")), ignorenulls=True).over(upto)
    return staged.withColumn(
        "pick_count", (F.col("_opened") - F.coalesce(at_reset, F.lit(0))).cast("bigint")
    ).drop("_opened")


def state_as_of(events: DataFrame, as_of=None) -> DataFrame:
    """Each worker's state after batch ``as_of`` (all batches when None).

    One row per worker with any session event: ``login_time`` (null before any
    login), ``login_batch``, ``pick_count`` and ``last_batch``.
    """
    states = state_after_each_cell(batch_cells(events, as_of))
    return states.where(F.col("next_batch").isNull()).select(
        "user_id", "login_time", "login_batch", "pick_count",
        F.col("batch_id").alias("last_batch"),
    )


def latest_login(events: DataFrame, as_of=None) -> DataFrame:
    """Login state: per worker, the largest login time of their latest login batch.

    A single partial aggregate: the maximum of ``(batch_id, time_stamp)`` over
    logins orders by batch first, then by time within the batch.
    """
    logins = _batch_limit(events, as_of).where(F.col("event_type") == S.LOGGED_IN)
    latest = logins.groupBy("user_id").agg(
        F.max(F.struct("batch_id", "time_stamp")).alias("_l")
    )
    return latest.select(
        "user_id",
        F.col("_l.time_stamp").alias("login_time"),
        F.col("_l.batch_id").alias("login_batch"),
    )


def open_picks(events: DataFrame, as_of=None) -> DataFrame:
    """Open pick count per worker: picks in batches after the last logout batch."""
    return state_as_of(events, as_of).where(F.col("pick_count") >= 1).select(
        "user_id", "pick_count"
    )


def counts_with_login(events: DataFrame, as_of=None) -> DataFrame:
    """Workers having both an open pick count and a login time."""
    return state_as_of(events, as_of).where(
        (F.col("pick_count") >= 1) & F.col("login_time").isNotNull()
    ).select("user_id", "pick_count", "login_time")


def pick_rate(events: DataFrame, as_of=None,
              interval_ms: int = S.LIVE_INTERVAL_MS) -> DataFrame:
    """Each active worker's live rate at the close of batch ``as_of``.

    ``as_of`` defaults to the table's last batch.  Workers with a login and no
    open picks, or picks and no login, have no row.
    """
    batch = F.lit(as_of).cast("bigint") if as_of is not None else last_batch(events)
    now = batch_now(batch, interval_ms)
    active = counts_with_login(events, as_of)
    return active.select(
        "user_id", "pick_count", "login_time",
        live_rate(F.col("pick_count"), F.col("login_time"), now).alias("pick_rate"),
    )


def rated_spans(events: DataFrame, last=None) -> DataFrame:
    """Spans of batches over which a worker's rate state is constant.

    One row per cell after which the worker has a rate, with ``end_batch``: the
    batch before the worker's next cell, or the last batch (``last``, by default
    the table's largest ``batch_id``).  Every batch
    in ``[batch_id, end_batch]`` re-rates the same count against a later clock,
    which is how an idle worker's rate decays.
    """
    states = state_after_each_cell(batch_cells(events))
    rated = states.where((F.col("pick_count") >= 1) & F.col("login_time").isNotNull())
    if last is None:
        clock = last_batch(events)
    elif isinstance(last, Column):
        clock = last
    else:
        clock = F.lit(last).cast("bigint")
    end = F.coalesce(F.col("next_batch") - 1, clock)
    return rated.select(
        "user_id", "batch_id", "pick_count", "login_time", end.alias("end_batch")
    )


def rate_history(events: DataFrame, interval_ms: int = S.LIVE_INTERVAL_MS,
                 last=None) -> DataFrame:
    """Every active worker's rate in every batch, idle batches included.

    Batches run to the table's last batch; a logout batch ends a worker's rows
    until a later pick.  ``uid`` is a repeatable id of (worker, batch).
    """
    spans = rated_spans(events, last)
    return with_rates(spans.select(
        "user_id", "pick_count", "login_time",
        F.explode(F.sequence(F.col("batch_id"), F.col("end_batch"))).alias("batch_id"),
    ), interval_ms)


def with_rates(ticks: DataFrame, interval_ms: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """History rows from what they hold of their own: worker, batch, picks and login time."""
    now = batch_now(F.col("batch_id"), interval_ms)
    return ticks.select(
        row_uid(F.col("user_id"), F.col("batch_id")).alias("uid"),
        "user_id", "batch_id", "pick_count", "login_time",
        live_rate(F.col("pick_count"), F.col("login_time"), now).alias("pick_rate"),
        now.alias("time_stamp"), *keep,
    )


def current_rates(events: DataFrame, interval_ms: int = S.LIVE_INTERVAL_MS,
                  last=None) -> DataFrame:
    """Each worker's rate at their latest rated batch, kept after logout.

    Equal to the last history row per worker, computed from the spans without
    expanding idle batches.
    """
    spans = rated_spans(events, last)
    last = spans.groupBy("user_id").agg(
        F.max(F.struct("end_batch", "pick_count", "login_time")).alias("_s")
    )
    now = batch_now(F.col("_s.end_batch"), interval_ms)
    return last.select(
        "user_id",
        live_rate(F.col("_s.pick_count"), F.col("_s.login_time"), now).alias("pick_rate"),
        now.alias("time_stamp"),
    )
