"""Reports for floor managers and for whoever looks after the handhelds.

All of them read stored tables and work on (worker, batch), (worker, hour) or
(worker, session) rows that are aggregated before any window, so that a worker
holding a large share of all events is no large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.functions.rates import batch_now, live_rate
from pickpulse.operators.live_state import batch_cells, last_batch, state_after_each_cell

HOUR_MS = 3_600_000
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _start_of(time: Column, length_ms: int) -> Column:
    return time - F.pmod(time, F.lit(length_ms).cast("bigint"))


# --- idle workers -------------------------------------------------------------------

def _quiet_spans(states: DataFrame, threshold: float, interval_ms: int) -> DataFrame:
    """The batches of each constant-state span in which its rate is below ``threshold``.

    Within a span the rate is zero until the clock passes the login time and falls
    steadily afterwards, so the quiet batches are a piece at the start and a piece at
    the end.  The second piece's first batch is computed, then settled among its
    neighbours with the rate itself, as rounding may put it one off.
    """
    interval = F.lit(interval_ms).cast("bigint")
    login, count = F.col("login_time"), F.col("pick_count")

    def below(batch: Column) -> Column:
        now = batch_now(batch, interval_ms)
        return (now > login) & (live_rate(count, login, now) < threshold)

    near = F.floor((login + count * 60_000 / F.lit(float(threshold))) / interval)
    fading = F.filter(F.sequence(near - 3, near + 2), below)[0]
    before_login = F.ceil(login / interval) - 2
    pieces = F.array(
        F.struct(F.col("batch_id").alias("first"), F.least("end_batch", before_login).alias("last")),
        F.struct(F.greatest("batch_id", fading).alias("first"), F.col("end_batch").alias("last")),
    )
    return states.select("user_id", "pick_count", "login_time", F.explode(pieces).alias("p")).select(
        "user_id", "pick_count", "login_time", "p.first", "p.last").where("first <= last")


def idle_workers(events: DataFrame, threshold: float = 0.5, batches: int = 20,
                 interval_ms: int = S.LIVE_INTERVAL_MS) -> DataFrame:
    """Runs of at least ``batches`` batches in which a logged-in worker's rate stays low.

    A worker is logged in while their latest login batch is later than any logout
    batch.  One row per unbroken run: its first and last batch, the batch in which it
    got long enough for an alert, and the rate in that batch.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive: no rate is below zero")
    by_user = Window.partitionBy("user_id").orderBy("batch_id")
    logout = F.last(F.when(F.col("logouts") > 0, F.col("batch_id")), ignorenulls=True)
    states = state_after_each_cell(batch_cells(events)).withColumn(
        "logout_batch", logout.over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rated = states.where(
        (F.col("pick_count") >= 1)
        & (F.col("login_batch") > F.coalesce(F.col("logout_batch"), F.col("login_batch") - 1))
    ).withColumn("end_batch", F.coalesce(F.col("next_batch") - 1, last_batch(events)))
    in_order = Window.partitionBy("user_id").orderBy("first")
    breaks = F.coalesce((F.col("first") > F.lag("last").over(in_order) + 1).cast("int"), F.lit(1))
    runs = _quiet_spans(rated, threshold, interval_ms).withColumn("_break", breaks).withColumn(
        "_run", F.sum("_break").over(in_order))
    run = Window.partitionBy("user_id", "_run")
    found = runs.select(
        "*", F.min("first").over(run).alias("first_batch"), F.max("last").over(run).alias("last_batch"),
    ).withColumn("alert_batch", F.col("first_batch") + (batches - 1))
    return found.where(F.col("alert_batch").between(F.col("first"), F.col("last"))).select(
        "user_id", "first_batch", "last_batch", "alert_batch",
        live_rate(F.col("pick_count"), F.col("login_time"),
                  batch_now(F.col("alert_batch"), interval_ms)).alias("alert_rate"),
    )


# --- late events ---------------------------------------------------------------------

def with_clock_skew(events: DataFrame, checks: DataFrame) -> DataFrame:
    """Add ``skew``: how far the worker's device clock was ahead at the event's time.

    Taken from the worker's last answered check up to then (0 without one).  Events
    meet the checks of their own hour in a window; what came before the hour is
    carried over from a table with one row per worker and hour.  So a busy worker's
    events are spread over as many groups as there are hours.
    """
    hour = F.floor(F.col("time") / HOUR_MS)
    told = checks.where(F.col("server_time").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", F.col("device_time").alias("time"),
        F.struct("device_time", "check_id", (F.col("device_time") - F.col("server_time")).alias("skew")).alias("check"),
    ).withColumn("hour", hour)
    rows = events.select("user_id", F.col("time_stamp").alias("time"), F.struct(*events.columns).alias("event")).withColumn("hour", hour)
    hours = told.select("user_id", "hour", "check").unionByName(
        rows.select("user_id", "hour"), allowMissingColumns=True,
    ).groupBy("user_id", "hour").agg(F.max("check").alias("check"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_id", "hour", F.last("check", ignorenulls=True).over(earlier).alias("check")).dropna()
    upto = Window.partitionBy("user_id", "hour").orderBy(
        F.col("time").asc_nulls_first(), F.col("event").isNotNull(), F.col("check.check_id"),
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = rows.unionByName(told, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    known = merged.withColumn("known", F.last("check", ignorenulls=True).over(upto))
    return known.where(F.col("event").isNotNull()).select(
        "event.*", F.coalesce(F.col("known.skew"), F.lit(0)).cast("bigint").alias("skew"))


def late_events(events: DataFrame, checks: DataFrame, bound_ms: int = 60_000,
                interval_ms: int = S.LIVE_INTERVAL_MS) -> DataFrame:
    """Per batch and worker, the events that came late and what they did to the rate.

    An event is late when its batch began more than ``bound_ms`` after its time; the
    device's clock explains it when it isn't late by the server's time.
    ``rate_without`` is the batch's rate had its late events never come.
    """
    kind, time = F.col("event_type"), F.col("time_stamp")
    lag = F.col("batch_id") * F.lit(interval_ms).cast("bigint") - time
    late = lag > bound_ms
    cells = events.groupBy("user_id", "batch_id").agg(
        F.max(F.when(kind == S.LOGGED_IN, time)).alias("login"),
        F.count_if(kind == S.PICK_CONFIRM).alias("picks"),
        F.count_if(kind == S.LOGGED_OUT).alias("logouts"),
        F.max(F.when((kind == S.LOGGED_IN) & ~late, time)).alias("punctual_login"),
        F.count_if((kind == S.PICK_CONFIRM) & ~late).alias("punctual_picks"),
        F.count_if((kind == S.LOGGED_OUT) & ~late).alias("punctual_logouts"),
        F.count_if(late).alias("late_events"),
        F.max(lag).alias("max_lag_ms"),
    )
    by_user = Window.partitionBy("user_id").orderBy("batch_id")
    states = state_after_each_cell(cells).select(
        "*", F.lag("login_time").over(by_user).alias("_login_before"),
        F.coalesce(F.lag("pick_count").over(by_user), F.lit(0)).alias("_picks_before"),
    ).where("late_events > 0")
    now = batch_now(F.col("batch_id"), interval_ms)

    def rate(count: Column, login: Column) -> Column:
        return F.when((count >= 1) & login.isNotNull(), live_rate(count, login, now))

    picks_without = F.when(F.col("punctual_logouts") > 0, 0).otherwise(
        F.col("_picks_before") + F.col("punctual_picks"))
    skewed = with_clock_skew(events.where(late).select("user_id", "batch_id", "time_stamp"), checks).where(
        lag + F.col("skew") <= bound_ms).groupBy("user_id", "batch_id").agg(F.count("*").alias("skewed_events"))
    return states.join(skewed, ["user_id", "batch_id"], "left").select(
        "batch_id", "user_id", "late_events", (F.col("picks") - F.col("punctual_picks")).alias("late_picks"),
        F.coalesce("skewed_events", F.lit(0)).cast("bigint").alias("skewed_events"), "max_lag_ms",
        rate(F.col("pick_count"), F.col("login_time")).alias("pick_rate"),
        rate(picks_without, F.coalesce("punctual_login", "_login_before")).alias("rate_without"),
    )


# --- sessions whose events distort the rate ------------------------------------------

def broken_sessions(events: DataFrame) -> DataFrame:
    """Sessions without exactly one login and logout, or with misplaced or misspelt events.

    Rows stored twice count once; events without a session are left out.  A pick is
    early before the session's first login and stray after its last logout.  A type is
    misspelt when only spaces around it or the case of its letters are wrong.
    """
    kind = F.col("event_type")
    folded = F.translate(F.trim(kind), _ASCII_UPPER, _ASCII_UPPER.lower())
    misspelt = ~kind.isin(*S.SESSION_TYPES) & folded.isin(*[t.lower() for t in S.SESSION_TYPES])
    times = events.where(F.col("session_id").isNotNull()).distinct().groupBy(
        "user_id", "session_id", "time_stamp",
    ).agg(
        F.count_if(kind == S.LOGGED_IN).alias("logins"), F.count_if(kind == S.LOGGED_OUT).alias("logouts"),
        F.count_if(kind == S.PICK_CONFIRM).alias("picks"), F.count_if(misspelt).alias("misspelt_events"),
    )
    key = ["user_id", "session_id"]
    sessions = times.groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in ("logins", "logouts", "picks", "misspelt_events")],
        F.min(F.when(F.col("logins") > 0, F.col("time_stamp"))).alias("login_time"),
        F.max(F.when(F.col("logouts") > 0, F.col("time_stamp"))).alias("logout_time"),
    )
    picks = times.where("picks > 0").select(*key, "time_stamp", F.col("picks").alias("n"))
    misplaced = picks.join(sessions.select(*key, "login_time", "logout_time"), key).groupBy(*key).agg(
        F.sum(F.when(F.col("time_stamp") < F.col("login_time"), F.col("n"))).alias("early_picks"),
        F.sum(F.when(F.col("time_stamp") > F.col("logout_time"), F.col("n"))).alias("stray_picks"),
    )
    return sessions.join(misplaced, key, "left").fillna(0, ["early_picks", "stray_picks"]).where(
        "logins <> 1 OR logouts <> 1 OR early_picks > 0 OR stray_picks > 0 OR misspelt_events > 0"
    ).select(*key, "logins", "logouts", "picks", "login_time", "logout_time",
             "early_picks", "stray_picks", "misspelt_events")


# --- the rate history, condensed ------------------------------------------------------

def hourly_rates(rates: DataFrame) -> DataFrame:
    """One row per worker and UTC hour of the rate history; a tick written twice counts once.

    Infinite and NaN rates are counted but enter no average, extreme or last rate.
    """
    rate = F.col("pick_rate")
    finite = F.coalesce(F.abs(rate) < float("inf"), F.lit(False))
    ticks = rates.where(F.col("user_id").isNotNull()).select("user_id", "time_stamp", "pick_rate").distinct()
    usable = F.when(finite, rate)
    return ticks.groupBy("user_id", _start_of(F.col("time_stamp"), HOUR_MS).alias("hour_start")).agg(
        F.count("*").alias("ticks"), F.count_if(~finite).alias("nonfinite_ticks"),
        F.avg(usable).alias("avg_rate"), F.min(usable).alias("min_rate"), F.max(usable).alias("max_rate"),
        F.max(F.when(finite, F.struct("time_stamp", "pick_rate")))["pick_rate"].alias("last_rate"),
    )
