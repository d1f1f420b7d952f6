"""Fair figures for workers: settled session rates, and pace measured against the zones they pick in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.functions.rates import session_rate
from pickpulse.operators.activity import distinct_events
from pickpulse.operators.reports import with_clock_skew

MAX_GAP_MS = 600_000
_SLOT_MS = 3_600_000


def settled_session_rates(events: DataFrame, checks: DataFrame) -> DataFrame:
    """The final rate of each session, from its own events wherever they arrived.

    Retries count once, and times are corrected by the device's last clock check.  A session runs
    from its earliest login to its latest logout; without both it has no row.  Sessions are told
    apart by their id, so people sharing an account get a rate each.
    """
    once = distinct_events(events.where(F.col("session_id").isNotNull()))
    timed = with_clock_skew(once.select("user_id", "session_id", "event_type", "time_stamp"), checks).select(
        "user_id", "session_id", "event_type", (F.col("time_stamp") - F.col("skew")).alias("time"))
    kind, time, session = F.col("event_type"), F.col("time"), ["user_id", "session_id"]
    # sessions are counted in rows of equal type and time first, which both later steps share
    counted = timed.where(kind.isin(*S.SESSION_TYPES)).groupBy(*session, "event_type", "time").agg(F.count("*").alias("n"))
    bounds = counted.groupBy(*session).agg(
        F.min(F.when(kind == S.LOGGED_IN, time)).alias("login_time"),
        F.max(F.when(kind == S.LOGGED_OUT, time)).alias("logout_time"),
    ).where(F.col("login_time").isNotNull() & F.col("logout_time").isNotNull())
    inside = (time > F.col("login_time")) & (time <= F.col("logout_time"))
    picks = F.coalesce(F.sum(F.when((kind == S.PICK_CONFIRM) & inside, F.col("n"))), F.lit(0)).alias("pick_count")
    found = counted.join(bounds, session).groupBy(*session, "login_time", "logout_time").agg(picks)
    return found.withColumn("pick_rate", session_rate(F.col("pick_count"), F.col("login_time"), F.col("logout_time")))


def _pick_times(picks: DataFrame, max_gap_ms: int) -> DataFrame:
    """Each pick's time since the one before it in the session, without first picks and breaks.

    The pick before is looked for within the pick's own hour; an hour's first pick gets it from a table
    with one row per session and hour, so that a session as long as the table is no single group.
    """
    session = [F.col("user_id"), F.col("session_id")]
    order = ("time_stamp", "from_warehouse", "from_location_zone")
    rows = picks.withColumn("slot", F.floor(F.col("time_stamp") / _SLOT_MS))
    ends = rows.groupBy(*session, "slot").agg(F.max("time_stamp").alias("last"))
    carried = ends.select(*session, "slot", F.lag("last").over(Window.partitionBy(*session).orderBy("slot")).alias("carried"))
    merged = rows.unionByName(carried.where("carried is not null"), allowMissingColumns=True)
    within = Window.partitionBy(*session, "slot").orderBy(F.col("carried").isNull(), *order)
    before = F.lag(F.coalesce("time_stamp", "carried")).over(within)
    timed = merged.withColumn("ms", F.col("time_stamp") - before)
    return timed.where(F.col("ms") <= max_gap_ms)


def zone_adjusted_pace(events: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Each worker's time per pick against what all workers need in the same warehouse zones.

    A zone's standard is the mean time of all its picks.  ``pace`` above 1 is faster than usual.
    Repeated rows count once; times over ``max_gap_ms`` are breaks and don't count.
    """
    picks = events.where(F.col("event_type") == S.PICK_CONFIRM).distinct()
    zone = ["from_warehouse", "from_location_zone"]
    shares = _pick_times(picks.select("user_id", "session_id", "time_stamp", *zone), max_gap_ms).groupBy("user_id", *zone).agg(
        F.count("*").alias("picks"), F.sum("ms").alias("ms"))
    standards = shares.groupBy(*(F.col(c).alias(f"_{c}") for c in zone)).agg((F.sum("ms") / F.sum("picks")).alias("standard"))
    same = F.col(zone[0]).eqNullSafe(F.col(f"_{zone[0]}")) & F.col(zone[1]).eqNullSafe(F.col(f"_{zone[1]}"))
    return shares.join(standards, same).groupBy("user_id").agg(
        F.sum("picks").alias("picks"), F.sum("ms").alias("actual_ms"), F.sum(F.col("picks") * F.col("standard")).alias("expected_ms"),
    ).withColumn("pace", F.try_divide("expected_ms", F.col("actual_ms").cast("double")))
