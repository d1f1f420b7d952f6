"""A worker's rate explained event by event, for logs of any length.

A worker's events are numbered in order of time, with the login, the open picks and the rate after
each.  Doing that in one window per worker would put the busiest account's whole log into one task.  So
every log is cut into slots of time: each slot is numbered and counted on its own, and the totals of
a worker's slots, one row per slot, tell where each one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.functions.rates import live_rate

#: Events of the same time stand in this order; those equal in all columns are interchangeable.
ORDER = ("time_stamp", "event_type", "session_id", "item", "order_id", "quantity")
SLOT_MS = 600_000


def rate_timeline(events: DataFrame, slot_ms: int = SLOT_MS) -> DataFrame:
    """Every event with its ``position`` in the worker's log and the state after it.

    ``login_time`` is the last login so far and ``pick_count`` the picks since the last logout so far.  The
    rate is null without a login or a pick, and infinite at the instant of the login.  Late events
    stand where they happened, whatever batch brought them.
    """
    kind, slot = F.col("event_type"), ["user_id", "slot"]
    within = Window.partitionBy(*slot).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = events.select("user_id", *ORDER, F.floor(F.col("time_stamp") / slot_ms).alias("slot")).select(
        "*",
        F.count(F.lit(1)).over(within).alias("place"),
        F.count(F.when(kind == S.PICK_CONFIRM, True)).over(within).alias("picks"),
        F.last(F.when(kind == S.LOGGED_IN, F.col("time_stamp")), ignorenulls=True).over(within).alias("login"),
    ).withColumn("at_logout", F.last(F.when(kind == S.LOGGED_OUT, F.col("picks")), ignorenulls=True).over(within))

    # Each of these only grows within a slot, so its largest value is the slot's last one.
    totals = staged.groupBy(*slot).agg(*(F.max(c).alias(c) for c in ("place", "picks", "login", "at_logout")))
    upto = Window.partitionBy("user_id").orderBy("slot")
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "*", F.coalesce(F.sum("picks").over(before), F.lit(0)).alias("_picks"),
    ).select(
        *slot, F.coalesce(F.sum("place").over(before), F.lit(0)).alias("places_before"),
        F.last("login", ignorenulls=True).over(before).alias("login_before"),
        (F.col("_picks") - F.coalesce(F.last(F.col("_picks") + F.col("at_logout"), ignorenulls=True).over(before), F.lit(0))).alias("open_before"),
    )
    count = F.when(F.col("at_logout").isNotNull(), F.col("picks") - F.col("at_logout")).otherwise(F.col("open_before") + F.col("picks"))
    found = staged.join(starts, slot).select(
        "user_id", (F.col("places_before") + F.col("place")).alias("position"), *ORDER,
        F.coalesce("login", "login_before").alias("login_time"), count.cast("bigint").alias("pick_count"),
    )
    rated = F.when(F.col("login_time").isNotNull() & (F.col("pick_count") > 0),
                   live_rate(F.col("pick_count"), F.col("login_time"), F.col("time_stamp")))
    return found.withColumn("pick_rate", rated)
