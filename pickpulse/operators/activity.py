"""Per-worker activity summaries over the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.operators.live_state import latest_login


def filter_events(events: DataFrame, types=(S.PICK_CONFIRM, S.LOGGED_OUT)) -> DataFrame:
    """Events whose type equals one of ``types`` exactly (case and spaces count)."""
    return events.where(F.col("event_type").isin(*types))


def picks(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == S.PICK_CONFIRM)


def batch_pick_counts(events: DataFrame) -> DataFrame:
    """Picks per worker in each arrival batch."""
    return picks(events).groupBy("batch_id", "user_id").agg(
        F.count(F.lit(1)).alias("pick_count")
    )


def running_pick_counts(events: DataFrame) -> DataFrame:
    """Running pick total per worker, reported at each batch that brings picks.

    Batch counts are aggregated first, so the running window sees one row per
    (worker, batch) however many picks a worker makes.
    """
    by_user = Window.partitionBy("user_id").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return batch_pick_counts(events).select(
        "user_id", "batch_id", F.sum("pick_count").over(by_user).alias("running_count")
    )


def pick_count_table(events: DataFrame) -> DataFrame:
    """Each worker's pick count since the start, never reset."""
    return picks(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("pick_count"))


def login_table(events: DataFrame) -> DataFrame:
    """Latest login per worker: greatest batch, then greatest time within it."""
    return latest_login(events).select(
        "user_id", F.col("login_time").alias("time_stamp"),
        F.lit(S.LOGGED_IN).alias("event_type"),
    )


def picks_since_login(events: DataFrame, as_of=None) -> DataFrame:
    """Per logged-in worker, picks made strictly after the current login time.

    Picks are reduced to (worker, time, count) before the join so repeated
    events travel once; Spark's adaptive execution broadcasts the per-worker
    login side when its measured size allows and otherwise splits a skewed
    worker across tasks.
    """
    logins = latest_login(events, as_of).select("user_id", "login_time")
    pick_rows = picks(events if as_of is None else events.where(F.col("batch_id") <= as_of))
    pick_times = pick_rows.groupBy("user_id", "time_stamp").agg(F.count(F.lit(1)).alias("n"))
    after = (
        pick_times.join(logins, "user_id")
        .where(F.col("time_stamp") > F.col("login_time"))
        .groupBy("user_id").agg(F.sum("n").alias("picks"))
    )
    return logins.join(after, "user_id", "left").select(
        "user_id", "login_time", F.coalesce(F.col("picks"), F.lit(0)).cast("bigint").alias("picks")
    )


def user_event_log(events: DataFrame) -> DataFrame:
    """Each worker's full event log as one list, newest batch first.

    Within a batch, events are ordered by time, then type, item and order id,
    nulls first.  The list is the requested result, so it holds all of a
    worker's events.
    """
    entry = F.struct(
        (-F.col("batch_id")).alias("k0"), F.col("time_stamp").alias("k1"),
        F.col("event_type").alias("k2"), F.col("item").alias("k3"),
        F.col("order_id").alias("k4"), F.col("session_id").alias("k5"),
        F.col("quantity").alias("k6"),
    )
    logs = events.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("_log"))
    shaped = F.transform("_log", lambda e: F.struct(
        (-e["k0"]).alias("batch_id"), e["k1"].alias("time_stamp"),
        e["k2"].alias("event_type"), e["k5"].alias("session_id"),
        e["k3"].alias("item"), e["k4"].alias("order_id"), e["k6"].alias("quantity"),
    ))
    return logs.select("user_id", shaped.alias("events"))


def drop_logged_out(rates: DataFrame, events: DataFrame) -> DataFrame:
    """Rate rows of workers absent from the logged-out list (null users kept)."""
    logged_out = events.where(F.col("event_type") == S.LOGGED_OUT).select("user_id").distinct()
    return rates.join(logged_out, "user_id", "left_anti").select(*rates.columns)


def logout_event_lookup(events: DataFrame) -> DataFrame:
    """For each logout, the worker's events of the session it closes.

    A logout at batch L closes the events in batches after the worker's previous
    logout batch and up to L.  Each event therefore belongs to exactly one
    session – the one closed by the first logout batch at or after it – which is
    found with a window over (worker, batch) cells instead of a range join.
    """
    cells = events.groupBy("user_id", "batch_id").agg(
        F.max(F.col("event_type") == S.LOGGED_OUT).alias("has_logout")
    )
    # from the last batch back, as a frame that ends at the current row grows by one row at a time
    ahead = Window.partitionBy("user_id").orderBy(F.desc("batch_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    closing = cells.select(
        "user_id", "batch_id",
        F.last(F.when(F.col("has_logout"), F.col("batch_id")), ignorenulls=True)
        .over(ahead).alias("logout_batch"),
    ).where(F.col("logout_batch").isNotNull())
    logouts = events.where(F.col("event_type") == S.LOGGED_OUT).select(
        "user_id", F.col("batch_id").alias("logout_batch"),
        F.col("time_stamp").alias("logout_time"),
    )
    session_rows = events.select("user_id", "batch_id", "time_stamp", "event_type").join(
        closing, ["user_id", "batch_id"]
    )
    return session_rows.join(logouts, ["user_id", "logout_batch"]).select(
        "user_id", "logout_time", "logout_batch", "batch_id", "time_stamp", "event_type"
    )


def distinct_events(copies: DataFrame) -> DataFrame:
    """Each event once, whatever number of archived rows and messages hold it.

    Rows equal in every archived column are one event; ``first_batch_id`` is the batch
    that brought it first.  Copies are combined before the shuffle.
    """
    return copies.groupBy(*S.ARCHIVE_COLUMNS).agg(
        F.min("batch_id").alias("first_batch_id"), F.count("*").alias("copies"))


def batch_preview(events: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each batch, ordered by every column ascending.

    A ``row_number`` filter lets Spark cut each batch to ``n`` rows on the map
    side before the shuffle (window group limit).
    """
    order = [F.col(c).asc_nulls_first() for c in events.columns]
    w = Window.partitionBy("batch_id").orderBy(*order)
    ranked = events.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") <= n).select(
        "time_stamp", "user_id", "event_type", "batch_id"
    )


def shifts_at_logouts(events: DataFrame, logouts: DataFrame) -> DataFrame:
    """Each row of ``logouts`` (user, batch, logout time) with the shift it ends and the worker's earlier ones.

    A shift runs from after the worker's previous batch with a logout up to the logout's own batch.  Added are
    ``shift_picks``, ``earlier_picks`` and ``earlier_shifts``, the number of earlier batches with a logout.  Picks and
    logouts are first counted per worker and batch, so that the windows hold batches, not events.
    """
    kind = F.col("event_type")
    cells = events.where(kind.isin(S.PICK_CONFIRM, S.LOGGED_OUT)).groupBy("user_id", "batch_id").agg(
        F.count(F.when(kind == S.PICK_CONFIRM, True)).alias("picks"),
        F.max(kind == S.LOGGED_OUT).alias("closed"),
    )
    by_user = Window.partitionBy("user_id").orderBy("batch_id")
    earlier = by_user.rowsBetween(Window.unboundedPreceding, -1)
    summed = cells.withColumn("total", F.sum("picks").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.coalesce(F.last(F.when(F.col("closed"), F.col("total")), ignorenulls=True).over(earlier), F.lit(0))
    shifts = summed.select(
        "user_id", "batch_id", "closed", "total", before.alias("earlier_picks"),
        F.count(F.when(F.col("closed"), True)).over(earlier).alias("earlier_shifts"),
    ).where("closed")
    return logouts.join(shifts, ["user_id", "batch_id"]).select(
        "user_id", "logout_time", "batch_id", (F.col("total") - F.col("earlier_picks")).alias("shift_picks"),
        "earlier_picks", "earlier_shifts",
    )
