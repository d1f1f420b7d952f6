"""Replay of the earlier session job's login-pruned pick state.

The earlier job gives each pick the worker's login time at the end of the pick's
batch (an as-of join; picks before any login are lost), keeps the picks in
state, and – in every batch that brings picks – discards held picks that are not
strictly later than that batch's login time.  Logouts clear nothing: they only
score the session.

Definitions, per worker:

* ``L(b)``: largest login time of the latest login batch ``<= b``.
* joined pick: a pick in a batch ``c`` where ``L(c)`` exists.
* a joined pick of batch ``c`` is kept at ``B`` when its time exceeds ``L(d)``
  for every batch ``d`` in ``[c, B]`` that holds a joined pick.
* ``count(B)``: kept picks; it exists (maybe 0) once the worker has a joined
  pick at or before ``B``.

For one batch ``B`` the rule is a reverse running maximum over pick cells.  For
every logout batch at once each pick gets a *death batch*: the first later pick
batch whose login time reaches the pick's time.  ``L`` only changes at login
batches, so the search runs over login epochs: first the next few, and for the rare
pick that outlives them a sparse table of epoch maxima, descended by ``log2(epochs)``
equi-joins.  No step pairs a worker's picks with each other or with all their epochs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.functions.rates import batch_now, row_uid, session_rate
from pickpulse.operators.live_state import batch_cells, latest_login, state_after_each_cell
from pickpulse.session import shared_dir

# How many later login epochs each pick brings along.
_AHEAD = 4
PICK_COLUMNS = ("user_id", "batch_id", "time_stamp", "session_id", "item", "order_id", "quantity")


def _limit(events: DataFrame, as_of) -> DataFrame:
    return events if as_of is None else events.where(F.col("batch_id") <= as_of)


def login_at_each_batch(events: DataFrame) -> DataFrame:
    """``L(b)`` and its login batch for every (worker, batch) with session events."""
    states = state_after_each_cell(batch_cells(events))
    return states.where(F.col("login_time").isNotNull()).select(
        "user_id", "batch_id", "login_time", "login_batch"
    )


def picks_with_login(events: DataFrame, as_of=None) -> DataFrame:
    """Each pick with the worker's login time at the end of its batch.

    An equi-join on (worker, batch), so a busy worker's picks spread over as
    many join keys as they have batches.  Picks with no login yet are dropped.
    """
    scoped = _limit(events, as_of)
    pick_rows = scoped.where(F.col("event_type") == S.PICK_CONFIRM).select(*PICK_COLUMNS)
    return pick_rows.join(login_at_each_batch(scoped), ["user_id", "batch_id"])


def picks_after_login(events: DataFrame) -> DataFrame:
    """Joined picks strictly later than their login time."""
    return picks_with_login(events).where(F.col("time_stamp") > F.col("login_time"))


def _kept_at(events: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(kept joined picks at ``as_of``, workers whose count exists)."""
    joined = picks_with_login(events, as_of)
    cells = joined.groupBy("user_id", "batch_id").agg(F.max("login_time").alias("cell_login"))
    from_here_on = Window.partitionBy("user_id").orderBy(F.col("batch_id").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bars = cells.select(
        "user_id", "batch_id", F.max("cell_login").over(from_here_on).alias("bar")
    )
    kept = joined.join(bars, ["user_id", "batch_id"]).where(F.col("time_stamp") > F.col("bar"))
    holders = cells.select("user_id").distinct()
    return kept, holders


def pruned_picks(events: DataFrame, as_of=None) -> DataFrame:
    """Per worker with a count at ``as_of``, the held pick times ascending."""
    kept, holders = _kept_at(events, as_of)
    held = kept.groupBy("user_id").agg(F.sort_array(F.collect_list("time_stamp")).alias("picks"))
    return holders.join(held, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("picks"), F.array().cast("array<bigint>")).alias("picks"),
    )


def pruned_counts(events: DataFrame, as_of=None) -> DataFrame:
    """Per worker with a count at ``as_of``: ``pick_count`` (maybe 0)."""
    kept, holders = _kept_at(events, as_of)
    counts = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return holders.join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pick_count")
    )


def user_rates_as_of(events: DataFrame, as_of=None,
                     interval_ms: int = S.LIVE_INTERVAL_MS) -> DataFrame:
    """The earlier job's rate per worker at the close of batch ``as_of``."""
    scoped = _limit(events, as_of)
    batch = (F.lit(as_of).cast("bigint") if as_of is not None
             else events.select(F.max("batch_id")).scalar())
    counts = pruned_counts(events, as_of)
    login = latest_login(scoped).select("user_id", "login_time")
    joined = counts.join(login, "user_id")
    end = batch_now(batch, interval_ms)
    return joined.select(
        "user_id", "pick_count", "login_time",
        session_rate(F.col("pick_count"), F.col("login_time"), end).alias("pick_rate"),
    )


# --- every batch at once --------------------------------------------------------

def _epochs(states: DataFrame) -> DataFrame:
    """Login epochs holding joined picks: index ``j``, login ``v``, first pick batch ``f``, and the few epochs ``ahead``.

    ``states`` are the states after each cell, so no pick is looked at.
    """
    with_picks = states.where((F.col("picks") > 0) & F.col("login_time").isNotNull())
    per_epoch = with_picks.groupBy("user_id", "login_batch").agg(
        F.max("login_time").alias("v"), F.min("batch_id").alias("f")
    )
    order = Window.partitionBy("user_id").orderBy("login_batch")
    return per_epoch.select("user_id", "login_batch", "v", "f", F.row_number().over(order).alias("j"),
                            F.collect_list(F.struct("v", "f")).over(order.rowsBetween(1, _AHEAD)).alias("ahead"))


def _first_epoch_reaching(queries: DataFrame, epochs: DataFrame, levels: int) -> DataFrame:
    """For each query (user_id, start, t): the first epoch ``j >= start`` with ``v >= t``.

    Descends a sparse table of epoch maxima: ``m<l>`` at epoch ``j`` is the
    maximum of ``v`` over epochs ``j .. j + 2**l - 1`` (clipped at the worker's
    last epoch), built level by level from the one below with ``lead`` over
    the worker's epochs (constant work per epoch and level, one shuffle for
    all levels).  A block whose maximum is below ``t`` is skipped whole, so
    ``levels`` lookups find the answer; ``pos`` past the last epoch means no
    epoch reaches ``t``.
    """
    order = Window.partitionBy("user_id").orderBy("pos")
    spans = epochs.select("user_id", F.col("j").alias("pos"), F.col("v").alias("m0"))
    for level in range(1, levels):
        half = F.col(f"m{level - 1}")
        ahead = F.lead(half, 1 << (level - 1)).over(order)
        spans = spans.withColumn(f"m{level}", F.greatest(half, F.coalesce(ahead, half)))
    pos = queries.withColumn("pos", F.col("start"))
    for level in reversed(range(levels)):
        block = spans.select("user_id", "pos", F.col(f"m{level}").alias("m"))
        pos = pos.join(block, ["user_id", "pos"], "left").select(
            *[c for c in pos.columns if c != "pos"],
            F.when(F.col("m") < F.col("t"), F.col("pos") + (1 << level))
            .otherwise(F.col("pos")).alias("pos"),
        )
    return pos


def _levels(epochs: DataFrame) -> int:
    most = epochs.agg(F.max("j")).first()[0] or 1
    return max(1, math.ceil(math.log2(most + 1)) + 1)


def pick_lifetimes(picks: DataFrame, states: DataFrame, carried: DataFrame | None = None,
                   sums: tuple[str, ...] = ()) -> DataFrame:
    """Every held pick's birth and death batch.

    ``picks`` are pick rows (user_id, batch_id, time_stamp) and ``states`` the workers' states after
    each cell; picks without a login are lost.  ``carried`` optionally holds picks already held before the
    first batch (user_id, time_stamp, n, batch_id = the batch they are carried from).  Rows are
    grouped to (user_id, batch_id, t, n); picks not later than their own batch's login never
    appear.  ``death_batch`` is the first later pick batch whose login reaches ``t`` (null: still held).
    ``sums`` names columns of ``picks`` to add up beside the count ``n``.

    A pick nearly always ends with the next login, so each brings the next few epochs along from the join that
    gives it its login.  Only picks that outlive these are looked up among all later epochs.
    """
    # One row per (worker, login epoch): small, read by every step, so it is materialised once in
    # the checkpoint folder, which also cuts the lineage the iterated joins would otherwise repeat.
    shared_dir(states.sparkSession)
    epochs = _epochs(states).checkpoint()
    at_batch = states.where((F.col("picks") > 0) & F.col("login_time").isNotNull()).select(
        "user_id", "batch_id", "login_time", "login_batch"
    ).join(epochs.select("user_id", "login_batch", "j", "ahead"), ["user_id", "login_batch"]).drop("login_batch")
    queries = picks.join(at_batch, ["user_id", "batch_id"]).where(F.col("time_stamp") > F.col("login_time")).groupBy(
        "user_id", "batch_id", F.col("time_stamp").alias("t"),
    ).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in sums],
          (F.first("j") + 1).alias("start"), F.first("ahead").alias("ahead"))
    if carried is not None:
        first = epochs.where(F.col("j") == 1).select("user_id", F.concat(F.array(F.struct("v", "f")), "ahead").alias("ahead"))
        queries = queries.unionByName(carried.join(first, "user_id", "left").select(
            "user_id", "batch_id", F.col("time_stamp").alias("t"), F.col("n").cast("bigint"),
            F.lit(1).cast("int").alias("start"), F.coalesce("ahead", F.array().cast("array<struct<v: bigint, f: bigint>>")).alias("ahead"),
        ))
    end = F.get(F.filter("ahead", lambda e: e["v"] >= F.col("t")), F.lit(0))["f"]
    columns = ["user_id", "batch_id", "t", "n", *sums]
    near = queries.select(*columns, "start", end.alias("death_batch"), (end.isNull() & (F.size("ahead") >= _AHEAD)).alias("longer"))
    longer = near.where("longer").select(*columns, "start").checkpoint()
    found = near.where("not longer").select(*columns, "death_batch")
    if longer.isEmpty():
        return found
    reached = _first_epoch_reaching(longer, epochs, _levels(epochs))
    return found.unionByName(reached.join(
        epochs.select("user_id", F.col("j").alias("pos"), F.col("f").alias("death_batch")), ["user_id", "pos"], "left",
    ).select(*columns, "death_batch"))


def held_counts_at(lifetimes: DataFrame, points: DataFrame,
                   sums: tuple[str, ...] = ()) -> DataFrame:
    """Held pick count (and ``sums``) at each (user_id, batch_id) of ``points``.

    Births add and deaths subtract; a running sum over the worker's batches
    gives the count after any batch.
    """
    totals = ("n", *sums)
    births = lifetimes.groupBy("user_id", "batch_id").agg(*[F.sum(c).alias(c) for c in totals])
    ends = lifetimes.where(F.col("death_batch").isNotNull()).groupBy(
        "user_id", F.col("death_batch").alias("batch_id")
    ).agg(*[(-F.sum(c)).alias(c) for c in totals])
    places = points.select("user_id", "batch_id").distinct()
    marks = places.select("*", *[F.lit(0).cast("bigint").alias(c) for c in totals])
    timeline = births.unionByName(ends).unionByName(marks).groupBy("user_id", "batch_id").agg(
        *[F.sum(c).alias(c) for c in totals]
    )
    upto = Window.partitionBy("user_id").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    held = timeline.select("user_id", "batch_id",
                           *[F.sum(c).over(upto).cast("bigint").alias(c) for c in totals])
    return held.withColumnRenamed("n", "pick_count").join(places, ["user_id", "batch_id"])


def _at_logouts(events: DataFrame, logouts: DataFrame, sums: tuple[str, ...] = ()) -> DataFrame:
    """Add what the earlier job holds in its batch to each row of ``logouts``.

    Logouts of workers without a joined pick up to then are dropped.
    """
    states = state_after_each_cell(batch_cells(events))
    known = states.where(F.col("login_time").isNotNull())
    picks = events.where(F.col("event_type") == S.PICK_CONFIRM).select(
        "user_id", "batch_id", "time_stamp", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in sums])
    held = held_counts_at(pick_lifetimes(picks, states, sums=sums), logouts, sums)
    first_pick = known.where("picks > 0").groupBy("user_id").agg(F.min("batch_id").alias("first_pick"))
    logins = known.select("user_id", "batch_id", "login_time")
    return (
        logouts.join(held, ["user_id", "batch_id"])
        .join(first_pick, "user_id")
        .where(F.col("batch_id") >= F.col("first_pick"))
        .join(logins, ["user_id", "batch_id"])
        .select("user_id", "batch_id", "logout_time", "pick_count", *sums, "login_time")
    )


def _logouts(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == S.LOGGED_OUT).select(
        "user_id", "batch_id", F.col("time_stamp").alias("logout_time")
    )


def counts_at_logouts(events: DataFrame) -> DataFrame:
    """``count(b)`` and ``L(b)`` for every logout row at a batch ``b`` where it exists.

    One row per logout event (repeats each give a row): user_id, batch_id,
    logout_time, pick_count, login_time.
    """
    return _at_logouts(events, _logouts(events))


def shift_summary(events: DataFrame) -> DataFrame:
    """What each worker did up to each logout: session length, picks, units and final rate.

    A logout stored several times gives one row; repeated picks count each time.  The
    session length is negative when the logout's clock was behind the login's.
    """
    closed = _at_logouts(events, _logouts(events).distinct(), sums=("quantity",))
    login, logout = F.col("login_time"), F.col("logout_time")
    return closed.select(
        "user_id", "batch_id", "logout_time", "login_time", (logout - login).alias("session_ms"),
        "pick_count", F.col("quantity").alias("units"),
        session_rate(F.col("pick_count"), login, logout).alias("session_rate"),
    )


def session_final_rates(events: DataFrame) -> DataFrame:
    """Each logout's final session rate: picks per minute from login to logout."""
    closed = counts_at_logouts(events)
    return closed.withColumn(
        "session_rate",
        session_rate(F.col("pick_count"), F.col("login_time"), F.col("logout_time")),
    )


def session_history(events: DataFrame) -> DataFrame:
    """History rows, one per logout: id, user, final rate, logout time, and the logout's batch.

    Repeated logout events get distinct ids through an ordinal among repeats.
    """
    rates = session_final_rates(events)
    repeat = Window.partitionBy("user_id", "batch_id", "logout_time").orderBy("pick_count")
    return rates.select(
        "user_id", "batch_id", "logout_time", "session_rate",
        F.row_number().over(repeat).alias("_ordinal"),
    ).select(
        row_uid(F.col("user_id"), F.col("batch_id"), F.col("logout_time"), F.col("_ordinal"))
        .alias("uid"),
        "user_id", F.col("session_rate").alias("pick_rate"),
        F.col("logout_time").alias("time_stamp"), "batch_id",
    )
