"""Picks per warehouse zone and hour, forecast a week ahead so that shifts can be staffed.

A zone's forecast is its mean load times the floor's weekly profile: how busy an hour of the week is
against the mean, over all zones together, which a few weeks of one zone alone can't tell.  Hours of
the week seen seldom lean towards the profile of their hour of the day.  The last stored week is
forecast from what came before it, as a test beside the actual picks; the coming week from everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpulse import schema as S

HOUR_MS, WEEK = 3_600_000, 168
ZONE = ("from_warehouse", "from_location_zone")
#: What an hour of the day is believed to know of an hour of the week: as much as so many weeks, and so many picks.
LEAN_WEEKS, LEAN_PICKS = 2.0, 20.0


def _profile(hourly: DataFrame, first: int, end: int) -> DataFrame:
    """(hour_of_week, weight): each hour of the week's load against the mean from hour ``first`` up to ``end``."""
    hours = hourly.sparkSession.range(first, max(first, end)).select(F.col("id").alias("hour"))
    load = hourly.where((F.col("hour") >= first) & (F.col("hour") < end)).groupBy("hour").agg(F.sum("picks").alias("picks"))
    load = hours.join(load, "hour", "left").select("hour", F.coalesce("picks", F.lit(0)).alias("picks"))
    weekly = load.groupBy(F.pmod("hour", F.lit(WEEK)).alias("hour_of_week")).agg(F.sum("picks").alias("picks"), F.count("*").alias("weeks"))
    daily = load.groupBy(F.pmod("hour", F.lit(24)).alias("hour_of_day")).agg(F.sum("picks").alias("day_picks"), F.count("*").alias("days"))
    slots = hourly.sparkSession.range(WEEK).select(F.col("id").alias("hour_of_week"), (F.col("id") % 24).alias("hour_of_day"))
    known = slots.join(weekly, "hour_of_week", "left").join(daily, "hour_of_day", "left").fillna(0).withColumn(
        "mean", F.coalesce(load.agg(F.avg("picks")).scalar(), F.lit(0.0)))

    def weight(picks: str, times: str, lean: Column, towards: Column) -> Column:
        return (F.col(picks) + lean * towards) / (F.col(times) * F.col("mean") + lean)

    of_day = weight("day_picks", "days", F.lit(LEAN_PICKS), F.lit(1.0))
    return known.select("hour_of_week", weight("picks", "weeks", LEAN_WEEKS * F.col("mean") + LEAN_PICKS, of_day).alias("weight"))


def zone_pick_forecast(events: DataFrame) -> DataFrame:
    """Per zone with any pick, the last stored week and the coming one by the hour.

    ``actual_picks`` is null in the coming week.  ``mean_picks`` is the zone's plain mean per hour over what the
    forecast learned from, and 0 where there was nothing to learn from.  Repeated rows count once.
    """
    picks = events.where(F.col("event_type") == S.PICK_CONFIRM).distinct()
    hourly = picks.groupBy(*ZONE, F.floor(F.col("time_stamp") / HOUR_MS).alias("hour")).agg(F.count("*").alias("picks"))
    # one row per zone and hour, read by every step below
    hourly = hourly.checkpoint()
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        first = last = 0
    end = last + 1
    start = end - WEEK
    past = F.sum(F.when(F.col("hour") < start, F.col("picks")).otherwise(0))
    zones = hourly.groupBy(*ZONE).agg(
        (past / float(max(1, start - first))).alias("before"), (F.sum("picks") / float(end - first)).alias("all"))
    hours = zones.select("*", F.explode(F.sequence(F.lit(start).cast("bigint"), F.lit(end + WEEK - 1).cast("bigint"))).alias("hour"))
    weights = _profile(hourly, first, start).withColumn("coming", F.lit(False)).unionByName(
        _profile(hourly, first, end).withColumn("coming", F.lit(True)))
    coming = F.col("hour") >= end
    expected = hours.select(
        "*", coming.alias("coming"), F.pmod("hour", F.lit(WEEK)).alias("hour_of_week"),
        F.when(coming, F.col("all")).otherwise(F.col("before")).alias("mean_picks"),
    ).join(weights, ["coming", "hour_of_week"])
    # zone names may be null, which joins by name don't match
    keyed = lambda df: df.withColumn("_zone", F.to_json(F.struct(*ZONE)))
    actual = keyed(hourly).select("_zone", "hour", "picks")
    return keyed(expected).join(actual, ["_zone", "hour"], "left").select(
        *ZONE, (F.col("hour") * HOUR_MS).alias("hour_start"),
        F.when(~F.col("coming"), F.coalesce("picks", F.lit(0))).alias("actual_picks"),
        "mean_picks", (F.col("mean_picks") * F.col("weight")).alias("forecast_picks"))
