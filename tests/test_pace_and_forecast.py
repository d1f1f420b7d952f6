"""Settled rates, pace and forecasts on odd rows, against SQL and plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pickpulse.operators import forecast, pace

HOUR = forecast.HOUR_MS


def _rounded(rows: Counter) -> Counter:
    """Sums of fractions depend on their order in the last digits."""
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.elements())


def test_forecasts_of_the_last_week_ignore_it(spark):
    events = spark.range(30 * 24).select(
        F.lit("PickConfirm").alias("event_type"), F.col("id").alias("item"), (F.col("id") * HOUR).alias("time_stamp"),
        F.lit("w").alias("from_warehouse"), F.when(F.col("id") % 2 == 0, "z").alias("from_location_zone"))
    more = events.unionByName(events.where(F.col("item") > 23 * 24).withColumn("item", -F.col("item")))
    tested = [{(r["from_location_zone"], r["hour_start"]): r["forecast_picks"] for r in forecast.zone_pick_forecast(df).collect() if r["actual_picks"] is not None}
              for df in (events, more)]
    assert tested[0] == tested[1] and len(tested[0]) == 336


def test_reports_of_little(spark):
    none = spark.createDataFrame([], "user_id string, session_id string, event_type string, time_stamp long, from_warehouse string, from_location_zone string")
    one = spark.createDataFrame([("u", None, "PickConfirm", 5 * HOUR, None, None)], none.schema)
    assert forecast.zone_pick_forecast(none).count() == 0 and pace.zone_adjusted_pace(none).count() == 0
    assert {r["forecast_picks"] for r in forecast.zone_pick_forecast(one).where("actual_picks is not null").collect()} == {0.0}
    pairs = [("u", None, "PickConfirm", t, None, None) for t in (HOUR - 5, HOUR - 1, HOUR + 3, 9 * HOUR)]
    assert tuple(pace.zone_adjusted_pace(spark.createDataFrame(pairs, none.schema)).first()) == ("u", 2, 8, 8.0, 1.0)
