"""Pick activity grouped by where it happens.

A pick location is written ``<aisle>-<bay>`` (for example ``EB-34``) inside a
zone of a warehouse.  Grouping picks by warehouse, zone and aisle gives one
cluster per aisle with its workload, the workers active there and the span of
bays used – the breakdown a floor manager uses to balance pickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpulse import schema as S

_LOCATION = r"^([A-Za-z]+)-([0-9]+)\z"


def location_clusters(events: DataFrame) -> DataFrame:
    """One row per (warehouse, zone, aisle) with picks, units, workers and bays.

    Locations that do not follow ``<aisle>-<bay>`` form their own cluster with
    the whole location as the aisle and no bay.  Rows are combined on each map
    task before the shuffle, so a busy aisle stays small.
    """
    loc = F.col("from_location")
    picks = events.where((F.col("event_type") == S.PICK_CONFIRM) & loc.isNotNull())
    aisle = F.when(loc.rlike(_LOCATION), F.regexp_extract(loc, _LOCATION, 1)).otherwise(loc)
    bay = F.when(loc.rlike(_LOCATION), F.regexp_extract(loc, _LOCATION, 2).try_cast("int"))
    shaped = picks.select(
        "from_warehouse", "from_location_zone", aisle.alias("aisle"), bay.alias("bay"),
        "user_id", "quantity",
    )
    return shaped.groupBy("from_warehouse", "from_location_zone", "aisle").agg(
        F.count(F.lit(1)).alias("picks"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("user_id").alias("workers"),
        F.min("bay").alias("first_bay"),
        F.max("bay").alias("last_bay"),
        F.avg("bay").alias("mean_bay"),
    )
