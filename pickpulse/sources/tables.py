"""Stored tables: the event archive, rate tables and projected reads.

Every reader names the columns it needs so that Parquet reads only those columns
and receives the filters Catalyst pushes down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpulse.session import accept_repeated_keys


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one Parquet table of a folder, optionally projected."""
    accept_repeated_keys(spark)
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def table_scan(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Projected scan: just the named columns, every row."""
    return df.select(*columns)


def read_keyed_latest(df: DataFrame, key: list[str], order: list[str],
                      columns: list[str]) -> DataFrame:
    """Resolve an upsert log into a keyed table: per key, the row greatest by ``order``.

    The struct maximum is an ordinary partial aggregate, so each map task keeps one
    row per key before the shuffle whatever the key's share of the log.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order + [c for c in columns if c not in order]]))
    picked = df.groupBy(*key).agg(latest.alias("_latest"))
    return picked.select(*key, *[F.col("_latest")[c].alias(c) for c in columns])
