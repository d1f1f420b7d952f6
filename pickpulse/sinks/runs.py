"""Runs: every write to a table is a folder of its own, ``run=N``, inside the table's.

Nothing is ever overwritten or removed.  A run counts once it has finished (Spark then
leaves ``_SUCCESS``), and a later run takes the place of an earlier one for readers only.
So a write that breaks off leaves the table as it was, and one that is repeated changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_FILE_OF_RUN = re.compile(r"(.*/run=(\d+))/_SUCCESS$")


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def new_run(spark: SparkSession, table: str) -> str:
    """The folder for the next write to ``table``; a broken-off run keeps its number."""
    fs, folder = _folder(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    taken = [int(n.removeprefix("run=")) for n in names if re.fullmatch(r"run=\d+", n)]
    return f"{table}/run={max(taken, default=-1) + 1}"


def finished_runs(spark: SparkSession, tables: str) -> list[tuple[str, int]]:
    """(folder, number) of every finished run, in order; ``tables`` is one table or a pattern of several."""
    fs, pattern = _folder(spark, f"{tables}/run=*/_SUCCESS")
    found = [_FILE_OF_RUN.match(s.getPath().toString()) for s in fs.globStatus(pattern) or []]
    return sorted(((m[1], int(m[2])) for m in found), key=lambda run: run[1])
