"""Session construction and the shared working folder.

Jobs that write tables (archives, rate tables, message topics) and streams that
keep checkpoints need a folder every executor can reach.  On a cluster that is the
folder named by ``spark.checkpoint.dir``; it is read from the running session and
never replaced.  Only a local-mode session without the setting gets a private
scratch folder, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Lets a JSON object repeat a key; its last value counts, as in most JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def build_session(
    app_name: str = "pickpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured the way the jobs expect.

    UTC session time, ANSI mode as Spark ships it, adaptive execution with
    partition coalescing and skew-join splitting, and Arrow for the few pandas
    functions.  ``master`` and ``shuffle_partitions`` are left to the cluster
    unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        REPEATED_KEYS: "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def accept_repeated_keys(spark: SparkSession) -> None:
    """Make a session that was built elsewhere read JSON objects with repeated keys, too."""
    if spark.conf.get(REPEATED_KEYS, "false") != "true":
        spark.conf.set(REPEATED_KEYS, "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by the driver and all executors.

    Read from ``spark.checkpoint.dir``.  A local-mode session without it gets a
    fresh scratch folder, which is then registered as the checkpoint folder; a
    cluster session without it is a configuration error.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    scratch = tempfile.mkdtemp(prefix="pickpulse-")
    spark.conf.set(CHECKPOINT_KEY, scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return os.path.join(shared_dir(spark), "pickpulse", name, uuid.uuid4().hex)
