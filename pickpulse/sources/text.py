"""Text inputs: files read as lines, or a stored table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines, every line kept as written (column ``line``).

    ``source_file`` is the file each line came from.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("line")
    )


def line_scan(lines: DataFrame) -> DataFrame:
    """A stored line table reduced to where each line came from and its text."""
    return lines.select("source_file", "line_no", "line")
