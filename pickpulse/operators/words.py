"""Word and character counts over text lines.

Counting is an ordinary grouped count, so each map task combines its own tokens
before the shuffle and a very common word costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpulse.functions.tokens import characters, tokens


def tokenize(lines: DataFrame, line: str = "line", sep: str = " ",
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``token``."""
    return lines.select(*keep, F.posexplode(tokens(F.col(line), sep)).alias("pos", "token"))


def word_counts(lines: DataFrame, line: str = "line", sep: str = " ") -> DataFrame:
    """Occurrences of each token over all lines, the empty token included."""
    words = lines.select(F.explode(tokens(F.col(line), sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_words(lines: DataFrame, threshold: int = 2, line: str = "line") -> DataFrame:
    """Tokens occurring at least ``threshold`` times."""
    return word_counts(lines, line).where(F.col("count") >= threshold)


def char_counts(lines: DataFrame, threshold: int = 2, line: str = "line") -> DataFrame:
    """Character counts over the distinct non-empty frequent words.

    Each frequent word counts once, whatever its frequency; characters are
    Unicode code points.
    """
    words = frequent_words(lines, threshold, line).where(F.col("word") != "")
    chars = words.select(F.explode(characters(F.col("word"))).alias("char"))
    return chars.groupBy("char").agg(F.count(F.lit(1)).alias("count"))


def bucket_counts(lines: DataFrame, time_col: str, slide_ms: int, line: str = "line") -> DataFrame:
    """Token counts per tumbling ``slide_ms`` bucket: ``bucket`` (start), ``word``, ``count``."""
    words = lines.select(F.col(time_col), F.explode(tokens(F.col(line))).alias("word"))
    bucket = F.window(time_col, f"{slide_ms} milliseconds").start
    return words.groupBy(bucket.alias("bucket"), "word").agg(F.count(F.lit(1)).alias("count"))


def spread_to_windows(buckets: DataFrame, length_ms: int, slide_ms: int) -> DataFrame:
    """Sum bucket counts into every sliding window ``[start, start + length)`` holding them.

    Window starts are multiples of ``slide_ms`` since the epoch, and ``length_ms`` is a multiple of it.  A
    bucket's count enters the sum at the first window that holds the bucket and leaves it after the last.  So
    each row of ``buckets`` is shuffled once, however long the windows are, and a running sum
    over a word's changes gives all its windows.  A bucket and word may have several rows; their counts add up.
    """
    at = F.unix_millis(F.col("bucket"))
    changes = buckets.select("word", "bucket", "count").repartition("word").select("word", F.explode(F.array(
        F.struct((at - (length_ms - slide_ms)).alias("start"), F.col("count").alias("change")),
        F.struct((at + slide_ms).alias("start"), (-F.col("count")).alias("change")),
    )).alias("c")).select("word", "c.*")
    merged = changes.groupBy("word", "start").agg(F.sum("change").alias("change"))
    by_word = Window.partitionBy("word").orderBy("start")
    spans = merged.select(
        "word", "start", F.lead("start").over(by_word).alias("until"),
        F.sum("change").over(by_word.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
    ).where(F.col("count") > 0)
    slide = F.lit(slide_ms).cast("bigint")
    return spans.select("word", F.col("count").cast("bigint").alias("count"),
                        F.explode(F.sequence("start", F.col("until") - slide, slide)).alias("_start")).select(
        F.timestamp_millis(F.col("_start")).alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(length_ms)).alias("window_end"),
        "word", "count",
    )


def sliding_word_counts(lines: DataFrame, time_col: str, length_ms: int = 600_000,
                        slide_ms: int = 2_000, line: str = "line") -> DataFrame:
    """Word counts per sliding time window; no zero rows.

    Tokens are first counted per slide-long bucket; the windows are made from those counts.
    """
    return spread_to_windows(bucket_counts(lines, time_col, slide_ms, line), length_ms, slide_ms)
