"""Pick-rate arithmetic.

A rate is picks per minute since login: ``count * 60000 / (now - login)`` in
double precision, never rounded.  An end time before the login gives 0.0; an end
time equal to the login gives +Infinity, because only negative elapsed time is
clamped.  Spark's ANSI mode would raise on a zero divisor, so the equal case is a
branch of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000


def live_rate(count: Column, login: Column, now: Column) -> Column:
    """Live rate of ``count`` picks between ``login`` and ``now`` (epoch ms)."""
    return (
        F.when(now == login, F.lit(float("inf")))
        .when(now < login, F.lit(0.0))
        .otherwise(count.cast("double") * MS_PER_MINUTE / (now - login).cast("double"))
    )


def session_rate(count: Column, login: Column, end: Column) -> Column:
    """Rate of a session ending at ``end``; a count of zero rates 0.0."""
    return F.when(count == 0, F.lit(0.0)).otherwise(live_rate(count, login, end))


def batch_now(batch_id: Column, interval_ms: int) -> Column:
    """The instant a batch closes, in epoch ms: ``(batch_id + 1) * interval``."""
    return (batch_id + 1) * F.lit(interval_ms).cast("bigint")


def row_uid(*parts: Column) -> Column:
    """A repeatable row id: the parts as text joined by ``:``.

    Distinct whenever the parts are (the last parts are numbers, so the
    joined text cannot be split two ways), and far cheaper than a hash.
    """
    return F.concat_ws(":", *[p.cast("string") for p in parts])
