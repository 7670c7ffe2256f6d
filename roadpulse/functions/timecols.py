"""Epoch-millisecond time arithmetic as Spark column expressions.

All event times in this project are epoch milliseconds in ``bigint``
columns, and arrival times are ``timestamp`` columns.  Windows are computed
with integer arithmetic on the millisecond value, so results never depend on
the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, n: int) -> Column:
    """Integer division rounding towards minus infinity (``bigint``)."""
    c = col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def window_start(ts_ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ts_ms``."""
    c = col(ts_ms)
    return c - F.pmod(c, F.lit(size_ms).cast("long"))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts).cast("timestamp"))


def epoch_millis_floor(ts: str | Column) -> Column:
    """``floor(microseconds / 1000)`` of a timestamp, as ``bigint``."""
    return floor_div(epoch_micros(ts), 1000)
