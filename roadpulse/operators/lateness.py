"""Event-time lateness judged against arrival order.

A streaming job's watermark is the largest event time it has seen, minus a
tolerance.  Replaying a landed table, the same judgement needs, for every
record, the largest event time among the records that arrived **before**
it.  :func:`arrival_high_water` computes that value exactly for a whole
table with the blocked prefix scan of :mod:`roadpulse.operators.prefix`,
so the replay agrees record by record with a job that processed the stream
one record at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timecols import epoch_micros, floor_div
from roadpulse.operators.prefix import prefix_aggregate

# Arrival time is cut into blocks of one second for the prefix scan.
ARRIVAL_BLOCK_US = 1_000_000


def arrival_high_water(df: DataFrame, arrival: Sequence[str], event_time: str | Column,
                       out: str = "high_water",
                       block_us: int = ARRIVAL_BLOCK_US) -> DataFrame:
    """Add ``out``: the largest ``event_time`` among rows strictly earlier in
    the arrival order ``arrival`` (a timestamp followed by tie-breakers such
    as partition and offset); null for the first row."""
    first = arrival[0]
    return prefix_aggregate(df, event_time, list(arrival),
                            floor_div(epoch_micros(first), block_us), out, how="max")


def late_by(high_water: str, event_time: str, tolerance_ms: int) -> Column:
    """True when the record is behind a watermark of ``tolerance_ms``."""
    return F.col(event_time) < F.col(high_water) - F.lit(tolerance_ms)


def window_closed(high_water: str, window_end: Column, allowed_ms: int) -> Column:
    """True when the window ending at ``window_end`` had closed on arrival:
    ``window_end + allowed <= high water``."""
    return F.coalesce(window_end + F.lit(allowed_ms) <= F.col(high_water), F.lit(False))
