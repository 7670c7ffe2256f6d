"""Running aggregates along an order, split into time blocks.

A running total or running maximum is naturally a window function over
``partitionBy(key).orderBy(order)``.  When one key holds a large share of
the rows, or when the order is global (no key at all, as for "the largest
event time seen so far in arrival order"), that window puts everything into
one task.  The operators here compute the same result in three bounded
steps, the classic parallel prefix scan expressed with DataFrames:

1. rows are cut into blocks of a time column; a window partitioned by
   ``(key, block)`` gives each row the aggregate of the other rows of its
   own block on the wanted side;
2. each block is reduced to one row (a map-side partial aggregate) and a
   window over the blocks of a key gives the aggregate of all earlier (or
   later) blocks; without a key the blocks are grouped again into
   super-blocks, whose one-row-per-super-block table is the only window
   without a partition key, and it is bounded by the time span;
3. the carried value is joined back on ``(key, block)`` and combined with
   the in-block value.

Block tables hold one row per key and active block, so they grow with the time
span, not with the number of rows.  Adaptive execution broadcasts them
when they are small and sort-merge joins them otherwise; the row side is
already partitioned by ``(key, block)`` for step 1, so it is not shuffled
again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import floor_div

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "max":
        return F.greatest(a, b)
    if how == "min":
        return F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def prefix_aggregate(df: DataFrame, value: str | Column, order_by: Sequence[str],
                     block_of: Column, out: str, how: str = "max",
                     keys: Sequence[str] = (), inclusive: bool = False,
                     following: bool = False,
                     blocks_per_group: int = 3600) -> DataFrame:
    """Add ``out``: ``how`` (max, min or sum) of ``value`` over the rows of
    the same ``keys`` that come before each row in ``order_by`` (after it
    when ``following``), and the row itself when ``inclusive``.

    ``order_by`` must be a total order within a key, and ``block_of`` a
    column that never decreases along it (for example a time column divided
    by a block width).  For max and min the result is null when no row
    qualifies; for sum it is 0.
    """
    if how not in _AGGS:
        raise ValueError(f"unsupported running aggregate {how!r}")
    agg = _AGGS[how]
    keys = list(keys)
    val = F.col(value) if isinstance(value, str) else value
    # Read twice: for the block totals, of which the scan takes only the
    # columns they need, and for the result.
    base = df.withColumn("_blk", block_of).withColumn("_val", val)

    if following:
        own = (0 if inclusive else 1, Window.unboundedFollowing)
        others = (1, Window.unboundedFollowing)
    else:
        own = (Window.unboundedPreceding, 0 if inclusive else -1)
        others = (Window.unboundedPreceding, -1)

    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order_by).rowsBetween(*own)
    rows = base.withColumn("_in", agg("_val").over(in_block))

    blocks = base.groupBy(*keys, "_blk").agg(agg("_val").alias("_bv"))
    if keys:
        wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(*others)
        carry = blocks.select(*keys, "_blk", agg("_bv").over(wb).alias("_carry"))
    else:
        blocks = blocks.withColumn("_grp", floor_div("_blk", blocks_per_group))
        wb = Window.partitionBy("_grp").orderBy("_blk").rowsBetween(*others)
        in_group = blocks.select("_grp", "_blk", agg("_bv").over(wb).alias("_gin"))
        groups = blocks.groupBy("_grp").agg(agg("_bv").alias("_gv"))
        # One row per super-block (an hour of time by default): the only
        # table ordered as a whole, bounded by the time span.
        wg = Window.orderBy("_grp").rowsBetween(*others)
        group_carry = groups.select("_grp", agg("_gv").over(wg).alias("_gcarry"))
        carry = (in_group.join(group_carry, "_grp")
                 .select("_blk", _combine(how, F.col("_gin"), F.col("_gcarry")).alias("_carry")))

    joined = rows.join(carry, [*keys, "_blk"], "left")
    result = _combine(how, F.col("_in"), F.col("_carry"))
    return joined.withColumn(out, result).drop("_blk", "_val", "_in", "_carry")
