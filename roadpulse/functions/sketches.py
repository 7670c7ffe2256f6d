"""Distinct-count sketches built on Spark's HyperLogLog functions.

Both unique-visitor jobs keep 2^14 registers per sketch (about 0.8 %
standard error).  Spark's sketch ignores empty strings and hashes numbers and
strings differently, so every user id is sketched as ``'u' || user_id``: the
empty id still counts as a visitor, and ``7`` and ``'7'`` agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.timecols import col

# log2 of the number of registers per sketch.
LG_REGISTERS = 14


def user_token(user: str | Column) -> Column:
    return F.concat(F.lit("u"), col(user).cast("string"))


def sketch_of(user: str | Column, lg_k: int = LG_REGISTERS) -> Column:
    """Aggregate: a mergeable sketch of the distinct users of a group."""
    return F.hll_sketch_agg(user_token(user), lg_k)


def merge_of(sketch: str | Column) -> Column:
    """Aggregate: the union of sketches; sketches of other sizes fail."""
    return F.hll_union_agg(col(sketch), False)


def estimate(sketch: str | Column) -> Column:
    return F.hll_sketch_estimate(col(sketch))
