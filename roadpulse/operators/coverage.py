"""Exact distinct counts over sliding ranges by an interval sweep.

A sliding-window distinct count is usually planned by copying each event
into every window that holds it (60 copies for a one-hour window sliding by
a minute) and counting distinct members per copy.  The sweep avoids the
copies: each member of a group covers a set of integer positions (window
starts or window ends, in units of the slide).  Overlapping ranges of one
member are made disjoint, each adds +1 at its first position and -1 after its
last, and a running sum per group gives the exact number of
distinct members at every position.  The counts are piecewise constant, so
the result is a list of segments.

Every window here is partitioned by ``(group, member)`` after the ranges
were reduced to one row per last position, or by ``group`` after the deltas
were summed per position.  Both are bounded by the time span in slides, not
by the number of events, so a group that holds a third of all events still
produces at most one row per slide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def coverage_deltas(ranges: DataFrame, group: str, member: str,
                    lo: str = "lo", hi: str = "hi", marked: str | None = None) -> DataFrame:
    """``group, pos, delta, first``: the +1/-1 steps of each member's disjoint
    ranges.  ``first`` marks the first position of every given range.

    A range keeps the positions before the first one of any range that ends
    later, so one pass over a member's ranges is enough; one that keeps none
    steps by 0.

    ``marked`` names a boolean column.  The ranges for which it is true are then
    also swept on their own, in the same pass: ``marked_delta, marked_first``."""
    firsts = {"": F.col(lo)}
    if marked:
        firsts["marked_"] = F.when(F.col(marked), F.col(lo))
    reduced = ranges.groupBy(group, member, hi).agg(*[F.min(c).alias(f"{k}lo") for k, c in firsts.items()])
    later = (Window.partitionBy(group, member).orderBy(F.desc(hi))
             .rowsBetween(Window.unboundedPreceding, -1))
    kept = reduced.select(group, *[f"{k}lo" for k in firsts],
                          *[F.least(F.col(hi) + 1, F.min(f"{k}lo").over(later)).alias(f"{k}stop") for k in firsts])

    def step(k: str, pos: str, sign: int) -> Column:
        delta = (F.col(f"{k}lo") < F.col(f"{k}stop")).cast("int") * sign
        return F.struct(F.col(pos).alias("pos"), *[c for own in firsts for c in (
            (delta if own == k else F.lit(0)).alias(f"{own}delta"), F.lit(own == k and sign > 0).alias(f"{own}first"))])

    steps = kept.select(group, F.explode(F.array(
        *[s for k in firsts for s in (step(k, f"{k}lo", 1), step(k, f"{k}stop", -1))])).alias("s")).select(group, "s.*")
    # Ranges that are not marked have no marked steps.
    return steps.where("marked_delta IS NOT NULL") if marked else steps


def coverage_segments(ranges: DataFrame, group: str, member: str,
                      lo: str = "lo", hi: str = "hi") -> DataFrame:
    """``group, seg_start, seg_end, members``: positions ``[seg_start, seg_end)``
    are covered by exactly ``members`` distinct members (only segments with
    at least one member are returned)."""
    per_pos = (coverage_deltas(ranges, group, member, lo, hi).where("delta != 0")
               .groupBy(group, "pos").agg(F.sum("delta").alias("delta")))
    w = Window.partitionBy(group).orderBy("pos")
    running = per_pos.select(
        group,
        F.col("pos").alias("seg_start"),
        F.lead("pos").over(w).alias("seg_end"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("members"),
    )
    return running.where(F.col("members") > 0)


def coverage_at(ranges: DataFrame, probes: DataFrame | None, group: str, member: str,
                lo: str = "lo", hi: str = "hi", marked: str | None = None) -> DataFrame:
    """Distinct members covering each probe position.

    ``probes`` holds ``group, pos``; the result is ``group, pos, members``
    with one row per distinct probe.  Without probes, the first positions of
    the ranges are probed; no two ranges of a member may then differ in their
    first position alone.

    With ``marked`` (see :func:`coverage_deltas`), which takes no probes,
    ``marked_members`` counts the members of marked ranges; it is null where no
    marked range begins.
    """
    if marked and probes is not None:
        raise ValueError("marked ranges are counted at their own first positions")
    steps = coverage_deltas(ranges, group, member, lo, hi, marked).withColumnRenamed("first", "probe")
    if probes is not None:
        # Repeated probes fall together with the steps of their position.
        steps = steps.withColumn("probe", F.lit(False)).unionByName(
            probes.select(group, "pos", F.lit(0).alias("delta"), F.lit(True).alias("probe")))
    also = [F.sum("marked_delta").alias("marked_delta"), F.max("marked_first").alias("marked_first")] if marked else []
    per_pos = (steps.groupBy(group, "pos")
               .agg(F.sum("delta").alias("delta"), F.max("probe").alias("probe"), *also))
    w = Window.partitionBy(group).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    members = [F.sum("delta").over(w).alias("members")]
    if marked:
        members.append(F.when(F.col("marked_first"), F.sum("marked_delta").over(w)).alias("marked_members"))
    return per_pos.select(group, "pos", "probe", *members).where("probe").drop("probe")
