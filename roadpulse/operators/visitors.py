"""Unique visitors per product: minute sketches, rollups, sliding and trailing hours.

Two families of results:

* **Sketch estimates.**  One HyperLogLog sketch per product and minute (the
  "pane") is the unit of work.  Hours, days and trailing hours are unions of
  panes, so raw events are sketched once and never copied into overlapping
  windows.
* **Exact counts.**  The interval sweep of :mod:`roadpulse.operators.coverage`
  gives exact distinct counts for every sliding window without the 60-fold
  expansion; these serve as batch references for the estimates.

Minute indexes (``ts_ms // 60000``) are the positions throughout; they are
turned back into epoch milliseconds only for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import sketches
from roadpulse.functions.timecols import DAY_MS, HOUR_MS, MINUTE_MS, floor_div, window_start
from roadpulse.operators.coverage import coverage_at, coverage_segments


def valid_visits(events: DataFrame, user: str = "user_id", product: str = "product_id",
                 ts: str | None = "ts_ms") -> DataFrame:
    """Events that can count as a visit: user and product present (the empty
    user id is a real visitor), and an event time when one is required."""
    cond = F.col(user).isNotNull() & F.col(product).isNotNull()
    if ts is not None:
        cond = cond & F.col(ts).isNotNull()
    return events.where(cond)


def daily_conversion(events: DataFrame) -> DataFrame:
    """``product_id, day_start, viewers, carters, buyers, converted`` per product
    and UTC day, from events with an ``event_type``.

    Types are compared without outer spaces and with A-Z as a-z; others than
    view, cart and purchase are ignored.  Each user of a product's day is
    reduced to one row first, so the counts are plain sums."""
    kind = F.translate(F.trim("event_type"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    users = (events.select("product_id", "user_id", "ts_ms", window_start("ts_ms", DAY_MS).alias("day_start"), kind.alias("kind"))
             .where(F.col("kind").isin("view", "cart", "purchase"))
             .groupBy("product_id", "day_start", "user_id")
             .agg(F.min(F.when(F.col("kind") == "view", F.col("ts_ms"))).alias("viewed"),
                  F.max(F.when(F.col("kind") == "purchase", F.col("ts_ms"))).alias("bought"),
                  F.max(F.col("kind") == "cart").alias("carted")))
    return users.groupBy("product_id", "day_start").agg(
        F.count("viewed").alias("viewers"), F.count_if("carted").alias("carters"),
        F.count("bought").alias("buyers"), F.count_if(F.col("bought") >= F.col("viewed")).alias("converted"))


# Length of a time block, in windows.
BLOCK_WINDOWS = 24


def _check_multiple(window_ms: int, slide_ms: int) -> int:
    if window_ms % slide_ms:
        raise ValueError("the window must be a whole number of slides")
    return window_ms // slide_ms


# ---------------------------------------------------------------- sketches

def minute_sketches(visits: DataFrame, product: str = "product_id", user: str = "user_id",
                    ts: str = "ts_ms", bucket_ms: int = MINUTE_MS,
                    lg_k: int = sketches.LG_REGISTERS) -> DataFrame:
    """``product_id, window_start, window_end, sketch`` per product and bucket."""
    start = window_start(ts, bucket_ms)
    return (visits.groupBy(F.col(product).alias("product_id"), start.alias("window_start"))
            .agg(sketches.sketch_of(user, lg_k).alias("sketch"))
            .withColumn("window_end", F.col("window_start") + F.lit(bucket_ms))
            .select("product_id", "window_start", "window_end", "sketch"))


def with_estimate(sketched: DataFrame, name: str = "uv_estimate") -> DataFrame:
    return sketched.withColumn(name, sketches.estimate("sketch"))


def rollup_sketches(panes: DataFrame, size_ms: int) -> DataFrame:
    """Union stored pane sketches into tumbling windows of ``size_ms``.

    The union is a mergeable aggregate, so the partial step on each map task
    already folds the panes of a hot product before the shuffle."""
    start = window_start("window_start", size_ms)
    return (panes.groupBy("product_id", start.alias("window_start"))
            .agg(sketches.merge_of("sketch").alias("sketch"))
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
            .select("product_id", "window_start", "window_end", "sketch"))


def window_unions(panes: DataFrame, n: int) -> DataFrame:
    """``product_id, block, p, sketch``: for every row of ``panes`` (``product_id, p,
    sketch, asked``) that is ``asked``, the union of the sketches from ``p - n + 1``
    to ``p``; null without any.

    Time is cut into blocks of ``BLOCK_WINDOWS * n`` panes.  Panes near a block's end
    are copied to the next, whose first windows reach back to them, so a task sorts one
    product's block, whatever the product's share of events and the length of the input."""
    own, last = (floor_div(p, BLOCK_WINDOWS * n) for p in ("p", F.col("p") + F.lit(n - 1)))
    rows = panes.select("product_id", "p", "sketch", F.explode(F.array_compact(F.array(
        F.struct(own.alias("block"), F.col("asked").alias("asked")),
        F.when((last > own) & F.col("sketch").isNotNull(), F.struct(last.alias("block"), F.lit(False).alias("asked")))))).alias("r")).select("product_id", "p", "sketch", "r.*")
    reach = Window.partitionBy("product_id", "block").orderBy("p").rangeBetween(-(n - 1), 0)
    # The union of no sketch is an empty one of another size, so it is not taken.
    union = F.when(F.count("sketch").over(reach) > 0, sketches.merge_of("sketch").over(reach))
    return rows.withColumn("sketch", union).where("asked").select("product_id", "block", "p", "sketch")


def trailing_uv(panes: DataFrame, window_ms: int = HOUR_MS, bucket_ms: int = MINUTE_MS,
                out: str = "uv_count") -> DataFrame:
    """For every pane ending at ``E``, the estimate over ``[E - window, E)``."""
    n = _check_multiple(window_ms, bucket_ms)
    placed = panes.select("product_id", floor_div("window_start", bucket_ms).alias("p"), "sketch", F.lit(True).alias("asked"))
    end = (F.col("p") + 1) * F.lit(bucket_ms)
    return window_unions(placed, n).select(
        "product_id", (end - F.lit(window_ms)).alias("window_start"), end.alias("window_end"),
        sketches.estimate("sketch").alias(out))


def trailing_uv_revisions(visits: DataFrame, arrival: list[str], high_water: str = "high_water",
                          ts: str = "ts_ms", fire_ms: int = 5_000, allowed_ms: int = 10_000,
                          window_ms: int = HOUR_MS, bucket_ms: int = MINUTE_MS,
                          out: str = "uv_count") -> DataFrame:
    """Every publication of a bucketed trailing-window job, revisions included.

    ``visits`` are valid visits with ``high_water``, the largest event time
    among visits that arrived earlier (see
    :func:`roadpulse.operators.lateness.arrival_high_water`).  A bucket ending
    at ``E`` fires once the high water reaches ``E + fire_ms``; a visit that
    arrives after that but before ``E + allowed_ms`` is a revision and
    re-publishes the bucket; later visits are dropped.  The input ends with
    every bucket fired, as a bounded source does.

    Output: ``product_id, window_start, window_end, out, revision`` with one
    row per publication; ``revision`` counts from 0 for the first one.  Per
    product the rows were published in ``(window_end, revision)`` order: all
    revisions of a bucket arrive before the next bucket fires.

    The first publication estimates the users of the trailing window from
    sketches: the full sketches of the earlier buckets (final by then) and
    the sketch of the bucket's on-time visits.  Each revision adds the users
    it brings that the window did not hold yet; that test is exact, a
    semi-join of the (few) revision users against the visits of the window's
    buckets, so a revision never changes the count by more than one.
    """
    n = _check_multiple(window_ms, bucket_ms)
    b = floor_div(ts, bucket_ms)
    end = (b + 1) * F.lit(bucket_ms)
    hw = F.col(high_water)
    dropped = F.coalesce(end + F.lit(allowed_ms) <= hw, F.lit(False))
    late = F.coalesce(end + F.lit(fire_ms) <= hw, F.lit(False))
    kept = visits.where(~dropped).select("product_id", "user_id", b.alias("_b"), late.alias("_rev"), *arrival)

    # One row per product and bucket: the full sketch, the sketch of the
    # on-time visits, and whether the bucket had on-time visits at all.
    panes = (kept.groupBy("product_id", "_b")
             .agg(sketches.sketch_of("user_id").alias("_all"),
                  sketches.sketch_of(F.when(~F.col("_rev"), F.col("user_id"))).alias("_first"),
                  F.max((~F.col("_rev")).cast("int")).alias("_fired")))
    earlier = Window.partitionBy("product_id").orderBy("_b").rangeBetween(-(n - 1), -1)
    # The union of an empty frame is an empty sketch of another size, not
    # null, so it is only taken when earlier buckets exist.
    prior = F.when(F.count(F.lit(1)).over(earlier) > 0,
                   sketches.merge_of("_all").over(earlier))
    base = (panes.withColumn("_prior", prior)
            .select("product_id", "_b", "_fired",
                    sketches.estimate(F.coalesce(F.hll_union("_prior", "_first", False),
                                                 F.col("_first"))).alias("_base")))

    def _window(c: Column) -> list[Column]:
        e = (c + 1) * F.lit(bucket_ms)
        return [(e - F.lit(window_ms)).alias("window_start"), e.alias("window_end")]

    firsts = base.where(F.col("_fired") == 1).select(
        "product_id", *_window(F.col("_b")), F.col("_base").alias(out),
        F.lit(0).alias("revision"))

    # Revisions: is the visit's user new to the trailing window?  A user is
    # already in it with a visit in one of the earlier buckets, an on-time
    # visit in the bucket itself, or an earlier revision of the bucket.
    revs = kept.where("_rev")
    by_user = Window.partitionBy("product_id", "_b", "user_id").orderBy(*arrival)
    revs = revs.withColumn("_first_of_user", F.row_number().over(by_user) == 1)
    cand = (revs.where("_first_of_user")
            .select("product_id", "user_id", "_b",
                    F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_i"))
            .withColumn("_src", F.col("_b") - F.col("_i")))
    # The kept visits are semi-joined against the candidate (product, user,
    # bucket) triples, so only the candidates (few: revision users times the
    # window's buckets) need to be broadcast or shuffled in full; adaptive
    # execution broadcasts them when their measured size allows.  The
    # matching visits are reduced per triple before going back to the
    # candidates.
    triples = cand.select("product_id", "user_id", F.col("_src").alias("_b")).distinct()
    present = (kept.select("product_id", "user_id", "_b", "_rev")
               .join(triples, ["product_id", "user_id", "_b"], "left_semi")
               .groupBy("product_id", "user_id", "_b")
               .agg(F.min(F.col("_rev").cast("int")).alias("_all_late"))
               .withColumnRenamed("_b", "_src"))
    seen = (cand.join(present, ["product_id", "user_id", "_src"])
            .where((F.col("_i") > 0) | (F.col("_all_late") == 0))
            .select("product_id", "user_id", "_b").distinct()
            .withColumn("_seen", F.lit(True)))
    new_user = F.col("_first_of_user") & F.col("_seen").isNull()
    in_bucket = Window.partitionBy("product_id", "_b").orderBy(*arrival)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revised = (revs.join(seen, ["product_id", "user_id", "_b"], "left")
               .withColumn("_k", F.row_number().over(in_bucket))
               .withColumn("_added", F.sum(new_user.cast("long")).over(running))
               .join(base, ["product_id", "_b"])
               .select("product_id", *_window(F.col("_b")),
                       (F.col("_base") + F.col("_added")).alias(out),
                       (F.col("_k") - 1 + F.col("_fired")).cast("int").alias("revision")))
    return firsts.unionByName(revised)


def sliding_uv(panes: DataFrame, window_ms: int = HOUR_MS, slide_ms: int = MINUTE_MS,
               out: str = "uv") -> DataFrame:
    """Estimates for every window of ``window_ms`` sliding by ``slide_ms`` that
    holds a pane (``panes`` must be bucketed by ``slide_ms``).

    A pane at index ``p`` belongs to the windows whose last pane is ``p`` to
    ``p + n - 1``, so the set of panes in a window changes only where a pane enters
    (``p``) or has left (``p + n``).  The union is computed once per such breakpoint,
    and the value is repeated for the windows up to the next.  The start of a block
    is a breakpoint too, so that no run of windows crosses it.  Only output rows are
    generated; events are never copied per window.
    """
    n = _check_multiple(window_ms, slide_ms)
    size = F.lit(BLOCK_WINDOWS * n)
    placed = panes.select("product_id", floor_div("window_start", slide_ms).alias("p"), "sketch", F.lit(True).alias("asked"))
    p = F.col("p")
    edge = floor_div(p + F.lit(n - 1), BLOCK_WINDOWS * n) * size
    marks = placed.select("product_id", F.explode(F.array_compact(F.array(p + F.lit(n), F.when(edge > p, edge)))).alias("p"), F.lit(None).cast("binary").alias("sketch"), "asked")
    merged = window_unions(placed.unionByName(marks), n)
    # Of marks at the same place, all but the last have no windows up to the next.
    w = Window.partitionBy("product_id", "block").orderBy("p")
    segs = merged.select("product_id", (p - F.lit(n - 1)).alias("pos"), sketches.estimate("sketch").alias(out),
                         (F.coalesce(F.lead("p").over(w), (F.col("block") + 1) * size) - F.lit(n - 1)).alias("next_pos"))
    return _expand_segments(segs.where(F.col(out).isNotNull() & (F.col("pos") < F.col("next_pos"))), "pos", "next_pos", window_ms, slide_ms, out)


def _expand_segments(segs: DataFrame, start: str, end: str, window_ms: int, slide_ms: int,
                     value: str) -> DataFrame:
    s = F.explode(F.sequence(F.col(start), F.col(end) - 1)).alias("_s")
    return (segs.select("product_id", s, value)
            .select("product_id",
                    (F.col("_s") * F.lit(slide_ms)).alias("window_start"),
                    (F.col("_s") * F.lit(slide_ms) + F.lit(window_ms)).alias("window_end"),
                    value))


# ---------------------------------------------------------------- exact

def _visit_minutes(visits: DataFrame, product: str, user: str, ts: str,
                   slide_ms: int, *more: Column) -> DataFrame:
    return visits.select(F.col(product).alias("product_id"),
                         F.col(user).alias("user_id"),
                         floor_div(ts, slide_ms).alias("k"), *more)


def sliding_uv_exact(visits: DataFrame, product: str = "product_id", user: str = "user_id",
                     ts: str = "ts_ms", window_ms: int = HOUR_MS, slide_ms: int = MINUTE_MS,
                     out: str = "uv") -> DataFrame:
    """Exact distinct users for every sliding window holding a visit.

    A visit in slide ``k`` belongs to the windows starting at ``k - n + 1`` to
    ``k``; the sweep counts the distinct users over those ranges."""
    n = _check_multiple(window_ms, slide_ms)
    k = _visit_minutes(visits, product, user, ts, slide_ms)
    ranges = k.select("product_id", "user_id",
                      (F.col("k") - F.lit(n - 1)).alias("lo"), F.col("k").alias("hi"))
    return sliding_uv_from_ranges(ranges, window_ms, slide_ms, out)


def sliding_uv_from_ranges(ranges: DataFrame, window_ms: int, slide_ms: int,
                           out: str = "uv") -> DataFrame:
    """Exact counts when each visit belongs to the window starts ``[lo, hi]``."""
    segs = coverage_segments(ranges, "product_id", "user_id")
    segs = segs.withColumnRenamed("members", out)
    return _expand_segments(segs, "seg_start", "seg_end", window_ms, slide_ms, out)


def trailing_uv_exact(visits: DataFrame, product: str = "product_id", user: str = "user_id",
                      ts: str = "ts_ms", window_ms: int = HOUR_MS, bucket_ms: int = MINUTE_MS,
                      out: str = "uv_count", marked: Column | None = None, marked_out: str = "marked_uv") -> DataFrame:
    """Exact distinct users over the trailing window of every active bucket.

    Positions are bucket indexes ``M`` (window ``[M - n + 1, M]``); a visit in
    bucket ``k`` covers ``M`` from ``k`` to ``k + n - 1``.  The active buckets
    are the first positions of these ranges, where the sweep is probed.

    With ``marked``, ``marked_out`` counts the users of the visits for which it is
    true, in the same pass; it is null for buckets without such a visit."""
    n = _check_multiple(window_ms, bucket_ms)
    also = [] if marked is None else ["marked"]
    k = _visit_minutes(visits, product, user, ts, bucket_ms, *([] if marked is None else [marked.alias("marked")]))
    ranges = k.select("product_id", "user_id", F.col("k").alias("lo"),
                      (F.col("k") + F.lit(n - 1)).alias("hi"), *also)
    counts = coverage_at(ranges, None, "product_id", "user_id", marked="marked" if also else None)
    end = (F.col("pos") + 1) * F.lit(bucket_ms)
    return counts.select("product_id", (end - F.lit(window_ms)).alias("window_start"), end.alias("window_end"),
                         F.col("members").alias(out), *[F.col("marked_members").alias(marked_out) for _ in also])


def open_window_ranges(events: DataFrame, high_water: str = "high_water", ts: str = "ts_ms",
                       window_ms: int = HOUR_MS, slide_ms: int = MINUTE_MS,
                       allowed_ms: int = 30_000) -> DataFrame:
    """``product_id, user_id, lo, hi``: the window starts (in slides) of the
    sliding windows an event still counts in on arrival.

    An event in slide ``k`` belongs to the windows starting at ``k - n + 1``
    to ``k``; those ending at or before ``high_water - allowed_ms`` had
    closed, which removes a prefix of that run.  Events with no open window
    are dropped."""
    n = _check_multiple(window_ms, slide_ms)
    k = floor_div(ts, slide_ms)
    first_open = floor_div(F.col(high_water) - F.lit(window_ms + allowed_ms), slide_ms) + 1
    lo = F.when(F.col(high_water).isNull(), k - (n - 1)).otherwise(
        F.greatest(k - (n - 1), first_open))
    return (events.select("product_id", "user_id", lo.alias("lo"), k.alias("hi"))
            .where(F.col("lo") <= F.col("hi")))
