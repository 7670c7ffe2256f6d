"""The trailing-hour revision feed checked against an exact record-by-record
replay in Python, on click messages built here (made up for the test):
disorder around the firing and lateness limits, a hot product, users that
come back, invalid and replayed messages."""

import collections
import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from roadpulse.plans import pipelines

EPOCH = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def _messages(seed=11, n=3000):
    rnd = random.Random(seed)
    rows = []
    arrival_ms = 0
    for off in range(n):
        arrival_ms += rnd.randrange(0, 900)
        # Most clicks are a little behind arrival; some are 5 to 15 s behind,
        # around the firing (5 s) and drop (10 s) limits after a minute ends.
        delay = rnd.choice([0, 200, 800, 2_000]) if rnd.random() < 0.7 else rnd.randrange(4_000, 16_000)
        product = "hot" if rnd.random() < 0.4 else rnd.choice(["p1", "p2", "p3"])
        msg = {"userId": f"u{rnd.randrange(0, 25)}", "productId": product,
               "eventTime": arrival_ms - delay, "extra": 1}
        if rnd.random() < 0.03:
            msg["userId"] = None
        if rnd.random() < 0.02:
            del msg["productId"]
        ts = EPOCH + dt.timedelta(milliseconds=arrival_ms)
        rows.append((off % 3, off, ts, json.dumps(msg).encode()))
    # Replayed copies of some messages.
    rows += [rows[i] for i in range(0, n, 97)]
    return rows


def _write(rows, base_dir):
    table = pa.table({
        "kafka_partition": pa.array([r[0] for r in rows], pa.int32()),
        "kafka_offset": pa.array([r[1] for r in rows], pa.int64()),
        "kafka_ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "value": pa.array([r[3] for r in rows], pa.binary()),
    })
    pq.write_table(table, os.path.join(base_dir, "click_messages.parquet"))


def _expected(rows, fire_ms=5_000, allowed_ms=10_000):
    unique = {(r[0], r[1]): r for r in rows}.values()
    clicks = []
    for part, off, ts, value in sorted(unique, key=lambda r: (r[2], r[0], r[1])):
        m = json.loads(value)
        if m.get("userId") is None or m.get("productId") is None:
            continue
        clicks.append((m["productId"], m["userId"], m["eventTime"]))
    high = None
    kept = []
    for p, u, t in clicks:
        end = (t // 60_000 + 1) * 60_000
        if high is None or end + allowed_ms > high:
            kept.append((p, u, t // 60_000, high is not None and end + fire_ms <= high))
        high = t if high is None else max(high, t)
    users = collections.defaultdict(set)
    on_time = collections.defaultdict(set)
    for p, u, b, rev in kept:
        users[(p, b)].add(u)
        if not rev:
            on_time[(p, b)].add(u)

    def window(p, b, mine):
        s = set(mine)
        for i in range(1, 60):
            s |= users.get((p, b - i), set())
        return s

    out = {}
    for (p, b), us in on_time.items():
        out[(p, (b + 1) * 60_000, 0)] = len(window(p, b, us))
    current, count = {}, collections.Counter()
    for p, u, b, rev in kept:
        if not rev:
            continue
        key = (p, b)
        current.setdefault(key, window(p, b, on_time.get(key, set())))
        current[key].add(u)
        number = count[key] + (1 if key in on_time else 0)
        count[key] += 1
        out[(p, (b + 1) * 60_000, number)] = len(current[key])
    return out


def test_revision_feed_matches_exact_replay(spark, scratch):
    _check_feed(spark, scratch)


def _check_feed(spark, scratch):
    rows = _messages()
    _write(rows, scratch)
    want = _expected(rows)
    feed = pipelines.product_uv_revision_feed(spark, scratch)
    assert feed.columns == ["product_id", "window_start", "window_end", "uv_count", "revision",
                            "key", "value"]
    got = feed.collect()
    assert sum(1 for k in want if k[2] > 0) > 20, "the stream must hold revisions"
    keys = [(r.product_id, r.window_end, r.revision) for r in got]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(want)
    for r in got:
        assert r.window_start == r.window_end - 3_600_000
        exact = want[(r.product_id, r.window_end, r.revision)]
        assert abs(r.uv_count - exact) <= max(1, 0.025 * exact), r
        assert r.key == r.product_id
        assert json.loads(r.value) == {"productId": r.product_id, "uvCount": r.uv_count,
                                       "windowEnd": r.window_end, "windowStart": r.window_start}


def test_last_revision_is_the_bucketed_row(spark, scratch):
    rows = _messages(seed=5, n=900)
    _write(rows, scratch)
    feed = pipelines.product_uv_revision_feed(spark, scratch).collect()
    last = {}
    for r in feed:
        k = (r.product_id, r.window_end)
        if k not in last or r.revision > last[k][0]:
            last[k] = (r.revision, r.uv_count)
    final = {(r.product_id, r.window_end): r.uv_count
             for r in pipelines.product_uv_bucketed_job(spark, scratch).collect()}
    assert set(last) == set(final)
    for k, (_, uv) in last.items():
        assert abs(uv - final[k]) <= max(1, 0.025 * final[k]), k
