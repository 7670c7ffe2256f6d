"""The products of the hour, recounted click by click, and long runs of one user's events."""

import random
from collections import defaultdict

import pytest

from roadpulse.operators import journeys
from roadpulse.plans import journey_reports, topic_jobs
from roadpulse.sources.tables import CLICK_MESSAGES, SALE_CLICK_MESSAGES


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_hot_products_click_by_click(spark, data_root, data):
    base, clicks = f"{data_root}/{data}", []
    for i, topic in enumerate([CLICK_MESSAGES, SALE_CLICK_MESSAGES]):
        clicks += [((r.kafka_ts, i, r.kafka_partition, r.kafka_offset), r) for r in topic_jobs.click_messages(spark, base, topic).collect()]
    newest, users = None, defaultdict(lambda: defaultdict(set))
    for _, r in sorted(clicks, key=lambda c: c[0]):
        if r.user_id is None or r.product_id is None:
            continue
        end = r.event_time_ms // 60_000 * 60_000 + 60_000
        if newest is None or end + 10_000 > newest:
            for e in range(end, end + 3_600_000, 60_000):
                users[e][r.product_id].add(r.user_id)
        newest = r.event_time_ms if newest is None else max(newest, r.event_time_ms)
    want = {(e, i + 1): (e - 3_600_000, p, len(u)) for e, products in users.items()
            for i, (p, u) in enumerate(sorted(products.items(), key=lambda x: (-len(x[1]), x[0].encode()))[:10])}
    got = journey_reports.hot_products_job(spark, base).collect()
    assert len(got) == len(want)
    assert {(r.window_end, r.position): (r.window_start, r.product_id, r.uv) for r in got} == want


def test_visits_go_on_over_hours(spark):
    # Made-up events of one user: three hours without a long break, a break, and one more.
    minutes = [*range(0, 180, 20), 211]
    rows = [(i, "u", f"p{i % 2}" if i else None, m * 60_000, " Purchase " if i == 4 else "view") for i, m in enumerate(minutes)]
    events = spark.createDataFrame(rows, "event_id long, user_id string, product_id string, ts_ms long, event_type string")
    got = sorted(tuple(r) for r in journeys.user_visits(events).collect())
    assert got == [("u", 0, 9_600_000, 9, "p1", 2, 1), ("u", 12_660_000, 12_660_000, 1, "p1", 1, 0)]
    assert journeys.user_visits(events.where("false")).count() == 0


@pytest.mark.parametrize("gap_ms", [0, 7, 1_000])
def test_visits_event_by_event(spark, gap_ms):
    rnd = random.Random(gap_ms)
    # Made-up events; some have the same time, no product or no user.
    rows = [(i, rnd.choice(["u", "u", "v", None]), rnd.choice(["p", "q", "r", None]), rnd.randrange(-900, 900) * (1 + gap_ms // 9), rnd.choice(["view", " PURCHASE", None]))
            for i in range(400)]
    want = []
    for user in "uv":
        visits = []
        for e in sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[0])):
            if not visits or e[3] - visits[-1][-1][3] > gap_ms:
                visits.append([])
            visits[-1].append(e)
        for v in visits:
            products = [e[2] for e in v if e[2]]
            want.append((user, v[0][3], v[-1][3], len(v), products[0] if products else None, len(set(products)), sum(e[4] == " PURCHASE" for e in v)))
    events = spark.createDataFrame(rows, "event_id long, user_id string, product_id string, ts_ms long, event_type string")
    assert sorted(tuple(r) for r in journeys.user_visits(events, gap_ms).collect()) == sorted(want)
