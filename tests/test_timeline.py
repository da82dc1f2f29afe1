"""As-of joins and silent periods against a plain search."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from feedkit.operators import timeline

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_as_of_equals_a_search_of_all_events(spark):
    rng = random.Random(6)
    moment = lambda: rng.choice([None, *[START + timedelta(hours=6 * rng.randint(0, 60))] * 12])
    # One busy meter holds most rows; the other names differ in case only.
    meter = lambda: rng.choice(["busy"] * 8 + ["m", "M", None])
    rows = [(i // 2, meter(), moment(), "row") for i in range(400)]
    events = [(i, meter(), moment(), rng.choice(["on", "off", None])) for i in range(150)]
    left = spark.createDataFrame(rows, "id int, meter string, ts timestamp, event string")
    right = spark.createDataFrame(events, "no int, meter string, ts timestamp, state string")
    want = []
    for i, m, t, _ in rows:
        known = [(e[2], e[0], e) for e in events if m is not None and t is not None and e[1] == m and e[2] is not None and e[2] <= t]
        want.append((i, str(m), str(t), max(known)[2][0] if known else -1))
    renamed = left.withColumnRenamed("event", "kind")
    for seconds in (timeline.DAY_SECONDS, 3600 * 24 * 90):
        found = timeline.as_of(renamed, right, ["meter"], "ts", ["no"], slice_seconds=seconds).collect()
        got = [(r["id"], str(r["meter"]), str(r["ts"] and r["ts"].astimezone(timezone.utc)), r["event"]["no"] if r["event"] else -1) for r in found]
        assert sorted(got) == sorted(want)
    assert timeline.as_of(renamed, right.limit(0), ["meter"], "ts", ["no"]).where("event is not null").count() == 0


def test_silent_periods(spark):
    day = lambda n: date(2025, 1, 1) + timedelta(days=n)
    seen = {"a": [0, 0, 31, 61], "b": [5], "c": [60], "d": [32, 62]}
    days = spark.createDataFrame([(m, day(n)) for m, ns in seen.items() for n in ns], "meter string, day date")
    assert sorted(tuple(r) for r in timeline.silent_periods(days, "meter", 30).collect()) == [
        ("a", day(1), day(30), 30, True),
        ("b", day(6), day(62), 57, False),
    ]
    assert timeline.silent_periods(days.limit(0), "meter", 30).count() == 0
