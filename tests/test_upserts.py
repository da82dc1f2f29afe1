"""Current tables: merges in turn equal one recomputation, and leave other buckets' files alone."""

from __future__ import annotations

import random

from feedkit.upserts import CurrentTable

SCHEMA = "code string, year int, value string, at int"


def table(spark, path) -> CurrentTable:
    return CurrentTable(spark, str(path), spark.createDataFrame([], SCHEMA).schema, ["code", "year"], ["at"], buckets=8)


def test_merges_in_turn_equal_one(spark, tmp_path):
    rng, current, newest = random.Random(4), table(spark, tmp_path), {}
    assert current.read().count() == 0
    for turn in range(3):
        # One key holds a third of all rows; loads arrive out of order.
        rows = [(rng.choice(["hot", None, f"c{rng.randint(0, 20)}"]), rng.choice([1, None]), f"v{turn}-{i}", rng.randint(0, 10**9)) for i in range(200)]
        for r in rows:
            newest[r[:2]] = max(newest.get(r[:2], r), r, key=lambda x: x[3])
        load = spark.createDataFrame(rows, SCHEMA)
        current.merge(load)
        assert {tuple(r) for r in current.read().collect()} == set(newest.values())
    current.merge(load)
    current.merge(load.limit(0))
    assert {tuple(r) for r in table(spark, tmp_path).read().collect()} == set(newest.values())


def test_other_buckets_keep_their_files(spark, tmp_path):
    current = table(spark, tmp_path)
    current.merge(spark.createDataFrame([(f"c{i}", 1, "old", 1) for i in range(50)], SCHEMA))
    before = current.folders()
    current.merge(spark.createDataFrame([("c7", 1, "new", 2), ("c7", 1, "older", 0)], SCHEMA))
    after = current.folders()
    assert sum(before[b] != after[b] for b in before) == 1 and len(before) == 8
    assert {r["code"] for r in current.read().where("value = 'new'").collect()} == {"c7"} and current.read().count() == 50


def test_an_unfinished_merge_changes_nothing(spark, tmp_path):
    current = table(spark, tmp_path)
    current.merge(spark.createDataFrame([("a", 1, "old", 1)], SCHEMA))
    bucket = next(iter(current.folders()))
    # Rows of a merge that stopped before its commit.
    spark.createDataFrame([("a", 1, "lost", 9)], SCHEMA).write.parquet(f"{tmp_path}/rows/load-stopped/bucket={bucket}")
    assert [r["value"] for r in current.read().collect()] == ["old"]
