"""The Spark import against the plain-Python model, over whole test tables."""

from __future__ import annotations

import pytest
from feedkit.operators.staging import FeedImport
from feedkit.spec import ColumnMap, Feed, FeedConfig, Route


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_records_of_each_feed_are_stored_without_a_sort(spark):
    # Writing a partitioned table would sort all rows of a task in memory first.
    feeds = {"a": Feed("a"), "b": Feed("b", delimiter=",")}
    config = FeedConfig(feeds=feeds, routes=(Route("a", "s.a"), Route("b", "s.b")), columns=(ColumnMap("a", "s.a", "v", value_path="c0"), ColumnMap("b", "s.b", "v", value_path="c1")), rules={})
    rows = [(1, 1, bytearray(b"x"), "a"), (2, 1, bytearray(b"y,z"), "b")]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, raw binary, import_name string")
    imp = FeedImport(spark, config, lines, spark.createDataFrame([(1, 1), (2, 2)], "file_id bigint, task_id bigint"))
    stored = imp.all_records()
    assert stored.inputFiles() and not any("import_name=" in f for f in stored.inputFiles())
    assert sorted((r["import_name"], *r["fields"]) for r in stored.collect()) == [("a", "x"), ("b", "y", "z")]
    assert [r["v"] for t in ("s.a", "s.b") for r in imp.staged(t).collect()] == ["x", "z"]


def test_checks_read_stored_text_instead_of_repeating_a_targets_expressions(spark):
    config = FeedConfig(
        feeds={"a": Feed("a")}, routes=(Route("a", "s.a"),), columns=(ColumnMap("a", "s.a", "v", value_path="get_json_object(c0, '$.v')", row_filter="v <> 'z'"),), rules={}
    )
    rows = [(1, n, bytearray(text), "a") for n, text in enumerate([b'{"v": " x "}', b'{"v": "y"}', b'{"v": "z"}'], 1)]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, raw binary, import_name string")
    imp = FeedImport(spark, config, lines, spark.createDataFrame([(1, 7)], "file_id bigint, task_id bigint"))
    assert imp.stage() == ["s.a"]
    assert sorted(map(tuple, imp.staged("s.a").collect())) == [(7, 1, 1, "x"), (7, 1, 2, "y")]
    read = imp.staged("s.a").where("v = 'x'").inputFiles()
    assert read and all("/staged/" in f for f in read)
