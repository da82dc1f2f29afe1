"""Cleaning, routing, casts, reports, publishing and run-log rules on small inputs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from feedkit.functions.text import clean_value, only_json, slice_chars
from feedkit.functions.types import cast_text, resolve_type
from feedkit.operators import audit, publish, validate
from feedkit.operators.staging import FeedImport
from feedkit.spec import ColumnMap, Feed, FeedConfig, Route


def test_slice_and_clean(spark):
    df = spark.createDataFrame([("Köln",), ("  NA  ",), ("",), ("\tx\t",), (None,)], "v string")
    got = df.select(
        slice_chars(F.col("v"), 2, 2).alias("s"),
        slice_chars(F.col("v"), 9, None).alias("past"),
        clean_value(F.col("v"), "NA").alias("na"),
        clean_value(F.col("v"), "").alias("empty"),
    ).collect()
    assert got[0]["s"] == "öl" and got[0]["past"] == ""
    assert got[1]["na"] is None and got[2]["na"] == "" and got[2]["empty"] is None
    assert got[3]["na"] == "\tx\t"
    assert got[4]["na"] is None


def test_casts(spark):
    df = spark.createDataFrame([("1.5",), ("1.555",), ("abcdef",), ("20251341",), ("20250131",), ("2025-03-07T01:00:00+01:00",), (None,)], "v string")
    rows = df.select(
        cast_text(F.col("v"), "int4")[1].alias("int_ok"),
        cast_text(F.col("v"), "numeric")[0].alias("num"),
        cast_text(F.col("v"), "numeric(4,2)")[0].alias("n42"),
        cast_text(F.col("v"), "varchar(3)")[0].alias("v3"),
        cast_text(F.col("v"), "date")[0].alias("d"),
        cast_text(F.col("v"), "timestamptz")[0].alias("ts"),
    ).collect()
    assert rows[0]["int_ok"] is False
    assert rows[1]["num"] == Decimal("1.555") and rows[1]["n42"] == Decimal("1.56")
    assert rows[2]["v3"] == "abc"
    assert rows[3]["d"] is None and rows[4]["d"] == date(2025, 1, 31)
    assert rows[5]["ts"] == datetime(2025, 3, 7, 0, 0)
    assert rows[6]["int_ok"] is True
    assert resolve_type(" INT4 ").spark_type == "int"
    assert resolve_type("numeric(39,2)").supported is False
    assert resolve_type("char(2)").max_chars == 2


def _small_import(spark, lines, files):
    feed = Feed("f", delimiter="|", has_headers=True, null_value="NA")
    config = FeedConfig(
        feeds={"f": feed},
        routes=(
            Route("f", "s.parent", "P", "`kind`"),
            Route("f", "s.child", "C", "`kind`"),
        ),
        columns=(
            ColumnMap("f", "s.parent", "id", value_path="`id`", rgx_check_name="digits", target_type="int4"),
            ColumnMap("f", "s.parent", "flag", value_path="`flag`"),
            ColumnMap("f", "s.child", "id", value_path="`id`", lookup_table="s.parent", lookup_column="id",
                      lookup_filter="flag <> 'X'", target_type="int4"),
        ),
        rules={"digits": "^[0-9]+$"},
    )
    ldf = spark.createDataFrame(
        [(fid, i + 1, bytearray(b), "f") for fid, ls in lines.items() for i, b in enumerate(ls)],
        "file_id bigint, line_no int, raw binary, import_name string",
    )
    fdf = spark.createDataFrame(files, "file_id bigint, task_id bigint")
    return FeedImport(spark, config, ldf, fdf)


def test_reports_lookup_and_publish(spark):
    # Made-up files: task 10 has a bad id and an orphan; task 11 is clean; file 3 is ragged.
    lines = {
        1: [b"id|kind|flag", b"007|P|A", b"7|C|A", b"x1|P|X", b"x1|C|A", b"8|C|NA", b"9|c|A"],
        2: [b"kind|id|flag", b"P|5|A", b"C|5|A"],
        3: [b"id|kind|flag", b"1|P"],
    }
    imp = _small_import(spark, lines, [(1, 10), (2, 11), (3, 12)])
    status = {r["file_id"]: r["ok"] for r in imp.file_status(imp.config.feeds["f"]).collect()}
    assert status == {1: True, 2: True, 3: False}
    rx = sorted(tuple(r) for r in validate.regex_report(imp).collect())
    assert rx == [(10, "s.parent", "id", "x1", 1)]
    lk = sorted((r["task_id"], r["value"]) for r in validate.lookup_report(imp).collect())
    assert lk == [(10, "7"), (10, "8")]
    lkf = sorted((r["task_id"], r["value"]) for r in validate.lookup_report(imp, filtered=True).collect())
    assert lkf == [(10, "7"), (10, "8"), (10, "x1")]
    verdicts = {r["task_id"]: r["passed"] for r in publish.task_verdicts(imp, "s.parent").collect()}
    assert verdicts == {10: False, 11: True}
    gens = publish.recreate_generations(imp, "s.parent").collect()
    assert {(r["generation"], r["task_id"], r["id"]) for r in gens} == {("current", 11, 5)}
    gate = {r["task_id"]: r["verdict"] for r in validate.quality_gate(imp).collect()}
    assert gate == {10: "error", 11: "publish"}


def test_role_closure_ends_on_cycles(spark):
    edges = spark.createDataFrame(
        [("u", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("b", "d"), ("d", "d"), ("u", "a"), ("x", "X")],
        "member_name string, role_name string",
    )
    got = {(r["principal"], r["role"]) for r in audit.role_closure(edges).collect()}
    assert ("u", "c") in got and ("u", "d") in got and ("c", "b") in got
    assert ("x", "x") in got and ("x", "X") in got and ("X", "X") not in got
    assert len([p for p in got if p[0] == "u"]) == 5


def test_active_tasks_and_due_sources(spark):
    log = spark.createDataFrame(
        [(1, None), (2, "completed"), (3, "completed "), (4, "Error: timeout"), (5, "errored"), (6, "error: x")],
        "task_id bigint, status string",
    )
    got = {r["task_id"]: r["active"] for r in audit.active_tasks(log).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: False, 6: False}
    feeds = spark.createDataFrame(
        [("a", 1, 0, date(2026, 5, 31), True), ("b", 0, 86400, date(2026, 6, 30), True), ("c", None, None, date(2026, 1, 1), True),
         ("d", 0, 3600, None, True), ("e", 0, 1, date(2020, 1, 1), False)],
        "import_name string, interval_months int, interval_seconds bigint, last_update date, automate boolean",
    )
    due = {r["import_name"]: r["due_at"] for r in audit.due_sources(feeds, "2026-07-01 00:00:00").collect()}
    assert due == {"a": datetime(2026, 6, 30, 0, 0), "b": datetime(2026, 7, 1, 0, 0)}


def test_headers_are_matched_to_the_letter_case(spark):
    # Made-up files: file 2 heads its key as ID, and file 3 holds both spellings, which no header may.
    lines = {1: [b"id|kind|flag", b"7|P|A"], 2: [b"ID|kind|flag", b"8|P|A"], 3: [b"id|kind|flag|ID", b"7|P|A|9"]}
    imp = _small_import(spark, lines, [(1, 10), (2, 11), (3, 12)])
    status = {r["file_id"]: r["ok"] for r in imp.file_status(imp.config.feeds["f"]).collect()}
    assert status == {1: True, 2: False, 3: False}
    assert [(r["task_id"], r["id"]) for r in imp.staged("s.parent").collect()] == [(10, "7")]


def test_quarantined_records_name_their_task_with_and_without_a_lookup_hit(spark):
    lines = {1: [b"id|kind|flag", b"7|P|A", b"7|C|A", b"x1|C|A", b"8|C|A"]}
    found = validate.quarantine(_small_import(spark, lines, [(1, 10)])).collect()
    assert {(r["task_id"], r["record_no"], r["target_table"]): list(r["reasons"]) for r in found} == {
        (10, 3, "s.child"): ["cast:id", "lookup:id"],
        (10, 4, "s.child"): ["lookup:id"],
    }


def test_a_final_line_break_is_no_digit(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "v string")
    for declared in ("int4", "numeric(4,1)"):
        assert [r["ok"] for r in df.select(cast_text(F.col("v"), declared)[1].alias("ok")).collect()] == [False, True]


def test_only_whole_json_values_count_as_json(spark):
    texts = ['{"a": 1}', '{"a": 1} junk', "{'a': 1}", '{"a": 1}}', '{"a"', '{"a": 1}, {"a": 2}', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(only_json(F.col("v")).alias("v"))
    assert [r["v"] for r in df.collect()] == [texts[0], *[None] * 7]
