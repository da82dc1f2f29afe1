"""Reports updated by a correction equal reports computed anew."""

from __future__ import annotations

import random

from feedkit.operators import upkeep, validate
from feedkit.operators.staging import FeedImport
from feedkit.spec import ColumnMap, Feed, FeedConfig, Route

CONFIG = FeedConfig(
    feeds={"f": Feed("f", delimiter=",", has_headers=True)},
    routes=(Route("f", "s.child"), Route("f", "s.parent")),
    columns=(
        ColumnMap("f", "s.child", "id", value_path="id", rgx_check_name="digits", lookup_table="s.parent", lookup_column="id", lookup_filter="kind <> 'x'"),
        ColumnMap("f", "s.child", "kind", value_path="kind", rgx_check_name="digits"),
        ColumnMap("f", "s.parent", "id", value_path="id"),
        ColumnMap("f", "s.parent", "kind", value_path="kind"),
    ),
    rules={"digits": "^[0-9]+$"},
)
TARGETS = ["s.child", "s.parent"]


def test_changes_added_to_the_old_report_give_the_new_one(spark):
    lines = [("f", i, n, bytearray(b"id,kind" if n == 1 else b"1,1")) for i in (1, 2) for n in (1, 2)]
    files = spark.createDataFrame([(1, 1), (2, 2)], "file_id bigint, task_id bigint")
    imp = FeedImport(spark, CONFIG, spark.createDataFrame(lines, "import_name string, file_id bigint, line_no int, raw binary"), files)
    rng = random.Random(8)
    value = lambda: rng.choice(["1", "2", "3", "a", "b ", None])
    schema = "task_id bigint, file_id bigint, record_no int, id string, kind string"
    states = []
    rows = {(t, t, n, target): (value(), rng.choice(["x", "y", None])) for t in (1, 2) for n in range(25) for target in TARGETS}
    for _ in range(3):
        frames = {t: spark.createDataFrame([(*k[:3], *v) for k, v in rows.items() if k[3] == t], schema) for t in TARGETS}
        states.append(imp.with_staged(frames))
        for key in rng.sample(sorted(rows), 12):
            rows[key] = (value(), rng.choice(["x", "y", None]))
        del rows[rng.choice(sorted(rows))]
    as_dict = lambda df: {tuple(r[c] for c in upkeep.ROW): r["n_rows"] for r in df.collect()}
    for before, after in zip(states, states[1:], strict=False):
        report = validate.validation_report(before, TARGETS)
        old, new = as_dict(report), as_dict(validate.validation_report(after, TARGETS))
        changes = {tuple(r[c] for c in upkeep.ROW): (r["n_before"], r["n_after"]) for r in upkeep.report_changes(before, after, report, TARGETS).collect()}
        assert changes == {k: (old.get(k, 0), new.get(k, 0)) for k in {*old, *new} if old.get(k, 0) != new.get(k, 0)}
        assert changes
    assert upkeep.report_changes(before, before, report, TARGETS).count() == 0
