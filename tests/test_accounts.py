"""Keys, rolling summaries, changes between generations and accounts of records, against plain searches.

All files and readings here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from feedkit.operators import keys, publish
from feedkit.operators.staging import FeedImport
from feedkit.spec import ColumnMap, Feed, FeedConfig, Route


def test_smallest_keys_equal_all_subsets(spark):
    rng = random.Random(4)
    columns = ["a", "b,c", "d", "e", "f"]
    rows = []
    for i in range(500):
        half = rng.randint(0, 30)
        rows.append((i % 2, str(half), str(rng.randint(0, 40)), rng.choice("xyz"), None if i % 20 == 0 else str(i), None if i == 7 else str(i // 4)))
    rows += rows[:50]
    distinct = set(rows)
    usable = [c for c in range(5) if 100 * sum(r[c + 1] is None for r in distinct) <= len(distinct)]
    want: dict[tuple, int] = {}
    for size in range(1, 6):
        for s in combinations(usable, size):
            held = Counter((r[0], *(r[c + 1] for c in s)) for r in distinct)
            shared = sum(n for n in held.values() if n > 1)
            if 100 * shared <= len(distinct) and not any(set(k) <= set(s) for k in want):
                want[s] = shared
    df = spark.createDataFrame(rows, "task_id bigint, a string, `b,c` string, d string, e string, f string")
    found = keys.smallest_keys(df, columns)
    assert len(want) > 1 and 3 not in usable
    assert sorted(found) == sorted((sorted(columns[c] for c in s), len(distinct), n) for s, n in want.items())
    assert keys.smallest_keys(df.limit(0), columns) == []


CONFIG = FeedConfig(
    feeds={"f": Feed("f", delimiter=",", has_headers=True, null_value="-")},
    routes=(Route("f", "s.a", "A", "kind"), Route("f", "s.b", "B", "kind"), Route("f", "s.few", "A", "kind")),
    columns=(
        *(ColumnMap("f", t, c, value_path=c, target_type=kind) for t in ("s.a", "s.b") for c, kind in (("code", "text"), ("n", "int4"), ("note", "text"))),
        ColumnMap("f", "s.few", "n", value_path="n", target_type="text", row_filter="n > '5'"),
        ColumnMap("f", "s.few", "kind", value_path="note", target_type="text"),
    ),
    rules={},
)


def imported(spark, files: dict[int, str]) -> FeedImport:
    rows = [("f", i, n + 1, bytearray(line.encode())) for i, text in files.items() for n, line in enumerate(text.split("|"))]
    lines = spark.createDataFrame(rows, "import_name string, file_id bigint, line_no int, raw binary")
    return FeedImport(spark, CONFIG, lines, spark.createDataFrame([(i, i) for i in files], "file_id bigint, task_id bigint"))


HEAD = "kind,code,n,note|"


@pytest.mark.parametrize(
    ("files", "want"),
    [
        (
            {
                1: HEAD + "A,old,1,x",
                2: HEAD + "A,same,1,x|A,less,2,x|A,other,3,x|A,other,4,x|A,-,5,x",
                3: HEAD + "A,bad,no number,x",
                4: HEAD + "A,same,1,x|A,more,2,x|A,other,3,x|A,other,5,-|A,-,5,y",
            },
            {("less", "removed", ()), ("more", "added", ()), ("other", "changed", ("n", "note")), (None, "changed", ("note",))},
        ),
        ({1: HEAD + "A,one,1,x"}, {("one", "added", ())}),
        ({1: HEAD + "A,one,1,x", 2: HEAD + "B,two,1,x"}, {("one", "removed", ())}),
    ],
)
def test_changes_since_backup(spark, files, want):
    found = publish.changes_since_backup(imported(spark, files), "s.a", ["code"]).collect()
    assert {(r["code"], r["change"], tuple(r["changed_columns"])) for r in found} == want
    assert len(found) == len(want)
