"""Suggested spellings and lookup candidates against brute force over all pairs."""

from __future__ import annotations

import random
from collections import Counter

from feedkit.operators import suggestions
from feedkit.operators.staging import FeedImport
from feedkit.spec import ColumnMap, Feed, FeedConfig, Route


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(12)

    def slip(text: str) -> str:
        at = rng.randint(0, len(text))
        return text[:at] + rng.choice(["", "x", "ü", "😀"]) + text[at + rng.randint(0, 1) :]

    # Lengths around the one where the way of searching changes, and very short ones.
    valid = ["", "a", "ab", *("".join(rng.choices("abü ", k=k)) for k in [3, 5, 8, *range(17, 27), 60, 300] for _ in range(6))]
    asked = {slip(slip(slip(v) if rng.random() < 0.4 else v)) for v in valid} - set(valid)
    offenders = spark.createDataFrame([(1, v, 3) for v in asked] + [(2, "abc", 1)], "task int, value string, n int")
    known = spark.createDataFrame([(1, v) for v in [*valid, *valid]] + [(3, "abc")], "task int, value string")
    want = set()
    for v in asked:
        away = {w: edits(v, w) for w in valid}
        want |= {(1, v, 3, w, n) for w, n in away.items() if n == min(away.values()) <= 2}
    assert len(want) > 60
    assert sorted(map(tuple, suggestions.nearest_values(offenders, known, ["task"]).collect())) == sorted(want)


def test_lookups_are_found_by_their_values(spark):
    targets = {"s.a": ["x", "y"], "s.b": ["x", "z"]}
    config = FeedConfig(
        feeds={"f": Feed("f", delimiter=",", has_headers=True)},
        routes=tuple(Route("f", t) for t in targets),
        columns=tuple(ColumnMap("f", t, c, value_path=c, lookup_table="s.b" if (t, c) == ("s.a", "y") else None, lookup_column="z") for t, cs in targets.items() for c in cs),
    )
    lines = spark.createDataFrame([("f", 1, 1, bytearray(b"x,y,z")), ("f", 1, 2, bytearray(b"1,1,1"))], "import_name string, file_id bigint, line_no int, raw binary")
    rng = random.Random(3)
    rows = {t: [(k % 2, k % 2, k, *(rng.choice("1234" if c == "z" else "12") for c in cs)) for k in range(60)] + [(1, 1, 99, None, "9")] for t, cs in targets.items()}
    imp = FeedImport(spark, config, lines, spark.createDataFrame([(1, 1)], "file_id bigint, task_id bigint")).with_staged(
        {t: spark.createDataFrame(rows[t], f"task_id bigint, file_id bigint, record_no int, {cs[0]} string, {cs[1]} string") for t, cs in targets.items()}
    )
    values = {(t, c): Counter((r[0], r[3 + i]) for r in rows[t] if r[3 + i] is not None) for t, cs in targets.items() for i, c in enumerate(cs)}
    want = []
    for child, held in values.items():
        for parent, others in values.items():
            found = sum(n for v, n in held.items() if v in others)
            if child[0] != parent[0] and 100 * found >= 95 * held.total():
                want.append((*child, *parent, held.total(), found, (*child, *parent) == ("s.a", "y", "s.b", "z")))
    assert want and sorted(map(tuple, suggestions.discover_lookups(imp).collect())) == sorted(want)


def test_values_are_gathered_once_to_discover_lookups(spark, capsys):
    config = FeedConfig(
        feeds={"f": Feed("f")}, routes=(Route("f", "s.a"), Route("f", "s.b")), columns=tuple(ColumnMap("f", t, "x", value_path="c0") for t in ("s.a", "s.b")), rules={}
    )
    lines = spark.createDataFrame([("f", 1, 1, bytearray(b"1"))], "import_name string, file_id bigint, line_no int, raw binary")
    found = suggestions.discover_lookups(FeedImport(spark, config, lines, spark.createDataFrame([(1, 1)], "file_id bigint, task_id bigint")))
    found.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert found.count() == 2
