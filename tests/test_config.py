"""Configuration checks and staging order on hand-made configuration rows."""

from __future__ import annotations

import pytest

from feedkit.operators import audit
from feedkit.spec import Feed

CM = "import_name string, target_table string, target_column string, target_type string, rgx_check_name string, lookup_table string, value_path string, column_order int"
RT = "import_name string, target_table string, routing_key string, routing_key_path string"


def test_dependency_levels_and_cycles(spark):
    routes = spark.createDataFrame(
        [("f", t, None, None) for t in ["s.a", "s.b", "s.c", "s.x", "s.y", "s.z"]], RT
    )
    maps = spark.createDataFrame(
        [
            ("f", "s.b", "k", "int4", None, "s.a", "c0", 1),
            ("f", "s.c", "k", "int4", None, "s.b", "c0", 1),
            ("f", "s.c", "j", "int4", None, "s.a", "c0", 2),
            ("f", "s.a", "k", "int4", None, "s.a", "c0", 1),
            ("f", "s.x", "k", "int4", None, "s.y", "c0", 1),
            ("f", "s.y", "k", "int4", None, "s.x", "c0", 1),
            ("f", "s.z", "k", "int4", None, "s.x", "c0", 1),
        ],
        CM,
    )
    got = {r["target_table"]: r["level"] for r in audit.lookup_dependency_order(maps, routes).collect()}
    assert got == {"s.a": 0, "s.b": 1, "s.c": 2, "s.x": None, "s.y": None, "s.z": None}


def test_config_problems(spark):
    feeds = spark.createDataFrame([("f",)], "import_name string")
    routes = spark.createDataFrame([("f", "s.a", None, None), ("f", "nodot", "K", None), ("g", "s.g", None, None)], RT)
    maps = spark.createDataFrame(
        [
            ("f", "s.a", "p", "int4", "missing_rule", None, "c0", 1),
            ("f", "s.a", "q", "money", None, None, "c0", 2),
            ("f", "s.a", "r", "text", None, "s.g", "c0", 3),
            ("f", "s.none", "s", "text", None, None, "c0", 1),
        ],
        CM,
    )
    rules = spark.createDataFrame([("ok", "^[0-9]$"), ("px", "^[[:upper:]]$")], "rgx_check_name string, check_expression string")
    got = {tuple(r) for r in audit.config_problems(feeds, routes, maps, rules).collect()}
    assert got == {
        ("rule", "px", "posix_class"),
        ("column_map", "s.a.p", "unknown_rule"),
        ("column_map", "s.a.q", "unsupported_type"),
        ("column_map", "s.a.r", "lookup_not_sibling"),
        ("column_map", "s.none.s", "no_route"),
        ("route", "nodot", "unqualified_target"),
        ("route", "nodot", "key_without_path"),
        ("route", "s.g", "unknown_feed"),
    }


@pytest.mark.parametrize(
    ("steps", "pattern"),
    [
        (None, None),
        (" ", None),
        ("grep -v '^#' raw > t && mv t raw", "^#"),
        ("grep -v '^#; a && b' raw > t; mv t raw\ngrep -v -E '^$' raw > t && mv t raw", "(?:^#; a && b)|(?:^$)"),
    ],
)
def test_pre_import_line_filters(steps, pattern):
    assert Feed("f", pre_import_steps=steps).drop_line_pattern == pattern


@pytest.mark.parametrize("steps", ["dos2unix raw", "grep -v '^#' raw | sort > t", "grep '^#' raw > t", "grep -v '^#' raw > t && rm raw"])
def test_unknown_pre_import_steps_are_refused(steps):
    with pytest.raises(ValueError, match="feed f declares unknown pre-import steps"):
        _ = Feed("f", pre_import_steps=steps).drop_line_pattern
