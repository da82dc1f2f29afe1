"""Feed specifications: sources, routes, column maps and regex rules.

Specs are small configuration tables (a few rows per feed and target).  They
are read once on the driver and turned into Spark ``Column`` expressions, so
all data work stays inside Spark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

# The default delimiter (BEL, U+0007) never occurs in text, so every line is
# one field named c0; fixed-width and JSON-lines feeds rely on it.
WHOLE_LINE_DELIMITER = "\x07"

# Declared source encodings and the Java charset each one names.
CHARSETS = {
    "UTF8": "UTF-8",
    "UTF-8": "UTF-8",
    "LATIN1": "ISO-8859-1",
    "ISO-8859-1": "ISO-8859-1",
    "ISO88591": "ISO-8859-1",
    "WIN1252": "windows-1252",
    "WINDOWS-1252": "windows-1252",
    "CP1252": "windows-1252",
}

# Pre-import steps: grep -v 'REGEX' FILE > OTHER drops matching lines, mv OTHER FILE puts the result in place.
_GREP_DROP = re.compile(r"""grep\s+-v\s+(?:-E\s+)?'([^']*)'(?:\s+[^\s;&|>]+)*(?:\s*>\s*[^\s;&|>]+)?""")
_MOVE = re.compile(r"mv\s+[^\s;&|>]+\s+[^\s;&|>]+")
_BETWEEN_STEPS = re.compile(r"(?:\s|;|&&)*")


@dataclass(frozen=True)
class Feed:
    """One named feed: where it comes from and how its text is parsed."""

    import_name: str
    delimiter: str = WHOLE_LINE_DELIMITER
    has_headers: bool = False
    source_encoding: str = "UTF8"
    null_value: str = ""
    pre_import_steps: str | None = None
    interval_months: int | None = None
    interval_seconds: int | None = None
    last_update: date | None = None
    automate: bool = False
    target_host: str = "localhost"
    target_port: int = 5432
    target_database: str = "postgres"
    maintainer_user: str | None = None
    maintainer_role: str | None = None

    @property
    def whole_line(self) -> bool:
        return self.delimiter == WHOLE_LINE_DELIMITER

    @property
    def charset(self) -> str:
        key = (self.source_encoding or "UTF8").strip().upper()
        if key not in CHARSETS:
            raise ValueError(f"feed {self.import_name}: unsupported encoding {self.source_encoding!r}")
        return CHARSETS[key]

    @property
    def drop_line_pattern(self) -> str | None:
        """Regex of lines that the pre-import steps remove; other steps than line filters are refused."""
        steps = self.pre_import_steps or ""
        if not _BETWEEN_STEPS.fullmatch(_MOVE.sub("", _GREP_DROP.sub("", steps))):
            raise ValueError(f"feed {self.import_name} declares unknown pre-import steps: {steps!r}")
        patterns = _GREP_DROP.findall(steps)
        return "|".join(f"(?:{p})" for p in patterns) if len(patterns) > 1 else next(iter(patterns), None)

    @property
    def jdbc_url(self) -> str:
        return f"jdbc:postgresql://{self.target_host}:{self.target_port}/{self.target_database}"


@dataclass(frozen=True)
class Route:
    """A target table fed by a feed, with an optional routing key test."""

    import_name: str
    target_table: str
    routing_key: str | None = None
    routing_key_path: str | None = None
    routing_key_from: int = 1
    routing_key_length: int | None = None


@dataclass(frozen=True)
class ColumnMap:
    """How one target column is cut out of the raw fields and checked."""

    import_name: str
    target_table: str
    target_column: str
    value_path: str = "c0"
    value_from: int = 1
    value_length: int | None = None
    null_value: str | None = None
    target_type: str = "varchar"
    rgx_check_name: str | None = None
    lookup_table: str | None = None
    lookup_column: str | None = None
    lookup_filter: str | None = None
    row_filter: str | None = None
    column_order: int | None = None


@dataclass(frozen=True)
class FeedConfig:
    """All feeds, routes, column maps and regex rules of a landing zone."""

    feeds: dict[str, Feed]
    routes: tuple[Route, ...]
    columns: tuple[ColumnMap, ...]
    rules: dict[str, str | None] = field(default_factory=dict)

    def routes_of(self, import_name: str) -> list[Route]:
        return sorted((r for r in self.routes if r.import_name == import_name), key=lambda r: r.target_table)

    def only(self, import_name: str) -> FeedConfig:
        """The configuration with one feed's routes, so that an import parses no other feed."""
        return replace(self, routes=tuple(self.routes_of(import_name)))

    def route_of(self, target_table: str) -> Route | None:
        for r in self.routes:
            if r.target_table == target_table:
                return r
        return None

    def columns_of(self, target_table: str) -> list[ColumnMap]:
        """A target's column maps in declared order: column_order (NULL last), then name."""
        cols = [c for c in self.columns if c.target_table == target_table]
        return sorted(
            cols,
            key=lambda c: (c.column_order is None, c.column_order if c.column_order is not None else 0, c.target_column),
        )

    def targets(self) -> list[str]:
        return sorted({r.target_table for r in self.routes})

    def data_feeds(self) -> list[Feed]:
        """Feeds that have at least one route."""
        names = {r.import_name for r in self.routes}
        return [f for n, f in sorted(self.feeds.items()) if n in names]

    def feed_of_target(self, target_table: str) -> Feed | None:
        r = self.route_of(target_table)
        return self.feeds.get(r.import_name) if r else None

    def rule(self, name: str | None) -> str | None:
        return self.rules.get(name) if name else None


def _rows(df: DataFrame) -> list[dict]:
    seen, out = set(), []
    for row in df.collect():
        d = row.asDict()
        key = tuple(sorted((k, repr(v)) for k, v in d.items()))
        if key not in seen:
            seen.add(key)
            out.append(d)
    return out


def _pick(d: dict, cls) -> dict:
    names = cls.__dataclass_fields__.keys()
    return {k: v for k, v in d.items() if k in names and v is not None}


def load_config(sources: DataFrame, routes: DataFrame, columns: DataFrame, rules: DataFrame | None = None) -> FeedConfig:
    """Read the four configuration tables into a FeedConfig."""
    feeds = {}
    for d in _rows(sources):
        if d.get("csv_delimiter") is None:
            d["csv_delimiter"] = WHOLE_LINE_DELIMITER
        d["delimiter"] = d.pop("csv_delimiter")
        feeds[d["import_name"]] = Feed(**_pick(d, Feed))
    route_list, seen_targets = [], set()
    for d in _rows(routes):
        if d["target_table"] in seen_targets:
            continue
        seen_targets.add(d["target_table"])
        route_list.append(Route(**_pick(d, Route)))
    col_list, seen_cols = [], set()
    for d in _rows(columns):
        key = (d["target_table"], d["target_column"])
        if key in seen_cols:
            continue
        seen_cols.add(key)
        col_list.append(ColumnMap(**_pick(d, ColumnMap)))
    rule_map = {}
    if rules is not None:
        for d in _rows(rules):
            rule_map[d["rgx_check_name"]] = d.get("check_expression")
    return FeedConfig(
        feeds=feeds,
        routes=tuple(sorted(route_list, key=lambda r: r.target_table)),
        columns=tuple(sorted(col_list, key=lambda c: (c.target_table, c.target_column))),
        rules=rule_map,
    )
