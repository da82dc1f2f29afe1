"""Import: route records to targets and stage their columns as text.

An import first writes three staged tables to the shared checkpoint folder:

* ``records``: every configured feed's lines parsed into records (quote-aware
  record assembly, field split), in a folder per feed so a target reads only
  its own feed, and writing needs no sort;
* ``headers``: line 1 of every delimited file, split into names;
* ``status``: per landed file whether it parses, and why not;
* ``staged``: the staged text of each target, once something asks for it.

Writing them cuts the lineage of the parse, so every target, report and
publish step reads the parsed records instead of parsing again, and a lost
executor does not force a re-parse.  Likewise a target's expressions run once
for each record: Spark would otherwise repeat them in every check and filter
that names their column.

For each feed, records of files that parse (every record as wide as line 1,
no quote left open, a header naming every mapped field) get their raw fields
as named columns: ``c0`` for whole-line feeds, ``c0, c1, ...`` for headerless
delimited feeds, and the header's names for headed feeds.  Route keys and
column values are the configured Spark SQL expressions over those columns,
sliced by characters, trimmed of spaces and mapped from the null token to
NULL.  Row filters run over the staged columns of their target.

The staged frame of a target is wide (one text column per target column);
``staged_long`` gives one row per staged value.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkit.functions.text import clean_value, only_json, slice_chars
from feedkit.session import checkpoint_dir
from feedkit.sources import records as R
from feedkit.sources import storage
from feedkit.spec import ColumnMap, Feed, FeedConfig, Route

KEY = ["task_id", "file_id", "record_no"]
TARGETS_AT_A_TIME = 6
_SEP = "\u0001"
# Names in a SQL expression, in back quotes or bare; names of fields by position.
_NAMES = re.compile(r"`((?:[^`]|``)+)`|(\w+)")
_POSITION = re.compile(r"c(?:0|[1-9][0-9]{0,8})")
# A whole line read as JSON, and any reading of it.
_JSON_READ = re.compile(r"get_json_object\(\s*`?c0`?\s*,", re.IGNORECASE)
_LINE = re.compile(r"\bc0\b")


def column_token(col: ColumnMap, feed: Feed) -> str | None:
    """The null token of a column: its own, else its feed's."""
    return col.null_value if col.null_value is not None else feed.null_value


def value_expr(col: ColumnMap, feed: Feed) -> Column:
    """Staged text of one column map, before row filters."""
    return clean_value(slice_chars(F.expr(col.value_path), col.value_from, col.value_length), column_token(col, feed))


def route_predicate(route: Route) -> Column | None:
    """Whether a record reaches the route's target; None means every record."""
    if route.routing_key is None or route.routing_key_path is None:
        return None
    key = slice_chars(F.expr(route.routing_key_path), route.routing_key_from, route.routing_key_length)
    return F.trim(key) == F.lit(route.routing_key)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class FeedImport:
    """Records, file checks and staged targets of every feed in a config.

    ``lines`` has ``file_id, line_no, raw, import_name``; ``files`` has
    ``file_id, task_id`` (one row per landed file).  With ``materialize``
    (the default) the parse is written once to the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, config: FeedConfig, lines: DataFrame, files: DataFrame, *, materialize: bool = True):
        self.spark = spark
        self.config = config
        self.lines = lines
        self.files = files.select("file_id", "task_id")
        self.materialize = materialize
        self._layouts: dict[str, list] | None = None
        self._memo: dict[tuple, DataFrame] = {}
        self._root: str | None = None

    # -- staged tables --------------------------------------------------------

    def _memoize(self, key: tuple, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _folder(self) -> str:
        if self._root is None:
            self._root = f"{checkpoint_dir(self.spark).rstrip('/')}/feedkit-import-{uuid.uuid4().hex[:12]}"
        return self._root

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a staged table to this import's folder and read it back."""
        return self._store_all(name, [df])[0]

    def _store_all(self, name: str, frames: list[DataFrame]) -> list[DataFrame]:
        """Like ``_store`` for the parts of a table, each in a folder of its own and side by side."""
        if not self.materialize:
            return frames
        paths = [f"{self._folder()}/{name}/{i}" for i in range(len(frames))]
        with ThreadPoolExecutor(max(1, len(frames))) as pool:
            list(pool.map(lambda df, path: df.write.mode("errorifexists").parquet(path), frames, paths))
        return [self.spark.read.schema(df.schema).parquet(path) for df, path in zip(frames, paths, strict=True)]

    def store_lines(self) -> None:
        """Store the lines themselves, for when finding them in their table takes longer than reading them.

        They may lie close together there, so they are dealt out evenly.
        """
        self.lines = self._store("lines", self.lines.repartition(self.spark.sparkContext.defaultParallelism, "file_id", "line_no"))

    def discard(self) -> None:
        """Remove the staged tables that this import wrote; its frames can't be read afterwards."""
        if self._root is not None:
            storage.remove_own(self.spark, self._root)
        self._root, self._layouts, self._memo = None, None, {}

    def under(self, config: FeedConfig) -> FeedImport:
        """The same files imported under other routes and column maps; unless a feed itself differs, nothing is parsed again."""
        other = FeedImport(self.spark, config, self.lines, self.files, materialize=self.materialize)
        if config.data_feeds() == self.config.data_feeds():
            other._memo = {("headers",): self.all_headers(), ("records",): self.all_records()}
        return other

    def with_staged(self, staged: dict[str, DataFrame]) -> FeedImport:
        """This import with other staged frames for some targets, such as corrected ones."""
        other = self.under(self.config)
        other._memo |= {("staged", target, True, False): rows for target, rows in staged.items()}
        return other

    @property
    def parse_feeds(self) -> list[Feed]:
        """Configured feeds that have routes."""
        return self.config.data_feeds()

    def feed_lines(self, feed: Feed) -> DataFrame:
        return self.lines.filter(F.col("import_name") == feed.import_name).select("file_id", "line_no", "raw")

    def all_headers(self) -> DataFrame:
        """Line 1 of every feed's files: ``import_name, file_id, header, width``.

        Whole-line feeds give ``[line 1]`` and width 1; their rows only show
        that the feed has landed files."""

        def build():
            parts = [
                R.header_lines(self.feed_lines(f), f).withColumn("import_name", F.lit(f.import_name))
                for f in self.parse_feeds
            ]
            if not parts:
                return self.spark.createDataFrame([], "file_id bigint, header array<string>, width int, import_name string")
            return self._store("headers", _union(parts))

        return self._memoize(("headers",), build)

    def all_records(self) -> DataFrame | None:
        """Parsed records of every feed, with ``import_name``; each feed's are stored by themselves."""

        def build():
            feeds = [f for f in self.parse_feeds if self.landed(f)]
            parsed = [R.feed_records(self.feed_lines(f), f) for f in feeds]
            # The only field of a whole line is its text, which needn't be stored twice.
            parts = self._store_all("records", [rows.drop("fields", "n_fields") if f.whole_line else rows for f, rows in zip(feeds, parsed, strict=True)])
            parts = [R.parse_records(rows, f) if f.whole_line else rows for f, rows in zip(feeds, parts, strict=True)]
            named = [rows.withColumn("import_name", F.lit(f.import_name)) for f, rows in zip(feeds, parts, strict=True)]
            return _union(named) if named else None

        return self._memoize(("records",), build)

    def records(self, feed: Feed) -> DataFrame:
        """Parsed records of a feed, every file, before any file check."""
        allr = self.all_records()
        if allr is None or not self.landed(feed):
            return R.feed_records(self.feed_lines(feed), feed).limit(0)
        return allr.filter(F.col("import_name") == feed.import_name).drop("import_name")

    def headers(self, feed: Feed) -> DataFrame:
        return self.all_headers().filter(F.col("import_name") == feed.import_name).drop("import_name")

    # -- layouts --------------------------------------------------------------

    def referenced_paths(self, feed: Feed) -> list[str]:
        exprs = [c.value_path for r in self.config.routes_of(feed.import_name) for c in self.config.columns_of(r.target_table)]
        exprs += [r.routing_key_path for r in self.config.routes_of(feed.import_name) if r.routing_key and r.routing_key_path]
        return sorted(set(exprs))

    def _resolves(self, names: list[str], exprs: list[str]) -> bool:
        """Whether a file with these column names has all that the expressions read, to the letter case."""
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        before = self.spark.conf.get("spark.sql.caseSensitive")
        self.spark.conf.set("spark.sql.caseSensitive", "true")
        try:
            self.spark.createDataFrame([], schema).select([F.expr(e) for e in exprs]).schema
        except AnalysisException:
            return False
        finally:
            self.spark.conf.set("spark.sql.caseSensitive", before)
        return True

    def mapped_names(self, feed: Feed) -> list[str]:
        """Names that the feed's expressions may read: every word and quoted name in them."""
        found = {quoted.replace("``", "`") or word for e in self.referenced_paths(feed) for quoted, word in _NAMES.findall(e)}
        return sorted(found)

    def _names_had(self, feed: Feed) -> Column:
        """Of the names that the expressions may read, those that a file has."""
        names = self.mapped_names(feed)
        if feed.whole_line:
            return F.array(F.lit("c0"))
        if feed.has_headers:
            return F.sort_array(F.array_distinct(F.filter("header", lambda n: n.isin(names))))
        positions = sorted(int(n[1:]) for n in names if _POSITION.fullmatch(n))
        had = F.filter(F.array(*map(F.lit, positions)).cast("array<int>"), lambda i: i < F.col("width"))
        return F.transform(had, lambda i: F.concat(F.lit("c"), i.cast("string")))

    def all_layouts(self) -> dict[str, list[tuple[tuple, bool]]]:
        """Per feed, the sets of mapped names that its files have, with whether the mappings resolve.

        Names that no expression reads are left out in Spark, so what reaches
        the driver depends on the configuration and not on how many different
        headers have landed.  Each set is checked by analysing the mapped
        expressions against an empty frame with these columns.
        """
        if self._layouts is None:
            out: dict[str, list] = {f.import_name: [] for f in self.parse_feeds}
            parts = [
                self.all_headers().filter(F.col("import_name") == f.import_name).select("import_name", self._names_had(f).alias("names"))
                for f in self.parse_feeds
            ]
            for r in _union(parts).distinct().collect() if parts else []:
                exprs = self.referenced_paths(self.config.feeds[r["import_name"]])
                out[r["import_name"]].append((tuple(r["names"]), self._resolves(r["names"], exprs)))
            self._layouts = out
        return self._layouts

    def layouts(self, feed: Feed) -> list[tuple[tuple, bool]]:
        return self.all_layouts().get(feed.import_name, [])

    def landed(self, feed: Feed) -> bool:
        """Whether the feed has any landed file, good or bad."""
        return bool(self.layouts(feed))

    def has_layouts(self, feed: Feed) -> bool:
        """Whether any landed file of the feed has a layout its mappings resolve in."""
        return any(ok for _, ok in self.layouts(feed))

    def raw_names(self, feed: Feed) -> list[str]:
        """Columns of the feed's good files that expressions may read."""
        return sorted({n for layout, ok in self.layouts(feed) if ok for n in layout})

    def line_text(self, feed: Feed, text: Column) -> Column:
        """A whole line as expressions read it: where all of them read JSON, a line that isn't one JSON value is NULL."""
        exprs = self.referenced_paths(feed)
        reads_json = exprs and all(_JSON_READ.search(e) and not _LINE.search(_JSON_READ.sub("", e)) for e in exprs)
        return only_json(text) if reads_json else text

    # -- file checks ----------------------------------------------------------

    def all_status(self) -> DataFrame | None:
        """Per landed file of every delimited feed: ``import_name, file_id, task_id, problem, header, width, ok``."""

        def build():
            parts = [
                self._file_status(f).withColumn("import_name", F.lit(f.import_name))
                for f in self.parse_feeds
                if not f.whole_line and self.landed(f)
            ]
            return self._store("status", _union(parts)) if parts else None

        return self._memoize(("status",), build)

    def file_status(self, feed: Feed) -> DataFrame:
        """One row per landed file of the feed: ``file_id, task_id, ok, problem`` (and header, width)."""
        if feed.whole_line:
            present = self.feed_lines(feed).select("file_id").distinct()
            return self.files.join(present, "file_id").select(
                "file_id", "task_id", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("problem")
            )
        status = self.all_status()
        if status is None or not self.landed(feed):
            return self.spark.createDataFrame(
                [], "file_id bigint, task_id bigint, problem string, header array<string>, width int, ok boolean"
            )
        return status.filter(F.col("import_name") == feed.import_name).drop("import_name")

    def _file_status(self, feed: Feed) -> DataFrame:
        """A file fails when a record's field count differs from line 1's, a quoted
        field is left open at its end, or line 1 does not name every mapped field."""
        stats = self.records(feed).groupBy("file_id").agg(
            F.min("n_fields").alias("min_fields"),
            F.max("n_fields").alias("max_fields"),
            F.max("open_end").alias("open_end"),
        )
        good = [k for k, ok in self.layouts(feed) if ok]
        layout_ok = F.array_join(self._names_had(feed), _SEP).isin([_SEP.join(k) for k in good])
        if feed.has_headers:
            layout_ok = layout_ok & ~R.header_rejected(F.col("header"))
        problem = (
            F.when(F.col("open_end"), F.lit("unterminated quoted field"))
            .when((F.col("min_fields") != F.col("width")) | (F.col("max_fields") != F.col("width")), F.lit("ragged record"))
            .when(~layout_ok, F.lit("header lacks a mapped field"))
        )
        return (
            self.files.join(self.headers(feed), "file_id")
            .join(stats, "file_id")
            .select("file_id", "task_id", problem.alias("problem"), "header", "width")
            .withColumn("ok", F.col("problem").isNull())
        )

    # -- raw columns ----------------------------------------------------------

    def raw_table(self, feed: Feed) -> DataFrame:
        """Records of the feed's good files with their raw fields as named columns.

        Columns: ``task_id, file_id, record_no, first_line_no`` and the raw names.
        """
        return self._memoize(("raw", feed.import_name), lambda: self._raw_table(feed))

    def _raw_table(self, feed: Feed) -> DataFrame:
        recs = self.records(feed)
        if feed.whole_line:
            joined = recs.join(self.files, "file_id")
            return joined.select(
                "task_id", "file_id", F.col("rec_idx").alias("record_no"), "first_line_no", self.line_text(feed, F.col("text")).alias("c0")
            )
        status = self.file_status(feed).filter("ok").select("file_id", "task_id", "header")
        joined = recs.join(status, "file_id")
        if feed.has_headers:
            joined = joined.filter(F.col("rec_idx") > 1).withColumn("record_no", F.col("rec_idx") - 1)
            cols = []
            for n in self.raw_names(feed):
                pos = F.array_position("header", F.lit(n)).cast("int")
                cols.append(F.when(pos > 0, F.element_at("fields", pos)).alias(n))
        else:
            joined = joined.withColumn("record_no", F.col("rec_idx"))
            cols = [F.try_element_at("fields", F.lit(int(n[1:]) + 1)).alias(n) for n in self.raw_names(feed)]
        return joined.select("task_id", "file_id", F.col("record_no").cast("int").alias("record_no"), "first_line_no", *cols)

    # -- per target -----------------------------------------------------------

    def routed(self, target: str) -> DataFrame:
        """Raw records that reach a target."""
        route = self.config.route_of(target)
        feed = self.config.feeds[route.import_name]
        base = self.raw_table(feed)
        pred = route_predicate(route)
        return base if pred is None else base.filter(pred)

    def empty_staged(self, target: str, keep_line: bool = False) -> DataFrame:
        fields = [
            T.StructField("task_id", T.LongType()),
            T.StructField("file_id", T.LongType()),
            T.StructField("record_no", T.IntegerType()),
        ]
        if keep_line:
            fields.append(T.StructField("first_line_no", T.IntegerType()))
        fields += [T.StructField(c.target_column, T.StringType()) for c in self.config.columns_of(target)]
        return self.spark.createDataFrame([], T.StructType(fields))

    def staged(self, target: str, *, row_filter: bool = True, keep_line: bool = False) -> DataFrame:
        """Staged text of a target: ``task_id, file_id, record_no`` and its columns."""
        return self._memoize(("staged", target, row_filter, keep_line), lambda: self._staged(target, row_filter, keep_line))

    def _staged(self, target: str, row_filter: bool, keep_line: bool) -> DataFrame:
        route = self.config.route_of(target)
        feed = self.config.feeds.get(route.import_name) if route else None
        if feed is None or not self.has_layouts(feed):
            return self.empty_staged(target, keep_line)
        cols = self.config.columns_of(target)
        extra = ["first_line_no"] if keep_line else []
        wide = self.routed(target).select(*KEY, *extra, *[value_expr(c, feed).alias(c.target_column) for c in cols])
        if row_filter:
            for c in cols:
                if c.row_filter:
                    wide = wide.filter(F.expr(c.row_filter))
        return wide if keep_line or not row_filter else self._store(f"staged/{target}", wide)

    def stage(self, targets: list[str] | None = None) -> list[str]:
        """Store the staged text of several targets side by side; returns those that can be staged."""
        found = self.staged_targets(targets)
        new = [t for t in found if ("staged", t, True, False) not in self._memo]
        if self.materialize and new:
            # What the targets share is stored before the first thread starts.
            self.all_records(), self.all_status(), self._folder()
            with ThreadPoolExecutor(TARGETS_AT_A_TIME) as pool:
                list(pool.map(self.staged, new))
        return found

    def staged_targets(self, targets: list[str] | None = None) -> list[str]:
        """Targets whose feed is configured and has landed files that can be staged."""
        out = []
        for t in targets or self.config.targets():
            route = self.config.route_of(t)
            feed = self.config.feeds.get(route.import_name) if route else None
            if feed is not None and self.has_layouts(feed):
                out.append(t)
        return out

    def staged_long(self, targets: list[str] | None = None) -> DataFrame:
        """One row per staged value: task, file, record, target, column, value."""
        parts = []
        for t in self.stage(targets):
            cols = [c.target_column for c in self.config.columns_of(t)]
            if not cols:
                continue
            long = self.staged(t).unpivot(KEY, cols, "target_column", "value")
            parts.append(long.select(*KEY, F.lit(t).alias("target_table"), "target_column", "value"))
        if not parts:
            return self.spark.createDataFrame(
                [], "task_id bigint, file_id bigint, record_no int, target_table string, target_column string, value string"
            )
        return _union(parts)

    @property
    def landed_feeds(self) -> list[Feed]:
        return self.parse_feeds


def staged_lines(imp: FeedImport, target: str) -> DataFrame:
    """Staged text of a whole-line feed, line by line: the columns of ``imp.lines`` but ``raw``, and the target's.

    Nothing is looked up in other lines, so the lines may be a stream.
    """
    feed = imp.config.feed_of_target(target)
    if not feed.whole_line:
        raise ValueError(f"{target}: records of {feed.import_name} may span lines")
    lines = R.decoded_lines(imp.lines.where(F.col("import_name") == feed.import_name), feed)
    kept = [c for c in lines.columns if c != "text"]
    lines = lines.select(*kept, imp.line_text(feed, F.col("text")).alias("c0"))
    reached = route_predicate(imp.config.route_of(target))
    columns = imp.config.columns_of(target)
    lines = lines if reached is None else lines.where(reached)
    staged = lines.select(*kept, *(value_expr(c, feed).alias(c.target_column) for c in columns))
    return reduce(lambda rows, c: rows.where(F.expr(c.row_filter)) if c.row_filter else rows, columns, staged)


_IMPORTS: dict[tuple, FeedImport] = {}
_ZONE_TABLES = ("raw_lines", "landed_files", "feed_sources", "feed_routes", "column_maps", "regex_rules")


def from_landing(zone) -> FeedImport:
    """A FeedImport over a LandingZone's raw lines and landed files.

    Within one Spark application an unchanged landing zone is imported once and
    later jobs reuse its staged tables.  The state of the zone's table files is
    part of the key, so new landings import again.
    """
    state = tuple(storage.state(zone.spark, zone.path(name)) for name in _ZONE_TABLES)
    key = (zone.spark.sparkContext.applicationId, zone.root, state)
    if key not in _IMPORTS:
        _IMPORTS[key] = FeedImport(zone.spark, zone.config, zone.raw_lines, zone.landed_files)
    return _IMPORTS[key]
