"""Validation of staged text: regex and lookup reports, gates and quarantine.

Reports come in a long, distributed shape: one row per task, target, column
and distinct offending value with the number of staged records holding it.
Values are tested on the wide staged frame with literal patterns (compiled
once per task), unpivoted, and aggregated with map-side partial counts, so a
value repeated in a third of all rows still costs one row per partition.
Lookups are anti joins of pre-aggregated child values against the distinct
parent values of the same task; NULL never offends and NULL lookup keys are
ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkit.functions.types import cast_text
from feedkit.operators.staging import KEY, FeedImport
from feedkit.spec import ColumnMap

REPORT_COLUMNS = ["task_id", "target_table", "target_column", "value", "n_rows"]
QUARANTINE_SCHEMA = "task_id bigint, file_id bigint, record_no int, target_table string, reasons array<string>"


def _union(frames: list[DataFrame]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def offends(value: Column, pattern: str) -> Column:
    """A non-NULL value in which no part matches the rule's regex."""
    return value.isNotNull() & ~value.rlike(pattern)


def checked_columns(imp: FeedImport, target: str) -> list[tuple[ColumnMap, str]]:
    """Columns of a target with a rule that exists and has an expression."""
    out = []
    for c in imp.config.columns_of(target):
        pattern = imp.config.rule(c.rgx_check_name)
        if pattern is not None:
            out.append((c, pattern))
    return out


def _empty_report(imp: FeedImport) -> DataFrame:
    return imp.spark.createDataFrame(
        [], "task_id bigint, target_table string, target_column string, value string, n_rows bigint"
    )


def regex_offender_rows(imp: FeedImport, target: str) -> DataFrame | None:
    """One row per staged record and checked column whose value offends."""
    checked = checked_columns(imp, target)
    if not checked:
        return None
    wide = imp.staged(target)
    flagged = wide.select(
        *KEY, *[F.when(offends(F.col(c.target_column), p), F.col(c.target_column)).alias(c.target_column) for c, p in checked]
    )
    long = flagged.unpivot(KEY, [c.target_column for c, _ in checked], "target_column", "value")
    return long.filter(F.col("value").isNotNull()).withColumn("target_table", F.lit(target))


def regex_report(imp: FeedImport, targets: list[str] | None = None) -> DataFrame:
    """Distinct offending values per task, target and column, with counts."""
    parts = []
    for t in imp.stage(targets):
        rows = regex_offender_rows(imp, t)
        if rows is not None:
            parts.append(
                rows.groupBy("task_id", "target_table", "target_column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
            )
    return _union(parts) or _empty_report(imp)


def regex_report_wide(imp: FeedImport, targets: list[str] | None = None) -> DataFrame:
    """The one-row-per-column shape: a sorted array of distinct offenders.

    Built from the long report, so the array only ever holds distinct
    offending values of one task and column.
    """
    long = regex_report(imp, targets)
    parts = []
    for t in imp.staged_targets(targets):
        checked = checked_columns(imp, t)
        if not checked:
            continue
        names = F.array(*[F.lit(c.target_column) for c, _ in checked])
        tasks = imp.staged(t).select("task_id").distinct()
        parts.append(tasks.select("task_id", F.lit(t).alias("target_table"), F.explode(names).alias("target_column")))
    if not parts:
        return imp.spark.createDataFrame([], "task_id bigint, target_table string, target_column string, offending array<string>")
    grid = _union(parts)
    agg = long.groupBy("task_id", "target_table", "target_column").agg(F.collect_list("value").alias("vals"))
    return grid.join(agg, ["task_id", "target_table", "target_column"], "left").select(
        "task_id",
        "target_table",
        "target_column",
        F.array_sort(F.coalesce(F.col("vals"), F.array().cast("array<string>"))).alias("offending"),
    )


def lookup_columns(imp: FeedImport, target: str) -> list[ColumnMap]:
    return [c for c in imp.config.columns_of(target) if c.lookup_table and c.lookup_column]


def lookup_parent(imp: FeedImport, col: ColumnMap, filtered: bool) -> DataFrame:
    """Distinct non-NULL lookup values per task (optionally passing lookup_filter)."""
    parent = imp.staged(col.lookup_table)
    if filtered and col.lookup_filter:
        parent = parent.filter(F.coalesce(F.expr(col.lookup_filter), F.lit(False)))
    return (
        parent.select("task_id", F.col(col.lookup_column).alias("value"))
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def missing_values(imp: FeedImport, target: str, col: ColumnMap, *, filtered: bool, only: DataFrame | None = None) -> DataFrame:
    """A column's values missing from its lookup in the same task: ``task_id, value, n_rows``; ``only`` limits tasks and values."""
    child = imp.staged(target).select("task_id", F.col(col.target_column).alias("value")).filter(F.col("value").isNotNull())
    if only is not None:
        child = child.join(only, ["task_id", "value"], "left_semi")
    counts = child.groupBy("task_id", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(lookup_parent(imp, col, filtered), ["task_id", "value"], "left_anti")


def lookup_report(imp: FeedImport, targets: list[str] | None = None, *, filtered: bool = False) -> DataFrame:
    """Distinct staged values missing from their lookup in the same task, as text."""
    parts = []
    for t in imp.stage(targets):
        for c in lookup_columns(imp, t):
            missing = missing_values(imp, t, c, filtered=filtered)
            parts.append(
                missing.select("task_id", F.lit(t).alias("target_table"), F.lit(c.target_column).alias("target_column"), "value", "n_rows")
            )
    return _union(parts) or _empty_report(imp)


def validation_report(imp: FeedImport, targets: list[str] | None = None) -> DataFrame:
    """Regex and filtered lookup reports together, with a ``check`` column."""
    rx = regex_report(imp, targets).withColumn("check", F.lit("regex"))
    lk = lookup_report(imp, targets, filtered=True).withColumn("check", F.lit("lookup"))
    return rx.unionByName(lk).select("task_id", "target_table", "target_column", "check", "value", "n_rows")


def staged_pairs(imp: FeedImport, targets: list[str] | None = None) -> DataFrame:
    """Task and target pairs with at least one staged record."""
    parts = [imp.staged(t).select("task_id").distinct().withColumn("target_table", F.lit(t)) for t in imp.stage(targets)]
    return _union(parts)


def cast_errors(imp: FeedImport, target: str) -> DataFrame:
    """Per task, the number of staged values of a target that do not cast."""
    cols = imp.config.columns_of(target)
    wide = imp.staged(target)
    flags = [F.when(~cast_text(F.col(c.target_column), c.target_type)[1], 1).otherwise(0) for c in cols]
    n_bad = reduce(lambda a, b: a + b, flags) if flags else F.lit(0)
    return wide.groupBy("task_id").agg(F.sum(n_bad).cast("long").alias("n_cast_errors")).withColumn("target_table", F.lit(target))


def quality_gate(imp: FeedImport) -> DataFrame:
    """Per task with staged records: report rows and a publish/error verdict."""
    tasks = staged_pairs(imp).select("task_id").distinct()
    counts = validation_report(imp).groupBy("task_id").agg(F.count(F.lit(1)).alias("n_report_rows"))
    n = F.coalesce(F.col("n_report_rows"), F.lit(0)).cast("long")
    return tasks.join(counts, "task_id", "left").select(
        "task_id", n.alias("n_report_rows"), F.when(n == 0, "publish").otherwise("error").alias("verdict")
    )


def quality_gate_targets(imp: FeedImport, targets: list[str] | None = None, reports: DataFrame | None = None) -> DataFrame:
    """Per task and target: report rows, cast errors and a published/error verdict; stored ``reports`` save computing them."""
    pairs = staged_pairs(imp, targets)
    reports = validation_report(imp, targets) if reports is None else reports
    reports = reports.groupBy("task_id", "target_table").agg(F.count(F.lit(1)).alias("n_report_rows"))
    casts = _union([cast_errors(imp, t) for t in imp.staged_targets(targets)])
    nr = F.coalesce(F.col("n_report_rows"), F.lit(0)).cast("long")
    nc = F.coalesce(F.col("n_cast_errors"), F.lit(0)).cast("long")
    return (
        pairs.join(reports, ["task_id", "target_table"], "left")
        .join(casts, ["task_id", "target_table"], "left")
        .select(
            "task_id",
            "target_table",
            nr.alias("n_report_rows"),
            nc.alias("n_cast_errors"),
            F.when((nr == 0) & (nc == 0), "published").otherwise("error").alias("verdict"),
        )
    )


def checked_records(imp: FeedImport, target: str) -> DataFrame:
    """Staged records of a target with ``reasons``: the sorted, distinct names of the checks that each fails."""
    cols = imp.config.columns_of(target)
    wide = imp.staged(target)
    reasons = []
    for c in cols:
        v = F.col(c.target_column)
        pattern = imp.config.rule(c.rgx_check_name)
        if pattern is not None:
            reasons.append(F.when(offends(v, pattern), F.lit(f"regex:{c.target_column}")))
        reasons.append(F.when(~cast_text(v, c.target_type)[1], F.lit(f"cast:{c.target_column}")))
    for c in lookup_columns(imp, target):
        # Both sides come from the same tables, so every parent column gets a name of its own before the join.
        parent = lookup_parent(imp, c, True).select(
            F.col("task_id").alias("__task"), F.col("value").alias("__value"), F.lit(True).alias(f"__hit_{c.target_column}")
        )
        found = (F.col("task_id") == F.col("__task")) & (F.col(f"`{c.target_column}`") == F.col("__value"))
        wide = wide.join(parent, found, "left").drop("__task", "__value")
        miss = F.col(f"`{c.target_column}`").isNotNull() & F.col(f"__hit_{c.target_column}").isNull()
        reasons.append(F.when(miss, F.lit(f"lookup:{c.target_column}")))
    arr = F.array_sort(F.array_distinct(F.filter(F.array(*reasons), lambda x: x.isNotNull())))
    return wide.select(*KEY, *[f"`{c.target_column}`" for c in cols], arr.alias("reasons"))


def quarantined(checked: DataFrame, target: str) -> DataFrame:
    """Those of a target's checked records that fail a check."""
    return checked.filter(F.size("reasons") > 0).select(*KEY, F.lit(target).alias("target_table"), "reasons")


def quarantine(imp: FeedImport, targets: list[str] | None = None) -> DataFrame:
    """Staged records with at least one failed check, and the checks they fail."""
    parts = [quarantined(checked_records(imp, t), t) for t in imp.stage(targets)]
    return _union(parts) or imp.spark.createDataFrame([], QUARANTINE_SCHEMA)


def clean_records(imp: FeedImport, target: str, checked: DataFrame | None = None) -> DataFrame:
    """Records of a target that pass every check, with typed values: what the quarantine leaves for publishing."""
    checked = checked_records(imp, target) if checked is None else checked
    typed = [cast_text(F.col(c.target_column), c.target_type)[0].alias(c.target_column) for c in imp.config.columns_of(target)]
    return checked.filter(F.size("reasons") == 0).select(*KEY, *typed)


def check_constraints(imp: FeedImport, targets: list[str]) -> DataFrame:
    """Not-null, non-blank, key and range violation counts per target."""
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
    parts = []
    for t in targets:
        wide = imp.staged(t)
        vac = F.when(F.col("vacancy_pct").rlike(number), F.col("vacancy_pct").try_cast("decimal(38,10)"))
        counts = wide.agg(
            F.count_if(F.col("code").isNull()).alias("code_not_null"),
            F.count_if(F.col("city").isNull() | F.col("city").rlike(r"(?U)^\s*$")).alias("city_not_blank"),
            F.count_if(F.col("year").isNull()).alias("year_not_null"),
            F.count_if((vac < 0) | (vac > 100)).alias("vacancy_range"),
        )
        dup = (
            wide.groupBy("task_id", "code", "year")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("key_unique"))
        )
        names = ["code_not_null", "city_not_blank", "year_not_null", "vacancy_range"]
        long = counts.unpivot([], names, "check_name", "n_violations").unionByName(
            dup.unpivot([], ["key_unique"], "check_name", "n_violations")
        )
        parts.append(long.select(F.lit(t).alias("target_table"), "check_name", F.col("n_violations").cast("long")))
    return _union(parts)


def duplicate_records(imp: FeedImport) -> DataFrame:
    """Groups of two or more equal staged records within a task and target."""
    parts = []
    for t in imp.stage():
        cols = [c.target_column for c in imp.config.columns_of(t)]
        g = (
            imp.staged(t)
            .groupBy("task_id", *[F.col(f"`{c}`") for c in cols])
            .agg(F.min("record_no").alias("first_record_no"), F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") >= 2)
        )
        parts.append(g.select("task_id", F.lit(t).alias("target_table"), "first_record_no", "n_copies"))
    return _union(parts)


def column_profile(imp: FeedImport) -> DataFrame:
    """Values, NULLs, distinct values and text lengths per staged column."""
    long = imp.staged_long()
    n = F.length("value")
    return long.groupBy("target_table", "target_column").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.countDistinct("value").alias("n_distinct"),
        F.min(n).cast("int").alias("min_chars"),
        F.max(n).cast("int").alias("max_chars"),
    )


def approx_distinct_values(imp: FeedImport, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values per staged column."""
    return imp.staged_long().groupBy("target_table", "target_column").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct")
    )


def top_values(imp: FeedImport, k: int = 10, min_share: float = 0.001) -> DataFrame:
    """The most frequent non-NULL staged values per column.

    Counts are exact (partial aggregation keeps hot values cheap).  Values
    below ``min_share`` of the column's non-NULL values are dropped before
    ranking, so at most ``1 / min_share`` candidates per column reach the
    window that picks the top ``k``.
    """
    from pyspark.sql import Window

    vals = imp.staged_long().filter(F.col("value").isNotNull())
    counts = vals.groupBy("target_table", "target_column", "value").agg(F.count(F.lit(1)).alias("approx_rows"))
    totals = counts.groupBy("target_table", "target_column").agg(F.sum("approx_rows").alias("n"))
    cand = counts.join(totals, ["target_table", "target_column"]).filter(F.col("approx_rows") >= F.col("n") * F.lit(min_share))
    w = Window.partitionBy("target_table", "target_column").orderBy(F.desc("approx_rows"), F.asc("value"))
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("target_table", "target_column", "value", "approx_rows", F.col("rank").cast("int"))
    )
