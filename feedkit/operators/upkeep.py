"""Stored error reports kept up to date by what a correction changed.

Only changed records count.  An offending value that left counts as minus one,
a new one as plus one.  For lookups, the values of changed records and those
that a changed parent record held are looked up again, before and after.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkit.operators import validate
from feedkit.operators.staging import KEY, FeedImport

ROW = ["task_id", "target_table", "target_column", "check", "value"]


def changed_records(before: FeedImport, after: FeedImport, target: str) -> DataFrame:
    """Staged records that differ: ``task_id``, ``old`` and ``new`` (NULL where the record is missing)."""
    columns = [f"`{c.target_column}`" for c in before.config.columns_of(target)]
    old, new = (imp.staged(target).select(*KEY, F.struct(*columns).alias(name)) for imp, name in ((before, "old"), (after, "new")))
    return old.join(new, KEY, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("task_id", "old", "new")


def _both(changed: DataFrame, column: str) -> DataFrame:
    """A column's values before and after: ``task_id, value, n_rows`` (minus one and one)."""
    states = F.array(*(F.struct(F.col(f"{side}.`{column}`").alias("value"), F.lit(n).cast("long").alias("n_rows")) for side, n in (("old", -1), ("new", 1))))
    return changed.select("task_id", F.explode(states).alias("state")).select("task_id", "state.*").where("value is not null")


def report_changes(before: FeedImport, after: FeedImport, report: DataFrame, targets: list[str]) -> DataFrame:
    """Rows of the validation report that a correction changes: its columns with n_before and n_after.

    ``report`` is the one stored for the state before.  Adding the differences
    to it gives the report of the state after.
    """
    lookups = {t: validate.lookup_columns(before, t) for t in targets}
    parents = {c.lookup_table for columns in lookups.values() for c in columns}
    # Stored once, as every check reads them.
    changed = {t: changed_records(before, after, t).checkpoint() for t in before.staged_targets(sorted({*targets, *parents}))}
    none = before.spark.createDataFrame([], report.schema)
    parts = [none.select(*ROW, "n_rows")]

    def part(rows: DataFrame, target: str, column: str, check: str) -> None:
        named = rows.withColumns({"target_table": F.lit(target), "target_column": F.lit(column), "check": F.lit(check)})
        parts.append(named.select(*ROW, "n_rows"))

    for t in before.staged_targets(targets):
        for c, pattern in validate.checked_columns(before, t):
            part(_both(changed[t], c.target_column).where(validate.offends(F.col("value"), pattern)), t, c.target_column, "regex")
        for c in lookups[t]:
            touched = _both(changed[t], c.target_column)
            if c.lookup_table in changed:
                touched = touched.unionByName(_both(changed[c.lookup_table], c.lookup_column))
            touched = touched.select("task_id", "value").distinct()
            for imp, sign in ((before, -1), (after, 1)):
                missing = validate.missing_values(imp, t, c, filtered=True, only=touched)
                part(missing.withColumn("n_rows", sign * F.col("n_rows")), t, c.target_column, "lookup")
    more = reduce(lambda a, b: a.unionByName(b), parts).groupBy(*ROW).agg(F.sum("n_rows").alias("more")).where("more <> 0")
    n_before = F.coalesce("n_rows", F.lit(0)).cast("long")
    return more.join(report, ROW, "left").select(*ROW, n_before.alias("n_before"), (n_before + F.col("more")).alias("n_after"))
