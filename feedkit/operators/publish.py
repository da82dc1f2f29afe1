"""Publishing staged targets: casts, per-task verdicts and their outcomes.

A task publishes a target only when every staged value of that target casts
to its declared type; one bad value fails the task for that target, which then
changes nothing.  Verdicts are computed per task with one aggregation (a
task's records are counted map-side, never gathered), and the typed records
of passing tasks are joined back by task id.

Recreating a target from tasks in turn leaves the last passing task's load as
the current table and the one before as the backup; appending every passing
task leaves all their records.  Both final states follow from the per-task
verdicts, and ``feedkit.sinks`` writes them through the catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkit.functions.types import cast_text, resolve_type
from feedkit.operators.staging import KEY, FeedImport


def typed(imp: FeedImport, target: str) -> DataFrame:
    """Typed records of a target: ``task_id, file_id, record_no``, the typed columns, ``cast_ok``.

    Values that do not cast are NULL and clear ``cast_ok`` (the lenient form).
    """
    return imp._memoize(("typed", target), lambda: _typed(imp, target))


def _typed(imp: FeedImport, target: str) -> DataFrame:
    cols = imp.config.columns_of(target)
    wide = imp.staged(target)
    typed_cols, oks = [], []
    for c in cols:
        t, ok = cast_text(F.col(c.target_column), c.target_type)
        typed_cols.append(t.alias(c.target_column))
        oks.append(ok)
    cast_ok = reduce(lambda a, b: a & b, oks) if oks else F.lit(True)
    return wide.select(*KEY, *typed_cols, cast_ok.alias("cast_ok"))


def feed_tasks(imp: FeedImport, target: str) -> DataFrame:
    """Tasks of the target's feed whose file parsed: ``task_id``."""
    feed = imp.config.feed_of_target(target)
    return imp.file_status(feed).filter("ok").select("task_id").distinct()


def task_verdicts(imp: FeedImport, target: str) -> DataFrame:
    """Per parsed task of the target's feed: ``task_id, n_records, passed``."""
    return imp._memoize(("verdicts", target), lambda: _task_verdicts(imp, target))


def _task_verdicts(imp: FeedImport, target: str) -> DataFrame:
    per_task = typed(imp, target).groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.min(F.col("cast_ok").cast("int")).alias("_ok")
    )
    return feed_tasks(imp, target).join(per_task, "task_id", "left").select(
        "task_id",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        (F.coalesce("_ok", F.lit(1)) == 1).alias("passed"),
    )


def passing_records(imp: FeedImport, target: str) -> DataFrame:
    """Typed records of every task that passed for the target."""

    def build():
        ok = task_verdicts(imp, target).filter("passed").select("task_id")
        return typed(imp, target).join(ok, "task_id", "left_semi").drop("cast_ok")

    return imp._memoize(("passing", target), build)


def last_two(tasks: DataFrame) -> DataFrame:
    """The two largest task ids as 'current' and 'backup' (a distributed top-2)."""
    top = tasks.select("task_id").orderBy(F.desc("task_id")).limit(2)
    newest = F.max("task_id").over(Window.partitionBy(F.lit(1)))
    return top.select("task_id", F.when(F.col("task_id") == newest, "current").otherwise("backup").alias("generation"))


def recreate_generations(imp: FeedImport, target: str) -> DataFrame:
    """Final current and backup tables after recreating from each task in turn.

    Returns the typed records with ``generation`` ('current' or 'backup').
    Only the per-task verdict table (one row per task) is windowed.
    """
    gens = last_two(task_verdicts(imp, target).filter("passed"))
    recs = typed(imp, target).drop("cast_ok")
    return recs.join(F.broadcast(gens), "task_id")


def changes_since_backup(imp: FeedImport, target: str, keys: list[str]) -> DataFrame:
    """Rows by ``keys`` in which the current table and its backup differ: ``target_table``, keys, ``change, changed_columns``.

    Of several records with equal keys in one generation, the last one counts.
    NULL equals NULL.  Without a backup every row is added.
    """
    others = sorted(c.target_column for c in imp.config.columns_of(target) if c.target_column not in keys)
    place = F.struct("file_id", "record_no")
    last = [F.max_by(F.struct(*others), F.when(F.col("generation") == g, place)).alias(g) for g in ("current", "backup")]
    rows = recreate_generations(imp, target).groupBy(*keys).agg(*last)
    differing = [F.when(~F.col(f"current.{c}").eqNullSafe(F.col(f"backup.{c}")), F.lit(c)) for c in others]
    change = F.when(F.col("backup").isNull(), "added").when(F.col("current").isNull(), "removed").otherwise("changed")
    rows = rows.select(F.lit(target).alias("target_table"), *keys, change.alias("change"), F.array_compact(F.array(*differing)).alias("changed_columns"))
    whole = F.col("change") != "changed"
    rows = rows.where(whole | (F.size("changed_columns") > 0))
    return rows.withColumn("changed_columns", F.when(whole, F.array().cast("array<string>")).otherwise(F.col("changed_columns")))


def dated_records(imp: FeedImport, targets: list[str], task_log: DataFrame, columns: list[str]) -> DataFrame:
    """Typed records of passing tasks of several targets, with ``task_id, record_no`` and their task's ``start_time``."""
    records = reduce(lambda a, b: a.unionByName(b), [passing_records(imp, t).select("task_id", "record_no", *columns) for t in targets])
    return records.join(task_log.select("task_id", "start_time").dropDuplicates(["task_id"]), "task_id", "left")


def pending_fill(imp: FeedImport, ledger: DataFrame, step: str, pattern: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run queued steps matching ``step`` and a LIKE ``pattern``.

    Returns ``(ledger_after, appended_rows)``: the ledger with one row per
    distinct (task_id, step, target) and, by target, the typed rows that the
    newly completed steps append to it.  A step whose task fails its casts stays
    open, and a completed step is never run again.
    """
    steps = ledger.groupBy("task_id", "step", "target").agg(F.max(F.col("completed").cast("int")).alias("_done"))
    steps = steps.withColumn("_done", F.col("_done") == 1)
    todo = steps.filter((F.col("step") == step) & F.col("target").like(pattern) & ~F.col("_done"))
    verdicts, appended = [], {}
    for t in imp.staged_targets():
        if not _like(t, pattern):
            continue
        v = task_verdicts(imp, t).filter("passed").select("task_id", F.lit(t).alias("target"))
        verdicts.append(v)
        run = todo.filter(F.col("target") == t).select("task_id")
        appended[t] = passing_records(imp, t).join(run, "task_id", "left_semi")
    if verdicts:
        ok = reduce(lambda a, b: a.unionByName(b), verdicts).withColumn("_now", F.lit(True))
        after = steps.join(ok, ["task_id", "target"], "left").select(
            "task_id",
            "step",
            "target",
            (F.col("_done") | (F.col("_now").isNotNull() & (F.col("step") == step) & F.col("target").like(pattern))).alias("completed"),
        )
    else:
        after = steps.select("task_id", "step", "target", F.col("_done").alias("completed"))
    return after, appended


def _like(value: str, pattern: str) -> bool:
    import re

    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.fullmatch(rx, value, flags=re.S) is not None


def foreign_key_checks(imp: FeedImport) -> DataFrame:
    """Each lookup checked as a foreign key between published, typed tables.

    Published tables hold every passing task's records (appends).  Values are
    compared as typed values; the lookup filter is ignored.
    """
    rows = []
    for t in imp.config.targets():
        for c in imp.config.columns_of(t):
            if not (c.lookup_table and c.lookup_column):
                continue
            rows.append(_fk_row(imp, t, c))
    return reduce(lambda a, b: a.unionByName(b), rows)


def _published_values(imp: FeedImport, target: str, column: str, as_type: str) -> DataFrame:
    if target not in imp.staged_targets([target]):
        return imp.spark.createDataFrame([], f"v {as_type}")
    return passing_records(imp, target).select(F.col(column).cast(as_type).alias("v")).filter(F.col("v").isNotNull())


def _fk_row(imp: FeedImport, target: str, c) -> DataFrame:
    child_type = resolve_type(c.target_type).spark_type or "string"
    child = _published_values(imp, target, c.target_column, child_type)
    parent_map = next((p for p in imp.config.columns_of(c.lookup_table) if p.target_column == c.lookup_column), None)
    parent_type = resolve_type(parent_map.target_type).spark_type if parent_map else "string"
    parent = _published_values(imp, c.lookup_table, c.lookup_column, parent_type)
    parent_counts = parent.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    orphans = child.groupBy("v").agg(F.count(F.lit(1)).alias("n")).join(parent_counts.select("v"), "v", "left_anti")
    facts = orphans.select(
        F.col("n").alias("orphan_rows"), F.lit(1).alias("orphan_values"), F.lit(0).alias("dup")
    ).unionByName(
        parent_counts.select(F.lit(0).cast("long").alias("orphan_rows"), F.lit(0).alias("orphan_values"),
                             (F.col("n") > 1).cast("int").alias("dup"))
    )
    res = facts.agg(
        F.coalesce(F.sum("orphan_rows"), F.lit(0)).cast("long").alias("n_orphan_rows"),
        F.coalesce(F.sum("orphan_values"), F.lit(0)).cast("long").alias("n_orphan_values"),
        (F.coalesce(F.max("dup"), F.lit(0)) == 0).alias("parent_unique"),
    )
    return res.select(
        F.lit(target).alias("child_table"),
        F.lit(c.target_column).alias("child_column"),
        F.lit(c.lookup_table).alias("parent_table"),
        F.lit(c.lookup_column).alias("parent_column"),
        "n_orphan_rows",
        "n_orphan_values",
        "parent_unique",
        ((F.col("n_orphan_rows") == 0) & F.col("parent_unique")).alias("ok"),
    )


def typed_orphans(imp: FeedImport, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    """Distinct typed child values absent from the published parent, with row counts."""
    cmap = next(c for c in imp.config.columns_of(child) if c.target_column == column)
    st = resolve_type(cmap.target_type).spark_type
    ch = _published_values(imp, child, column, st)
    pa = _published_values(imp, parent, parent_column, st).distinct()
    return ch.groupBy("v").agg(F.count(F.lit(1)).alias("n_rows")).join(pa, "v", "left_anti").withColumnRenamed("v", column)


def failed_casts(imp: FeedImport, target: str) -> DataFrame:
    """Staged values of a target that don't cast to their declared type, with where they are."""
    columns, staged = imp.config.columns_of(target), imp.staged(target)
    bad = [F.when(~cast_text(F.col(c.target_column), c.target_type)[1], F.struct(F.lit(c.target_column).alias("column"), F.col(c.target_column).alias("value"))) for c in columns]
    found = F.explode(F.filter(F.array(*bad), lambda x: x.isNotNull())).alias("bad")
    return staged.select(*KEY, found).select(*KEY, "bad.*")
