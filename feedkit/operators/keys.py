"""Finding keys: the smallest sets of columns that tell a target's records apart."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkit.operators.staging import FeedImport

TARGETS_AT_A_TIME = 6
#: Sets of columns counted in one pass over the records.
SETS_AT_A_TIME = 24


def _counted(records: DataFrame, columns: list[str], sets: list[frozenset[int]]) -> dict[frozenset[int], tuple[int, int, int]]:
    """Per set of columns: distinct values, the most of them in one task, and records that share theirs with another."""
    found = {}
    for i in range(0, len(sets), SETS_AT_A_TIME):
        # In Spark's number of a grouping, a column that is left out sets its bit, the last column's being the lowest.
        numbers = {sum(1 << (len(columns) - 1 - c) for c in range(len(columns)) if c not in s): s for s in sets[i : i + SETS_AT_A_TIME]}
        groupings = [["task_id", *(columns[c] for c in sorted(s))] for s in numbers.values()]
        values = records.groupingSets(groupings, "task_id", *columns).agg(F.grouping_id().alias("set"), F.count(F.lit(1)).alias("n"))
        tasks = values.groupBy("set", "task_id").agg(F.count(F.lit(1)).alias("n_values"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n_shared"))
        for r in tasks.groupBy("set").agg(F.sum("n_values").alias("n"), F.max("n_values").alias("most"), F.sum("n_shared").alias("shared")).collect():
            found[numbers[r["set"]]] = (r["n"], r["most"], r["shared"])
    return found


def smallest_keys(rows: DataFrame, columns: list[str], percent: int = 1) -> list[tuple[list[str], int, int]]:
    """The smallest sets of columns that identify the rows of a task: names, number of rows and of those that share their values.

    Rows of one ``task_id`` that are equal in all columns count as one.  At most
    ``percent`` of the rows may share their values in a key; columns with more
    NULLs than that are left out.  NULL equals NULL.

    Sets grow by a column at a time, and those that hold a key are left out.  A
    set is only counted if it can have enough distinct values: no more than a
    part of it has, times the most that the column added has in one task.
    """
    names = [f"c{i}" for i in range(len(columns))]
    rows = rows.select("task_id", *(F.col(f"`{c}`").alias(n) for c, n in zip(columns, names, strict=True))).distinct().checkpoint()
    total, *nulls = rows.agg(F.count(F.lit(1)), *(F.count_if(F.col(n).isNull()) for n in names)).first()
    usable = [i for i, n in enumerate(nulls) if total and 100 * n <= percent * total]
    keys: dict[frozenset[int], int] = {}
    values: dict[frozenset[int], int] = {}
    most: dict[int, int] = {}
    for size in range(1, len(usable) + 1):
        sets = [s for s in map(frozenset, combinations(usable, size)) if not any(k <= s for k in keys)]
        if size > 1:
            values |= {s: min(values[s - {c}] * most[c] for c in s) for s in sets}
            sets = [s for s in sets if 100 * values[s] >= (100 - percent) * total]
        for s, (n, largest, shared) in _counted(rows, names, sets).items():
            values[s] = n
            if size == 1:
                most[min(s)] = largest
            if 100 * shared <= percent * total:
                keys[s] = shared
    return [(sorted(columns[c] for c in s), total, shared) for s, shared in keys.items()]


def discover_keys(imp: FeedImport) -> DataFrame:
    """Candidate keys of every target: ``target_table, key_columns, n_records, n_shared``."""

    def search(target: str) -> list[tuple[str, str, int, int]]:
        found = smallest_keys(imp.staged(target), [c.target_column for c in imp.config.columns_of(target)])
        return [(target, ",".join(names), total, shared) for names, total, shared in found]

    targets = imp.staged_targets()
    for t in targets:
        imp.staged(t)
    with ThreadPoolExecutor(TARGETS_AT_A_TIME) as pool:
        rows = [row for found in pool.map(search, targets) for row in found]
    return imp.spark.createDataFrame(rows, "target_table string, key_columns string, n_records bigint, n_shared bigint")
