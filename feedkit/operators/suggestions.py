"""Help for maintainers: likely spellings of values that fail their lookup, and columns that could be lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkit.operators import validate
from feedkit.operators.staging import FeedImport

#: Typing errors that a suggestion may put right.
EDITS = 2
#: Longer values are found by a part that they share, as there are too many ways to leave characters out.
SHORT = 20
OFFENDER = ["task_id", "target_table", "target_column", "value"]


def _without_one(text: Column) -> Column:
    """The text and all that is left of it when any one character is missing."""
    at = F.sequence(F.lit(1), F.length(text))
    shorter = F.transform(at, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.when(text == "", F.array(text)).otherwise(F.array_append(shorter, text))


def _part(text: Column, length: Column, number: int, shift: int = 0) -> Column:
    """One of ``EDITS + 1`` parts of a text of so many characters, with its length and number; read ``shift`` places further on."""
    start, end = (F.floor(length * F.lit(k) / (EDITS + 1)).cast("int") for k in (number, number + 1))
    from_ = start + 1 + shift
    return F.when(from_ >= 1, F.concat_ws("\0", length.cast("string"), F.lit(str(number)), F.substr(text, from_, end - start)))


def _keys(text: Column, wanted: bool) -> Column:
    """Keys of which two texts share one if they are at most two edits apart; ``wanted`` texts look for the others.

    Of short texts, the keys are what is left without up to two characters.  A
    longer one is cut into three parts, one of which two edits leave as it is,
    at most two places away.
    """
    slack = EDITS if wanted else 0
    left_out = F.array_distinct(F.flatten(F.transform(_without_one(text), _without_one)))
    lengths = [F.length(text) + k for k in range(-slack, slack + 1)]
    parts = [F.when(n > SHORT, _part(text, n, i, shift)) for n in lengths for i in range(EDITS + 1) for shift in range(-slack, slack + 1)]
    short = F.when(F.length(text) <= SHORT + slack, left_out).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(short, F.filter(F.array(*parts), lambda k: k.isNotNull())))


def nearest_values(offenders: DataFrame, valid: DataFrame, keys: list[str]) -> DataFrame:
    """The valid values nearest to each offender with the same keys, if at most two edits away.

    Adds ``suggestion`` and ``distance`` to the offenders; ``value`` holds the
    text on both sides.  Only texts that share a key are compared.
    """
    asked = offenders.select(*keys, "value", F.explode(_keys(F.col("value"), True)).alias("key"))
    known = valid.join(offenders.select(*keys).distinct(), keys, "left_semi").distinct()
    known = known.select(*keys, F.col("value").alias("suggestion"), F.explode(_keys(F.col("value"), False)).alias("key"))
    pairs = asked.join(known, [*keys, "key"]).select(*keys, "value", "suggestion").distinct()
    near = pairs.withColumn("distance", F.levenshtein("value", "suggestion", EDITS)).where("distance >= 0")
    best = near.withColumn("least", F.min("distance").over(Window.partitionBy(*keys, "value"))).where("distance = least").drop("least")
    return offenders.join(best, [*keys, "value"])


def suggest_lookup_values(imp: FeedImport) -> DataFrame:
    """For each value of the filtered lookup report, the nearest values that would have passed."""
    empty = imp.spark.createDataFrame([], "task_id bigint, target_table string, target_column string, value string")
    valid = [empty]
    for t in imp.staged_targets():
        for c in validate.lookup_columns(imp, t):
            parent = validate.lookup_parent(imp, c, True)
            valid.append(parent.select("task_id", F.lit(t).alias("target_table"), F.lit(c.target_column).alias("target_column"), "value"))
    offenders = validate.lookup_report(imp, filtered=True)
    found = nearest_values(offenders, reduce(lambda a, b: a.unionByName(b), valid), OFFENDER[:-1])
    return found.select(*OFFENDER, "suggestion", "distance", "n_rows")


def discover_lookups(imp: FeedImport, percent: int = 95) -> DataFrame:
    """Pairs of columns of sibling targets where so much of the child's values occur in the parent, task by task.

    All columns' values are counted and brought together once, by task and
    value.  What meets there are columns, so it is bounded by the configuration.
    """
    feeds = [(t, imp.config.route_of(t).import_name) for t in imp.staged_targets()]
    feeds = imp.spark.createDataFrame(feeds, "target_table string, import_name string")
    counts = imp.staged_long().where("value is not null").groupBy("task_id", "target_table", "target_column", "value").agg(F.count(F.lit(1)).alias("n"))
    held = counts.join(F.broadcast(feeds), "target_table").groupBy("import_name", "task_id", "value").agg(
        F.collect_list(F.struct("target_table", "target_column", "n")).alias("columns")
    )
    child = held.select(F.explode("columns").alias("child"), "columns")
    # A column counts as its own parent here, which gives its number of values.
    parents = F.filter("columns", lambda p: (p["target_table"] != F.col("child.target_table")) | (p["target_column"] == F.col("child.target_column")))
    met = child.select("child", F.explode(parents).alias("parent"))
    pair = ["child_table", "child_column", "parent_table", "parent_column"]
    names = [F.col(f"{side}.target_{what}").alias(f"{side}_{what}") for side in ("child", "parent") for what in ("table", "column")]
    # A row for each pair of columns: stored, as two reads of it would gather all values twice.
    found = met.groupBy(*names).agg(F.sum("child.n").alias("n_found")).checkpoint()
    own = (F.col("child_table") == F.col("parent_table")) & (F.col("child_column") == F.col("parent_column"))
    totals = found.where(own).select("child_table", "child_column", F.col("n_found").alias("n_values"))
    maps = [(c.target_table, c.target_column, c.lookup_table, c.lookup_column, True) for c in imp.config.columns if c.lookup_table and c.lookup_column]
    maps = imp.spark.createDataFrame(maps, ", ".join(f"{p} string" for p in pair) + ", configured boolean")
    enough = found.where(~own).join(totals, pair[:2]).where(F.col("n_found") * 100 >= F.col("n_values") * percent)
    return enough.join(F.broadcast(maps), pair, "left").select(*pair, "n_values", "n_found", F.coalesce("configured", F.lit(False)).alias("configured"))
