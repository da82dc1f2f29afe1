"""How feeds develop over time: published generations, data quality, late consumption, revised figures.

Like the other jobs, each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkit.operators import publish, validate
from feedkit.plans.jobs import OFFICE_TARGETS, importer, readings, zone

FIGURES = ["vacancy_pct", "prime_rent", "avg_rent", "yield_central", "yield_edge", "net_absorption"]
#: Days after a day's end within which its readings count as timely.
SETTLING_DAYS = 7


def publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, its recreate and fill steps in task order, with the generation that each made or added to."""
    ledger = zone(spark, data_dir).step_ledger.where(F.col("step").isin("recreate_table", "fill_table"))
    steps = ledger.groupBy("target", "task_id", "step").agg(F.coalesce(F.max("completed"), F.lit(False)).alias("done"))
    in_turn = Window.partitionBy("target").orderBy("task_id", F.desc("step"))
    started = F.col("done") & (F.col("step") == "recreate_table")
    steps = steps.select(
        "*",
        F.row_number().over(in_turn).alias("seq"),
        F.count_if(started).over(in_turn).cast("int").alias("at"),
        F.last(F.when(started, F.col("task_id")), ignorenulls=True).over(in_turn).alias("base"),
    ).withColumn("age", F.max("at").over(Window.partitionBy("target")) - F.col("at"))
    state = F.when(F.col("age") == 0, "current").when(F.col("age") == 1, "backup").otherwise("dropped")
    return steps.select(
        "target", "task_id", "step", "seq", "done",
        F.when(F.col("done"), F.col("at")).alias("generation"),
        F.when(F.col("done"), F.col("base")).alias("base_task_id"),
        F.when(F.col("done"), state).alias("state"),
    )


def report_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and offending values per feed, regex rule and landing week, next to the week before."""
    imp = importer(spark, data_dir)
    parts = []
    for t in imp.staged_targets():
        checked = validate.checked_columns(imp, t)
        if not checked:
            continue
        values = F.array(*[
            F.struct(
                F.lit(c.rgx_check_name).alias("rgx_check_name"),
                F.col(c.target_column).isNotNull().alias("checked"),
                F.when(validate.offends(F.col(c.target_column), p), F.col(c.target_column)).alias("offender"),
            )
            for c, p in checked
        ])
        rows = imp.staged(t).select("file_id", F.inline(values)).where("checked")
        parts.append(rows.withColumn("import_name", F.lit(imp.config.route_of(t).import_name)))
    if not parts:
        return spark.createDataFrame(
            [], "import_name string, rgx_check_name string, week_start date, n_checked bigint, n_offending bigint, "
            "n_distinct bigint, offending_share double, previous_share double"
        )
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    # Counted by file first, so that what is joined to landings is small.
    counts = rows.groupBy("import_name", "rgx_check_name", "file_id", "offender").agg(F.count("*").alias("n"))
    landed = zone(spark, data_dir).landed_files.groupBy("file_id").agg(F.to_date(F.date_trunc("week", F.min("landed_at"))).alias("week_start"))
    week = ["import_name", "rgx_check_name", "week_start"]
    values = counts.join(landed, "file_id").groupBy(*week, "offender").agg(F.sum("n").alias("n"))
    out = values.groupBy(*week).agg(
        F.sum("n").alias("n_checked"),
        F.coalesce(F.sum(F.when(F.col("offender").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_offending"),
        F.count("offender").alias("n_distinct"),
    ).withColumn("offending_share", F.col("n_offending") / F.col("n_checked"))
    return out.withColumn("previous_share", F.lag("offending_share").over(Window.partitionBy(*week[:2]).orderBy("week_start")))


def consumption_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each day's metered consumption had arrived a week after the day, and how much came later."""
    landed = zone(spark, data_dir).landed_files.groupBy("file_id").agg(F.min("landed_at").alias("landed_at"))
    rows = readings(importer(spark, data_dir)).where("kwh is not null").withColumn("day", F.to_date("ts"))
    # One row per day, meter and file goes on, so that a busy meter's readings are not shuffled.
    rows = rows.groupBy("day", "meter", "file_id").agg(F.count("*").alias("n"), F.sum("kwh").alias("kwh")).join(landed, "file_id")
    late = F.col("landed_at") >= F.date_add("day", SETTLING_DAYS + 1).cast("timestamp_ntz")
    meters = rows.groupBy("day", "meter", F.coalesce(late, F.lit(False)).alias("late")).agg(F.sum("n").alias("n"), F.sum("kwh").alias("kwh"))
    kwh = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,3)")
    days = meters.groupBy("day").agg(
        F.sum("n").alias("n_readings"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("n_late"),
        F.count_if("late").alias("n_late_meters"),
        kwh(F.col("kwh")).alias("total_kwh"),
        kwh(F.when(~F.col("late"), F.col("kwh"))).alias("timely_kwh"),
    )
    share = F.when(F.col("total_kwh") != 0, F.col("timely_kwh").cast("double") / F.col("total_kwh").cast("double"))
    return days.withColumn("timely_share", share)


def office_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the office figures that successive loads gave, with its period of validity."""
    imp = importer(spark, data_dir)
    key = ["code", "market_type", "year"]
    rows = [publish.passing_records(imp, t).select(*key, "task_id", "file_id", "record_no", *FIGURES) for t in OFFICE_TARGETS]
    loads = reduce(lambda a, b: a.unionByName(b), rows).groupBy(*key, "task_id").agg(
        F.max_by(F.struct(*FIGURES), F.struct("file_id", "record_no")).alias("figures")
    )
    starts = zone(spark, data_dir).task_log.groupBy("task_id").agg(F.min("start_time").alias("valid_from"))
    in_turn = Window.partitionBy(*key).orderBy("valid_from", "task_id")
    loads = loads.join(starts, "task_id").select("*", F.row_number().over(in_turn).alias("turn"), F.lag("figures").over(in_turn).alias("before"))
    changed = reduce(lambda a, b: a | b, [~F.col(f"figures.{c}").eqNullSafe(F.col(f"before.{c}")) for c in FIGURES])
    versions = loads.where((F.col("turn") == 1) | changed)
    return versions.select(*key, "task_id", "valid_from", F.lead("valid_from").over(in_turn).alias("valid_to"), "figures.*")


def generation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office figures that the latest recreate of their table added, removed or changed, against the backup it left."""
    imp = importer(spark, data_dir)
    return reduce(lambda a, b: a.unionByName(b), [publish.changes_since_backup(imp, t, ["code", "year"]) for t in OFFICE_TARGETS])
