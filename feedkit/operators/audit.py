"""Ownership, run-log and configuration queries.

Role closure is a frontier loop: each round joins only the newly reached
(principal, role) pairs to the grants, removes pairs already held with an
anti join, and stops when nothing new appears, so cycles and diamonds end.
Lineage is cut with reliable checkpoints every few rounds.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkit.session import checkpoint_dir

CHECKPOINT_EVERY = 4


def role_closure(edges: DataFrame, principals: DataFrame | None = None) -> DataFrame:
    """Every role reachable from each principal, itself included: ``principal, role``.

    ``edges`` has ``member_name, role_name`` (the member holds the role);
    principals default to every member name.  Names compare exactly.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    grants = edges.select(F.col("member_name").alias("holder"), F.col("role_name").alias("granted")).distinct().checkpoint()
    if principals is None:
        principals = edges.select(F.col("member_name").alias("principal")).distinct()
    held = principals.select("principal", F.col("principal").alias("role")).distinct().checkpoint()
    frontier = held
    for i in count(1):
        step = (
            frontier.join(grants, F.col("role") == F.col("holder"))
            .select("principal", F.col("granted").alias("role"))
            .distinct()
        )
        new = step.join(held, ["principal", "role"], "left_anti")
        if i % CHECKPOINT_EVERY == 0:
            new = new.checkpoint()
            held = held.unionByName(new).checkpoint()
        else:
            new = new.checkpoint() if i == 1 else new
            held = held.unionByName(new)
        if new.isEmpty():
            return held
        frontier = new


def visible_feeds(closure: DataFrame, feeds: DataFrame) -> DataFrame:
    """Feeds whose maintainer role a principal holds: ``principal, import_name``."""
    f = feeds.select("import_name", F.col("maintainer_role").alias("role"))
    return closure.join(f, "role").select("principal", "import_name").distinct()


def visible_routes(closure: DataFrame, feeds: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes of feeds a principal may see: ``principal, target_table``."""
    vis = visible_feeds(closure, feeds)
    return vis.join(routes.select("import_name", "target_table"), "import_name").select("principal", "target_table").distinct()


def active_roles(closure: DataFrame, principal: str, chosen: list[str]) -> DataFrame:
    """The chosen roles that the principal holds: ``role``."""
    return closure.filter((F.col("principal") == principal) & F.col("role").isin(chosen)).select("role").distinct()


def runs_of_roles(task_log: DataFrame, roles: DataFrame) -> DataFrame:
    return task_log.join(roles.withColumnRenamed("role", "maintainer_role"), "maintainer_role", "left_semi")


def due_at(last_update: Column, months: Column, seconds: Column) -> Column:
    """Midnight of the last update plus calendar months plus seconds."""
    return F.add_months(last_update, months).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def due_sources(feeds: DataFrame, as_of: str) -> DataFrame:
    """Automated feeds whose next refresh is not after ``as_of``: ``import_name, due_at``."""
    d = due_at(F.col("last_update"), F.col("interval_months"), F.col("interval_seconds"))
    return (
        feeds.select("import_name", "automate", d.alias("due_at"))
        .filter(F.col("automate") & (F.col("due_at") <= F.lit(as_of).cast("timestamp_ntz")))
        .select("import_name", "due_at")
    )


def is_active(status: Column) -> Column:
    """A run is active unless its status is exactly 'completed' or starts with 'error'."""
    return status.isNull() | ((status != "completed") & ~status.startswith("error"))


def active_tasks(task_log: DataFrame) -> DataFrame:
    return task_log.select("task_id", "status", is_active(F.col("status")).alias("active"))


def task_history(task_log: DataFrame, import_name: str, owners: list[str]) -> DataFrame:
    """One source's runs for the given owners, newest task first, start to the minute."""
    runs = task_log.filter((F.col("import_name") == import_name) & F.col("maintainer_user").isin(owners))
    w = Window.orderBy(F.desc("task_id"))
    return runs.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "task_id",
        "status",
        F.date_format(F.date_trunc("minute", F.col("start_time")), "yyyy-MM-dd HH:mm").alias("started"),
        "maintainer_role",
    )


def feed_run_summary(task_log: DataFrame) -> DataFrame:
    s = F.col("status")
    return task_log.groupBy("import_name").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count_if(is_active(s)).alias("n_active"),
        F.count_if(s == "completed").alias("n_completed"),
        F.count_if(s.startswith("error")).alias("n_error"),
        F.max("start_time").alias("last_start"),
    )


def previous_run(runs: DataFrame, bucket: Column) -> DataFrame:
    """Each run with the feed's previous run (by start_time, then task_id).

    Two levels: runs are windowed within (feed, bucket), and the first run of
    a bucket takes the last run of the feed's nearest earlier bucket from a
    small per-bucket table, so one busy feed spreads over many tasks.
    """
    order = F.struct("start_time", "task_id")
    df = runs.withColumn("_b", bucket).withColumn("_o", order)
    w = Window.partitionBy("import_name", "_b").orderBy("start_time", "task_id")
    df = df.withColumn("_prev", F.lag("_o").over(w))
    buckets = df.groupBy("import_name", "_b").agg(F.max("_o").alias("_last"))
    wb = Window.partitionBy("import_name").orderBy("_b")
    buckets = buckets.withColumn("_carry", F.lag("_last").over(wb)).select("import_name", "_b", "_carry")
    df = df.join(buckets, ["import_name", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return df.withColumn("prev_start", prev["start_time"]).withColumn("prev_task_id", prev["task_id"]).drop(
        "_b", "_o", "_prev", "_carry"
    )


def missed_refreshes(task_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Runs that start later than the previous run plus twice the refresh interval."""
    f = feeds.filter(F.col("automate") & F.col("interval_months").isNotNull() & F.col("interval_seconds").isNotNull()).select(
        "import_name", "interval_months", "interval_seconds"
    )
    runs = task_log.select("task_id", "import_name", "start_time").join(f, "import_name")
    runs = previous_run(runs, F.date_trunc("month", F.col("start_time")))
    deadline = (
        F.col("prev_start")
        + F.make_ym_interval(F.lit(0), (2 * F.col("interval_months")).cast("int"))
        + F.make_dt_interval(secs=2 * F.col("interval_seconds"))
    )
    gap = F.expr("(unix_micros(cast(start_time as timestamp)) - unix_micros(cast(prev_start as timestamp))) div 1000000")
    return runs.filter(F.col("prev_start").isNotNull() & (F.col("start_time") > deadline)).select(
        "import_name", "task_id", F.col("prev_task_id").alias("previous_task_id"), gap.cast("long").alias("gap_seconds")
    )


def lookup_dependency_order(column_maps: DataFrame, routes: DataFrame) -> DataFrame:
    """Staging level of each target: 0 without lookups, else one more than its lookups.

    Levels are assigned in rounds; a target is placed once all its lookups are.
    Targets on or behind a cycle are never placed and get NULL.
    """
    nodes = routes.select("target_table").distinct()
    deps = (
        column_maps.filter(F.col("lookup_table").isNotNull() & (F.col("lookup_table") != F.col("target_table")))
        .select("target_table", F.col("lookup_table").alias("dep"))
        .distinct()
    )
    checkpoint_dir(column_maps.sparkSession)
    placed = nodes.join(deps, "target_table", "left_anti").withColumn("level", F.lit(0))
    while True:
        pending = nodes.join(placed, "target_table", "left_anti")
        cand = pending.join(deps, "target_table").join(
            placed.select(F.col("target_table").alias("dep"), F.col("level").alias("dep_level")), "dep", "left"
        )
        ready = cand.groupBy("target_table").agg(
            F.count_if(F.col("dep_level").isNull()).alias("_open"), F.max("dep_level").alias("_max")
        ).filter(F.col("_open") == 0)
        new = ready.select("target_table", (F.col("_max") + 1).alias("level")).checkpoint()
        if new.isEmpty():
            break
        placed = placed.unionByName(new).checkpoint()
    return nodes.join(placed, "target_table", "left").select("target_table", F.col("level").cast("int"))


def project_columns(column_maps: DataFrame) -> DataFrame:
    """Each target's columns in declared order: column_order (NULL last), then name."""
    w = Window.partitionBy("target_table").orderBy(F.asc_nulls_last("column_order"), F.asc("target_column"))
    cm = column_maps.dropDuplicates(["target_table", "target_column"])
    return cm.select(
        "target_table", F.row_number().over(w).cast("int").alias("position"), "target_column", "value_path"
    )


def type_resolution(column_maps: DataFrame) -> DataFrame:
    """Declared type of each column map resolved to a Spark type, or unsupported."""
    t = F.lower(F.trim(F.col("target_type"), F.lit(" ")))
    simple = {
        "varchar": "string", "text": "string", "name": "string", "int2": "smallint", "int": "int",
        "int4": "int", "int8": "bigint", "numeric": "decimal(38,18)", "real": "float", "float": "double",
        "float8": "double", "bool": "boolean", "date": "date", "timestamp": "timestamp_ntz", "timestamptz": "timestamp",
    }
    chars_rx = r"^(varchar|char)\s*\(\s*([0-9]+)\s*\)$"
    num_rx = r"^numeric\s*\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$"
    n = F.regexp_extract(t, chars_rx, 2).try_cast("int")
    p = F.regexp_extract(t, num_rx, 1).try_cast("int")
    s = F.regexp_extract(t, num_rx, 2).try_cast("int")
    mapping = F.create_map(*[x for kv in simple.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    spark_type = (
        F.when(t.rlike(chars_rx) & (n > 0), F.lit("string"))
        .when(t.rlike(num_rx) & (p >= 1) & (p <= 38) & (s <= p), F.format_string("decimal(%d,%d)", p, s))
        .otherwise(F.try_element_at(mapping, t))
    )
    cm = column_maps.dropDuplicates(["target_table", "target_column"])
    return cm.select(
        "target_table",
        "target_column",
        "target_type",
        spark_type.alias("spark_type"),
        F.when(t.rlike(chars_rx) & (n > 0), n).cast("int").alias("max_chars"),
        spark_type.isNotNull().alias("supported"),
    )


def config_problems(feeds: DataFrame, routes: DataFrame, column_maps: DataFrame, rules: DataFrame) -> DataFrame:
    """Configuration that cannot work: ``kind, name, problem``."""
    cm = column_maps.dropDuplicates(["target_table", "target_column"])
    cm_name = F.concat_ws(".", "target_table", "target_column")
    parts = [
        rules.filter(F.col("check_expression").contains("[[:")).select(
            F.lit("rule").alias("kind"), F.col("rgx_check_name").alias("name"), F.lit("posix_class").alias("problem")
        ),
        cm.filter(F.col("rgx_check_name").isNotNull())
        .join(rules.select("rgx_check_name"), "rgx_check_name", "left_anti")
        .select(F.lit("column_map").alias("kind"), cm_name.alias("name"), F.lit("unknown_rule").alias("problem")),
        type_resolution(cm).filter(~F.col("supported")).select(
            F.lit("column_map").alias("kind"), cm_name.alias("name"), F.lit("unsupported_type").alias("problem")
        ),
        cm.filter(F.col("lookup_table").isNotNull())
        .join(
            routes.select(F.col("import_name"), F.col("target_table").alias("lookup_table")),
            ["import_name", "lookup_table"],
            "left_anti",
        )
        .select(F.lit("column_map").alias("kind"), cm_name.alias("name"), F.lit("lookup_not_sibling").alias("problem")),
        cm.join(routes.select("target_table"), "target_table", "left_anti").select(
            F.lit("column_map").alias("kind"), cm_name.alias("name"), F.lit("no_route").alias("problem")
        ),
        routes.filter(~F.col("target_table").contains(".")).select(
            F.lit("route").alias("kind"), F.col("target_table").alias("name"), F.lit("unqualified_target").alias("problem")
        ),
        routes.filter(F.col("routing_key").isNotNull() & F.col("routing_key_path").isNull()).select(
            F.lit("route").alias("kind"), F.col("target_table").alias("name"), F.lit("key_without_path").alias("problem")
        ),
        routes.join(feeds.select("import_name"), "import_name", "left_anti").select(
            F.lit("route").alias("kind"), F.col("target_table").alias("name"), F.lit("unknown_feed").alias("problem")
        ),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def upload_owners(files: DataFrame, closure: DataFrame, feeds: DataFrame, task_log: DataFrame) -> DataFrame:
    """Uploads, whether the uploader holds the feed's maintainer role, and the owner afterwards."""
    ups = files.filter(F.col("delivered_by").isNotNull()).select(
        "file_id", "task_id", "import_name", F.col("delivered_by").alias("uploader")
    )
    ups = ups.join(feeds.select("import_name", F.col("maintainer_role").alias("chosen_role")), "import_name", "left")
    held = closure.select(F.col("principal").alias("uploader"), F.col("role").alias("chosen_role"), F.lit(True).alias("_held"))
    ups = ups.join(held, ["uploader", "chosen_role"], "left")
    log = task_log.select("task_id", F.col("maintainer_user").alias("_u"), F.col("maintainer_role").alias("_r")).dropDuplicates(
        ["task_id"]
    )
    ups = ups.join(log, "task_id", "left")
    accepted = F.coalesce(F.col("_held"), F.lit(False))
    return ups.select(
        "file_id",
        "task_id",
        "uploader",
        "chosen_role",
        accepted.alias("accepted"),
        F.when(accepted, F.col("uploader")).otherwise(F.col("_u")).alias("owner_user"),
        F.when(accepted, F.col("chosen_role")).otherwise(F.col("_r")).alias("owner_role"),
    )
