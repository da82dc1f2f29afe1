"""Session settings: how much of a shuffle or a file one task reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedkit import session


def test_larger_shuffles_give_more_tasks_and_not_larger_ones(spark, monkeypatch):
    rows = 20_000
    # Hashes hardly compress, so this is about 20 MB in a shuffle.
    text = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(16)])
    with monkeypatch.context() as m:
        m.setattr(session, "TASK_BYTES", 2 << 20)
        session.apply_settings(spark)
        dealt = spark.range(rows).withColumn("text", text).repartition("id").groupBy(F.spark_partition_id().alias("task"))
        dealt = dealt.agg(F.count("*").alias("n"), F.max("text")).collect()
    session.apply_settings(spark)
    assert sum(r["n"] for r in dealt) == rows
    assert max(r["n"] for r in dealt) < rows / 8


def test_larger_files_are_read_by_more_tasks(spark, tmp_path):
    # Hashes hardly compress, so this is one file of about 40 MB.
    text = F.concat(*[F.unhex(F.sha2(F.concat_ws("-", "id", F.lit(i)), 256)) for i in range(32)])
    path = str(tmp_path / "text")
    rows = 40_000
    spark.range(rows).select("id", text.alias("text")).coalesce(1).write.option("parquet.block.size", 4 << 20).parquet(path)
    # Spark would otherwise cut a small file into a part for each core.
    least_parts = "spark.sql.files.minPartitionNum"
    session.apply_settings(spark)
    spark.conf.set(least_parts, "1")
    try:
        read = spark.read.parquet(path).groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.max("text")).collect()
    finally:
        spark.conf.unset(least_parts)
    assert sum(r["n"] for r in read) == rows
    assert max(r["n"] for r in read) < rows * 0.6
