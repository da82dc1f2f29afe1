"""Current tables: one row per key, kept up to date load by load.

Rows lie in buckets by a hash of their key.  A merge reads and rewrites only the
buckets that its load touches; the files of all others stay as they are.  A
commit then names the new files of each touched bucket, so a merge that fails
midway changes nothing, and merging a load again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedkit.sinks import stored


class CurrentTable:
    """The newest row of each key; ``order`` names the columns that tell which of two rows is newer.

    The number of buckets belongs to the table and can't change later.  Keys
    compare exactly, and NULL equals NULL.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], order: list[str], buckets: int = 64):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.order, self.buckets = keys, order, buckets

    def _latest(self) -> dict[int, tuple[int, str]]:
        """Turn and load of each bucket's latest commit."""
        commits = stored(self.spark, f"{self.path}/commits")
        rows = commits.groupBy("bucket").agg(F.max(F.struct("turn", "load")).alias("latest")).collect() if commits else []
        return {r["bucket"]: tuple(r["latest"]) for r in rows}

    def folders(self) -> dict[int, str]:
        """Folder of each bucket's current rows."""
        return {bucket: f"{self.path}/rows/{load}/bucket={bucket}" for bucket, (_, load) in self._latest().items()}

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """All current rows, or those of some buckets."""
        folders = [path for bucket, path in self.folders().items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def merge(self, load: DataFrame) -> None:
        """Insert the load's new keys and update those for which it has a newer row."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")
        # Hot keys are down to one row before rows are brought together by bucket.
        newest = self._newest(load.select(*self.schema.names, bucket))
        touched = {r["bucket"] for r in newest.select("bucket").distinct().collect()}
        if not touched:
            return
        both = self.read(touched).select("*", bucket).unionByName(newest).repartition("bucket")
        name = f"load-{uuid.uuid4().hex}"
        self._newest(both).write.partitionBy("bucket").parquet(f"{self.path}/rows/{name}")
        turn = 1 + max((turn for turn, _ in self._latest().values()), default=0)
        commit = self.spark.createDataFrame([(b, name, turn) for b in sorted(touched)], "bucket int, load string, turn long")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.names if c not in self.keys]
        best = F.max_by(F.struct(*values), F.struct(*self.order)).alias("best")
        found = rows.groupBy("bucket", *self.keys).agg(best)
        return found.select(*(F.col(c) if c in self.keys else F.col(f"best.{c}") for c in self.schema.names), "bucket")
