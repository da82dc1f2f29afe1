"""The landing zone: landed files kept line by line, plus run logs and grants.

Tables are Parquet, one folder or file per table under a root path.  Each
accessor returns a lazy DataFrame, so projections and filters reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedkit.sources import storage
from feedkit.spec import FeedConfig, load_config


class LandingZone:
    """Access to the landing-zone tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """The table's file or folder, named with or without ``.parquet``."""
        path = f"{self.root}/{name}"
        return f"{path}.parquet" if storage.exists(self.spark, f"{path}.parquet") else path

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def raw_lines(self) -> DataFrame:
        return self.table("raw_lines")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def task_log(self) -> DataFrame:
        return self.table("task_log")

    @property
    def step_ledger(self) -> DataFrame:
        return self.table("step_ledger")

    @property
    def role_edges(self) -> DataFrame:
        return self.table("role_edges")

    @property
    def feed_sources(self) -> DataFrame:
        return self.table("feed_sources")

    @property
    def feed_routes(self) -> DataFrame:
        return self.table("feed_routes")

    @property
    def column_maps(self) -> DataFrame:
        return self.table("column_maps")

    @property
    def regex_rules(self) -> DataFrame:
        return self.table("regex_rules")

    @cached_property
    def config(self) -> FeedConfig:
        return load_config(self.feed_sources, self.feed_routes, self.column_maps, self.regex_rules)
