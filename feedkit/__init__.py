"""feedkit: declarative file ingestion and validation on Apache Spark.

A feed is described once (dialect, routes, column maps, regex rules).  feedkit
then turns landed lines into records, routes them to target tables, slices and
cleans their columns, reports values that break regex rules or are missing
from lookups, casts to declared types and publishes by recreate or append, in
batch or incrementally as files land.
"""

from feedkit.spec import ColumnMap, Feed, FeedConfig, Route

__all__ = ["ColumnMap", "Feed", "FeedConfig", "Route"]
