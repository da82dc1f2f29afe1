"""How long readings take to land, from lines and files that arrive as separate streams.

A line may come before its file's row or many batches after it, so both sides
wait for each other in the stream's state.  A watermark on the time of arrival
ends the wait: after ``wait`` the state of either side is dropped, which keeps
it from growing for ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkit.functions.types import cast_text
from feedkit.operators.staging import FeedImport, staged_lines
from feedkit.spec import FeedConfig

SCHEMA = "line_id bigint, file_id bigint, meter string, ts timestamp, delay_seconds bigint"
WAIT = "30 days"


def reading_delays(config: FeedConfig, lines: DataFrame, files: DataFrame, target: str = "energy.readings", wait: str = WAIT) -> DataFrame:
    """Each reading's line with the whole seconds from its time to the landing of its file.

    ``files`` has one row per file.  Lines without a time give no row, nor do
    those whose file doesn't arrive within ``wait``.
    """
    types = {c.target_column: c.target_type for c in config.columns_of(target)}
    staged = staged_lines(FeedImport(lines.sparkSession, config, lines, files, materialize=False), target)
    read = staged.select("line_id", "file_id", "meter", cast_text(F.col("ts"), types["ts"])[0].alias("ts")).where("ts is not null")
    read = read.withColumn("line_seen", F.current_timestamp()).withWatermark("line_seen", wait)
    landed = files.select(F.col("file_id").alias("landed_file"), F.col("landed_at").cast("timestamp").alias("landed_at"))
    landed = landed.withColumn("file_seen", F.current_timestamp()).withWatermark("file_seen", wait)
    in_time = F.expr(f"file_seen between line_seen - interval {wait} and line_seen + interval {wait}")
    micros = F.unix_micros("landed_at") - F.unix_micros("ts")
    whole = ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("long")
    return read.join(landed, (F.col("file_id") == F.col("landed_file")) & in_time).select("line_id", "file_id", "meter", "ts", whole.alias("delay_seconds"))
