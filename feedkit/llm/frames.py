"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedkit.session import checkpoint_dir, ship_package


def saved(df: DataFrame, *partitioned: str) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs no more than rereading,
    and lets several later steps use the rows without computing them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partitioned) if partitioned else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(
    docs: DataFrame,
    schema: str,
    compute: Callable[..., tuple[np.ndarray | None, Sequence]],
    keep: Sequence[str] = ("doc_id",),
    reads: Sequence[str] = ("text",),
    most_rows: int | None = None,
) -> DataFrame:
    """Rows computed from whole texts, batch by batch.

    ``compute`` gets a batch's columns in ``reads`` as lists and returns, for
    each row that it makes, the index of the row it is made from, and the
    columns of ``schema``; None stands for one row per input row, in order.
    The columns in ``keep`` are carried over unchanged.  ``most_rows`` splits
    batches, for results that are large.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*dict.fromkeys([*keep, *reads]))
    added = StructType.fromDDL(schema)
    types = [to_arrow_type(f.dataType) for f in added.fields]
    out = StructType([docs.schema[k] for k in keep] + added.fields)
    keep, reads, names = list(keep), list(reads), out.names

    def run(batches):
        for batch in (b.slice(i, most_rows) for b in batches for i in range(0, b.num_rows, most_rows or b.num_rows)):
            rows, columns = compute(*(batch.column(c).to_pylist() for c in reads))
            kept = [batch.column(k) if rows is None else batch.column(k).take(pa.array(rows, pa.int64())) for k in keep]
            made = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*kept, *made], names=names)

    return docs.mapInArrow(run, out)


def documents(docs: DataFrame, *more: str) -> DataFrame:
    """The columns that an operator reads, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def blocked(left: DataFrame, right: DataFrame, key: str, size: int) -> DataFrame:
    """Bring the rows of two sides that share a key together, in blocks.

    Both sides have the columns ``key``, ``id`` and whatever else the caller
    compares.  A key's rows are dealt into blocks of about ``size`` on either
    side, and every left block meets every right block once, so a key that
    holds a large share of all rows spreads over many groups of bounded size.
    Returns the rows with the columns ``left`` (which side), ``left_block`` and
    ``right_block``, in partitions sorted by key and blocks.
    """
    counts = (
        left.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias("lefts"))
        .join(right.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias("rights")), key)
    )
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    a = left.join(counts, key).withColumn("left", F.lit(True)).withColumn("left_block", own("lefts")).withColumn("right_block", every("rights"))
    b = right.join(counts, key).withColumn("left", F.lit(False)).withColumn("right_block", own("rights")).withColumn("left_block", every("lefts"))
    met = a.unionByName(b).drop("lefts", "rights")
    return met.repartition(key, "left_block", "right_block").sortWithinPartitions(key, "left_block", "right_block")
