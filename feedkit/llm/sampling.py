"""Labelled training rows of the classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkit.llm.frames import documents
from feedkit.session import ship_package


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def trained[Model](docs: DataFrame, labels: DataFrame, label: str, rows: int, train: Callable[[list[bytes], list[int]], Model], most_bytes: int = 20_000) -> Model:
    """A model trained on at most ``rows`` labelled documents, chosen by a hash of their ids.

    Texts longer than ``most_bytes`` take no part in training, which bounds the
    sample's size; rows without a text, an id or a label of 0 or 1 neither.  The
    sample is the same whatever the partitions.  The ids are chosen first, so
    only the sample's texts move; a single task gets them and returns the model.
    """
    ship_package(docs.sparkSession)
    docs = documents(docs).select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text").between(1, most_bytes))
    docs = docs.withColumn("sum", F.xxhash64("text"))
    labels = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    place = [F.xxhash64("doc_id"), "doc_id", "sum"]
    chosen = docs.select("doc_id", "sum").distinct().join(labels, "doc_id").orderBy(*place).limit(rows)
    sample = docs.join(F.broadcast(chosen), ["doc_id", "sum"]).dropDuplicates(["doc_id", "sum"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("text", pa.binary()), ("label", pa.int32())]))
        model = train(held.column("text").to_pylist(), held.column("label").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    found = sample.repartition(1).sortWithinPartitions(*place).select("text", "label").mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else train([], [])
