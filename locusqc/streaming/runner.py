"""Running a streaming query into per-batch folders, and reading the result back."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


class BatchFolders:
    """A sink writing each micro-batch's rows to ``<root>/batch_id=<n>`` as Parquet.

    A replayed batch overwrites its own folder, so every batch is stored once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def prepare(self) -> None:
        """Create the root with an empty marker batch, so the result is readable before any batch."""
        marker = os.path.join(self.root, "batch_id=-1")
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(marker)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.root, f"batch_id={batch_id}"))

    def read(self, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Stored rows of the batches in (``after``, ``upto``]; the folders outside are not read."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        rows = self.spark.read.schema(schema).parquet(self.root)
        if after is not None:
            rows = rows.where(F.col("batch_id") > F.lit(after))
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= F.lit(upto))
        return rows.drop("batch_id")

    def last_batch(self) -> int:
        """The highest stored batch id (-1 when only the empty marker exists)."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        rows = self.spark.read.schema(schema).parquet(self.root)
        found = rows.agg(F.max("batch_id")).first()[0]
        return -1 if found is None else int(found)


class Snapshots:
    """Compacted copies of a job's combined batches: ``<root>/upto=<batch id>``.

    A snapshot up to batch n holds the combination of batches 0 to n, so reading
    the newest snapshot and only the batches after it gives the same result as
    reading every batch. Older snapshots and batch folders are left in place.
    A snapshot counts once it is listed in ``<root>-complete``, which is written after it,
    so one that was cut short is never read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.complete = f"{root}-complete"
        self.schema = schema

    def prepare(self) -> None:
        """Create an empty snapshot up to batch -1."""
        self.write(self.spark.createDataFrame([], self.schema), -1)

    def latest(self) -> int:
        return self.spark.read.schema("upto long").parquet(self.complete).agg(F.max("upto")).first()[0]

    def read(self, upto: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.root, f"upto={upto}"))

    def write(self, combined: DataFrame, upto: int) -> None:
        combined.write.mode("overwrite").parquet(os.path.join(self.root, f"upto={upto}"))
        done = self.spark.range(upto, upto + 1, 1, 1).toDF("upto")
        done.write.mode("overwrite").parquet(os.path.join(self.complete, f"snapshot={upto}"))


def start_stream(
    stream: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start processing the source: what it holds now, or what arrives at each interval ``every`` until stopped.

    Restarting with the same ``checkpoint`` continues after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
