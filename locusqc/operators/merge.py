"""Merging a new QC result into an existing curated table.

The curated table holds one row per association key. New deliveries produce QC
rows of their own; merging upserts them by key, and the row that wins a key is
chosen by the same rule as the QC job (largest p-value, then smallest cluster).
Because the filters are row-level and one-per-key is a maximum, merging the QC
of the new files into the QC of the old ones gives exactly the QC of all files,
whatever the order in which deliveries arrive.

The curated table is kept in parts by a hash of the key, so that merging a delivery reads
and rewrites only the parts that hold its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusqc.operators.dedup import one_per_group
from locusqc.schema import KEY_COLUMNS, SCORED_COLUMNS, SCORED_SCHEMA
from locusqc.sources.parts import PartTable


def merge_qc(current: DataFrame, incoming: DataFrame, keep: str = "max", strict_key: bool = False) -> DataFrame:
    """Upsert ``incoming`` QC rows into ``current`` by association key (51 columns each)."""
    both = current.select(*SCORED_COLUMNS).unionByName(incoming.select(*SCORED_COLUMNS))
    keys = KEY_COLUMNS if strict_key else ("ck",)
    return one_per_group(both, keys=keys, keep=keep).select(*SCORED_COLUMNS)


class CuratedTable:
    """The curated table in the folder ``path``, which is made when first used.

    ``buckets`` is the number of parts; keep it for the life of a table. More parts let a small
    delivery rewrite less, and a part should still fill a file.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, keep: str = "max", strict_key: bool = False):
        self.buckets, self.keep, self.strict_key = buckets, keep, strict_key
        self.table = PartTable(spark, path, T.StructType([*SCORED_SCHEMA.fields, T.StructField("bucket", T.IntegerType())]), "bucket")

    def read(self) -> DataFrame:
        return self.table.read().select(*SCORED_COLUMNS)

    def count(self) -> int:
        """The number of keys, from the table's log."""
        return self.table.count()

    def merge(self, incoming: DataFrame) -> None:
        """Upsert QC rows (51 columns) by association key. ``incoming`` is read twice."""
        bucket = F.pmod(F.hash("ck"), F.lit(self.buckets)).alias("bucket")
        parts = self.table.names(incoming.select(bucket))
        if parts:
            merged = merge_qc(self.table.read(parts), incoming, self.keep, self.strict_key)
            self.table.replace(merged.select("*", bucket), parts)
