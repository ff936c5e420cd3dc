"""The tables that the operators read, and those that they write between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusqc.storage import stored

__all__ = ["stored", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
