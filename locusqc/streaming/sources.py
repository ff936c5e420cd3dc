"""Streaming source of delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusqc.schema import LINES_SCHEMA


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts for a single file as well as a folder.

    The file source wants a folder or a glob; turning the last character into a
    one-character class (``x.parquet`` to ``x.parque[t]``) makes a glob that matches
    exactly the given path.
    """
    stripped = path.rstrip("/")
    last = stripped[-1]
    if last.isalnum():
        return f"{stripped[:-1]}[{last}]"
    return stripped


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines (``file_name, line_no, delivered_at, line``) from Parquet files under ``path``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_stream_path(path))
