"""The Parquet tables the jobs read: associations, association_lines, term_scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusqc.schema import ASSOCIATION_SCHEMA, LINES_SCHEMA, TERM_SCORES_SCHEMA


def _bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in order, cast to their declared types.

    Selecting only named columns keeps Parquet column pruning and filter pushdown
    intact: later projections narrow the scan further.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class TableFolder:
    """A folder holding ``<name>.parquet`` tables.

    Each accessor returns a lazy DataFrame bound to the table's fixed schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def associations(self) -> DataFrame:
        """Typed association rows, 44 columns in file order."""
        return _bind(self.read("associations"), ASSOCIATION_SCHEMA)

    def association_lines(self) -> DataFrame:
        """Raw delivered lines: file_name, line_no, delivered_at, line."""
        return _bind(self.read("association_lines"), LINES_SCHEMA)

    def term_scores(self) -> DataFrame:
        """The consequence-term dictionary: line_no, uri, term, score."""
        return _bind(self.read("term_scores"), TERM_SCORES_SCHEMA)

    def curated_versions(self) -> DataFrame:
        """The log of curated table versions: version_id, parent_id, kind, created_at."""
        return self.read("curated_versions").distinct()

    def curated_rows(self) -> DataFrame:
        """Every row of every version of the curated table, copies left out."""
        return self.read("curated_rows").dropDuplicates(["version_id", "ck"])

    def curated_deliveries(self) -> DataFrame:
        """The delivered files that each version took in: version_id, file_name."""
        return self.read("curated_deliveries").distinct()
