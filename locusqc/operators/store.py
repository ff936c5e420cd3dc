"""The association store: every delivered file as typed rows, kept up to date delivery by delivery.

The store has three tables in parts by release date: the typed rows, the malformed lines
(quarantine) and the names of all files. A delivery rewrites only the releases that it has files of.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusqc.operators.deliveries import RESEND_SUFFIX, original_name, release_date
from locusqc.schema import ASSOCIATION_SCHEMA
from locusqc.sources.lines import malformed_lines, parse_association_lines
from locusqc.sources.parts import PartTable

_FILE = [T.StructField("file_name", T.StringType()), T.StructField("release_date", T.DateType())]
_LINE = [_FILE[0], T.StructField("line_no", T.IntegerType()), _FILE[1]]


class AssociationStore:
    """The store in the folder ``path``, which is made when first used.

    A line is known by its file name and line number: one delivered again takes the place of the one
    before, so delivering a file twice adds nothing. A re-sent file replaces its original, whichever
    of them arrives first.
    """

    def __init__(self, spark: SparkSession, path: str):
        def table(name: str, fields: list[T.StructField]) -> PartTable:
            return PartTable(spark, os.path.join(path, name), T.StructType(fields), "release_date")

        self.rows = table("associations", [*_LINE, *ASSOCIATION_SCHEMA.fields])
        self.quarantine = table("malformed", [*_LINE, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
        self.files = table("files", _FILE)

    def deliver(self, lines: DataFrame) -> None:
        """Take in delivered lines (file_name, line_no, delivered_at, line)."""
        dated = release_date("file_name").alias("release_date")
        new = lines.select("file_name", dated).distinct()
        releases = self.files.names(new)
        if not releases:
            return
        files = self.files.read(releases).union(new).distinct()
        resent = files.where(F.col("file_name").endswith(RESEND_SUFFIX)).select(original_name("file_name").alias("file_name"))
        places = lines.select("file_name", "line_no").distinct()
        for table, found in (
            (self.rows, parse_association_lines(lines, keep_source=True)), (self.quarantine, malformed_lines(lines)),
        ):
            found = found.withColumn("release_date", release_date("file_name")).select(*table.schema.names)
            kept = table.read(releases).join(places, ["file_name", "line_no"], "left_anti").select(*table.schema.names)
            table.replace(kept.union(found).join(resent, "file_name", "left_anti"), releases)
        # Last, as a delivery that was cut short is taken in again from the start.
        self.files.replace(files, releases)
