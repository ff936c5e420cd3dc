"""Tables kept in parts, of which a write replaces only those that it touches.

A write puts the new rows of its parts into a folder of its own and then lists them in the table's
log. A part's rows are those of the last write that lists it. So a write that was cut short
changes nothing, readers aren't disturbed, the files of other parts stay as they are, and
no file is ever changed or removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How Spark names the folder of rows whose partition column is null.
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


class PartTable:
    """A Parquet table at ``path``, in parts by the column ``part`` (a date or a whole number)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: str):
        self.spark, self.schema, self.part = spark, schema, part
        self.rows, self.log = os.path.join(path, "rows"), os.path.join(path, "log")
        # An empty first entry makes the log of a new table readable.
        spark.createDataFrame([], "part string, n long").write.mode("ignore").parquet(os.path.join(self.log, "write=0"))

    def current(self) -> dict[str, tuple[int, int]]:
        """The write that each part comes from, and its number of rows, from the log alone."""
        log = self.spark.read.schema("part string, n long, write long").parquet(self.log)
        last = log.groupBy("part").agg(F.max(F.struct("write", "n")).alias("last"))
        return {part: (write, n) for part, write, n in last.select("part", "last.*").collect()}

    def count(self) -> int:
        return sum(n for _, n in self.current().values())

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The rows of the table, or only those of the named parts."""
        folders = [
            os.path.join(self.rows, f"write={write}", f"{self.part}={part}")
            for part, (write, n) in sorted(self.current().items())
            if n and (parts is None or part in parts)
        ]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.rows).parquet(*folders).select(*self.schema.names)

    def names(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to."""
        return [row[0] for row in rows.select(self._name()).distinct().collect()]

    def replace(self, rows: DataFrame, parts: list[str]) -> None:
        """Make ``rows`` all the rows of ``parts``; a part without rows is then empty.

        Of two writers at the same time one fails.
        """
        write = max((write for write, _ in self.current().values()), default=0) + 1
        folder = os.path.join(self.rows, f"write={write}")
        # Small parts get one file, and large ones are split over tasks.
        rows.select(*self.schema.names).hint("rebalance", self.part).write.partitionBy(self.part).parquet(folder)
        written = self.spark.read.schema(self.schema).parquet(folder).groupBy(self._name().alias("part")).count()
        counts = dict.fromkeys(parts, 0) | {part: n for part, n in written.collect()}
        entry = self.spark.createDataFrame(list(counts.items()), "part string, n long")
        entry.coalesce(1).write.parquet(os.path.join(self.log, f"write={write}"))

    def _name(self):
        return F.coalesce(F.col(self.part).cast("string"), F.lit(_NULL_PART))
