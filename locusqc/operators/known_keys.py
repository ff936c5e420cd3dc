"""How many distinct association keys are known after each day, kept up to date from one summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusqc.functions.keys import association_key
from locusqc.sources.lines import parse_association_lines
from locusqc.sources.parts import PartTable

#: The logarithm of the registers of a sketch; 14 gives estimates within about 1 %.
PRECISION = 14
_MICROS_PER_DAY = 86_400_000_000


class KnownKeys:
    """Daily summaries in the folder ``path``: the number of lines, and a HyperLogLog sketch of their keys.

    Sketches of several days merge into that of all their keys, so earlier lines are never read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = T.StructType().add("delivery_date", "date").add("n_lines", "long").add("keys", "binary")
        self.days = PartTable(spark, path, schema, "delivery_date")

    def take_in(self, lines: DataFrame) -> None:
        """Summarise the lines of one or more whole days (UTC). A day taken in again replaces its summary."""
        rows = parse_association_lines(lines, keep_source=True)
        day = F.date_from_unix_date(F.floor(F.unix_micros("delivered_at") / _MICROS_PER_DAY).cast("int"))
        days = rows.groupBy(day.alias("delivery_date")).agg(
            F.count("*").alias("n_lines"), F.hll_sketch_agg(association_key(), F.lit(PRECISION)).alias("keys")
        )
        self.days.replace(days, [])

    def by_day(self) -> DataFrame:
        """(delivery_date, n_lines, known_keys): lines of each day, and about how many keys it and all before it have."""
        so_far = Window.orderBy("delivery_date")  # one small row a day
        return self.days.read().select(
            "delivery_date", "n_lines", F.hll_sketch_estimate(F.hll_union_agg("keys").over(so_far)).alias("known_keys")
        )
