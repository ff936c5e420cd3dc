"""Rank the rows of a table by whole numbers with a distributed radix sort.

The keys are sorted digit by digit, from the last to the first. Each pass is a stable counting
sort: every block of rows counts its digits, prefix sums over digits and blocks say where
each digit of each block begins, and so every row knows its new place. Places are a
permutation of the rows, so all blocks have the same size whatever the keys are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusqc.llm.tables import stored

#: Bits of a digit.
DIGIT = 12
#: Rows of a block, at most.
BLOCK_ROWS = 1 << 16


def ranked(rows: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """``rows`` with a column ``rank``: 1, 2, 3 and so on in the order of ``keys``.

    ``keys`` are columns of 64-bit whole numbers, the first counting most, each with whether it
    falls. Nulls come last. Equal rows get ranks one after the other, in any order. ``rows`` should
    be narrow, as every pass writes them, and must not have columns named place, digit or nth.
    """
    spark = rows.sparkSession
    columns = rows.columns
    keyed = rows.select(*columns, F.monotonically_increasing_id().alias("place"))
    bounds = [F.struct(F.min(k), F.max(k), F.count_if(F.col(k).isNull())) for k, _ in keys]
    n, *bounds = rows.agg(F.count("*"), *bounds).first()
    if not n:
        return rows.withColumn("rank", F.lit(0).cast("long"))
    size = min(BLOCK_ROWS, n // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1)
    keyed = keyed.withColumn("block", F.col("place") % (n // size + 1))
    fields = ", ".join(f"`{c}` {kind}" for c, kind in keyed.dtypes)
    for digit in _digits(keys, bounds):
        parted = stored(
            keyed.withColumn("digit", digit.cast("int")).groupBy("block").applyInArrow(_sorted_by_digit, f"{fields}, digit int, nth long"),
            "sorted-blocks",
        )
        runs = parted.groupBy("digit", "block").agg(F.count("*").alias("rows"))
        runs = runs.withColumn("before", F.sum("rows").over(Window.partitionBy("digit").orderBy("block")) - F.col("rows"))
        # A digit has a few thousand values, so their totals are a small table at any size.
        totals = sorted(parted.groupBy("digit").count().collect())
        begins = np.cumsum([0, *(r["count"] for r in totals)]).tolist()
        begins = spark.createDataFrame([(r.digit, at) for r, at in zip(totals, begins, strict=False)], "digit int, begins long")
        placed = parted.join(runs.drop("rows"), ["digit", "block"]).join(F.broadcast(begins), "digit")
        placed = placed.withColumn("place", F.col("begins") + F.col("before") + F.col("nth"))
        keyed = placed.select(*columns, "place", F.floor(F.col("place") / size).alias("block"))
    return keyed.select(*columns, (F.col("place") + 1).alias("rank"))


def _digits(keys: list[tuple[str, bool]], bounds: list) -> list[Column]:
    """The digits in which rows differ, last one first; they sort as unsigned numbers."""
    digits = []
    for (key, falls), (least, most, nulls) in reversed(list(zip(keys, bounds, strict=True))):
        if least is not None:
            # Flipping the sign bit puts negative numbers first; all values share the bits above the highest that differs.
            number = F.col(key).cast("long").bitwiseXOR(F.lit(-1 << 63))
            number = F.bitwise_not(number) if falls else number
            for shift in range(0, ((least ^ most) & ((1 << 64) - 1)).bit_length(), DIGIT):
                digits.append(F.coalesce(F.shiftrightunsigned(number, shift).bitwiseAND((1 << DIGIT) - 1), F.lit(0)))
        if nulls:
            digits.append(F.col(key).isNull().cast("int"))
    return digits or [F.lit(0)]


def _sorted_by_digit(table: pa.Table) -> pa.Table:
    """The rows of a block with their number among those of the same digit, in order of place."""
    table = table.sort_by("place")
    digit = table["digit"].to_numpy()
    order = np.argsort(digit, kind="stable")
    digit = digit[order]
    nth = np.arange(len(digit)) - np.searchsorted(digit, digit)
    return table.take(pa.array(order)).append_column("nth", pa.array(nth, pa.int64()))
