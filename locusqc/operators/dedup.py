"""Keeping one row per key.

The QC job keeps, per association key, the row with the largest p-value: NaN
ranks above every number and NULL below, so a key whose p-values are all NULL
still keeps a row. ``keep='min'`` keeps the most significant row instead
(numbers ascending, then NaN, then NULL). Equal p-values go to the smallest
``cluster_id``, and then to the smallest remaining columns, so the choice is the
same on every run and every partitioning.

This is a ``row_number`` window filtered to 1. Spark plans it with a partial
top-1 on each map partition before the shuffle (``WindowGroupLimit``), so a key
holding a large share of the rows sends at most one row per map partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def ranking(df: DataFrame, keys: tuple[str, ...], keep: str = "max", order_by: str = "gwas_pvalue",
            tie_break: tuple[str, ...] = ("cluster_id",)) -> list[Column]:
    """Sort order that puts the kept row of each key first."""
    if keep == "max":
        primary = F.col(order_by).desc_nulls_last()
    elif keep == "min":
        primary = F.col(order_by).asc_nulls_last()
    else:
        raise ValueError(f"keep must be 'max' or 'min', not {keep!r}")
    used = set(keys) | {order_by} | set(tie_break)
    rest = [c for c in df.columns if c not in used]
    return [primary] + [F.col(c).asc_nulls_last() for c in tie_break] + [F.col(c).asc_nulls_last() for c in rest]


def one_per_group(
    df: DataFrame,
    keys: tuple[str, ...] = ("ck",),
    keep: str = "max",
    order_by: str = "gwas_pvalue",
    tie_break: tuple[str, ...] = ("cluster_id",),
) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is a value), chosen as described above."""
    window = Window.partitionBy(*keys).orderBy(*ranking(df, keys, keep, order_by, tie_break))
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == F.lit(1)).drop(_RANK)
