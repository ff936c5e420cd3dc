"""Adding columns that Spark evaluates exactly once per row.

When a filter on a projected column is pushed below the projection, Catalyst
substitutes the column's expression into the filter; a costly expression (a
line split, a dictionary scan) then runs once for the filter and again for every
later reference. A generator is a boundary that filters on its output are not
pushed through, so producing the columns from ``inline(array(struct(...)))``
evaluates each expression once and lets later steps read the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` appended, each evaluated once per row."""
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
