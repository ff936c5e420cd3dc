"""Comparing a Spark DataFrame with the rows of a DuckDB query, as multisets.

Doubles are compared exactly (NaN equals NaN), timestamps as UTC instants, and
the column types must be the same in both engines.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


# Spark type names and the DuckDB types that hold the same values.
SAME_TYPES = {
    "string": "VARCHAR",
    "array<string>": "VARCHAR[]",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


TABLES = ("associations", "association_lines", "term_scores", "curated_versions", "curated_rows", "curated_deliveries")


def duck(folder: str, sql: str, names=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [str(t) for t in rel.types], rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return repr(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(map(norm, v))
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def normalized(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, folder: str, sql: str):
    cols, types, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert [SAME_TYPES.get(t, t) for _, t in df.dtypes] == types, (df.dtypes, types)
    got = Counter(rows_of(df))
    want = normalized(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\nmissing: {missing}\nextra: {extra}"
        )
