"""Parsing delivered association lines into typed rows.

A delivered file is a header line followed by one tab-separated line per
association. The reader follows the format strictly:

* line 1 of each file is the header slot and never a row, even when a file was
  delivered without its header and line 1 holds data;
* empty lines are skipped;
* a line needs exactly 44 fields, bound by position to the association schema;
  numbers must be spelled as ``locusqc.functions.fields`` allows, otherwise the
  whole line is dropped as malformed;
* a stored line that appears twice (same file and line number) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusqc.functions.fields import field_is_valid, parse_field
from locusqc.functions.once import with_columns_once
from locusqc.schema import ASSOCIATION_FIELDS, HEADER_LINE

N_FIELDS = len(ASSOCIATION_FIELDS)


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _numbers_valid(fields: Column) -> Column:
    """True when every numeric field of a split line is empty or correctly spelled."""
    cond = F.lit(True)
    for i, (_, dtype) in enumerate(ASSOCIATION_FIELDS):
        if not isinstance(dtype, T.StringType):
            cond = cond & field_is_valid(F.try_element_at(fields, F.lit(i + 1)), dtype)
    return cond


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_header_slot``, ``is_empty``, ``n_fields`` and ``is_valid`` to each line.

    The classification is row-local, so it runs before any shuffle. ``is_valid``
    only says whether the text parses; whether the line is a data row also depends
    on ``is_header_slot`` and ``is_empty``.
    """
    return (
        with_columns_once(lines, {"_fields": _fields(F.col("line"))})
        .withColumn("is_header_slot", F.col("line_no") == F.lit(1))
        .withColumn("is_empty", F.col("line") == F.lit(""))
        .withColumn("n_fields", F.size("_fields"))
        .withColumn(
            "is_valid",
            (F.col("n_fields") == F.lit(N_FIELDS)) & F.coalesce(_numbers_valid(F.col("_fields")), F.lit(False)),
        )
        .drop("_fields")
    )


def parse_association_lines(lines: DataFrame, dedupe: bool = True, keep_source: bool = False) -> DataFrame:
    """Typed 44-column association rows from delivered lines.

    ``dedupe`` keeps one copy of lines stored twice under the same file name and
    line number. Stored copies are identical in every column, so the raw lines
    are deduplicated with a hash aggregation on their four columns before any
    parsing; that shuffle also spreads the parsing over the cluster. A caller that
    keeps one row per key afterwards can skip it and save the shuffle.
    ``keep_source`` also returns ``file_name``, ``line_no`` and ``delivered_at``.
    """
    data = lines.where((F.col("line_no") != F.lit(1)) & (F.col("line") != F.lit("")))
    if dedupe:
        data = data.select("file_name", "line_no", "delivered_at", "line").distinct()
    data = with_columns_once(data, {"_fields": _fields(F.col("line"))})
    data = data.where(
        (F.size("_fields") == F.lit(N_FIELDS)) & F.coalesce(_numbers_valid(F.col("_fields")), F.lit(False))
    )
    typed = [
        parse_field(F.col("_fields")[i], dtype).alias(name) for i, (name, dtype) in enumerate(ASSOCIATION_FIELDS)
    ]
    source = [F.col("file_name"), F.col("line_no"), F.col("delivered_at")]
    rows = data.select(*source, *typed)
    if not keep_source:
        rows = rows.drop("file_name", "line_no", "delivered_at")
    return rows


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that the reader drops as malformed, with the reason.

    Every non-empty line except line 1 of its file is checked. ``reason`` is
    ``'field_count'`` when the line does not have 44 tab-separated fields and
    ``'bad_number'`` when a numeric field is misspelled. Copies count once.
    """
    classified = classify_lines(lines)
    bad = classified.where(~F.col("is_header_slot") & ~F.col("is_empty") & ~F.col("is_valid"))
    return (
        bad.select(
            "file_name",
            "line_no",
            "delivered_at",
            "line",
            F.col("n_fields").cast("int").alias("n_fields"),
            F.when(F.col("n_fields") != F.lit(N_FIELDS), F.lit("field_count"))
            .otherwise(F.lit("bad_number"))
            .alias("reason"),
        )
        # Stored copies are identical, so a hash distinct removes them.
        .distinct()
    )


def header_matches(line: Column) -> Column:
    """True when a line is exactly the expected header."""
    return line == F.lit(HEADER_LINE)
