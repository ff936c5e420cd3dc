"""Reports on delivered association files.

Inputs are stored lines (``file_name, line_no, delivered_at, line``). A line
stored twice under the same file name and line number is an exact copy, so each
report either deduplicates a narrow projection of the lines (never the whole
text when it is not needed) or is insensitive to copies by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusqc.schema import ASSOCIATION_COLUMNS
from locusqc.sources.lines import classify_lines, header_matches
from locusqc.storage import stored

RESEND_SUFFIX = ".resend.tsv"
_RELEASE_PATTERN = r"^release-([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_MICROS_PER_DAY = 86_400_000_000


def release_date(file_name: str) -> Column:
    """The date that a name like ``release-YYYY-MM-DD/...`` begins with, null if there is no valid one."""
    return F.try_to_date(F.nullif(F.regexp_extract(file_name, _RELEASE_PATTERN, 1), F.lit("")), "yyyy-MM-dd")


def original_name(file_name: str) -> Column:
    """The name of the file that a re-sent one replaces."""
    return F.concat(F.expr(f"substring({file_name}, 1, length({file_name}) - {len(RESEND_SUFFIX)})"), F.lit(".tsv"))


def file_summary(lines: DataFrame) -> DataFrame:
    """``file_name, first_delivered_at, n_lines, has_header, n_rows, n_malformed`` per file.

    Lines are classified where they lie; only (file, line number, arrival, three
    flags) is deduplicated and then aggregated per file.
    """
    c = classify_lines(lines)
    data = ~F.col("is_header_slot") & ~F.col("is_empty")
    compact = c.select(
        "file_name",
        "line_no",
        "delivered_at",
        (F.col("is_header_slot") & header_matches(F.col("line"))).alias("header_ok"),
        (data & F.col("is_valid")).alias("is_row"),
        (data & ~F.col("is_valid")).alias("is_bad"),
    ).distinct()
    return compact.groupBy("file_name").agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_or("header_ok").alias("has_header"),
        F.count_if("is_row").alias("n_rows"),
        F.count_if("is_bad").alias("n_malformed"),
    )


def files_missing_header(lines: DataFrame) -> DataFrame:
    """``file_name, first_line`` for files whose line 1 is not the expected header."""
    first = lines.where(F.col("line_no") == F.lit(1)).select("file_name", F.col("line").alias("first_line"))
    return first.where(~header_matches(F.col("first_line"))).distinct()


def resent_files(lines: DataFrame) -> DataFrame:
    """``file_name, original_name, original_delivered_at, resent_at, same_content`` per re-sent file.

    The contents are compared exactly with a full outer join of the two files'
    (line number, text) pairs: the files match when every pair finds an equal
    partner. Copies of a stored line only repeat matched pairs, so no
    deduplication is needed.
    """
    is_resend = F.col("file_name").endswith(RESEND_SUFFIX)
    original_of = original_name("file_name")
    arrivals = lines.groupBy("file_name").agg(F.min("delivered_at").alias("first_at"))
    resends = arrivals.where(is_resend).select(
        "file_name", original_of.alias("original_name"), F.col("first_at").alias("resent_at")
    )
    originals = arrivals.select(F.col("file_name").alias("original_name"), F.col("first_at").alias("original_delivered_at"))

    resent_lines = lines.where(is_resend).select(
        original_of.alias("original_name"), "line_no", F.col("line").alias("resent_line")
    )
    original_lines = lines.join(
        resends.select(F.col("original_name").alias("file_name")), "file_name", "left_semi"
    ).select(F.col("file_name").alias("original_name"), "line_no", F.col("line").alias("original_line"))
    pairs = resent_lines.join(original_lines, ["original_name", "line_no"], "full_outer")
    differs = (
        F.col("resent_line").isNull()
        | F.col("original_line").isNull()
        | (F.col("resent_line") != F.col("original_line"))
    )
    mismatches = pairs.groupBy("original_name").agg(F.count_if(differs).alias("n_diff"))

    out = resends.join(originals, "original_name", "left").join(mismatches, "original_name", "left")
    same = F.col("original_delivered_at").isNotNull() & (F.coalesce(F.col("n_diff"), F.lit(0)) == F.lit(0))
    return out.select("file_name", "original_name", "original_delivered_at", "resent_at", same.alias("same_content"))


def delivery_lateness(lines: DataFrame) -> DataFrame:
    """``file_name, release_date, first_delivered_at, days_late`` for files named ``release-YYYY-MM-DD/...``.

    ``days_late`` is the number of whole days from the release date at 00:00 UTC
    to the first arrival, computed on epoch microseconds so the session time zone
    plays no part.
    """
    named = lines.where(F.col("file_name").startswith("release-") & F.col("file_name").rlike(_RELEASE_PATTERN))
    firsts = named.groupBy("file_name").agg(F.min("delivered_at").alias("first_delivered_at"))
    release = F.try_to_date(F.regexp_extract("file_name", _RELEASE_PATTERN, 1), "yyyy-MM-dd")
    with_date = firsts.select("file_name", release.alias("release_date"), "first_delivered_at").where(
        F.col("release_date").isNotNull()
    )
    start = F.unix_date("release_date").cast("long") * F.lit(_MICROS_PER_DAY)
    late = F.floor((F.unix_micros("first_delivered_at") - start) / F.lit(_MICROS_PER_DAY)).cast("int")
    return with_date.select("file_name", "release_date", "first_delivered_at", late.alias("days_late"))


def release_drift(lines: DataFrame) -> DataFrame:
    """How far the texts in each column moved from one release to the next, with the lines and empty fields of each.

    ``drift`` is half the sum, over all texts of the column, of the difference between their shares of
    the two releases' lines: 0 for equal shares, 1 for nothing in common. It's 1 less the shares that
    both have, which are added up as whole numbers. Malformed numbers count as the texts they are;
    lines without 44 fields, the first line of each file and files replaced by re-sent ones don't count.
    """
    resent = lines.where(F.col("file_name").endswith(RESEND_SUFFIX)).select(original_name("file_name").alias("file_name")).distinct()
    fields = F.split("line", "\t", -1)
    rows = (
        lines.where((F.col("line_no") != 1) & (F.size(fields) == len(ASSOCIATION_COLUMNS)))
        .join(resent, "file_name", "left_anti")
        .select("file_name", "line_no", "line").distinct()
        .select(release_date("file_name").alias("release_date"), F.posexplode(fields).alias("place", "value"))
        .where("release_date is not null")
    )
    counts = stored(rows.groupBy("release_date", "place", "value").agg(F.count("*").alias("n")), "field-values")
    in_order = Window.orderBy("release_date")  # one small row a release
    releases = counts.where("place = 0").groupBy("release_date").agg(F.sum("n").alias("n_lines")).select(
        "release_date", "n_lines", F.lag("release_date").over(in_order).alias("previous_release"), F.lag("n_lines").over(in_order).alias("n_previous")
    )

    def times(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    last = Window.partitionBy("place", "value").orderBy("release_date")
    seen = counts.withColumns({"last_release": F.lag("release_date").over(last), "last_n": F.lag("n").over(last)})
    both = F.when(F.col("last_release") == F.col("previous_release"), F.least(times("n", "n_previous"), times("last_n", "n_lines")))
    columns = seen.join(releases, "release_date").groupBy("release_date", "place", "n_lines", "previous_release", "n_previous").agg(
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("n_empty"),
        F.coalesce(F.sum(both), F.lit(0).cast("decimal(38,0)")).alias("both"),
    )
    whole = times("n_lines", "n_previous")
    names = F.array(*map(F.lit, ASSOCIATION_COLUMNS))
    return columns.select(
        "release_date", names[F.col("place")].alias("column_name"), "n_lines", "n_empty", "previous_release",
        ((whole - F.col("both")).cast("double") / whole.cast("double")).alias("drift"),
    )
