"""Tab-separated files: delivered association files, the dictionary file, QC output.

Output folders are written by Spark's CSV writer with a tab separator and a
header in every part file. NULL and the empty string are both written as an
empty field, and leading or trailing spaces are kept. Values holding a tab, a
quote or a line break are quoted, so ``read_tsv_folder`` (Spark's CSV reader with
the same options) reads a folder back exactly. Infinite numbers are written as ``Inf``
and ``-Inf``, as delivered files have them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusqc.schema import ASSOCIATION_SCHEMA
from locusqc.sources.lines import parse_association_lines

_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Rows of a part file, at most: a part is read back by one task.
_PART_ROWS = 1_000_000


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of headed TSV part files.

    The default mode fails when the folder already exists, so a finished output
    is never overwritten by accident.
    """
    infinite = float("inf")
    columns = [
        F.when(F.col(c) == infinite, "Inf").when(F.col(c) == -infinite, "-Inf").otherwise(F.col(c).cast("string")).alias(c)
        if kind in ("double", "float")
        else F.col(c)
        for c, kind in df.dtypes
    ]
    df.select(*columns).write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=_PART_ROWS).csv(path)


def read_tsv_folder(spark: SparkSession, path: str, schema: T.StructType = ASSOCIATION_SCHEMA) -> DataFrame:
    """Read a folder written by ``write_tsv`` back with a fixed schema, binding by position.

    Quoted values may hold line breaks, so records may span lines; each part file
    is then read by one task, and the writer produces one part per partition.
    """
    return (
        spark.read.schema(schema)
        .options(**_WRITE_OPTIONS)
        .options(multiLine="true", positiveInf="Inf", negativeInf="-Inf")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_association_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed association rows from delivered TSV files (a file, folder or glob).

    Lines are parsed by the strict rules. The first line of each file is its header
    slot and is never data, as in the delivered-lines table.
    """
    # One column and no quoting: each line is a value as it stands. A line that does hold the
    # separator is kept whole as a corrupt record.
    lines = (
        spark.read.schema("value string, whole string")
        .options(sep="\u0001", quote="", header="true", columnNameOfCorruptRecord="whole")
        .csv(path)
    )
    lines = lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(2).alias("line_no"),
        F.lit(None).cast("timestamp").alias("delivered_at"),
        F.coalesce("whole", "value").alias("line"),
    )
    return parse_association_lines(lines, dedupe=False)


def read_term_scores_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The dictionary file (``uri``, ``term``, ``score`` with a header) as dictionary lines.

    ``line_no`` is a 64-bit number that increases in file order, so that the rule
    "the later line wins" applies as for the dictionary table; it is not a count of
    lines. The score is read as a double whatever its spelling (``1.`` included);
    a score that does not parse becomes NULL and the line is later ignored.
    """
    raw = (
        spark.read.schema("uri string, term string, score string")
        .option("sep", "\t")
        .option("header", "true")
        .csv(path)
    )
    return raw.select(
        F.monotonically_increasing_id().alias("line_no"),
        "uri",
        "term",
        F.col("score").try_cast("double").alias("score"),
    )
