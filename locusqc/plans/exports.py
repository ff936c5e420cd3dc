"""Jobs that write TSV folders: the file-to-file QC job and the exports.

Each writes to a folder that does not exist yet and fails rather than overwrite.
Row counts are taken with ``DataFrame.observe`` while the rows are written, so a
count costs no second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from locusqc.operators.filters import source_condition
from locusqc.operators.merge import CuratedTable
from locusqc.operators.scoring import score_associations
from locusqc.plans.qc import QcOptions, qc_pipeline
from locusqc.schema import CATALOGUE_SOURCE, SCORED_COLUMNS
from locusqc.sources.lines import parse_association_lines
from locusqc.sources.tables import TableFolder
from locusqc.sources.tsv import read_tsv_folder, write_tsv
from locusqc.storage import new_folder_path, stored


def write_counted(df: DataFrame, path: str, fmt: str = "tsv") -> int:
    """Write ``df`` as a TSV (or Parquet) folder and return the number of rows written."""
    seen = Observation("written")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if fmt == "tsv":
        write_tsv(observed, path)
    elif fmt == "parquet":
        observed.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown output format {fmt!r}")
    return int(seen.get["rows"])


def run_qc_job(
    spark: SparkSession,
    lines: DataFrame,
    terms: DataFrame,
    output_path: str,
    options: QcOptions = QcOptions(),
    fmt: str = "tsv",
) -> int:
    """Delivered lines in, QC result out as a TSV folder; returns the retained row count.

    ``fmt='parquet'`` writes Parquet instead, which keeps empty strings apart from NULL.

    Stored copies of a line are identical rows, and the job keeps one row per key,
    so the lines are parsed without a deduplication shuffle: the only shuffle of
    the job is the one on the association key.
    """
    associations = parse_association_lines(lines, dedupe=False)
    return write_counted(qc_pipeline(associations, terms, options), output_path, fmt)


def merge_delivery(curated: CuratedTable, lines: DataFrame, terms: DataFrame, options: QcOptions = QcOptions()) -> int:
    """QC newly delivered lines, merge the result into a curated table and return its number of rows.

    ``curated`` must keep rows by the same rules as ``options``.
    """
    if (curated.keep, curated.strict_key) != (options.keep, options.strict_key):
        raise ValueError("the curated table keeps other rows of a key than the options ask for")
    # Stored, as the merge looks at the keys first and then at the rows.
    curated.merge(stored(qc_pipeline(parse_association_lines(lines, dedupe=False), terms, options), "delivery-qc"))
    return curated.count()


def qc_files_to_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run the file-to-file QC job into a new folder; returns ``output_path, retained_rows``."""
    t = TableFolder(spark, folder)
    path = new_folder_path(spark, "qc")
    n = run_qc_job(spark, t.association_lines(), t.term_scores(), path)
    return spark.createDataFrame([(path, n)], "output_path string, retained_rows long")


def write_associations_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every association row to a new TSV folder and return the rows read back from it."""
    path = new_folder_path(spark, "associations")
    write_tsv(TableFolder(spark, folder).associations(), path)
    return read_tsv_folder(spark, path)


def source_extract(spark: SparkSession, folder: str, source: str = CATALOGUE_SOURCE) -> DataFrame:
    """Export the scored rows of one source, with no other filter, to a new TSV folder.

    Returns ``output_path, n_rows``.
    """
    t = TableFolder(spark, folder)
    scored = score_associations(t.associations(), t.term_scores()).where(source_condition(source))
    path = new_folder_path(spark, "source-extract")
    n = write_counted(scored.select(*SCORED_COLUMNS), path)
    return spark.createDataFrame([(path, n)], "output_path string, n_rows long")
