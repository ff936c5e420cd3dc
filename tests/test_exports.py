"""The exporting jobs: what they write equals what they were meant to write."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from locusqc.plans import exports
from locusqc.plans.qc import qc_pipeline
from locusqc.operators.scoring import score_associations
from locusqc.schema import SCORED_COLUMNS, SCORED_SCHEMA
from locusqc.sources.lines import parse_association_lines
from locusqc.sources.tables import TableFolder
from locusqc.sources.tsv import read_tsv_folder
from tests.compare import rows_of
from tests.conftest import tables


def _blank_to_null(df):
    """Empty strings as NULL: both are written as an empty TSV field."""
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def test_write_tsv_job_returns_the_table(spark):
    folder = tables("odd")
    back = exports.write_associations_tsv(spark, folder)
    assert Counter(rows_of(back)) == Counter(rows_of(_blank_to_null(TableFolder(spark, folder).associations())))


def test_source_extract_holds_the_scored_catalogue_rows(spark):
    folder = tables("sf0.01")
    t = TableFolder(spark, folder)
    (summary,) = exports.source_extract(spark, folder).collect()
    back = read_tsv_folder(spark, summary["output_path"], SCORED_SCHEMA)
    assert back.count() == summary["n_rows"] > 0
    expected = score_associations(t.associations(), t.term_scores()).where(F.col("gwas_source") == "GWAS Catalog")
    assert back.columns == list(SCORED_COLUMNS)
    assert Counter(rows_of(back)) == Counter(rows_of(_blank_to_null(expected.select(*SCORED_COLUMNS))))


def test_files_to_folder_counts_the_qc_result(spark):
    folder = tables("sf0.01")
    t = TableFolder(spark, folder)
    summary = exports.qc_files_to_folder(spark, folder).collect()
    expected = qc_pipeline(parse_association_lines(t.association_lines()), t.term_scores()).count()
    assert len(summary) == 1 and summary[0]["retained_rows"] == expected > 0
    assert read_tsv_folder(spark, summary[0]["output_path"], SCORED_SCHEMA).count() == expected
