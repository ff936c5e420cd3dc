"""Jobs over the consequence-term dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusqc.operators import terms
from locusqc.sources.tables import TableFolder


def read_term_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary lines with a term and a score, unchanged."""
    return terms.valid_term_lines(TableFolder(spark, folder).term_scores())


def term_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One score per term: its last valid line wins."""
    return terms.term_lookup(TableFolder(spark, folder).term_scores())


def term_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Terms defined on several valid lines, with their first and winning scores."""
    return terms.term_conflicts(TableFolder(spark, folder).term_scores())
