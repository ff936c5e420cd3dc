"""Jobs on genomic loci and on the genes near them (the ``associations`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusqc.operators import loci
from locusqc.sources.tables import TableFolder


def disease_loci(spark: SparkSession, folder: str) -> DataFrame:
    """Each disease's separate loci, with their extent, lead variant and best p-value."""
    return loci.disease_loci(TableFolder(spark, folder).associations())


def shared_disease_loci(spark: SparkSession, folder: str) -> DataFrame:
    """Loci that two diseases have in common, to spot shared causes."""
    return loci.shared_loci(TableFolder(spark, folder).associations())


def nearest_gene_check(spark: SparkSession, folder: str) -> DataFrame:
    """The truly nearest gene of each variant, and whether the delivered flag agrees."""
    return loci.nearest_genes(TableFolder(spark, folder).associations())


def linked_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """LD clusters joined into independent loci, so that a locus reported many times counts once."""
    return loci.linked_clusters(TableFolder(spark, folder).associations())


def signal_top_genes(spark: SparkSession, folder: str) -> DataFrame:
    """For each study signal the genes that the upstream ranking supports most, and how clearly they lead."""
    return loci.leading_genes(TableFolder(spark, folder).associations())


def independent_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Each disease's independent lead variants, with the weaker ones around them counted rather than listed."""
    return loci.independent_signals(TableFolder(spark, folder).associations())


def signal_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Publications that report each lead variant or one nearby, to tell replicated findings from single reports."""
    return loci.signal_replication(TableFolder(spark, folder).associations())
