"""The five QC conditions, alone and together.

Each condition is a ``Column`` so it can be used in a filter, counted in a funnel,
or grouped on. Conditions on raw columns (source, chromosome names, distance) are
written on the raw columns, not on derived ones, so that Catalyst pushes them into
the Parquet scan and the costly scoring only runs on rows that can pass.

A NULL comparison fails its condition. Strings are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusqc.schema import (
    ASSOCIATION_COLUMNS,
    CATALOGUE_SOURCE,
    CHROMOSOMES,
    MAX_DISTANCE,
    MIN_CONSEQUENCE_SCORE,
    NO_DISTANCE,
)


def evidence_condition(min_consequence: float = MIN_CONSEQUENCE_SCORE) -> Column:
    """A strong predicted consequence, functional-genomics data, or a nearest-gene flag.

    Needs the scored columns. ``fg_score`` of NaN passes, as NaN compares above 0.
    """
    # Cheap tests first: OR stops at the first true one, and Catalyst may inline the
    # consequence score into this condition, so it is only evaluated when needed.
    return (
        (F.col("nearest_score") > F.lit(0.0))
        | (F.col("fg_score") > F.lit(0.0))
        | F.isnan("fg_score")
        | (F.col("vep_max_score") >= F.lit(float(min_consequence)))
    )


def source_condition(source: str = CATALOGUE_SOURCE) -> Column:
    """The study source equals ``source`` exactly."""
    return F.col("gwas_source") == F.lit(source)


def chromosome_condition(allowed: tuple[str, ...] = CHROMOSOMES) -> Column:
    """The variant lies on one of the accepted chromosome names."""
    return F.col("GRCh38_chrom").isin(list(allowed))


def same_chromosome_condition() -> Column:
    """Variant and gene lie on the same chromosome."""
    return F.col("GRCh38_chrom") == F.col("GRCh38_gene_chrom")


def distance_condition(max_distance: int = MAX_DISTANCE) -> Column:
    """Variant and gene lie on the same chromosome within ``max_distance`` bases, inclusive.

    Equivalent to ``snp_gene_dist <= max_distance`` for any limit below the
    sentinel, but stated on raw columns so NULL checks reach the scan.
    """
    if max_distance >= NO_DISTANCE:
        return F.col("snp_gene_dist") <= F.lit(max_distance)
    diff = F.abs(F.col("GRCh38_pos").cast("long") - F.col("GRCh38_gene_pos").cast("long"))
    return same_chromosome_condition() & (diff <= F.lit(max_distance))


def qc_condition(
    source: str = CATALOGUE_SOURCE,
    allowed: tuple[str, ...] = CHROMOSOMES,
    min_consequence: float = MIN_CONSEQUENCE_SCORE,
    max_distance: int = MAX_DISTANCE,
) -> Column:
    """All five QC conditions together."""
    return (
        source_condition(source)
        & chromosome_condition(allowed)
        & same_chromosome_condition()
        & distance_condition(max_distance)
        & evidence_condition(min_consequence)
    )


def filter_source(df: DataFrame, source: str = CATALOGUE_SOURCE) -> DataFrame:
    return df.where(source_condition(source))


def filter_chromosomes(df: DataFrame, allowed: tuple[str, ...] = CHROMOSOMES) -> DataFrame:
    return df.where(chromosome_condition(allowed))


def filter_same_chromosome(df: DataFrame) -> DataFrame:
    return df.where(same_chromosome_condition())


def filter_distance(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    return df.where(distance_condition(max_distance))


def qc_filter(scored: DataFrame, **limits) -> DataFrame:
    """Apply the five QC conditions to a scored table, keeping every column.

    The raw-column conditions are applied first; Catalyst moves them into the scan.
    """
    cheap = (
        source_condition(limits.get("source", CATALOGUE_SOURCE))
        & chromosome_condition(limits.get("allowed", CHROMOSOMES))
        & same_chromosome_condition()
        & distance_condition(limits.get("max_distance", MAX_DISTANCE))
    )
    return scored.where(cheap).where(evidence_condition(limits.get("min_consequence", MIN_CONSEQUENCE_SCORE)))


def association_columns(df: DataFrame) -> DataFrame:
    """Only the 44 association columns, in file order."""
    return df.select(*ASSOCIATION_COLUMNS)
