"""Scoring: the seven columns the QC job derives from each association row.

``ck``                  association key (variant, lead variant, disease, gene, publication)
``vep_max_score``       best dictionary score among the predicted consequence terms
``vep_max_score_term``  the leftmost term with that score
``nearest_score``       0.5 when a nearest-gene flag is present, else 0
``fg_score``            weighted functional-genomics score of GTEx, Fantom5, DHS, PCHiC
``fg_score_term``       the signals that contribute to ``fg_score``
``snp_gene_dist``       variant-to-gene distance, 2147483647 when undefined

All seven are native column expressions. Only the consequence score needs the
dictionary, which arrives as a single map value (a scalar subquery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusqc.functions import (
    association_key,
    functional_score,
    functional_tags,
    gene_distance,
    nearest_score,
    split_consequence_terms,
)
from locusqc.functions.once import with_columns_once
from locusqc.functions.consequence import best_token, consequence_score, consequence_term
from locusqc.operators.terms import term_score_map
from locusqc.schema import KEY_COLUMNS

_MAP = "__term_scores"
_BEST = "__consequence"
_TOKENS = "__tokens"


def with_association_key(df: DataFrame, columns: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """Add ``ck``."""
    return df.withColumn("ck", association_key(*columns))


def with_consequence(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``vep_max_score`` and ``vep_max_score_term`` from the dictionary ``terms``.

    The dictionary becomes one map value, computed once by a scalar subquery and
    shipped to every task, so the fact table is scored where it lies, without a join
    or a shuffle. A dictionary too large to ship fails with a clear error.
    """
    with_map = df.withColumn(_MAP, term_score_map(terms, _MAP).select(_MAP).scalar())
    tokens = with_map.withColumn(_TOKENS, split_consequence_terms(F.col("vep_terms")))
    best = with_columns_once(tokens, {_BEST: best_token(F.col(_TOKENS), F.col(_MAP))})
    return best.withColumn("vep_max_score", consequence_score(F.col(_BEST))).withColumn(
        "vep_max_score_term", consequence_term(F.col(_BEST))
    ).drop(_MAP, _TOKENS, _BEST)


def with_nearest_score(df: DataFrame, zero_is_absent: bool = False) -> DataFrame:
    """Add ``nearest_score``; see ``locusqc.functions.nearest_score``."""
    return df.withColumn("nearest_score", nearest_score(F.col("Nearest"), zero_is_absent))


def with_functional_score(df: DataFrame) -> DataFrame:
    """Add ``fg_score`` and ``fg_score_term``."""
    signals = [F.col("GTEx"), F.col("Fantom5"), F.col("DHS"), F.col("PCHiC")]
    return df.withColumn("fg_score", functional_score(*signals)).withColumn(
        "fg_score_term", functional_tags(*signals)
    )


def with_gene_distance(df: DataFrame) -> DataFrame:
    """Add ``snp_gene_dist`` on the current assembly."""
    return df.withColumn(
        "snp_gene_dist",
        gene_distance(F.col("GRCh38_chrom"), F.col("GRCh38_gene_chrom"), F.col("GRCh38_pos"), F.col("GRCh38_gene_pos")),
    )


def score_associations(
    associations: DataFrame,
    terms: DataFrame,
    zero_is_absent: bool = False,
) -> DataFrame:
    """The association rows with the seven derived columns appended, unfiltered."""
    df = with_association_key(associations)
    df = with_consequence(df, terms)
    df = with_nearest_score(df, zero_is_absent)
    df = with_functional_score(df)
    return with_gene_distance(df)


def scored_view(
    associations: DataFrame,
    terms: DataFrame,
    name: str = "scored_associations",
    cache: bool = False,
) -> DataFrame:
    """Register the scored rows as a temporary SQL view and return them.

    ``cache=True`` persists the scored rows (memory, spilling to disk) for a
    session that runs several reports over them; without it every query re-reads
    the source, which keeps filter pushdown into the scan.
    """
    from pyspark import StorageLevel

    scored = score_associations(associations, terms)
    if cache:
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    scored.createOrReplaceTempView(name)
    return scored
