"""Jobs over the typed ``associations`` table (and the dictionary where scoring needs it).

Each function takes the session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusqc.functions import association_key
from locusqc.operators import reports
from locusqc.operators.dedup import one_per_group
from locusqc.operators.filters import (
    association_columns,
    evidence_condition,
    filter_chromosomes as _filter_chromosomes,
    filter_distance as _filter_distance,
    filter_same_chromosome as _filter_same_chromosome,
    filter_source as _filter_source,
)
from locusqc.operators.scoring import score_associations
from locusqc.operators.terms import term_lookup
from locusqc.schema import ASSOCIATION_COLUMNS, KEY_COLUMNS
from locusqc.sources.tables import TableFolder


def association_key_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's five key parts and its joined key ``ck``."""
    df = TableFolder(spark, folder).associations()
    return df.select(*KEY_COLUMNS, association_key().alias("ck"))


def filter_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with enough evidence (consequence, functional genomics or nearest gene), 44 columns."""
    t = TableFolder(spark, folder)
    return association_columns(score_associations(t.associations(), t.term_scores()).where(evidence_condition()))


def filter_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows from the main catalogue source only."""
    return _filter_source(TableFolder(spark, folder).associations())


def filter_chromosomes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose variant lies on an accepted chromosome."""
    return _filter_chromosomes(TableFolder(spark, folder).associations())


def filter_same_chromosome(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose variant and gene share a chromosome."""
    return _filter_same_chromosome(TableFolder(spark, folder).associations())


def filter_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose variant lies within a million bases of its gene."""
    return _filter_distance(TableFolder(spark, folder).associations())


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    df = TableFolder(spark, folder).associations()
    return df.select(association_key().alias("ck"), *ASSOCIATION_COLUMNS)


def one_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key over all rows: the largest p-value (NaN highest, NULL lowest)."""
    return one_per_group(_keyed(spark, folder), keys=("ck",), keep="max")


def one_per_key_min(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key over all rows: the smallest p-value, then NaN, then NULL."""
    return one_per_group(_keyed(spark, folder), keys=("ck",), keep="min")


def one_per_full_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct five-field tuple (NULL a value), largest p-value kept."""
    df = TableFolder(spark, folder).associations()
    return one_per_group(df, keys=KEY_COLUMNS, keep="max")


def catalogue_within_1mb(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue associations within a million bases of their gene, one row per key.

    Returns the key, the p-value and cluster of the kept row, and its distance.
    """
    df = reports.catalogue_within(TableFolder(spark, folder).associations())
    distance = F.abs(F.col("GRCh38_pos").cast("long") - F.col("GRCh38_gene_pos").cast("long")).cast("int")
    keyed = df.select(association_key().alias("ck"), "gwas_pvalue", "cluster_id", distance.alias("snp_gene_dist"))
    kept = one_per_group(keyed, keys=("ck",), keep="max")
    return kept


def count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rows_per_source(TableFolder(spark, folder).associations())


def count_by_nearest(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rows_per_nearest_flag(TableFolder(spark, folder).associations())


def count_by_chromosome(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rows_per_chromosome(TableFolder(spark, folder).associations())


def consequence_score(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return reports.consequence_per_distinct_list(t.associations(), t.term_scores())


def consequence_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return reports.rows_per_winning_term(t.associations(), t.term_scores())


def unknown_consequence_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return reports.unknown_terms(t.associations(), t.term_scores())


def nearest_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.nearest_score_table(TableFolder(spark, folder).associations())


def functional_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.functional_score_table(TableFolder(spark, folder).associations())


def evidence_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rows_per_evidence_tags(TableFolder(spark, folder).associations())


def variant_gene_distance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distance_table(TableFolder(spark, folder).associations())


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distance_bins(TableFolder(spark, folder).associations())


def disease_gene_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.disease_candidates(TableFolder(spark, folder).associations())


def gene_disease_best_pvalue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_pvalue_per_gene_disease(TableFolder(spark, folder).associations())


def source_chromosome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_chromosome_rollup(TableFolder(spark, folder).associations())


def chromosome_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chromosome_names_outside(TableFolder(spark, folder).associations())


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_collisions(TableFolder(spark, folder).associations())


def pvalue_ties(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pvalue_ties(TableFolder(spark, folder).associations())


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_rows(TableFolder(spark, folder).associations())


def approx_distinct_keys_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_keys_per_source(TableFolder(spark, folder).associations())


def approx_variants_per_disease(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_variants_per_disease(TableFolder(spark, folder).associations())


def approx_pvalue_quantiles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_pvalue_quantiles(TableFolder(spark, folder).associations())


def term_usage_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary score: its terms, and the rows, keys and otherwise unsupported rows whose consequence has it."""
    t = TableFolder(spark, folder)
    scored = score_associations(t.associations(), t.term_scores())
    other = F.col("Nearest").isNotNull() | F.coalesce((F.col("fg_score") > 0) | F.isnan("fg_score"), F.lit(False))
    used = scored.groupBy(F.col("vep_max_score").alias("score")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("ck").alias("n_keys"), F.count_if(~other).alias("n_deciding")
    )
    terms = term_lookup(t.term_scores()).groupBy("score").agg(F.count("*").alias("n_terms"))
    none = spark.range(1).select(F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_terms"))
    levels = terms.union(none).groupBy("score").agg(F.sum("n_terms").alias("n_terms"))
    return levels.join(used, "score", "left").select("score", "n_terms", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_keys", "n_deciding")])


def identifier_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Variants, genes and diseases whose rows disagree on position or name, and how many rows are in the minority."""
    nothing = F.lit(0)
    kinds = [
        ("variant_position", "ld_snp_rsID", "GRCh38_chrom", F.col("GRCh38_pos")),
        ("gene_position", "gene_id", "GRCh38_gene_chrom", F.col("GRCh38_gene_pos")),
        ("gene_symbol", "gene_id", "gene_symbol", nothing),
        ("disease_name", "disease_efo_id", "disease_name", nothing),
    ]
    pairs = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(name).alias("name"), place.alias("place"))
        for kind, key, name, place in kinds
    ])
    values = TableFolder(spark, folder).associations().select(F.inline(pairs)).dropna().groupBy("kind", "id", "name", "place").count()
    found = values.groupBy("kind", "id").agg(
        F.count("*").alias("n_values"), F.sum("count").alias("n_rows"), (F.sum("count") - F.max("count")).alias("n_minority")
    )
    return found.where("n_values > 1")
