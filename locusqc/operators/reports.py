"""Reports over association rows: counts, audits, score tables, candidates.

Every report is a grouped aggregation. Spark aggregates partially inside each
task before the shuffle, so a value holding a large share of the rows (one
disease holds about a tenth of them) costs one partial row per task, not a hot
reducer. Reports that need the consequence score first collapse the table to its
distinct consequence lists with their row counts, and score those lists once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusqc.functions import (
    association_key,
    functional_score,
    functional_tags,
    gene_distance,
    nearest_score,
    split_consequence_terms,
)
from locusqc.operators.filters import (
    chromosome_condition,
    distance_condition,
    same_chromosome_condition,
    source_condition,
)
from locusqc.operators.scoring import with_consequence
from locusqc.operators.terms import term_lookup
from locusqc.schema import ASSOCIATION_COLUMNS, CHROMOSOMES, KEY_COLUMNS



def _rows() -> Column:
    """count(*) as a column."""
    return F.count(F.lit(1))


def rows_per_source(df: DataFrame) -> DataFrame:
    """``gwas_source, n_rows``: rows per study source, NULL as its own group."""
    return df.groupBy("gwas_source").agg(_rows().alias("n_rows"))


def rows_per_nearest_flag(df: DataFrame) -> DataFrame:
    """``Nearest, n_rows`` for catalogue rows; NULL and NaN are groups of their own."""
    return df.where(source_condition()).groupBy("Nearest").agg(_rows().alias("n_rows"))


def rows_per_chromosome(df: DataFrame) -> DataFrame:
    """``GRCh38_chrom, GRCh38_chrom_count``, largest count first."""
    counts = df.groupBy("GRCh38_chrom").agg(_rows().alias("GRCh38_chrom_count"))
    return counts.orderBy(F.col("GRCh38_chrom_count").desc(), F.col("GRCh38_chrom").asc_nulls_last())


def list_counts(df: DataFrame) -> DataFrame:
    """``vep_terms, n_rows``: the distinct consequence lists and how many rows hold each."""
    return df.groupBy("vep_terms").agg(_rows().alias("n_rows"))


def consequence_per_distinct_list(df: DataFrame, terms: DataFrame) -> DataFrame:
    """``vep_terms, vep_max_score, vep_max_score_term, n_rows`` per distinct list."""
    scored = with_consequence(list_counts(df), terms)
    return scored.select("vep_terms", "vep_max_score", "vep_max_score_term", "n_rows")


def rows_per_winning_term(df: DataFrame, terms: DataFrame) -> DataFrame:
    """``vep_max_score_term, vep_max_score, n_rows``: rows each winning term accounts for."""
    per_list = consequence_per_distinct_list(df, terms)
    return per_list.groupBy("vep_max_score_term", "vep_max_score").agg(F.sum("n_rows").alias("n_rows"))


def unknown_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """``token, n_rows, n_occurrences`` for consequence tokens the dictionary does not score.

    ``n_rows`` counts rows holding the token at least once, ``n_occurrences`` every
    occurrence. Lists are exploded once per distinct list, weighted by its row count.
    """
    lists = list_counts(df)
    tokens = lists.select(
        "vep_terms", "n_rows", F.explode(split_consequence_terms(F.col("vep_terms"))).alias("token")
    )
    per_list = tokens.groupBy("vep_terms", "token").agg(
        F.first("n_rows").alias("n_rows"), _rows().alias("k")
    )
    known = term_lookup(terms).select(F.col("term").alias("token"))
    unknown = per_list.join(known, "token", "left_anti")
    return unknown.groupBy("token").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.col("n_rows") * F.col("k")).alias("n_occurrences")
    )


def nearest_score_table(df: DataFrame) -> DataFrame:
    """``Nearest, nearest_score, nearest_score_zero_absent, n_rows`` per distinct flag."""
    counts = df.groupBy("Nearest").agg(_rows().alias("n_rows"))
    return counts.select(
        "Nearest",
        nearest_score(F.col("Nearest")).alias("nearest_score"),
        nearest_score(F.col("Nearest"), zero_is_absent=True).alias("nearest_score_zero_absent"),
        "n_rows",
    )


def functional_score_table(df: DataFrame) -> DataFrame:
    """``GTEx, Fantom5, DHS, PCHiC, fg_score, fg_score_term, n_rows`` per distinct signal tuple."""
    cols = ["GTEx", "Fantom5", "DHS", "PCHiC"]
    counts = df.groupBy(*cols).agg(_rows().alias("n_rows"))
    signals = [F.col(c) for c in cols]
    return counts.select(
        *cols,
        functional_score(*signals).alias("fg_score"),
        functional_tags(*signals).alias("fg_score_term"),
        "n_rows",
    )


def rows_per_evidence_tags(df: DataFrame) -> DataFrame:
    """``fg_score_term, n_rows``: rows per combination of contributing signals."""
    tags = functional_tags(F.col("GTEx"), F.col("Fantom5"), F.col("DHS"), F.col("PCHiC"))
    return df.groupBy(tags.alias("fg_score_term")).agg(_rows().alias("n_rows"))


def distance_table(df: DataFrame) -> DataFrame:
    """``GRCh38_chrom, GRCh38_gene_chrom, GRCh38_pos, GRCh38_gene_pos, snp_gene_dist, n_rows``."""
    cols = ["GRCh38_chrom", "GRCh38_gene_chrom", "GRCh38_pos", "GRCh38_gene_pos"]
    counts = df.groupBy(*cols).agg(_rows().alias("n_rows"))
    return counts.select(*cols, gene_distance(*[F.col(c) for c in cols]).alias("snp_gene_dist"), "n_rows")


def catalogue_on_standard_chromosomes(df: DataFrame) -> DataFrame:
    """Catalogue rows on an accepted chromosome, with the gene on the same one and both positions set."""
    return df.where(
        source_condition()
        & chromosome_condition()
        & same_chromosome_condition()
        & F.col("GRCh38_pos").isNotNull()
        & F.col("GRCh38_gene_pos").isNotNull()
    )


def catalogue_within(df: DataFrame, max_distance: int = 1_000_000) -> DataFrame:
    """Catalogue rows on an accepted chromosome within ``max_distance`` of their gene."""
    return df.where(source_condition() & chromosome_condition() & distance_condition(max_distance))


def distance_bins(df: DataFrame, bin_size: int = 100_000) -> DataFrame:
    """``bin, n_rows``: catalogue rows by variant-to-gene distance, in bins of ``bin_size`` bases."""
    rows = catalogue_on_standard_chromosomes(df)
    d = F.abs(F.col("GRCh38_pos").cast("long") - F.col("GRCh38_gene_pos").cast("long"))
    return rows.groupBy(F.floor(d / F.lit(bin_size)).cast("int").alias("bin")).agg(_rows().alias("n_rows"))


def disease_candidates(df: DataFrame, max_distance: int = 1_000_000) -> DataFrame:
    """``disease_efo_id, n_genes, n_variants, n_rows`` over catalogue rows near their gene."""
    rows = catalogue_within(df, max_distance).where(
        F.col("disease_efo_id").isNotNull() & F.col("gene_id").isNotNull()
    )
    return rows.groupBy("disease_efo_id").agg(
        F.count_distinct("gene_id").alias("n_genes"),
        F.count_distinct("ld_snp_rsID").alias("n_variants"),
        _rows().alias("n_rows"),
    )


def best_pvalue_per_gene_disease(df: DataFrame, max_distance: int = 1_000_000) -> DataFrame:
    """``gene_id, disease_efo_id, best_pvalue, n_variants, n_publications``.

    ``best_pvalue`` is the smallest p-value that is a number (not NULL, not NaN).
    """
    rows = catalogue_within(df, max_distance).where(
        F.col("disease_efo_id").isNotNull() & F.col("gene_id").isNotNull()
    )
    p = F.col("gwas_pvalue")
    return rows.groupBy("gene_id", "disease_efo_id").agg(
        F.min(F.when(~F.isnan(p), p)).alias("best_pvalue"),
        F.count_distinct("ld_snp_rsID").alias("n_variants"),
        F.count_distinct("gwas_pmid").alias("n_publications"),
    )


def source_chromosome_rollup(df: DataFrame) -> DataFrame:
    """``gwas_source, GRCh38_chrom, level, n_rows``: counts, per-source subtotals (level 1), total (2)."""
    rolled = df.rollup("gwas_source", "GRCh38_chrom").agg(
        _rows().alias("n_rows"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select("gwas_source", "GRCh38_chrom", level.cast("int").alias("level"), "n_rows")


def chromosome_names_outside(df: DataFrame, allowed: tuple[str, ...] = CHROMOSOMES) -> DataFrame:
    """``field, name, n_rows`` for chromosome names (variant or gene side) outside ``allowed`` or NULL."""
    sides = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("variant").alias("field"), F.col("GRCh38_chrom").alias("name")),
                F.struct(F.lit("gene").alias("field"), F.col("GRCh38_gene_chrom").alias("name")),
            )
        ).alias("s")
    ).select("s.field", "s.name")
    odd = sides.where(F.col("name").isNull() | ~F.col("name").isin(list(allowed)))
    return odd.groupBy("field", "name").agg(_rows().alias("n_rows"))


def key_collisions(df: DataFrame) -> DataFrame:
    """``ck, n_tuples, n_rows`` for keys that two or more distinct five-field tuples produce."""
    tuples = df.groupBy(association_key().alias("ck"), *KEY_COLUMNS).agg(_rows().alias("n"))
    per_key = tuples.groupBy("ck").agg(_rows().alias("n_tuples"), F.sum("n").alias("n_rows"))
    return per_key.where(F.col("n_tuples") >= F.lit(2))


def repeated_rows(df: DataFrame) -> DataFrame:
    """The 44 columns of each row stored two or more times, and ``copies``."""
    return (
        df.groupBy(*ASSOCIATION_COLUMNS)
        .agg(_rows().alias("copies"))
        .where(F.col("copies") >= F.lit(2))
    )


def pvalue_ties(df: DataFrame) -> DataFrame:
    """``ck, top_pvalue, n_tied, n_clusters`` for keys whose top p-value several distinct rows share.

    Runs as three aggregations and no window, so a hot key never lands whole in one
    task: distinct rows, then per (key, p-value) the number of distinct rows and
    clusters, then per key the entry with the top p-value (NaN above numbers, NULL
    below), each with partial aggregation before its shuffle.

    Two 64-bit hashes of all columns tell the rows of a key apart, so the wide rows
    themselves are never shuffled.
    """
    columns = [F.col(c) for c in ASSOCIATION_COLUMNS]
    # xxhash64 skips NULLs, so which columns are NULL is hashed as well.
    content = columns + [c.isNull() for c in columns]
    distinct_rows = df.select(
        association_key().alias("ck"),
        "gwas_pvalue",
        "cluster_id",
        F.xxhash64(*content).alias("hash_1"),
        F.xxhash64(F.lit(1), *content).alias("hash_2"),
    ).distinct()
    per_value = distinct_rows.groupBy("ck", "gwas_pvalue").agg(
        _rows().alias("n_tied"), F.count_distinct("cluster_id").alias("n_clusters")
    )
    # Whether there is a p-value comes first: it orders NULL below every number.
    entry = F.struct(F.col("gwas_pvalue").isNotNull().alias("has"), "gwas_pvalue", "n_tied", "n_clusters")
    top = per_value.groupBy("ck").agg(F.max(entry).alias("t"))
    return top.select(
        "ck",
        F.col("t.gwas_pvalue").alias("top_pvalue"),
        F.col("t.n_tied").alias("n_tied"),
        F.col("t.n_clusters").alias("n_clusters"),
    ).where(F.col("n_tied") >= F.lit(2))


def approx_keys_per_source(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``gwas_source, approx_keys, n_rows``: HyperLogLog++ estimate of distinct keys per source."""
    return df.groupBy("gwas_source").agg(
        F.approx_count_distinct(association_key(), rsd).alias("approx_keys"), _rows().alias("n_rows")
    )


def approx_variants_per_disease(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``disease_efo_id, approx_variants, n_rows``: estimated distinct LD variants per disease."""
    return df.groupBy("disease_efo_id").agg(
        F.approx_count_distinct("ld_snp_rsID", rsd).alias("approx_variants"), _rows().alias("n_rows")
    )


def approx_pvalue_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``gwas_source, p_median, p_01, n_values`` over p-values that are numbers."""
    p = F.col("gwas_pvalue")
    numeric = F.when(p.isNotNull() & ~F.isnan(p), p)
    q = F.percentile_approx(numeric, [0.5, 0.01], accuracy)
    return df.groupBy("gwas_source").agg(q.alias("q"), F.count(numeric).alias("n_values")).select(
        "gwas_source",
        F.col("q")[0].alias("p_median"),
        F.col("q")[1].alias("p_01"),
        "n_values",
    )
