"""QC conditions, one row per key, and the whole pipeline on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from locusqc.operators.dedup import one_per_group
from locusqc.operators.scoring import score_associations
from locusqc.plans.qc import QcOptions, qc_funnel_counts, qc_pipeline
from tests.rows import association, associations_df, terms_df

FILTER_CASES = [
    # (overrides, kept by the QC conditions)
    (dict(Nearest=None, GTEx=None, vep_terms="intron_variant"), True),
    (dict(Nearest=None, GTEx=None, vep_terms="upstream_gene_variant"), False),
    (dict(Nearest=None, vep_terms="N/A"), True),
    (dict(Nearest=0.0, vep_terms="N/A", GTEx=None), True),
    (dict(gwas_source="gwas catalog"), False),
    (dict(gwas_source=None), False),
    (dict(gwas_source=" GWAS Catalog"), False),
    (dict(GRCh38_chrom="MT", GRCh38_gene_chrom="MT"), True),
    (dict(GRCh38_chrom="chr1", GRCh38_gene_chrom="chr1"), False),
    (dict(GRCh38_chrom="23", GRCh38_gene_chrom="23"), False),
    (dict(GRCh38_chrom="x", GRCh38_gene_chrom="x"), False),
    (dict(GRCh38_chrom="M", GRCh38_gene_chrom="M"), False),
    (dict(GRCh38_gene_chrom="2"), False),
    (dict(GRCh38_gene_chrom=None), False),
    (dict(GRCh38_pos=1, GRCh38_gene_pos=1000001), True),
    (dict(GRCh38_pos=1, GRCh38_gene_pos=1000002), False),
    (dict(GRCh38_gene_pos=None), False),
    (dict(Nearest=None, vep_terms=None, GTEx=float("nan"), Fantom5=1.0), True),
]


def test_qc_conditions(spark):
    rows = [association(cluster_id=i, ld_snp_rsID=f"rs{i}", **o) for i, (o, _) in enumerate(FILTER_CASES)]
    kept = {r["cluster_id"] for r in qc_pipeline(associations_df(spark, rows), terms_df(spark)).collect()}
    for i, (o, expected) in enumerate(FILTER_CASES):
        assert (i in kept) == expected, o


def test_zero_nearest_absent_drops_rows_with_only_a_zero_flag(spark):
    rows = [association(Nearest=0.0, vep_terms="N/A", GTEx=None)]
    df, terms = associations_df(spark, rows), terms_df(spark)
    assert qc_pipeline(df, terms).count() == 1
    assert qc_pipeline(df, terms, QcOptions(zero_is_absent=True)).count() == 0


def _kept_pvalue(spark, pvalues, keep="max", reject=()):
    rows = [
        association(gwas_pvalue=p, cluster_id=i, gwas_source=("Other" if i in reject else "GWAS Catalog"))
        for i, p in enumerate(pvalues)
    ]
    out = qc_pipeline(associations_df(spark, rows), terms_df(spark), QcOptions(keep=keep)).collect()
    assert len(out) == 1
    return out[0]["gwas_pvalue"], out[0]["cluster_id"]


@pytest.mark.parametrize(
    "pvalues,keep,expected",
    [
        ([1e-8, 1e-5, None], "max", 1e-5),
        ([1e-8, 1e-5, None], "min", 1e-8),
        ([None], "max", None),
        ([None], "min", None),
        ([float("nan"), 1.0], "max", "nan"),
        ([float("nan"), 1.0], "min", 1.0),
        ([float("nan"), None], "min", "nan"),
    ],
)
def test_one_per_key_order(spark, pvalues, keep, expected):
    got, _ = _kept_pvalue(spark, pvalues, keep)
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


def test_rejected_rows_do_not_displace_valid_ones(spark):
    got, cluster = _kept_pvalue(spark, [1e-8, 1e-5], reject={1})
    assert (got, cluster) == (1e-8, 0)


def test_ties_go_to_the_smallest_cluster(spark):
    rows = [association(gwas_pvalue=1e-5, cluster_id=c) for c in (7, 3, None, 5)]
    out = qc_pipeline(associations_df(spark, rows), terms_df(spark)).collect()
    assert [r["cluster_id"] for r in out] == [3]


def test_one_per_key_is_idempotent_and_partitioning_free(spark):
    rows = [
        association(ld_snp_rsID=f"rs{i % 7}", gwas_pvalue=(i % 5) * 1e-6 if i % 11 else None, cluster_id=i % 3)
        for i in range(200)
    ]
    df = score_associations(associations_df(spark, rows), terms_df(spark))
    once = one_per_group(df)
    twice = one_per_group(once)
    spread = one_per_group(df.repartition(13))
    a = sorted(once.collect())
    assert a == sorted(twice.collect()) == sorted(spread.collect())
    assert once.select("ck").distinct().count() == once.count() == df.select("ck").distinct().count()


def test_strict_key_keeps_colliding_tuples_apart(spark):
    rows = [
        association(ld_snp_rsID="rs1", gwas_snp=None, cluster_id=1),
        association(ld_snp_rsID=None, gwas_snp="rs1", cluster_id=2),
    ]
    df, terms = associations_df(spark, rows), terms_df(spark)
    assert qc_pipeline(df, terms).count() == 1
    assert qc_pipeline(df, terms, QcOptions(strict_key=True)).count() == 2


def test_funnel_counts_are_consistent(spark):
    rows = [association(cluster_id=i, ld_snp_rsID=f"rs{i}", **o) for i, (o, _) in enumerate(FILTER_CASES)]
    df, terms = associations_df(spark, rows), terms_df(spark)
    funnel = {r["stage"]: r["n_rows"] for r in qc_funnel_counts(score_associations(df, terms)).collect()}
    assert funnel["input"] == len(rows)
    assert funnel["all_five"] == sum(1 for _, k in FILTER_CASES if k)
    assert funnel["one_per_key"] == qc_pipeline(df, terms).count()
    for stage in ("evidence", "source", "chromosome_list", "same_chromosome", "distance"):
        assert funnel["all_five"] <= funnel[stage] <= funnel["input"]


def test_signals_in_unit_range_score_between_half_and_nine_tenths(spark):
    rows = [
        association(GTEx=(i % 7) / 6, Fantom5=(i % 5) / 4, DHS=(i % 3) / 2, PCHiC=(i % 2) * 1.0, cluster_id=i)
        for i in range(100)
    ]
    scored = score_associations(associations_df(spark, rows), terms_df(spark))
    bounds = scored.agg(F.min("fg_score"), F.max("fg_score")).collect()[0]
    assert 0.5 - 1e-12 <= bounds[0] and bounds[1] <= 0.9 + 1e-12


def test_scored_view_is_queryable_with_sql(spark):
    from locusqc.operators.scoring import scored_view

    rows = [association(cluster_id=i, ld_snp_rsID=f"rs{i}", **o) for i, (o, _) in enumerate(FILTER_CASES)]
    scored = scored_view(associations_df(spark, rows), terms_df(spark), name="scored_for_test", cache=True)
    try:
        by_sql = spark.sql("SELECT count(*) AS n, sum(nearest_score) AS s FROM scored_for_test").first()
        assert by_sql["n"] == len(rows)
        assert by_sql["s"] == scored.agg(F.sum("nearest_score")).first()[0]
    finally:
        scored.unpersist()
        spark.catalog.dropTempView("scored_for_test")
