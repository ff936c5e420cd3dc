"""Reports on a few made-up rows whose answers are worked out by hand."""

from __future__ import annotations

import pytest

from locusqc.plans import associations as a
from tests.rows import association, associations_df, terms_df

ROWS = [
    association(),
    association(),
    # No other evidence: without one of the four signals there is no functional score.
    association(vep_terms=" stop_gained,intron_variant,,", Nearest=None, GTEx=None, gwas_pvalue=1e-5),
    association(vep_terms="N/A", Nearest=None, DHS=None, gwas_pvalue=1e-5),
    association(vep_terms="Intron_variant,odd,odd", Nearest=None, gwas_snp=None),
    # Two different tuples with the key a_b_c_...
    association(ld_snp_rsID="a_b", gwas_snp="c", vep_terms="missense_variant"),
    association(ld_snp_rsID="a", gwas_snp="b_c", vep_terms="missense_variant"),
]


@pytest.fixture()
def folder(spark, scratch):
    associations_df(spark, ROWS).write.parquet(f"{scratch}/associations.parquet")
    terms_df(spark).write.parquet(f"{scratch}/term_scores.parquet")
    return scratch


def test_term_usage_by_score(spark, folder):
    got = {r.score: tuple(r)[1:] for r in a.term_usage_by_score(spark, folder).collect()}
    assert got == {
        0.95: (1, 1, 1, 1), 0.7: (1, 2, 1, 0), 0.65: (2, 2, 1, 0), 0.6: (1, 0, 0, 0), 0.5: (2, 0, 0, 0), 0.0: (0, 2, 2, 1),
    }


def test_unknown_consequence_terms(spark, folder):
    got = sorted(tuple(r) for r in a.unknown_consequence_terms(spark, folder).collect())
    assert got == [("Intron_variant", 1, 1), ("odd", 1, 2)]


def test_key_collisions(spark, folder):
    assert [tuple(r) for r in a.key_collisions(spark, folder).select("ck", "n_tuples", "n_rows").collect()] == [
        ("a_b_c_EFO_1_ENSG1_PMID1", 2, 2)
    ]


def test_pvalue_ties(spark, folder):
    """Copies don't tie; different rows with the largest p-value of their key do."""
    got = sorted(tuple(r) for r in a.pvalue_ties(spark, folder).select("ck", "top_pvalue", "n_tied", "n_clusters").collect())
    assert got == [("a_b_c_EFO_1_ENSG1_PMID1", 1e-8, 2, 1), ("rs1_rs1_EFO_1_ENSG1_PMID1", 1e-5, 2, 1)]
