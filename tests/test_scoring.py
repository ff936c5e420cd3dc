"""The seven derived columns on hand-made rows with known answers."""

from __future__ import annotations

import math

import pytest

from locusqc.operators.terms import term_score_map
from locusqc.operators.scoring import score_associations
from tests.rows import association, associations_df, terms_df

CONSEQUENCE_CASES = [
    (None, 0.0, ""),
    ("N/A", 0.0, ""),
    (" N/A ", 0.0, "N/A"),
    ("intron_variant,stop_gained", 0.95, "stop_gained"),
    ("synonymous_variant,intron_variant", 0.65, "synonymous_variant"),
    ("intron_variant,synonymous_variant", 0.65, "intron_variant"),
    ("unknown_a,unknown_b", 0.0, "unknown_a"),
    ("intergenic_variant, stop_gained", 0.5, "intergenic_variant"),
    ("  stop_gained ", 0.95, "stop_gained"),
    ("\tstop_gained\n", 0.95, "stop_gained"),
    ("STOP_GAINED", 0.0, "STOP_GAINED"),
    ("missense_variant,,", 0.7, "missense_variant"),
    (",unknown_a", 0.0, ""),
    ("  ", 0.0, ""),
    (",", 0.0, ""),
    ("", 0.0, ""),
    ("upstream_gene_variant", 0.6, "upstream_gene_variant"),
    ("Nearest gene counting from 5' end", 0.5, "Nearest gene counting from 5' end"),
    ("no_score_variant,intergenic_variant", 0.5, "intergenic_variant"),
]


def test_too_large_a_dictionary_is_an_error(spark):
    with pytest.raises(Exception, match="more than 2 terms"):
        term_score_map(terms_df(spark), most=2).collect()


def test_consequence_score_and_term(spark):
    rows = [association(vep_terms=v, cluster_id=i) for i, (v, _, _) in enumerate(CONSEQUENCE_CASES)]
    scored = score_associations(associations_df(spark, rows), terms_df(spark))
    got = {r["cluster_id"]: (r["vep_max_score"], r["vep_max_score_term"]) for r in scored.collect()}
    for i, (v, score, term) in enumerate(CONSEQUENCE_CASES):
        assert got[i][0] == pytest.approx(score), v
        assert got[i][1] == term, v


FG_CASES = [
    ((0.0, 0.0, 0.0, 0.0), 0.5, ""),
    ((1.0, 1.0, 1.0, 1.0), 0.9, "GTEx,FANTOM5,DHS,PCHiC"),
    ((0.999975, 0.0, 0.0, 0.0), 0.5, ""),
    ((0.99998, 0.0, 0.0, 0.0), 0.773678736842, "GTEx"),
    ((0.5, 1.0, 0.0, 0.0), 0.563157894737, "FANTOM5"),
    ((0.0, 0.0, 0.5, 0.5), 0.531578947368, "DHS,PCHiC"),
    ((1.0, 1.0, None, 1.0), 0.0, ""),
    ((0.0, -10.0, 0.0, 0.0), -0.131578947368, ""),
    ((float("nan"), 1.0, 0.0, 0.0), 0.563157894737, "FANTOM5"),
    ((0.0, float("nan"), 1.0, 0.0), float("nan"), "DHS"),
]


def test_functional_score_and_tags(spark):
    rows = [
        association(GTEx=g, Fantom5=f, DHS=d, PCHiC=p, cluster_id=i)
        for i, ((g, f, d, p), _, _) in enumerate(FG_CASES)
    ]
    scored = score_associations(associations_df(spark, rows), terms_df(spark))
    got = {r["cluster_id"]: (r["fg_score"], r["fg_score_term"]) for r in scored.collect()}
    for i, (_, score, tags) in enumerate(FG_CASES):
        if math.isnan(score):
            assert math.isnan(got[i][0])
        else:
            assert got[i][0] == pytest.approx(score, abs=1e-9)
        assert got[i][1] == tags


@pytest.mark.parametrize("zero_is_absent,expected", [(False, [0.0, 0.5, 0.5, 0.5]), (True, [0.0, 0.0, 0.5, 0.5])])
def test_nearest_score(spark, zero_is_absent, expected):
    values = [None, 0.0, 1.0, float("nan")]
    rows = [association(Nearest=v, cluster_id=i) for i, v in enumerate(values)]
    scored = score_associations(associations_df(spark, rows), terms_df(spark), zero_is_absent=zero_is_absent)
    got = {r["cluster_id"]: r["nearest_score"] for r in scored.collect()}
    assert [got[i] for i in range(len(values))] == expected


DISTANCE_CASES = [
    ("1", "1", 100, 250, 150),
    ("1", "1", 250, 100, 150),
    ("X", "X", 1, 1000001, 1000000),
    ("X", "X", 1, 1000002, 1000001),
    ("1", "2", 5, 5, 2147483647),
    ("1", "1", None, 5, 2147483647),
    (None, None, 5, 5, 2147483647),
    ("1", "1", 2147483647, -1, 2147483647),
    ("1", "1", -2147483648, 2147483647, 2147483647),
]


def test_variant_gene_distance(spark):
    rows = [
        association(GRCh38_chrom=a, GRCh38_gene_chrom=b, GRCh38_pos=p, GRCh38_gene_pos=q, cluster_id=i)
        for i, (a, b, p, q, _) in enumerate(DISTANCE_CASES)
    ]
    scored = score_associations(associations_df(spark, rows), terms_df(spark))
    got = {r["cluster_id"]: r["snp_gene_dist"] for r in scored.collect()}
    assert [got[i] for i in range(len(DISTANCE_CASES))] == [c[-1] for c in DISTANCE_CASES]


KEY_CASES = [
    (("rs1", "rs2", "EFO_3", "G4", "P5"), "rs1_rs2_EFO_3_G4_P5"),
    (("rs1", None, "EFO_3", "G4", "P5"), "rs1_EFO_3_G4_P5"),
    ((None, "rs1", "EFO_3", "G4", "P5"), "rs1_EFO_3_G4_P5"),
    ((None, None, None, None, None), ""),
]


def test_association_key(spark):
    rows = [
        association(ld_snp_rsID=a, gwas_snp=b, disease_efo_id=c, gene_id=d, gwas_pmid=e, cluster_id=i)
        for i, ((a, b, c, d, e), _) in enumerate(KEY_CASES)
    ]
    scored = score_associations(associations_df(spark, rows), terms_df(spark))
    got = {r["cluster_id"]: r["ck"] for r in scored.collect()}
    assert [got[i] for i in range(len(KEY_CASES))] == [k for _, k in KEY_CASES]


def test_scored_columns_are_never_null(spark):
    rows = [association(**{c: None for c in ("vep_terms", "GTEx", "Nearest", "GRCh38_pos")})]
    r = score_associations(associations_df(spark, rows), terms_df(spark)).collect()[0]
    for c in ("ck", "vep_max_score", "vep_max_score_term", "nearest_score", "fg_score", "fg_score_term", "snp_gene_dist"):
        assert r[c] is not None, c
