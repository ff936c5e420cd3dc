"""Reports without an exact SQL statement: estimates within their bounds, ordering."""

from __future__ import annotations

import duckdb
import pytest

from locusqc.operators.dedup import one_per_group
from locusqc.operators.reports import pvalue_ties
from locusqc.plans import associations as a
from locusqc.plans import qc
from locusqc.sources.tables import TableFolder
from locusqc.functions import association_key
from locusqc.schema import ASSOCIATION_COLUMNS
from pyspark.sql import functions as F
from tests.conftest import tables
from tests.rows import association, associations_df


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW associations AS SELECT * FROM read_parquet('{folder}/associations.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_keys_within_five_percent(spark, folder):
    path = tables(folder)
    exact = dict(((s, (k, n)) for s, k, n in _duck(path, """
        SELECT gwas_source, count(DISTINCT concat_ws('_', ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid)), count(*)
        FROM associations GROUP BY gwas_source""")))
    got = {r["gwas_source"]: (r["approx_keys"], r["n_rows"]) for r in a.approx_distinct_keys_per_source(spark, path).collect()}
    assert set(got) == set(exact)
    for s, (k, n) in exact.items():
        assert got[s][1] == n
        assert abs(got[s][0] - k) <= 0.05 * k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_variants_within_five_percent(spark, folder):
    path = tables(folder)
    exact = {d: (v, n) for d, v, n in _duck(path, """
        SELECT disease_efo_id, count(DISTINCT ld_snp_rsID), count(*) FROM associations GROUP BY disease_efo_id""")}
    got = {r["disease_efo_id"]: (r["approx_variants"], r["n_rows"]) for r in a.approx_variants_per_disease(spark, path).collect()}
    assert set(got) == set(exact)
    for d, (v, n) in exact.items():
        assert got[d][1] == n
        assert abs(got[d][0] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    path = tables(folder)
    values = {}
    for s, p in _duck(path, "SELECT gwas_source, gwas_pvalue FROM associations WHERE gwas_pvalue IS NOT NULL AND NOT isnan(gwas_pvalue)"):
        values.setdefault(s, []).append(p)
    got = {r["gwas_source"]: r for r in a.approx_pvalue_quantiles_by_source(spark, path).collect()}
    for s, r in got.items():
        vals = sorted(values.get(s, []))
        assert r["n_values"] == len(vals)
        if not vals:
            assert r["p_median"] is None and r["p_01"] is None
            continue
        n = len(vals)
        for q, v in ((0.5, r["p_median"]), (0.01, r["p_01"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (s, q)


def test_count_by_chromosome_is_ordered(spark):
    rows = a.count_by_chromosome(spark, tables("sf0.01")).collect()
    counts = [r["GRCh38_chrom_count"] for r in rows]
    assert counts == sorted(counts, reverse=True)



def test_funnel_matches_the_qc_result(spark):
    folder = tables("sf0.01")
    funnel = {r["stage"]: r["n_rows"] for r in qc.qc_funnel(spark, folder).collect()}
    assert funnel["one_per_key"] == qc.association_qc(spark, folder).count()
    assert funnel["all_five"] == qc.qc_filter_rows(spark, folder).count()
    assert funnel["input"] == TableFolder(spark, folder).associations().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_and_chromosome_counts_add_up(spark, folder):
    path = tables(folder)
    total = TableFolder(spark, path).associations().count()
    assert a.count_by_source(spark, path).agg(F.sum("n_rows")).first()[0] == total
    assert a.count_by_chromosome(spark, path).agg(F.sum("GRCh38_chrom_count")).first()[0] == total
    levels = {r["level"]: r["n_rows"] for r in a.source_chromosome_counts(spark, path).where("level = 2").collect()}
    assert levels == {2: total}
    outcomes = qc.qc_rejection_reasons(spark, path).agg(F.sum("n_rows")).first()[0]
    assert outcomes == total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zero_nearest_keys_are_the_difference_of_two_qc_runs(spark, folder):
    path = tables(folder)
    listed = {r["ck"] for r in qc.zero_nearest_keys(spark, path).collect()}
    standard = {r["ck"] for r in qc.association_qc(spark, path).select("ck").collect()}
    strict = {r["ck"] for r in qc.qc_zero_nearest_absent(spark, path).select("ck").collect()}
    assert listed == standard - strict
    assert listed


@pytest.mark.parametrize(
    "rows,expected",
    [
        # Rows that hold the same values in different columns are different rows.
        ([{"GTEx": 1.0, "VEP": None}, {"GTEx": None, "VEP": 1.0}], (1e-8, 2, 1)),
        ([{"gwas_beta": None}, {"gwas_beta": ""}], (1e-8, 2, 1)),
        ([{"cluster_id": None}, {"cluster_id": 2}, {"cluster_id": 3}], (1e-8, 3, 2)),
        ([{"gwas_pvalue": None, "rank": 1}, {"gwas_pvalue": None, "rank": 2}], (None, 2, 1)),
        # Copies are one row, also where they hold NULL, NaN or a zero of the other sign.
        ([{"GTEx": None}, {"GTEx": None}], None),
        ([{"GTEx": float("nan")}, {"GTEx": float("nan")}], None),
        ([{"GTEx": 0.0}, {"GTEx": -0.0}], None),
        # Only rows with the largest p-value count.
        ([{"rank": 1}, {"rank": 2}, {"gwas_pvalue": 1e-5}], None),
        ([{"gwas_pvalue": None, "rank": 1}, {"gwas_pvalue": None, "rank": 2}, {}], None),
    ],
)
def test_pvalue_ties_tells_rows_apart_by_every_column(spark, rows, expected):
    got = pvalue_ties(associations_df(spark, [association(**r) for r in rows])).collect()
    assert [tuple(r)[1:] for r in got] == ([expected] if expected else [])
