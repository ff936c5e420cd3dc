"""TSV folders: round trip, no overwrite, delivered files, the dictionary file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from locusqc.operators.terms import term_lookup
from locusqc.plans.exports import run_qc_job
from locusqc.schema import ASSOCIATION_COLUMNS, HEADER_LINE, SCORED_SCHEMA
from locusqc.sources.tables import TableFolder
from locusqc.sources.tsv import read_association_files, read_term_scores_tsv, read_tsv_folder, write_tsv
from tests.compare import rows_of
from tests.conftest import tables
from tests.rows import association, associations_df, terms_df


def _same(a, b):
    from collections import Counter

    return Counter(rows_of(a)) == Counter(rows_of(b))


def test_round_trip_of_the_association_table(spark, scratch):
    df = TableFolder(spark, tables("odd")).associations()
    write_tsv(df, scratch)
    back = read_tsv_folder(spark, scratch)
    # Empty strings come back as NULL: both are written as an empty field.
    blanked = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    assert _same(back, blanked)
    with open(next(os.path.join(scratch, f) for f in os.listdir(scratch) if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n") == HEADER_LINE


def test_odd_strings_survive(spark, scratch):
    # Made-up values: a tab, a quote, a backslash, outer spaces, a line break.
    odd = ["a\tb", 'say "x"', "back\\slash", "  outer  ", "line one\nline two", "cr\r\nlf"]
    rows = [association(disease_name=v, cluster_id=i) for i, v in enumerate(odd)]
    df = associations_df(spark, rows)
    write_tsv(df, scratch)
    assert _same(read_tsv_folder(spark, scratch), df)


def test_infinite_numbers_are_read_as_delivered_ones(spark, scratch):
    inf = float("inf")
    df = associations_df(spark, [association(gwas_pvalue=p, score=s) for p, s in ((inf, 1.5), (-inf, float("nan")), (None, 1e-300))])
    write_tsv(df, scratch)
    assert _same(read_association_files(spark, scratch), df)
    assert _same(read_tsv_folder(spark, scratch), df)


def test_existing_folder_is_not_overwritten(spark, scratch):
    df = associations_df(spark, [association()])
    write_tsv(df, scratch)
    with pytest.raises(Exception):
        write_tsv(df, scratch)


def test_delivered_files_are_read_by_the_line_rules(spark, scratch):
    os.makedirs(scratch)
    good = "\t".join("" if v is None else str(v) for v in association())
    with open(os.path.join(scratch, "a.tsv"), "w") as fh:
        fh.write("\n".join([HEADER_LINE, good, "bad line", good.replace("rs1", "rs2", 1)]) + "\n")
    rows = read_association_files(spark, scratch).collect()
    assert sorted(r["ld_snp_rsID"] for r in rows) == ["rs1", "rs2"]
    assert list(rows[0].asDict()) == list(ASSOCIATION_COLUMNS)


def test_dictionary_file_later_line_wins(spark, scratch):
    os.makedirs(scratch)
    with open(os.path.join(scratch, "terms.tsv"), "w") as fh:
        fh.write("uri\tterm\tscore\n")
        fh.write("u1\tcttv_mapping_pipeline\t1.\n")
        fh.write("u2\tRegulatory nearest gene 5' end\t0.6\n")
        fh.write("u3\tstop_gained\t0.9\n")
        fh.write("u4\tstop_gained\t0.95\n")
        fh.write("u5\tno_score\t\n")
    lookup = {r["term"]: r["score"] for r in term_lookup(read_term_scores_tsv(spark, os.path.join(scratch, "terms.tsv"))).collect()}
    assert lookup == {"cttv_mapping_pipeline": 1.0, "Regulatory nearest gene 5' end": 0.6, "stop_gained": 0.95}


def test_file_to_file_job_counts_what_it_writes(spark, scratch):
    folder = tables("sf0.01")
    t = TableFolder(spark, folder)
    n = run_qc_job(spark, t.association_lines(), t.term_scores(), scratch)
    written = read_tsv_folder(spark, scratch, SCORED_SCHEMA)
    assert written.count() == n > 0
    assert written.select("ck").distinct().count() == n


def test_dictionary_lookup_on_table_rows(spark):
    lookup = {r["term"]: (r["score"], r["line_no"]) for r in term_lookup(terms_df(spark)).collect()}
    assert lookup["upstream_gene_variant"] == (0.6, 10)
    assert "no_score_variant" not in lookup and "" not in lookup
