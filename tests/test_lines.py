"""Parsing delivered lines: headers, malformed lines, odd number spellings, copies."""

from __future__ import annotations

import datetime as dt
import math

from locusqc.schema import ASSOCIATION_COLUMNS, HEADER_LINE, LINES_SCHEMA
from locusqc.sources.lines import malformed_lines, parse_association_lines
from locusqc.operators.deliveries import file_summary, files_missing_header
from tests.rows import association

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def as_line(row) -> str:
    return "\t".join("" if v is None else str(v) for v in row)


def line_with(**fields) -> str:
    """A tab-separated line from the passing row, with some fields given as raw text."""
    values = list(association())
    for name, text in fields.items():
        values[ASSOCIATION_COLUMNS.index(name)] = text
    return as_line(values)


def lines_df(spark, texts, file_name="release-2026-03-01/assoc-1.tsv"):
    rows = [(file_name, i + 1, T0 + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_header_slot_and_malformed_lines(spark):
    good = line_with()
    texts = [
        HEADER_LINE,
        good,
        "",
        good + "\textra",
        "\t".join(good.split("\t")[:43]),
        line_with(pos="N/A"),
        line_with(pos="5.0"),
        line_with(pos=" 11"),
        line_with(pos="3000000000"),
        line_with(cluster_id="3000000000"),
        line_with(score="None"),
        line_with(score="nan"),
        line_with(score="1.0.0"),
        line_with(score="-"),
        line_with(score="1."),
        line_with(score="NaN"),
        line_with(score="Inf"),
        line_with(score="-Inf"),
        line_with(score="1e-400"),
        line_with(score=""),
        line_with(score="+2.5E3"),
    ]
    rows = parse_association_lines(lines_df(spark, texts)).collect()
    scores = sorted((r["score"] for r in rows), key=lambda v: (v is None, str(v)))
    assert len(rows) == 9
    got = [s for s in scores if s is not None]
    assert 1.0 in got and 0.0 in got and 2500.0 in got and math.inf in got and -math.inf in got
    assert any(isinstance(s, float) and math.isnan(s) for s in got)
    assert scores.count(None) == 1
    assert {r["cluster_id"] for r in rows} == {1, 3000000000}

    bad = {r["line_no"]: (r["reason"], r["n_fields"]) for r in malformed_lines(lines_df(spark, texts)).collect()}
    assert bad[4] == ("field_count", 45)
    assert bad[5] == ("field_count", 43)
    numbers = {6, 7, 8, 9, 11, 12, 13, 14}
    assert all(bad[i] == ("bad_number", 44) for i in numbers)
    assert set(bad) == {4, 5} | numbers


def test_line_one_is_never_a_row(spark):
    texts = [line_with(), line_with(ld_snp_rsID="rs2")]
    rows = parse_association_lines(lines_df(spark, texts)).collect()
    assert [r["ld_snp_rsID"] for r in rows] == ["rs2"]
    missing = files_missing_header(lines_df(spark, texts)).collect()
    assert len(missing) == 1 and missing[0]["first_line"] == texts[0]


def test_empty_fields_are_null_and_strings_are_kept(spark):
    texts = [HEADER_LINE, line_with(gene_symbol="", disease_name="  spaced  ", gwas_pvalue="")]
    r = parse_association_lines(lines_df(spark, texts)).collect()[0]
    assert r["gene_symbol"] is None and r["gwas_pvalue"] is None
    assert r["disease_name"] == "  spaced  "


def test_copies_count_once(spark):
    texts = [HEADER_LINE, line_with(), line_with(ld_snp_rsID="rs2"), "oops"]
    once = lines_df(spark, texts)
    stored = once.unionByName(once.where("line_no in (2, 4)"))
    assert parse_association_lines(stored).count() == 2
    summary = file_summary(stored).collect()[0]
    assert (summary["n_lines"], summary["has_header"], summary["n_rows"], summary["n_malformed"]) == (4, True, 2, 1)
    assert summary["first_delivered_at"] == T0
