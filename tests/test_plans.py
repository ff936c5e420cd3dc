"""Physical plans: what reaches the scan, how often costly expressions run, shuffles."""

from __future__ import annotations

import re

from locusqc.plans.qc import qc_pipeline
from locusqc.sources.lines import parse_association_lines
from locusqc.sources.tables import TableFolder
from tests.conftest import tables


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _large_input_tables(spark):
    return TableFolder(spark, tables("sf0.01"))


def test_qc_plan(spark, capsys):
    t = _large_input_tables(spark)
    plan = plan_text(qc_pipeline(t.associations(), t.term_scores()), capsys)
    scan = plan[plan.index("Scan parquet"):]
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    for expected in ("EqualTo(gwas_source,GWAS Catalog)", "In(GRCh38_chrom", "IsNotNull(GRCh38_pos)", "IsNotNull(GRCh38_gene_pos)"):
        assert expected in pushed
    # One shuffle of the association rows, on the key; the dictionary is a scalar subquery.
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"Exchange \(\d+\)", tree)) == 1
    assert plan.count("hashpartitioning(ck") == 1
    assert "Subquery" in plan and "Join" not in tree
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python not in plan
    assert plan.count("transform(") == 1


def test_line_parser_splits_each_line_once(spark, capsys):
    t = _large_input_tables(spark)
    plan = plan_text(parse_association_lines(t.association_lines(), dedupe=False), capsys)
    assert plan.count("split(") == 1
    assert "Exchange" not in plan.split("\n\n")[0]


def test_reports_prune_columns(spark, capsys):
    from locusqc.operators.reports import rows_per_source

    t = _large_input_tables(spark)
    plan = plan_text(rows_per_source(t.associations()), capsys)
    assert "ReadSchema: struct<gwas_source:string>" in plan


def test_pvalue_ties_shuffles_no_wide_rows(spark, capsys):
    from locusqc.operators.reports import pvalue_ties

    plan = plan_text(pvalue_ties(_large_input_tables(spark).associations()), capsys)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled
    for columns in shuffled:
        assert len(columns.split(", ")) <= 5, columns
