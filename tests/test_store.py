"""Tables in parts: the store of deliveries and the curated table, delivery by delivery."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from locusqc.operators.merge import CuratedTable
from locusqc.operators.scoring import score_associations
from locusqc.operators.store import AssociationStore
from locusqc.plans.deliveries import association_store
from locusqc.plans.exports import merge_delivery
from locusqc.plans.qc import qc_pipeline
from locusqc.schema import HEADER_LINE, LINES_SCHEMA
from locusqc.sources.lines import parse_association_lines
from locusqc.sources.tables import TableFolder
from tests.compare import rows_of
from tests.conftest import tables
from tests.rows import association, associations_df, terms_df

WHEN = dt.datetime(2026, 1, 5)


def lines_df(spark, files: dict[str, list[str]]):
    """Delivered files, each given by its lines after the header; an association is named by its variant."""
    rows = []
    for name, variants in files.items():
        lines = [HEADER_LINE] + [
            "\t".join("" if v is None else str(v) for v in association(ld_snp_rsID=x)) if x.startswith("rs") else x for x in variants
        ]
        rows += [(name, i, WHEN, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def held(table, *columns):
    return sorted(tuple(r) for r in table.read().select(*columns).collect())


def data_files(path):
    path = path.removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet") and "/rows/" in d}


def test_deliveries_are_taken_in_once(spark, scratch):
    store = AssociationStore(spark, scratch)
    january, february, undated = "release-2026-01-01/assoc-1.tsv", "release-2026-02-01/assoc-1.tsv", "release-2026-02-30/assoc-1.tsv"
    first = lines_df(spark, {january: ["rs1", "broken", "rs2", ""], undated: ["rs9"]})
    store.deliver(first)
    want = [("rs1", 2, dt.date(2026, 1, 1)), ("rs2", 4, dt.date(2026, 1, 1)), ("rs9", 2, None)]
    columns = ("ld_snp_rsID", "line_no", "release_date")
    assert held(store.rows, *columns) == want
    assert held(store.quarantine, "file_name", "line_no", "reason") == [(january, 3, "field_count")]
    store.deliver(first.union(first))
    assert held(store.rows, *columns) == want and store.rows.count() == 3 and store.quarantine.count() == 1

    before = data_files(scratch)
    store.deliver(lines_df(spark, {february: ["rs3"]}))
    assert held(store.rows, *columns) == sorted([*want[:2], ("rs3", 2, dt.date(2026, 2, 1)), want[2]])
    new = data_files(scratch) - before
    assert before <= data_files(scratch) and new and all("release_date=2026-02-01" in f for f in new)
    store.deliver(first.limit(0))
    assert store.rows.count() == 4


def test_a_resent_file_replaces_its_original_whichever_comes_first(spark, scratch):
    original, resent = "release-2026-01-01/assoc-7.tsv", "release-2026-01-01/assoc-7.resend.tsv"
    files = {original: ["rs1", "rs2", "broken"]}, {resent: ["rs1"]}
    for i, order in enumerate((files, files[::-1], ({**files[0], **files[1]},))):
        store = AssociationStore(spark, f"{scratch}-{i}")
        for delivery in order:
            store.deliver(lines_df(spark, delivery))
        assert held(store.rows, "file_name", "ld_snp_rsID") == [(resent, "rs1")] and store.quarantine.count() == 0
    # A re-sent file without a single row replaces its original too.
    store = AssociationStore(spark, f"{scratch}-empty")
    for delivery in ({resent: []}, files[0]):
        store.deliver(lines_df(spark, delivery))
    assert store.rows.count() == 0 and store.rows.read().collect() == []


def test_store_of_all_deliveries(spark):
    for folder in map(tables, ("sf0.01", "odd")):
        lines = TableFolder(spark, folder).association_lines()
        resent = {r[0].replace(".resend.tsv", ".tsv") for r in lines.select("file_name").distinct().collect() if r[0].endswith(".resend.tsv")}
        want = parse_association_lines(lines, keep_source=True).where(~lines.file_name.isin(list(resent)))
        got = association_store(spark, folder)
        assert Counter(rows_of(got.drop("release_date"))) == Counter(rows_of(want.drop("delivered_at")))
        assert all(str(r.release_date) in r.file_name for r in got.select("file_name", "release_date").distinct().collect())


def test_a_small_delivery_leaves_other_parts_of_the_curated_table(spark, scratch):
    rows = [association(ld_snp_rsID=f"rs{i}", gwas_pvalue=1e-9) for i in range(200)]
    curated = CuratedTable(spark, scratch, buckets=16)
    curated.merge(score_associations(associations_df(spark, rows), terms_df(spark)))
    before = data_files(scratch)
    late = associations_df(spark, [association(ld_snp_rsID="rs5", gwas_pvalue=1e-6), association(ld_snp_rsID="rs7", gwas_pvalue=None)])
    curated.merge(score_associations(late, terms_df(spark)))
    found = {r.ld_snp_rsID: r.gwas_pvalue for r in curated.read().collect()}
    assert found == {f"rs{i}": 1e-6 if i == 5 else 1e-9 for i in range(200)} and curated.count() == 200
    new = data_files(scratch) - before
    assert before <= data_files(scratch) and 1 <= len({f.split("bucket=")[1].split("/")[0] for f in new}) <= 2


def test_merging_deliveries_equals_the_qc_of_all_files(spark, scratch):
    t = TableFolder(spark, tables("sf0.01"))
    lines, terms = t.association_lines(), t.term_scores()
    curated = CuratedTable(spark, scratch, buckets=8)
    # The last delivery repeats lines of the first.
    for part in ("line_no % 3 = 0", "line_no % 3 = 1", "line_no % 3 != 1"):
        n = merge_delivery(curated, lines.where(part), terms)
    want = qc_pipeline(parse_association_lines(lines), terms)
    assert Counter(rows_of(curated.read())) == Counter(rows_of(want)) and n == want.count()
