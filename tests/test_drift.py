"""The drift of delivered columns from release to release, against plain Python over all lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from locusqc.operators.deliveries import release_drift
from locusqc.schema import ASSOCIATION_COLUMNS, HEADER_LINE, LINES_SCHEMA
from locusqc.sources.tables import TableFolder
from tests.conftest import tables

WHEN = dt.datetime(2026, 1, 1)


def line(**fields: str) -> str:
    return "\t".join(fields.get(name, "x") for name in ASSOCIATION_COLUMNS)


def lines_df(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(name, i, WHEN, text) for name, lines in files.items() for i, text in enumerate(lines, 1)], LINES_SCHEMA)


def by_column(df):
    return {(str(r.release_date), r.column_name): tuple(r)[2:] for r in df.collect()}


def test_known_shares(spark):
    lines = lines_df(spark, {
        "release-2026-01-01/a.tsv": [HEADER_LINE, line(chrom="1"), line(chrom="1"), line(chrom="2"), line(chrom="")],
        # Replaced by the file below, which arrives in the same release.
        "release-2026-02-01/b.tsv": [HEADER_LINE, line(chrom="9", pos="9")],
        "release-2026-02-01/b.resend.tsv": [HEADER_LINE, line(chrom="1", pos="None"), line(chrom="3"), "too\tfew"],
        "release-2026-02-15/only-a-header.tsv": [HEADER_LINE],
        # The first line is left out whatever it holds.
        "release-2026-03-01/c.tsv": [line(chrom="1"), line(chrom="4", pos="y")],
        "release-2026-02-30/no-such-day.tsv": [HEADER_LINE, line()],
        "other.tsv": [HEADER_LINE, line()],
    })
    got = by_column(release_drift(lines.union(lines.where("line_no = 2"))))
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert len(got) == 3 * 44
    assert got["2026-01-01", "chrom"] == (4, 1, None, None)
    assert got["2026-02-01", "chrom"] == (2, 0, january, 0.5)  # half of the lines keep their text
    assert got["2026-02-01", "pos"] == (2, 0, january, 0.5)
    assert got["2026-02-01", "gene_id"] == (2, 0, january, 0.0)
    assert got["2026-03-01", "chrom"] == (1, 0, february, 1.0)
    assert got["2026-03-01", "VEP_reg"] == (1, 0, february, 0.0)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_all_deliveries(spark, name):
    df = TableFolder(spark, tables(name)).association_lines()
    lines = {(r.file_name, r.line_no): r.line.split("\t") for r in df.collect()}
    files = {name for name, _ in lines}
    releases = defaultdict(list)
    for (file, number), fields in lines.items():
        if number != 1 and len(fields) == 44 and file.removesuffix(".tsv") + ".resend.tsv" not in files:
            releases[file[8:18]].append(fields)
    expected, before = {}, None
    for release in sorted(releases):
        for i, column in enumerate(ASSOCIATION_COLUMNS):
            now = Counter(fields[i] for fields in releases[release])
            drift = None
            if before:
                then = Counter(fields[i] for fields in releases[before])
                drift = sum(abs(now[v] / now.total() - then[v] / then.total()) for v in now | then) / 2
            expected[release, column] = (now.total(), now[""], before and dt.date.fromisoformat(before), drift and pytest.approx(drift, abs=1e-12))
        before = release
    assert by_column(release_drift(df)) == expected


def test_empty_table(spark):
    assert release_drift(spark.createDataFrame([], LINES_SCHEMA)).collect() == []
