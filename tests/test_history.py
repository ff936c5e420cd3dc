"""Versions rebuilt from stored changes, and keys known day by day, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from locusqc.operators.known_keys import KnownKeys
from locusqc.plans.curated import curated_from_changes, rebuilt_versions, version_changes
from locusqc.plans.deliveries import known_keys_by_day
from locusqc.schema import LINES_SCHEMA
from locusqc.sources.tables import TableFolder
from tests.compare import norm
from tests.conftest import tables
from tests.rows import association


def expected_history(log, rows):
    """since_version of each (version, key), from parent to parent."""
    def parent(version):
        found = log.get(version)
        step, seen = found, set()
        while step is not None and step not in seen:
            if step == version:
                return None
            seen.add(step)
            step = log.get(step)
        return found if found in rows else None

    out = {}
    for version in rows:
        for ck, values in rows[version].items():
            since = version
            while (up := parent(since)) is not None and rows[up].get(ck) == values:
                since = up
            out[version, ck] = (*values, since)
    return out


def history(rows):
    found = defaultdict(dict)
    for version, ck, *values in rows:
        found[version][ck] = tuple(map(norm, values))
    return found


def test_versions_are_rebuilt_from_changes(spark):
    nan = math.nan
    rows = [
        (1, "a", 1.0), (1, "b", nan), (1, "c", None),
        (2, "a", 1.0), (2, "b", nan), (2, "d", 4.0),  # c removed, d added
        (3, "a", 2.0), (3, "b", nan), (3, "c", None), (3, "d", 4.0),  # a changed, c back
        (4, "a", 1.0), (4, "b", None),  # made from version 2 again
        (9, "a", 2.0),
    ]
    log = {1: None, 2: 1, 3: 2, 4: 2, 9: None}
    df = spark.createDataFrame(rows, "version_id long, ck string, gwas_pvalue double")
    versions = spark.createDataFrame(list(log.items()), "version_id long, parent_id long")
    changes = version_changes(versions, df)
    assert {(r.version_id, r.ck, r.removed) for r in changes.collect() if r.version_id == 2} == {(2, "c", True), (2, "d", False)}
    got = {(r.version_id, r.ck): (norm(r.gwas_pvalue), r.since_version) for r in rebuilt_versions(versions, changes).collect()}
    assert got == expected_history(log, history(rows)) and got[3, "c"] == (None, 3) and got[3, "b"] == ("NaN", 1)


def test_all_versions_of_the_tables(spark):
    for folder in map(tables, ("sf0.001", "odd")):
        t = TableFolder(spark, folder)
        want = expected_history(dict(t.curated_versions().select("version_id", "parent_id").collect()), history(t.curated_rows().collect()))
        rows = curated_from_changes(spark, folder)
        assert rows.columns == [*t.curated_rows().columns, "since_version"]
        found = [tuple(map(norm, r)) for r in rows.collect()]
        assert len(found) == len(want) and {r[:2]: r[2:] for r in found} == {key: tuple(map(norm, v[:-1])) + (v[-1],) for key, v in want.items()}


def test_a_new_day_adds_to_the_known_keys(spark, scratch):
    def day(number, variants):
        lines = ["header"] + ["\t".join("" if v is None else str(v) for v in association(ld_snp_rsID=f"rs{i}")) for i in variants]
        when = dt.datetime(2026, 1, number, 23, 59, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(f"file-{number}", i, when, line) for i, line in enumerate([*lines, "broken"], 1)], LINES_SCHEMA)

    known = KnownKeys(spark, scratch)
    days = [day(1, range(500)), day(2, range(250, 1000)), day(3, range(10))]
    for lines in (days[0], days[1].union(days[1]), days[2], days[1]):
        known.take_in(lines)
    got = sorted(map(tuple, known.by_day().collect()))
    assert [r[:2] for r in got] == [(dt.date(2026, 1, 1), 500), (dt.date(2026, 1, 2), 750), (dt.date(2026, 1, 3), 10)]
    assert all(abs(r[2] - want) <= 0.05 * want for r, want in zip(got, (500, 1000, 1000), strict=True))


def test_known_keys_of_all_deliveries(spark):
    from locusqc.functions.keys import association_key
    from locusqc.sources.lines import parse_association_lines

    folder = tables("odd")
    rows = parse_association_lines(TableFolder(spark, folder).association_lines(), keep_source=True)
    found = sorted((r[0].date(), r[1]) for r in rows.select("delivered_at", association_key()).collect())
    for day, n_lines, known in known_keys_by_day(spark, folder).collect():
        exact = len({ck for d, ck in found if d <= day})
        assert n_lines == sum(d == day for d, _ in found) and abs(known - exact) <= 0.05 * exact
