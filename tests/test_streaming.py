"""Streaming jobs: results equal the batch answer, and a restart counts nothing twice."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from locusqc.operators.dedup import one_per_group
from locusqc.plans.oracles import oracle_queries
from locusqc.plans.qc import qc_pipeline
from locusqc.sources.lines import parse_association_lines
from locusqc.sources.tables import TableFolder
from locusqc.streaming.jobs import HourlyDeliveryCounts, LatestPerKey
from locusqc.functions import association_key
from locusqc.schema import ASSOCIATION_COLUMNS
from tests.compare import assert_same, rows_of
from tests.conftest import tables


def _deliveries(folder: str, target: str, parts: int = 6) -> list[tuple[str, pa.Table]]:
    """The stored lines as ``parts`` Parquet files in arrival order; each repeats a few earlier lines."""
    lines = pq.read_table(os.path.join(folder, "association_lines.parquet")).sort_by("delivered_at")
    n = lines.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(target)
    out = []
    for i in range(parts):
        chunk = lines.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i > 0:
            # Stored copies of earlier lines must count once.
            chunk = pa.concat_tables([chunk, lines.slice(bounds[i - 1], 5)])
        out.append((os.path.join(target, f"part-{i:03d}.parquet"), chunk))
    return out


def _deliver(chunks, start, stop, staging):
    for path, table in chunks[start:stop]:
        tmp = os.path.join(staging, os.path.basename(path))
        pq.write_table(table, tmp)
        os.replace(tmp, path)


@pytest.fixture()
def delivery_dirs(spark, scratch):
    source = os.path.join(scratch, "incoming")
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    return source, staging, os.path.join(scratch, "work")


def test_hourly_counts_survive_a_restart(spark, delivery_dirs):
    folder = tables("sf0.01")
    source, staging, work = delivery_dirs
    chunks = _deliveries(folder, source)
    _deliver(chunks, 0, 3, staging)
    first = HourlyDeliveryCounts(spark, source, work, max_files_per_trigger=1)
    first.run()
    assert first.compact() == 2
    _deliver(chunks, 3, len(chunks), staging)
    job = HourlyDeliveryCounts(spark, source, work, max_files_per_trigger=2)
    job.run()
    job.run()  # nothing new: must not change the result
    assert_same(job.result(), folder, oracle_queries()["hourly_delivery_counts"])
    job.compact()
    assert_same(job.result(), folder, oracle_queries()["hourly_delivery_counts"])


def test_latest_per_key_matches_the_batch_answer(spark, delivery_dirs):
    folder = tables("sf0.01")
    source, staging, work = delivery_dirs
    chunks = _deliveries(folder, source)
    _deliver(chunks, 0, 4, staging)
    first = LatestPerKey(spark, source, work, max_files_per_trigger=1)
    first.run()
    first.compact()
    _deliver(chunks, 4, len(chunks), staging)
    job = LatestPerKey(spark, source, work)
    job.run()
    streamed = job.result()
    parsed = parse_association_lines(TableFolder(spark, folder).association_lines())
    batch = one_per_group(parsed.select(association_key().alias("ck"), *ASSOCIATION_COLUMNS))
    key = ["ck", "gwas_pvalue", "cluster_id"]
    assert sorted(rows_of(streamed.select(*key))) == sorted(rows_of(batch.select(*key)))


def test_streaming_qc_matches_the_batch_qc(spark, delivery_dirs):
    folder = tables("sf0.01")
    source, staging, work = delivery_dirs
    chunks = _deliveries(folder, source)
    _deliver(chunks, 0, len(chunks), staging)
    t = TableFolder(spark, folder)
    job = LatestPerKey(spark, source, work, terms=t.term_scores(), max_files_per_trigger=2)
    job.run()
    batch = qc_pipeline(parse_association_lines(t.association_lines()), t.term_scores())
    key = ["ck", "gwas_pvalue", "cluster_id", "vep_max_score", "fg_score", "snp_gene_dist"]
    assert sorted(rows_of(job.result().select(*key))) == sorted(rows_of(batch.select(*key)))


def test_a_running_job_can_be_stopped_and_restarted(spark, delivery_dirs):
    folder = tables("sf0.001")
    source, staging, work = delivery_dirs
    chunks = _deliveries(folder, source, parts=4)
    for start in (0, 2):
        _deliver(chunks, start, start + 1, staging)
        job = HourlyDeliveryCounts(spark, source, work, max_files_per_trigger=1)
        query = job.start(every="1 second")
        _deliver(chunks, start + 1, start + 2, staging)  # arrives while the job runs
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    assert_same(job.result(), folder, oracle_queries()["hourly_delivery_counts"])
