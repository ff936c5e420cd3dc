"""Every query with a stated result against its DuckDB SQL, on two table folders.

``sf0.01`` is a regular sample; ``odd`` is a small copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from locusqc.plans import associations as a
from locusqc.plans import curated as c
from locusqc.plans import deliveries as d
from locusqc.plans import dictionary as t
from locusqc.plans import qc
from locusqc.plans.oracles import oracle_queries
from locusqc.streaming import jobs as s
from tests.compare import assert_same
from tests.conftest import tables

QUERIES = {
    "association_qc": qc.association_qc,
    "qc_retained_keys": qc.qc_retained_keys,
    "retained_count": qc.retained_count,
    "scored_associations": qc.scored_associations,
    "qc_keep_min_pvalue": qc.qc_keep_min_pvalue,
    "qc_zero_nearest_absent": qc.qc_zero_nearest_absent,
    "qc_strict_key": qc.qc_strict_key,
    "qc_filter": qc.qc_filter_rows,
    "retention_by_source": qc.retention_by_source,
    "qc_rejection_reasons": qc.qc_rejection_reasons,
    "qc_funnel": qc.qc_funnel,
    "zero_nearest_keys": qc.zero_nearest_keys,
    "read_associations": d.read_associations,
    "malformed_lines": d.malformed_lines,
    "delivery_summary": d.delivery_summary,
    "files_without_header": d.files_without_header,
    "resent_files": d.resent_files,
    "delivery_lateness": d.delivery_lateness,
    "read_term_scores": t.read_term_scores,
    "term_lookup": t.term_lookup,
    "term_conflicts": t.term_conflicts,
    "association_key": a.association_key_table,
    "consequence_score": a.consequence_score,
    "nearest_score": a.nearest_score,
    "functional_score": a.functional_score,
    "variant_gene_distance": a.variant_gene_distance,
    "filter_evidence": a.filter_evidence,
    "filter_source": a.filter_source,
    "filter_chromosomes": a.filter_chromosomes,
    "filter_same_chromosome": a.filter_same_chromosome,
    "filter_distance": a.filter_distance,
    "one_per_key": a.one_per_key,
    "one_per_key_min": a.one_per_key_min,
    "one_per_full_key": a.one_per_full_key,
    "catalogue_within_1mb": a.catalogue_within_1mb,
    "count_by_source": a.count_by_source,
    "count_by_nearest": a.count_by_nearest,
    "count_by_chromosome": a.count_by_chromosome,
    "key_collisions": a.key_collisions,
    "pvalue_ties": a.pvalue_ties,
    "duplicate_rows": a.duplicate_rows,
    "unknown_consequence_terms": a.unknown_consequence_terms,
    "consequence_term_counts": a.consequence_term_counts,
    "evidence_tag_counts": a.evidence_tag_counts,
    "distance_histogram": a.distance_histogram,
    "disease_gene_candidates": a.disease_gene_candidates,
    "gene_disease_best_pvalue": a.gene_disease_best_pvalue,
    "source_chromosome_counts": a.source_chromosome_counts,
    "chromosome_name_audit": a.chromosome_name_audit,
    "term_usage_by_score": a.term_usage_by_score,
    "identifier_conflicts": a.identifier_conflicts,
    "qc_diff": c.qc_diff,
    "curated_table_versions": c.curated_table_versions,
    "delivery_merge_audit": c.delivery_merge_audit,
    "hourly_delivery_counts": s.hourly_delivery_counts,
    "streaming_source_counts": s.streaming_source_counts,
}

ORACLES = oracle_queries()


def test_every_oracle_has_a_query():
    assert set(ORACLES) <= set(QUERIES), set(ORACLES) - set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, name, folder):
    path = tables(folder)
    assert_same(QUERIES[name](spark, path), path, ORACLES[name])
