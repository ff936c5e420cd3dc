"""Loci, nearest genes and leading genes, against plain Python over all rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from locusqc.operators import loci
from locusqc.schema import CHROMOSOMES
from locusqc.sources.tables import TableFolder
from tests.compare import rows_of
from tests.conftest import tables
from tests.rows import association, associations_df

GAP = 1_000_000


def made_up(seed: int) -> list[tuple]:
    """Rows with gaps of exactly a million bases, ties, nulls, NaN, odd chromosomes and repeated rows."""
    rng = random.Random(seed)
    places = [0, 1, GAP - 1, GAP, GAP + 1, 2 * GAP + 1, 3 * GAP + 1, 3 * GAP + 2, 5 * GAP, 6 * GAP + 1, -1, 2_147_483_647, None]
    rows = []
    for _ in range(400):
        variant = rng.randrange(30)
        rows.append(association(
            ld_snp_rsID=f"rs{variant}", GRCh38_chrom=rng.choice(["1", "1", "X", "chr1", None]), GRCh38_pos=rng.choice(places),
            gene_id=rng.choice([None, "ENSG1", "ENSG2", "ENSG3", "ensg"]), GRCh38_gene_chrom=rng.choice(["1", "X", "7", None]),
            GRCh38_gene_pos=rng.choice(places), disease_efo_id=rng.choice(["EFO_1", "EFO_2", "efo_1", None]),
            score=rng.choice([None, math.nan, 0.5, 0.5, 1.0, -2.0]), cluster_id=rng.choice([None, variant // 3, variant // 3 + variant % 2, 90 + variant]),
            gwas_snp=rng.choice([None, "rs1", "rs2", "rs3"]), gwas_pvalue=rng.choice([None, math.nan, 0.0, 1e-9, 1e-9, 1e-7]),
            gwas_source=rng.choice(["GWAS Catalog"] * 4 + ["gwas catalog", None]), Nearest=rng.choice([None, math.nan, 0.0, 1.0]),
            ls_snp_is_gwas_snp=rng.choice([None, 0, 1, 1, 1]), gwas_pmid=rng.choice([None, "PMID1", "PMID2", "PMID3", "pmid1"]),
        ))
    return rows + rows[:40]


@pytest.fixture(params=["made up", "odd"])
def data(spark, request):
    if request.param == "odd":
        df = TableFolder(spark, tables("odd")).associations()
    else:
        df = associations_df(spark, made_up(1))
    return df, [r.asDict() for r in df.collect()]


def same(df, expected):
    rows = rows_of(df)
    assert len(rows) == len(set(rows)) and set(rows) == set(rows_of_values(expected))


def rows_of_values(rows):
    from tests.compare import norm

    return [tuple(norm(v) for v in row) for row in rows]


def number(x):
    return x is not None and not math.isnan(x)


def disease_rows(rows):
    return [
        r for r in rows
        if r["gwas_source"] == "GWAS Catalog" and r["GRCh38_chrom"] in CHROMOSOMES and r["GRCh38_pos"] is not None and r["disease_efo_id"] is not None
    ]


def grouped_loci(rows):
    places = defaultdict(list)
    for r in disease_rows(rows):
        places[r["disease_efo_id"], r["GRCh38_chrom"]].append(r)
    for key, found in places.items():
        found.sort(key=lambda r: r["GRCh38_pos"])
        locus = [found[0]]
        for r in found[1:]:
            if r["GRCh38_pos"] - locus[-1]["GRCh38_pos"] > GAP:
                yield key, locus
                locus = []
            locus.append(r)
        yield key, locus


def test_disease_loci(data):
    df, rows = data
    expected = []
    for key, locus in grouped_loci(rows):
        best = min((r["gwas_pvalue"] for r in locus if number(r["gwas_pvalue"])), default=None)
        leads = [r["gwas_snp"] for r in locus if best is not None and r["gwas_pvalue"] == best and r["gwas_snp"] is not None]
        expected.append((
            *key, locus[0]["GRCh38_pos"], locus[-1]["GRCh38_pos"], len({r["ld_snp_rsID"] for r in locus}),
            len({r["gene_id"] for r in locus} - {None}), best, min(leads, default=None),
        ))
    same(loci.disease_loci(df), expected)


def test_shared_loci(data):
    df, rows = data
    found = [(d, c, x[0]["GRCh38_pos"], x[-1]["GRCh38_pos"], {r["ld_snp_rsID"] for r in x}) for (d, c), x in grouped_loci(rows)]
    expected = [
        (d, e, c, s, t, max(s, t), min(end, until), len(variants & others))
        for d, c, s, end, variants in found for e, k, t, until, others in found
        if d < e and c == k and max(s, t) <= min(end, until)
    ]
    same(loci.shared_loci(df), expected)
    assert expected or len(rows) > 1000  # the sample tables have too few variants for shared loci


def most_joined_rows(df) -> int:
    """The most rows that any join made while ``df``, which has been collected, was worked out."""
    todo, most = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if "Join" in name:
            most = max(most, node.metrics().apply("numOutputRows").value())
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return most


def test_a_common_variant_pairs_only_loci_that_meet(spark):
    rows = [
        association(ld_snp_rsID="rs1", GRCh38_chrom="1", GRCh38_pos=i // 2 * 3 * GAP, disease_efo_id=f"EFO_{i:03}", gwas_source="GWAS Catalog")
        for i in range(600)
    ]
    df = loci.shared_loci(associations_df(spark, rows))
    found = df.collect()
    assert {(r.disease_a, r.disease_b, r.n_shared_variants) for r in found} == {(f"EFO_{i:03}", f"EFO_{i + 1:03}", 1) for i in range(0, 600, 2)}
    assert len(found) == 300 and 300 <= most_joined_rows(df) <= 1200


def test_nearest_genes(data):
    df, rows = data
    genes, named, variants = defaultdict(set), {}, set()
    for r in rows:
        if None not in (r["gene_id"], r["GRCh38_gene_chrom"], r["GRCh38_gene_pos"]):
            genes[r["GRCh38_gene_chrom"]].add((r["GRCh38_gene_pos"], r["gene_id"]))
        variant = (r["ld_snp_rsID"], r["GRCh38_chrom"], r["GRCh38_pos"])
        if None not in variant:
            variants.add(variant)
            key = (*variant, r["gene_id"])
            named[key] = named.get(key, False) or (number(r["Nearest"]) and r["Nearest"] > 0)
    expected = []
    for variant in variants:
        if genes[variant[1]]:
            distance, gene = min((abs(variant[2] - pos), gene) for pos, gene in genes[variant[1]])
            expected.append((*variant, gene, distance, (*variant, gene) in named, named.get((*variant, gene), False)))
    same(loci.nearest_genes(df), expected)


def test_linked_clusters(data):
    df, rows = data
    held, holders = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["cluster_id"] is not None:
            held[r["cluster_id"]].add(r["ld_snp_rsID"])
            holders[r["ld_snp_rsID"]].add(r["cluster_id"])
    expected, seen = [], set()
    for first in sorted(held):
        if first in seen:
            continue
        locus, todo = {first}, [first]
        while todo:
            for variant in held[todo.pop()]:
                todo += holders[variant] - locus
                locus |= holders[variant]
        seen |= locus
        expected += [(cluster, first, len(locus), len(set().union(*(held[c] for c in locus)))) for cluster in locus]
    same(loci.linked_clusters(df), expected)


def test_a_long_chain_and_a_common_variant_are_one_locus_each(spark):
    chain = [association(cluster_id=i + j, ld_snp_rsID=f"rs{i}") for i in range(60) for j in (0, 1)]
    common = [association(cluster_id=1000 + i, ld_snp_rsID="rs_common") for i in range(300)]
    got = {r.cluster_id: tuple(r)[1:] for r in loci.linked_clusters(associations_df(spark, chain + common)).collect()}
    assert got == {**{i: (0, 61, 60) for i in range(61)}, **{1000 + i: (1000, 300, 1) for i in range(300)}}


def test_leading_genes(data):
    df, rows = data
    signals = defaultdict(lambda: defaultdict(list))
    for r in disease_rows(rows):
        if r["GRCh38_gene_chrom"] == r["GRCh38_chrom"] and None not in (r["GRCh38_gene_pos"], r["gwas_snp"], r["gene_id"]):
            if abs(r["GRCh38_pos"] - r["GRCh38_gene_pos"]) <= GAP:
                signals[r["gwas_snp"], r["disease_efo_id"]][r["gene_id"]].append(r["score"])
    expected = []
    for signal, genes in signals.items():
        support = {gene: max(filter(number, scores), default=None) for gene, scores in genes.items()}
        levels = sorted({s for s in support.values() if s is not None}, reverse=True)
        expected += [
            (*signal, gene, s, levels[1] if len(levels) > 1 else None, len(genes)) for gene, s in support.items() if s is not None and s == levels[0]
        ]
    same(loci.leading_genes(df), expected)


def leads(rows):
    return [r for r in disease_rows(rows) if r["ls_snp_is_gwas_snp"] == 1]


def greedy_signals(rows):
    """The definition: variants one after another, the strongest first."""
    best = {}
    for r in leads(rows):
        if number(r["gwas_pvalue"]):
            key = (r["disease_efo_id"], r["GRCh38_chrom"], r["GRCh38_pos"], r["ld_snp_rsID"])
            best[key] = min(best.get(key, math.inf), r["gwas_pvalue"])
    taken = defaultdict(list)
    for (disease, chrom, pos, variant), p in sorted(best.items(), key=lambda x: (x[1], x[0][2:])):
        for signal in taken[disease, chrom]:
            if abs(signal[0] - pos) <= GAP:
                signal[3] += 1
                break
        else:
            taken[disease, chrom].append([pos, variant, p, 0])
    return [(*place, *signal) for place, signals in taken.items() for signal in signals]


def test_independent_signals(data):
    df, rows = data
    same(loci.independent_signals(df), greedy_signals(rows))


def scattered(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        association(
            ld_snp_rsID=f"rs{i}", GRCh38_pos=rng.choice([rng.randrange(30 * GAP), rng.randrange(60) * GAP // 2]),
            gwas_pvalue=rng.randrange(1, 50) * 1e-9, gwas_pmid=f"PMID{rng.randrange(12)}", disease_efo_id=rng.choice(["EFO_1", "EFO_1", "EFO_2"]),
        )
        for i in range(n)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_signals_among_scattered_variants(spark, seed):
    df = associations_df(spark, scattered(seed, 40 if seed else 300))
    same(loci.independent_signals(df), greedy_signals([r.asDict() for r in df.collect()]))


def test_signals_where_each_variant_is_weaker_than_the_last(spark):
    df = associations_df(spark, [association(ld_snp_rsID=f"rs{i}", GRCh38_pos=i * 900_000, gwas_pvalue=(i + 1) * 1e-9) for i in range(12)])
    got = sorted((r.GRCh38_pos, r.n_absorbed) for r in loci.independent_signals(df).collect())
    assert got == [(i * 900_000, 1) for i in range(0, 12, 2)]


def replicated(rows):
    places, own = defaultdict(set), defaultdict(set)
    for r in leads(rows):
        place = (r["disease_efo_id"], r["GRCh38_chrom"])
        places[place].add((r["GRCh38_pos"], r["gwas_pmid"]))
        own[*place, r["GRCh38_pos"], r["ld_snp_rsID"]].add(r["gwas_pmid"])
    return [
        (*key, len(ids - {None}), len({pmid for pos, pmid in places[key[:2]] if abs(pos - key[2]) <= GAP} - {None})) for key, ids in own.items()
    ]


def test_signal_replication(data):
    df, rows = data
    same(loci.signal_replication(df), replicated(rows))


def test_replication_among_scattered_variants(spark):
    df = associations_df(spark, scattered(7, 300))
    same(loci.signal_replication(df), replicated([r.asDict() for r in df.collect()]))


def test_empty_table(spark):
    empty = associations_df(spark, [])
    for job in (
        loci.disease_loci, loci.shared_loci, loci.nearest_genes, loci.linked_clusters, loci.leading_genes,
        loci.independent_signals, loci.signal_replication,
    ):
        assert job(empty).collect() == []
