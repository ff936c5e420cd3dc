"""Building small association tables inside tests.

Every row here is made up for the tests. ``association(**overrides)`` starts
from a row that passes every QC condition and changes the given columns.
"""

from __future__ import annotations

from locusqc.schema import ASSOCIATION_COLUMNS, ASSOCIATION_SCHEMA, TERM_SCORES_SCHEMA

PASSING = {
    "ld_snp_rsID": "rs1",
    "chrom": "1",
    "pos": 1000,
    "GRCh38_chrom": "1",
    "GRCh38_pos": 1000,
    "afr_maf": "0.1",
    "amr_maf": "0.1",
    "eas_maf": "0.1",
    "eur_maf": "0.1",
    "sas_maf": "0.1",
    "gene_symbol": "GENE1",
    "gene_id": "ENSG1",
    "gene_chrom": "1",
    "gene_tss": 2000,
    "GRCh38_gene_chrom": "1",
    "GRCh38_gene_pos": 2000,
    "disease_name": "disease one",
    "disease_efo_id": "EFO_1",
    "score": 1.0,
    "rank": 1,
    "r2": 0.9,
    "cluster_id": 1,
    "gwas_source": "GWAS Catalog",
    "gwas_snp": "rs1",
    "gwas_pvalue": 1e-8,
    "gwas_pvalue_description": None,
    "gwas_odds_ratio": "1.1",
    "gwas_beta": "N/A",
    "gwas_size": "1000",
    "gwas_pmid": "PMID1",
    "gwas_study": "STUDY1",
    "gwas_reported_trait": "trait one",
    "ls_snp_is_gwas_snp": 1,
    "vep_terms": "intron_variant",
    "vep_sum": 1.0,
    "vep_mean": 0.5,
    "GTEx": 0.0,
    "VEP": 0.0,
    "Fantom5": 0.0,
    "DHS": 0.0,
    "PCHiC": 0.0,
    "Nearest": 1.0,
    "Regulome": 0.0,
    "VEP_reg": 0.0,
}

# A small dictionary: (line_no, uri, term, score). The later line of a repeated term wins.
TERMS = [
    (2, "urn:t:1", "stop_gained", 0.95),
    (3, "urn:t:2", "missense_variant", 0.7),
    (4, "urn:t:3", "intron_variant", 0.65),
    (5, "urn:t:4", "synonymous_variant", 0.65),
    (6, "urn:t:5", "upstream_gene_variant", 0.6),
    (7, "urn:t:6", "intergenic_variant", 0.5),
    (8, "urn:t:7", "Nearest gene counting from 5' end", 0.5),
    (9, "urn:t:8", "upstream_gene_variant", 0.1),
    (10, "urn:t:9", "upstream_gene_variant", 0.6),
    (11, "urn:t:10", "no_score_variant", None),
    (12, None, "", 0.9),
]


def association(**overrides) -> tuple:
    row = dict(PASSING)
    for k, v in overrides.items():
        assert k in row, k
        row[k] = v
    return tuple(row[c] for c in ASSOCIATION_COLUMNS)


def associations_df(spark, rows):
    return spark.createDataFrame(rows, ASSOCIATION_SCHEMA)


def terms_df(spark, rows=TERMS):
    return spark.createDataFrame(rows, TERM_SCORES_SCHEMA)
