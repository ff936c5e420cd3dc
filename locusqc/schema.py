"""Fixed schemas and constants of the association file format.

The association file format binds 44 columns by position. The column names,
their order and their types are part of the format, so they are spelled out
here once and every reader, writer and operator takes them from this module.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 44 association columns in file order, with their Spark types.
ASSOCIATION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("ld_snp_rsID", T.StringType()),
    ("chrom", T.StringType()),
    ("pos", T.IntegerType()),
    ("GRCh38_chrom", T.StringType()),
    ("GRCh38_pos", T.IntegerType()),
    ("afr_maf", T.StringType()),
    ("amr_maf", T.StringType()),
    ("eas_maf", T.StringType()),
    ("eur_maf", T.StringType()),
    ("sas_maf", T.StringType()),
    ("gene_symbol", T.StringType()),
    ("gene_id", T.StringType()),
    ("gene_chrom", T.StringType()),
    ("gene_tss", T.IntegerType()),
    ("GRCh38_gene_chrom", T.StringType()),
    ("GRCh38_gene_pos", T.IntegerType()),
    ("disease_name", T.StringType()),
    ("disease_efo_id", T.StringType()),
    ("score", T.DoubleType()),
    ("rank", T.IntegerType()),
    ("r2", T.DoubleType()),
    ("cluster_id", T.LongType()),
    ("gwas_source", T.StringType()),
    ("gwas_snp", T.StringType()),
    ("gwas_pvalue", T.DoubleType()),
    ("gwas_pvalue_description", T.StringType()),
    ("gwas_odds_ratio", T.StringType()),
    ("gwas_beta", T.StringType()),
    ("gwas_size", T.StringType()),
    ("gwas_pmid", T.StringType()),
    ("gwas_study", T.StringType()),
    ("gwas_reported_trait", T.StringType()),
    ("ls_snp_is_gwas_snp", T.IntegerType()),
    ("vep_terms", T.StringType()),
    ("vep_sum", T.DoubleType()),
    ("vep_mean", T.DoubleType()),
    ("GTEx", T.DoubleType()),
    ("VEP", T.DoubleType()),
    ("Fantom5", T.DoubleType()),
    ("DHS", T.DoubleType()),
    ("PCHiC", T.DoubleType()),
    ("Nearest", T.DoubleType()),
    ("Regulome", T.DoubleType()),
    ("VEP_reg", T.DoubleType()),
)

ASSOCIATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ASSOCIATION_FIELDS])
ASSOCIATION_COLUMNS: tuple[str, ...] = tuple(n for n, _ in ASSOCIATION_FIELDS)

# The header line of a delivered association file: the column names joined by tabs.
HEADER_LINE = "\t".join(ASSOCIATION_COLUMNS)

# The five columns whose values, joined by '_', form the association key.
KEY_COLUMNS: tuple[str, ...] = ("ld_snp_rsID", "gwas_snp", "disease_efo_id", "gene_id", "gwas_pmid")

# Accepted chromosome names on the current assembly: 1 to 22, X, Y and MT.
CHROMOSOMES: tuple[str, ...] = (
    "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12",
    "13", "14", "15", "16", "17", "18", "19", "20", "21", "22", "X", "Y", "MT",
)

# The study source that the QC job keeps.
CATALOGUE_SOURCE = "GWAS Catalog"

# QC thresholds: minimum consequence score for evidence, maximum variant-to-gene distance.
MIN_CONSEQUENCE_SCORE = 0.65
MAX_DISTANCE = 1_000_000

# Distance reported when the variant-to-gene distance is undefined (largest 32-bit integer).
NO_DISTANCE = 2_147_483_647

# The seven columns that scoring appends, in order.
DERIVED_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("ck", T.StringType()),
    ("vep_max_score", T.DoubleType()),
    ("vep_max_score_term", T.StringType()),
    ("nearest_score", T.DoubleType()),
    ("fg_score", T.DoubleType()),
    ("fg_score_term", T.StringType()),
    ("snp_gene_dist", T.IntegerType()),
)
DERIVED_COLUMNS: tuple[str, ...] = tuple(n for n, _ in DERIVED_FIELDS)
SCORED_COLUMNS: tuple[str, ...] = ASSOCIATION_COLUMNS + DERIVED_COLUMNS
SCORED_SCHEMA = T.StructType([*ASSOCIATION_SCHEMA.fields, *(T.StructField(n, t, True) for n, t in DERIVED_FIELDS)])

# Delivered association files, one row per stored line.
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

# The consequence-term dictionary, one row per dictionary line.
TERM_SCORES_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("uri", T.StringType(), True),
    T.StructField("term", T.StringType(), True),
    T.StructField("score", T.DoubleType(), True),
])
