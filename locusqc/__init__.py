"""locusqc: quality control of variant–gene–disease association tables on Spark.

The package reads delivered association files and a dictionary of consequence
term scores, derives evidence scores and variant-to-gene distances, filters by
evidence, study source, chromosome and distance, keeps one row per association
key, and writes the result, together with reports on the data and the deliveries.

Layout:

``schema``      the fixed association format and the job's constants
``functions``   per-row logic as native column expressions
``sources``     Parquet tables, delivered lines, TSV folders
``operators``   DataFrame-to-DataFrame steps: scoring, filters, one-per-key, reports
``plans``       named jobs over a folder of tables
``streaming``   the same work over lines as they are delivered
"""

from locusqc.plans.qc import QcOptions, qc_pipeline

__all__ = ["QcOptions", "qc_pipeline"]
