"""Command line: run the QC job from delivered files to a TSV folder.

    python -m locusqc --in 'deliveries/*.tsv' --terms terms.tsv --out qc-output/
    spark-submit --py-files locusqc.zip locusqc/__main__.py --lines lines.parquet ...

``--in`` takes delivered TSV files (a file, folder or glob); ``--lines`` takes a
Parquet table of stored lines instead. ``--terms`` is the dictionary TSV file, or
``--term-table`` a Parquet dictionary table. The output folder must not exist.
The number of rows written is printed at the end.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="locusqc", description="Quality control of association files.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--in", dest="files", help="delivered association TSV files (file, folder or glob)")
    source.add_argument("--lines", help="Parquet table of stored lines (file_name, line_no, delivered_at, line)")
    terms = parser.add_mutually_exclusive_group(required=True)
    terms.add_argument("--terms", help="dictionary TSV file with uri, term, score and a header")
    terms.add_argument("--term-table", help="Parquet dictionary table (line_no, uri, term, score)")
    parser.add_argument("--out", required=True, help="output folder; must not exist")
    parser.add_argument("--keep", choices=("max", "min"), default="max", help="p-value kept per key")
    parser.add_argument("--strict-key", action="store_true", help="one row per five-field tuple")
    parser.add_argument("--zero-nearest-absent", action="store_true", help="a Nearest flag of 0 is no evidence")
    args = parser.parse_args(argv)

    from locusqc.plans.exports import run_qc_job, write_counted
    from locusqc.plans.qc import QcOptions, qc_pipeline
    from locusqc.schema import TERM_SCORES_SCHEMA
    from locusqc.sources.tsv import read_association_files, read_term_scores_tsv

    spark = SparkSession.builder.appName("locusqc").getOrCreate()
    options = QcOptions(keep=args.keep, strict_key=args.strict_key, zero_is_absent=args.zero_nearest_absent)
    if args.terms:
        term_rows = read_term_scores_tsv(spark, args.terms)
    else:
        term_rows = spark.read.parquet(args.term_table).select(*[f.name for f in TERM_SCORES_SCHEMA.fields])
    if args.lines:
        lines = spark.read.parquet(args.lines)
        n = run_qc_job(spark, lines, term_rows, args.out, options)
    else:
        rows = read_association_files(spark, args.files)
        n = write_counted(qc_pipeline(rows, term_rows, options), args.out)
    print(f"{n} rows retained after filtering and keeping one row per key, written to {args.out}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
