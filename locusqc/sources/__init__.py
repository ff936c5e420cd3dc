"""Readers and writers: Parquet tables, delivered association lines, TSV folders."""

from locusqc.sources.tables import TableFolder
from locusqc.sources.lines import (
    classify_lines,
    malformed_lines,
    parse_association_lines,
)
from locusqc.sources.tsv import (
    read_association_files,
    read_term_scores_tsv,
    read_tsv_folder,
    write_tsv,
)

__all__ = [
    "TableFolder",
    "classify_lines",
    "malformed_lines",
    "parse_association_lines",
    "read_association_files",
    "read_term_scores_tsv",
    "read_tsv_folder",
    "write_tsv",
]
