"""The command line runs the file-to-file job."""

from __future__ import annotations

import os

from locusqc.__main__ import main
from locusqc.schema import SCORED_SCHEMA
from locusqc.sources.tsv import read_tsv_folder
from tests.conftest import tables


def test_command_line_job(spark, scratch, capsys):
    folder = tables("sf0.001")
    out = os.path.join(scratch, "out")
    main([
        "--lines", os.path.join(folder, "association_lines.parquet"),
        "--term-table", os.path.join(folder, "term_scores.parquet"),
        "--out", out,
    ])
    printed = capsys.readouterr().out
    n = int(printed.split()[0])
    assert read_tsv_folder(spark, out, SCORED_SCHEMA).count() == n
