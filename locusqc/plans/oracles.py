"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file beside this module reads the tables as views named
``associations``, ``association_lines`` and ``term_scores``.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
