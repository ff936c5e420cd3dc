"""The consequence-term dictionary: validation, one score per term, conflicts.

Dictionary lines carry a line number. A line counts when its term is non-NULL and
non-empty and its score is non-NULL (NaN is a score). A term defined on several
lines takes the line with the highest line number: the later line wins. Terms are
matched exactly, so ``' abc'`` and ``'ABC'`` are other terms than ``'abc'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A real dictionary has under a hundred terms; a map lookup reads the map from its start.
MAX_SHIPPED_TERMS = 10_000


def valid_term_lines(terms: DataFrame) -> DataFrame:
    """Dictionary lines that define a score for a term."""
    return terms.where(F.col("term").isNotNull() & (F.col("term") != F.lit("")) & F.col("score").isNotNull())


def term_lookup(terms: DataFrame) -> DataFrame:
    """One row per term: ``term``, and the ``uri``, ``score`` and ``line_no`` of its last line."""
    winner = F.max_by(F.struct("uri", "score", "line_no"), F.col("line_no"))
    return (
        valid_term_lines(terms)
        .groupBy("term")
        .agg(winner.alias("w"))
        .select("term", F.col("w.uri").alias("uri"), F.col("w.score").alias("score"), F.col("w.line_no").alias("line_no"))
    )


def term_score_map(terms: DataFrame, column: str = "term_scores", most: int = MAX_SHIPPED_TERMS) -> DataFrame:
    """A one-row DataFrame holding the dictionary as ``map<term, score>``.

    Meant to be shipped to every task as one value, so more than ``most`` terms are an error.
    """
    lookup = term_lookup(terms)
    entries = F.map_from_entries(F.collect_list(F.struct("term", "score")))
    message = f"the consequence dictionary has more than {most} terms, too many to ship to every task"
    return lookup.agg(F.when(F.count(F.lit(1)) <= most, entries).otherwise(F.raise_error(F.lit(message))).alias(column))


def term_conflicts(terms: DataFrame) -> DataFrame:
    """Terms defined on two or more valid lines.

    ``n_lines`` and ``n_scores`` (distinct scores) show how much the lines disagree;
    ``first_score`` is the score on the lowest line and ``last_score`` the one that wins.
    """
    return (
        valid_term_lines(terms)
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("score").alias("n_scores"),
            F.min_by("score", "line_no").alias("first_score"),
            F.max_by("score", "line_no").alias("last_score"),
        )
        .where(F.col("n_lines") >= F.lit(2))
    )
