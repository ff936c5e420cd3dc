"""Best predicted consequence of a comma-separated consequence list.

A list such as ``'intron_variant,stop_gained'`` scores as the highest dictionary
score among its terms, and reports the leftmost term holding that score:

* NULL, or exactly ``'N/A'`` before any trimming, gives score 0 and term ''.
* Otherwise control characters and spaces (U+0000 to U+0020) are stripped from both
  ends of the whole string, trailing commas are dropped, and the rest is split on
  ','. Tokens are not trimmed, so ``'a, b'`` has the tokens ``'a'`` and ``' b'``.
* A token scores its dictionary score on an exact, case-sensitive match, else 0;
  unknown tokens stay candidates, so ``'unknown_a,unknown_b'`` reports ``'unknown_a'``.

The work is split into two columns so that Spark evaluates each part once per
row: ``consequence_tokens`` (the token array) and ``best_token`` (a struct over
it); ``consequence_score`` and ``consequence_term`` only read the struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a list: U+0000 to U+0020, as Java's String.trim does.
_BLANKS = "".join(chr(c) for c in range(0x21))


def split_consequence_terms(vep_terms: Column) -> Column:
    """The token array of a consequence list (NULL for NULL or exactly 'N/A')."""
    stripped = F.rtrim(F.btrim(vep_terms, F.lit(_BLANKS)), F.lit(","))
    return F.when(vep_terms.isNull() | (vep_terms == F.lit("N/A")), F.lit(None)).otherwise(
        F.split(stripped, ",", -1)
    )


def best_token(tokens: Column, term_scores: Column) -> Column:
    """``struct<score, neg_position, term>`` of the leftmost best-scoring token; NULL for NULL tokens.

    ``term_scores`` is a ``map<string, double>`` column from term to score.
    ``array_max`` orders the structs by score first and then prefers the smaller
    position, which picks the leftmost maximum.
    """
    return F.array_max(
        F.transform(
            tokens,
            lambda token, i: F.struct(
                F.coalesce(F.try_element_at(term_scores, token), F.lit(0.0)).alias("score"),
                (-i).alias("neg_position"),
                token.alias("term"),
            ),
        )
    )


def consequence_score(best: Column) -> Column:
    """The score of a ``best_token`` struct; 0 for NULL or 'N/A' lists."""
    return F.coalesce(best["score"], F.lit(0.0))


def consequence_term(best: Column) -> Column:
    """The term of a ``best_token`` struct; '' for NULL or 'N/A' lists."""
    return F.coalesce(best["term"], F.lit(""))


def consequence_best(vep_terms: Column, term_scores: Column) -> Column:
    """``struct<score double, term string>`` in one expression, for one-off use."""
    best = best_token(split_consequence_terms(vep_terms), term_scores)
    return F.struct(consequence_score(best).alias("score"), consequence_term(best).alias("term"))
