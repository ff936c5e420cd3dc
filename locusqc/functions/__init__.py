"""Column expressions: the per-row logic of the QC job, as native Spark expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that it
stays inside the JVM and inside whole-stage code generation where Spark supports it.
"""

from locusqc.functions.keys import association_key
from locusqc.functions.consequence import consequence_best, split_consequence_terms
from locusqc.functions.scores import (
    functional_score,
    functional_tags,
    gene_distance,
    nearest_score,
)
from locusqc.functions.fields import field_is_valid, parse_field

__all__ = [
    "association_key",
    "consequence_best",
    "split_consequence_terms",
    "functional_score",
    "functional_tags",
    "gene_distance",
    "nearest_score",
    "field_is_valid",
    "parse_field",
]
