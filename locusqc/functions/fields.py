"""Strict parsing of tab-separated association fields.

A delivered line is valid when it has exactly 44 tab-separated fields and every
numeric field is either empty (NULL) or spelled as the format allows:

* integer fields: an optionally signed run of decimal digits within 32 bits
  (``cluster_id``: 64 bits), so ``' 11'``, ``'5.0'`` and ``'N/A'`` are invalid;
* double fields: an optionally signed decimal number with an optional exponent
  (``'1.'`` and ``'.5'`` included), or exactly ``NaN``, ``Inf`` or ``-Inf``.

String fields are kept exactly as written; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)\z"


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType))


def field_is_valid(raw: Column, dtype: T.DataType) -> Column:
    """True when the raw text of one field parses under the format's rules for ``dtype``."""
    empty = raw == F.lit("")
    if _is_integral(dtype):
        return empty | (raw.rlike(INTEGER_PATTERN) & raw.try_cast(dtype).isNotNull())
    if isinstance(dtype, T.DoubleType):
        return empty | raw.rlike(DOUBLE_PATTERN)
    return F.lit(True)


def parse_field(raw: Column, dtype: T.DataType) -> Column:
    """The typed value of one field; empty text is NULL. Assumes ``field_is_valid``."""
    if isinstance(dtype, T.StringType):
        return F.when(raw != F.lit(""), raw)
    return F.when(raw != F.lit(""), raw.try_cast(dtype))
