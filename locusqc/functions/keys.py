"""The association key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from locusqc.schema import KEY_COLUMNS


def association_key(*columns: str | Column) -> Column:
    """Join variant, lead variant, disease, gene and publication with '_'.

    NULL parts are skipped, so the key is never NULL ('' when every part is NULL).
    Parts are used as written and '_' is not escaped, so two different tuples can
    share a key; the full tuple is the strict alternative (see ``one_per_group``).
    """
    cols = columns or KEY_COLUMNS
    return F.concat_ws("_", *[F.col(c) if isinstance(c, str) else c for c in cols])
