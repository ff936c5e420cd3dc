"""Evidence scores and the variant-to-gene distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from locusqc.schema import NO_DISTANCE

# GTEx only counts when strictly above this value; it is then weighted 13.
GTEX_GATE = 0.999975
# Signal weights: GTEx 13, Fantom5 3, DHS 1.5, PCHiC 1.5. They add up to 19.
GTEX_WEIGHT, FANTOM5_WEIGHT, DHS_WEIGHT, PCHIC_WEIGHT = 13.0, 3.0, 1.5, 1.5
WEIGHT_TOTAL = 19.0
# Tags of the four signals, in the order they are listed.
SIGNAL_TAGS = ("GTEx", "FANTOM5", "DHS", "PCHiC")


def nearest_score(nearest: Column, zero_is_absent: bool = False) -> Column:
    """0 when ``Nearest`` is NULL, else 0.5.

    A flag of 0 still scores 0.5 unless ``zero_is_absent`` is set, in which case
    0 counts as no nearest-gene evidence. NaN is a value and scores 0.5.
    """
    absent = nearest.isNull()
    if zero_is_absent:
        absent = absent | (nearest == F.lit(0.0))
    return F.when(absent, F.lit(0.0)).otherwise(F.lit(0.5))


def _contributions(gtex: Column, fantom5: Column, dhs: Column, pchic: Column) -> list[Column]:
    # Spark orders NaN above every number, so the gate needs an explicit NaN guard.
    gated = F.when((gtex > F.lit(GTEX_GATE)) & ~F.isnan(gtex), gtex * F.lit(GTEX_WEIGHT)).otherwise(F.lit(0.0))
    return [gated, fantom5 * F.lit(FANTOM5_WEIGHT), dhs * F.lit(DHS_WEIGHT), pchic * F.lit(PCHIC_WEIGHT)]


def _all_present(*signals: Column) -> Column:
    cond = signals[0].isNotNull()
    for s in signals[1:]:
        cond = cond & s.isNotNull()
    return cond


def functional_score(gtex: Column, fantom5: Column, dhs: Column, pchic: Column) -> Column:
    """``0.5 + 0.4 * (sum of contributions) / 19``; 0 when any signal is NULL.

    The score is not clamped, and a NaN contribution makes it NaN.
    """
    parts = _contributions(gtex, fantom5, dhs, pchic)
    total = parts[0] + parts[1] + parts[2] + parts[3]
    score = F.lit(0.5) + (F.lit(0.4) * total) / F.lit(WEIGHT_TOTAL)
    return F.when(_all_present(gtex, fantom5, dhs, pchic), score).otherwise(F.lit(0.0))


def functional_tags(gtex: Column, fantom5: Column, dhs: Column, pchic: Column) -> Column:
    """The tags of the signals contributing more than 0, joined by ','.

    '' when any signal is NULL. NaN is not above 0, so it earns no tag.
    """
    parts = _contributions(gtex, fantom5, dhs, pchic)
    tags = [F.when((p > F.lit(0.0)) & ~F.isnan(p), F.lit(t)) for p, t in zip(parts, SIGNAL_TAGS)]
    return F.when(_all_present(gtex, fantom5, dhs, pchic), F.concat_ws(",", *tags)).otherwise(F.lit(""))


def gene_distance(snp_chrom: Column, gene_chrom: Column, snp_pos: Column, gene_pos: Column) -> Column:
    """Absolute distance between variant and gene on the same chromosome.

    The difference is taken in 64 bits and capped, so it cannot overflow. When a
    chromosome or position is NULL, or the chromosomes differ, the distance is the
    sentinel 2147483647, which no distance limit accepts.
    """
    defined = snp_chrom.isNotNull() & gene_chrom.isNotNull() & snp_pos.isNotNull() & gene_pos.isNotNull()
    diff = F.abs(snp_pos.cast("long") - gene_pos.cast("long"))
    return F.when(
        defined & (snp_chrom == gene_chrom), F.least(diff, F.lit(NO_DISTANCE).cast("long")).cast("int")
    ).otherwise(F.lit(NO_DISTANCE))
