"""The QC job: score, filter, keep one row per association key.

``qc_pipeline`` is the whole transformation on DataFrames. The physical plan is
one scan with the source, chromosome and distance conditions pushed into it, a
projection that scores the surviving rows (the dictionary arrives as a broadcast
map), the evidence filter, a partial top-1 per key on each map partition, one
shuffle on the key, and the final top-1. Nothing is cached; every report that
needs the scored rows re-reads them through the same pushed-down scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusqc.operators.dedup import one_per_group
from locusqc.operators.filters import qc_filter
from locusqc.operators.scoring import score_associations
from locusqc.schema import (
    CATALOGUE_SOURCE,
    CHROMOSOMES,
    KEY_COLUMNS,
    MAX_DISTANCE,
    MIN_CONSEQUENCE_SCORE,
    SCORED_COLUMNS,
)


@dataclass(frozen=True)
class QcOptions:
    """Settings of the QC job; the defaults are the standard job.

    ``keep``            'max' keeps the largest p-value per key, 'min' the most significant
    ``strict_key``      one row per five-field tuple instead of per joined key
    ``zero_is_absent``  a Nearest flag of 0 gives no nearest-gene evidence
    """

    source: str = CATALOGUE_SOURCE
    chromosomes: tuple[str, ...] = CHROMOSOMES
    min_consequence: float = MIN_CONSEQUENCE_SCORE
    max_distance: int = MAX_DISTANCE
    keep: str = "max"
    strict_key: bool = False
    zero_is_absent: bool = False


def qc_filtered(associations: DataFrame, terms: DataFrame, options: QcOptions = QcOptions()) -> DataFrame:
    """Scored rows that pass all five conditions (51 columns), before one-per-key."""
    scored = score_associations(associations, terms, options.zero_is_absent)
    return qc_filter(
        scored,
        source=options.source,
        allowed=options.chromosomes,
        min_consequence=options.min_consequence,
        max_distance=options.max_distance,
    )


def qc_pipeline(associations: DataFrame, terms: DataFrame, options: QcOptions = QcOptions()) -> DataFrame:
    """Score, filter, and keep one row per key: the 44 columns plus the seven derived ones.

    Filtering comes first, so a row that fails a condition can never displace a
    valid row of the same key.
    """
    keys = KEY_COLUMNS if options.strict_key else ("ck",)
    kept = one_per_group(qc_filtered(associations, terms, options), keys=keys, keep=options.keep)
    return kept.select(*SCORED_COLUMNS)


def retained_keys(qc: DataFrame) -> DataFrame:
    """The identity of a QC result: key, p-value and cluster of each kept row."""
    return qc.select("ck", "gwas_pvalue", "cluster_id")


def qc_funnel_counts(scored: DataFrame, options: QcOptions = QcOptions()) -> DataFrame:
    """``stage_order, stage, n_rows``: rows passing each condition alone, all five, and one per key.

    One pass over the scored rows computes every stage count; the last stage
    counts distinct keys among the rows passing all five conditions.
    """
    from locusqc.operators import filters as f

    stages = [
        ("input", F.lit(True)),
        ("evidence", f.evidence_condition(options.min_consequence)),
        ("source", f.source_condition(options.source)),
        ("chromosome_list", f.chromosome_condition(options.chromosomes)),
        ("same_chromosome", f.same_chromosome_condition()),
        ("distance", f.distance_condition(options.max_distance)),
    ]
    all_five = f.qc_condition(options.source, options.chromosomes, options.min_consequence, options.max_distance)
    key = F.col("ck") if not options.strict_key else F.struct(*KEY_COLUMNS)
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in stages]
    aggs.append(F.count_if(F.coalesce(all_five, F.lit(False))).alias("all_five"))
    aggs.append(F.count_distinct(F.when(F.coalesce(all_five, F.lit(False)), key)).alias("one_per_key"))
    names = [n for n, _ in stages] + ["all_five", "one_per_key"]
    wide = scored.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(i).alias("stage_order"), F.lit(n).alias("stage"), F.col(n).alias("n_rows")) for i, n in enumerate(names)]
    )
    return wide.select(F.inline(entries))


REJECTION_REASONS = (
    "source",
    "chromosome_list",
    "same_chromosome",
    "distance",
    "evidence",
    "not_kept_for_key",
    "kept",
)


def rejection_reasons(scored: DataFrame, options: QcOptions = QcOptions()) -> DataFrame:
    """``reason, n_rows``: every input row under exactly one outcome.

    A row is counted under the first condition it fails, in the order source,
    chromosome list, same chromosome, distance, evidence; a row passing all five
    is either the row kept for its key or one that another row of its key beat.
    The counts add up to the input rows, and ``kept`` equals the QC result size:
    one row is kept per distinct key among the rows passing all five conditions.
    """
    from locusqc.operators import filters as f

    conditions = [
        ("source", f.source_condition(options.source)),
        ("chromosome_list", f.chromosome_condition(options.chromosomes)),
        ("same_chromosome", f.same_chromosome_condition()),
        ("distance", f.distance_condition(options.max_distance)),
        ("evidence", f.evidence_condition(options.min_consequence)),
    ]
    reason = F.lit(None).cast("string")
    for name, cond in reversed(conditions):
        reason = F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    keys = F.struct(*KEY_COLUMNS) if options.strict_key else F.struct("ck")
    counts = scored.select(reason.alias("reason"), keys.alias("key")).agg(
        *[F.count_if(F.col("reason") == name).alias(name) for name, _ in conditions],
        F.count_if(F.isnull("reason")).alias("passing"),
        F.count_distinct(F.when(F.isnull("reason"), F.col("key"))).alias("kept"),
    )
    rows = counts.withColumn("not_kept_for_key", F.col("passing") - F.col("kept"))
    return rows.select(F.inline(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_rows")) for r in REJECTION_REASONS])))


def keys_kept_only_by_zero_nearest(scored: DataFrame, options: QcOptions = QcOptions()) -> DataFrame:
    """``ck, n_rows``: keys the QC keeps only because a Nearest flag of 0 counts as evidence.

    A key is kept when one of its rows passes all five conditions. Here the rows
    passing them are counted per key, and keys are listed when none of those rows
    would pass with a 0 flag treated as no evidence. One aggregation per key, with
    partial aggregation before its shuffle.
    """
    from locusqc.functions import nearest_score
    from locusqc.operators import filters as f

    passing = scored.where(
        f.qc_condition(options.source, options.chromosomes, options.min_consequence, options.max_distance)
    )
    strict = (
        (nearest_score(F.col("Nearest"), zero_is_absent=True) > F.lit(0.0))
        | (F.col("fg_score") > F.lit(0.0))
        | F.isnan("fg_score")
        | (F.col("vep_max_score") >= F.lit(float(options.min_consequence)))
    )
    per_key = passing.groupBy("ck").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.coalesce(strict, F.lit(False))).alias("n_strict")
    )
    return per_key.where(F.col("n_strict") == F.lit(0)).select("ck", "n_rows")


def retention_per_source(scored: DataFrame, options: QcOptions = QcOptions()) -> DataFrame:
    """Per study source, the rows passing each non-source condition and all of them together."""
    from locusqc.operators import filters as f

    ev = F.coalesce(f.evidence_condition(options.min_consequence), F.lit(False))
    chrom = F.coalesce(f.chromosome_condition(options.chromosomes), F.lit(False))
    same = F.coalesce(f.same_chromosome_condition(), F.lit(False))
    dist = F.coalesce(f.distance_condition(options.max_distance), F.lit(False))
    return scored.groupBy("gwas_source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ev).alias("n_evidence"),
        F.count_if(chrom).alias("n_chromosome_list"),
        F.count_if(same).alias("n_same_chromosome"),
        F.count_if(dist).alias("n_distance"),
        F.count_if(ev & chrom & same & dist).alias("n_retained"),
    )


def _tables(spark, folder):
    from locusqc.sources.tables import TableFolder

    t = TableFolder(spark, folder)
    return t.associations(), t.term_scores()


def association_qc(spark, folder: str) -> DataFrame:
    """The QC result: 44 columns plus seven derived ones, one row per association key."""
    return qc_pipeline(*_tables(spark, folder))


def qc_keep_min_pvalue(spark, folder: str) -> DataFrame:
    """QC keeping the most significant row per key (smallest p-value, NULL last)."""
    return qc_pipeline(*_tables(spark, folder), QcOptions(keep="min"))


def qc_zero_nearest_absent(spark, folder: str) -> DataFrame:
    """QC where a Nearest flag of 0 gives no nearest-gene evidence."""
    return qc_pipeline(*_tables(spark, folder), QcOptions(zero_is_absent=True))


def qc_strict_key(spark, folder: str) -> DataFrame:
    """QC keeping one row per distinct five-field tuple rather than per joined key."""
    return qc_pipeline(*_tables(spark, folder), QcOptions(strict_key=True))


def qc_filter_rows(spark, folder: str) -> DataFrame:
    """Scored rows passing all five conditions, every column kept, before one-per-key."""
    return qc_filtered(*_tables(spark, folder))


def qc_retained_keys(spark, folder: str) -> DataFrame:
    """Key, p-value and cluster of every row the QC keeps."""
    # The rest of a row doesn't decide which p-value and cluster are kept, so it isn't shuffled.
    return one_per_group(retained_keys(qc_filter_rows(spark, folder)), keys=("ck",))


def retained_count(spark, folder: str) -> DataFrame:
    """``retained_rows``: how many rows the QC keeps."""
    return qc_filter_rows(spark, folder).agg(F.count_distinct("ck").alias("retained_rows"))


def scored_associations(spark, folder: str) -> DataFrame:
    """All association rows with the seven derived columns, unfiltered."""
    return score_associations(*_tables(spark, folder))


def qc_funnel(spark, folder: str) -> DataFrame:
    """Row counts per QC stage, alone and combined."""
    return qc_funnel_counts(scored_associations(spark, folder))


def qc_rejection_reasons(spark, folder: str) -> DataFrame:
    """Every input row under its QC outcome: the first failed condition, beaten, or kept."""
    return rejection_reasons(scored_associations(spark, folder))


def zero_nearest_keys(spark, folder: str) -> DataFrame:
    """Keys kept only because a Nearest flag of 0 counts as nearest-gene evidence."""
    return keys_kept_only_by_zero_nearest(scored_associations(spark, folder))


def retention_by_source(spark, folder: str) -> DataFrame:
    """Per source, rows passing evidence, chromosome and distance conditions."""
    return retention_per_source(scored_associations(spark, folder))
