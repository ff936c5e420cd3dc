"""Audits of the curated table's versions: what changed, what each took in, what was missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusqc.sources.tables import TableFolder
from locusqc.storage import stored


def curated_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each version with its log entry, its number of keys and the files it took in itself."""
    t = TableFolder(spark, folder)
    keys = t.read("curated_rows").groupBy("version_id").agg(F.count_distinct("ck").alias("n_keys"))
    files = t.curated_deliveries().groupBy("version_id").agg(F.array_sort(F.collect_set("file_name")).alias("deliveries"))
    deliveries = F.coalesce("deliveries", F.array().cast("array<string>"))
    return (
        t.curated_versions().join(keys, "version_id", "full").join(files, "version_id", "full")
        .select(
            "version_id", "parent_id", "kind", "created_at", F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
            F.size(deliveries).cast("long").alias("n_deliveries"), deliveries.alias("deliveries"),
        )
    )


def qc_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that a version of the curated table added, removed or changed against its parent."""
    t = TableFolder(spark, folder)
    rows = t.curated_rows()
    columns = [c for c in rows.columns if c not in ("version_id", "ck")]
    pairs = t.curated_versions().where("parent_id is not null").select("version_id", "parent_id").distinct()
    now = rows.join(pairs, "version_id").select("version_id", "parent_id", "ck", F.struct(*columns).alias("new"))
    was = rows.withColumnRenamed("version_id", "parent_id").join(pairs, "parent_id")
    was = was.select("version_id", "parent_id", "ck", F.struct(*columns).alias("old"))
    both = now.join(was, ["version_id", "parent_id", "ck"], "full")
    differ = F.array_compact(F.array(*[
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns
    ]))
    change = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed").when(F.size(differ) > 0, "changed")
    return both.select(
        "version_id", "parent_id", "ck", change.alias("change"),
        F.when(change == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.gwas_pvalue").alias("old_pvalue"), F.col("new.gwas_pvalue").alias("new_pvalue"),
    ).where("change is not null")


def ancestors(versions: DataFrame, loops: bool = False) -> DataFrame:
    """(version_id, ancestor_id) of every version in the log.

    With ``loops``, versions whose parents lead back to them are listed as their own ancestors.

    Each round doubles the length of the chains that are known.
    """
    known = versions.where("parent_id is not null").select("version_id", F.col("parent_id").alias("ancestor_id")).distinct()
    n, before = known.count(), -1
    while n != before:
        further = known.select(F.col("version_id").alias("ancestor_id"), F.col("ancestor_id").alias("further"))
        chained = known.join(further, "ancestor_id").select("version_id", F.col("further").alias("ancestor_id"))
        known = known.union(chained).distinct().checkpoint()
        before, n = n, known.count()
    return known if loops else known.where("version_id != ancestor_id")


def delivery_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files that no version took in, and files taken in again by a later version of the same table."""
    t = TableFolder(spark, folder)
    taken = t.curated_deliveries()
    earlier = taken.select(F.col("version_id").alias("ancestor_id"), "file_name")
    repeated = taken.join(ancestors(t.curated_versions()), "version_id").join(earlier, ["ancestor_id", "file_name"]).select("file_name").distinct()
    arrived = t.association_lines().groupBy("file_name").agg(F.min("delivered_at").alias("first_delivered_at"))
    versions = taken.groupBy("file_name").agg(F.count_distinct("version_id").alias("n_versions"))
    return (
        arrived.join(versions, "file_name", "full").join(repeated.withColumn("again", F.lit(True)), "file_name", "left")
        .withColumn("fault", F.when(F.isnull("n_versions"), "unmerged").when(F.col("again"), "repeated"))
        .where("fault is not null")
        .select("file_name", "fault", F.coalesce("n_versions", F.lit(0)).cast("long").alias("n_versions"), "first_delivered_at")
    )


def version_changes(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """(version_id, ck, removed and the other columns): what each version changed against its parent.

    ``versions`` has version_id and parent_id. A version whose parent isn't among them is stored whole.
    A key that the parent had and the version lacks is listed as removed.
    """
    columns = [c for c in rows.columns if c not in ("version_id", "ck")]
    parents = versions.where("parent_id is not null")
    now = rows.join(parents, "version_id", "left").select("version_id", "parent_id", "ck", F.struct(*columns).alias("new"))
    was = rows.withColumnRenamed("version_id", "parent_id").join(parents, "parent_id")
    was = was.select("version_id", "parent_id", "ck", F.struct(*columns).alias("old"))
    both = now.join(was, ["version_id", "parent_id", "ck"], "full")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "version_id", "ck", F.isnull("new").alias("removed"), *(F.col(f"new.{c}").alias(c) for c in columns)
    )


def rebuilt_versions(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Every row of every version, from ``changes`` alone, with the version that it has stood as it is since.

    A row is that of the nearest version, going from parent to parent, which changed its key.
    """
    chains = ancestors(versions).union(versions.select("version_id", "version_id")).distinct()
    # A version has one parent, so the nearer of two ancestors is the one with more ancestors.
    levels = chains.groupBy(F.col("version_id").alias("since_version")).agg(F.count("*").alias("level"))
    chains = chains.withColumnRenamed("ancestor_id", "since_version").join(levels, "since_version")
    columns = [c for c in changes.columns if c not in ("version_id", "ck")]
    changed = changes.withColumnRenamed("version_id", "since_version")
    last = F.max_by(F.struct(*columns, "since_version"), "level").alias("last")
    rebuilt = changed.join(chains, "since_version").groupBy("version_id", "ck").agg(last)
    return rebuilt.where("not last.removed").select("version_id", "ck", "last.*").drop("removed")


def curated_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the curated table, rebuilt from a table of changes that holds no unchanged row."""
    t = TableFolder(spark, folder)
    rows = t.curated_rows()
    held = rows.select("version_id").distinct()
    log = t.curated_versions().select("version_id", "parent_id")
    loops = ancestors(log, loops=True).where("version_id = ancestor_id").select("version_id").withColumn("loop", F.lit(True))
    known = held.select(F.col("version_id").alias("parent_id")).withColumn("held", F.lit(True))
    versions = held.join(log, "version_id", "left").join(loops, "version_id", "left").join(known, "parent_id", "left")
    versions = stored(
        versions.select("version_id", F.when(F.col("held") & F.col("loop").isNull(), F.col("parent_id")).alias("parent_id")), "curated-parents"
    )
    return rebuilt_versions(versions, stored(version_changes(versions, rows), "curated-changes"))
