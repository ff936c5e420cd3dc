"""Genomic loci: regions of neighbouring variants, what they share, and the genes that belong to them.

Positions along a chromosome are ordered by windows over bins, not over rows. A bin is no wider than
the largest gap within a locus, so the rows of a bin are always together, and they are
pre-aggregated before any shuffle. A disease or chromosome that holds a large part of the
rows comes down to a few thousand bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusqc.operators.components import connected_components
from locusqc.operators.filters import chromosome_condition, distance_condition, source_condition
from locusqc.schema import MAX_DISTANCE
from locusqc.storage import new_folder_path, stored

_PLACE = ["disease_efo_id", "GRCh38_chrom"]
_VARIANT = ["ld_snp_rsID", "GRCh38_chrom", "GRCh38_pos"]


def _bin(position: str, width: int) -> Column:
    return F.floor(F.col(position) / width)


def disease_variants(associations: DataFrame) -> DataFrame:
    """The catalogue rows on accepted chromosomes that have a position and a disease."""
    return associations.where(source_condition() & chromosome_condition() & F.col("GRCh38_pos").isNotNull() & F.col("disease_efo_id").isNotNull())


def locus_bins(rows: DataFrame, gap: int = MAX_DISTANCE) -> DataFrame:
    """(disease_efo_id, GRCh38_chrom, bin, start_pos): the locus that each bin of positions belongs to.

    Within a disease and chromosome, neighbouring positions at most ``gap`` apart are in the same locus.
    """
    bins = rows.groupBy(*_PLACE, _bin("GRCh38_pos", gap).alias("bin")).agg(F.min("GRCh38_pos").alias("first"), F.max("GRCh38_pos").alias("last"))
    along = Window.partitionBy(*_PLACE).orderBy("bin")
    begins = F.coalesce(F.col("first").cast("long") - F.lag("last").over(along) > gap, F.lit(True))
    # A locus begins at the last start so far.
    return bins.withColumn("start_pos", F.when(begins, F.col("first"))).select(
        *_PLACE, "bin", F.last("start_pos", ignorenulls=True).over(along).alias("start_pos")
    )


def with_locus(rows: DataFrame, gap: int = MAX_DISTANCE) -> DataFrame:
    """``rows`` with ``start_pos``, where the locus of each begins."""
    return rows.withColumn("bin", _bin("GRCh38_pos", gap)).join(locus_bins(rows, gap), [*_PLACE, "bin"]).drop("bin")


def disease_loci(associations: DataFrame, gap: int = MAX_DISTANCE) -> DataFrame:
    """Each disease's loci: extent, distinct variants and genes, best p-value and the lead variant that has it.

    Null and NaN p-values don't count. Of several lead variants with the best one, the smallest id is given.
    """
    rows = disease_variants(associations)
    known = F.col("gwas_pvalue").isNotNull() & ~F.isnan("gwas_pvalue")
    # A struct with a null id comes after those with one.
    lead = F.when(known, F.struct("gwas_pvalue", F.col("gwas_snp").isNull().alias("unnamed"), "gwas_snp"))
    narrow = with_locus(rows.select(*_PLACE, "GRCh38_pos", "ld_snp_rsID", "gene_id", lead.alias("lead")), gap)
    return (
        narrow.groupBy(*_PLACE, "start_pos")
        .agg(
            F.max("GRCh38_pos").alias("end_pos"), F.count_distinct("ld_snp_rsID").alias("n_variants"),
            F.count_distinct("gene_id").alias("n_genes"), F.min("lead").alias("lead"),
        )
        .select(*_PLACE, "start_pos", "end_pos", "n_variants", "n_genes", F.col("lead.gwas_pvalue").alias("best_pvalue"), F.col("lead.gwas_snp").alias("lead_snp"))
    )


def shared_loci(associations: DataFrame, gap: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of loci of different diseases that overlap, with the stretch and the number of variants they share.

    Loci meet in the bins that they reach over, and a pair counts in the bin where its overlap begins.
    Variants are compared only within these pairs, as a variant that very many diseases have would pair all
    their loci. The locus with fewer variants is looked up in the other one.
    """
    locus, variant = [*_PLACE, "start_pos"], ["GRCh38_chrom", "ld_snp_rsID"]
    variants = stored(with_locus(disease_variants(associations).select(*_PLACE, "GRCh38_pos", "ld_snp_rsID"), gap), "locus-variants")
    # Only variants of several diseases can be shared.
    several = variants.groupBy(*variant).agg(F.min("disease_efo_id").alias("first"), F.max("disease_efo_id").alias("last")).where("first < last")
    held = stored(variants.select(*locus, "ld_snp_rsID").distinct().join(several, variant, "left_semi"), "common-variants")
    loci = variants.groupBy(*locus).agg(F.max("GRCh38_pos").alias("end_pos"))
    loci = loci.join(held.groupBy(*locus).agg(F.count("*").alias("n_held")), locus, "left").fillna(0, ["n_held"])
    reach = F.sequence(_bin("start_pos", gap), _bin("end_pos", gap))
    met = loci.withColumn("bin", F.explode(reach))

    def side(df: DataFrame, name: str) -> DataFrame:
        names = {"disease_efo_id": f"disease_{name}", "start_pos": f"start_{name}", "end_pos": f"end_{name}", "n_held": f"n_{name}"}
        return df.withColumnsRenamed(names)

    key = ["disease_a", "disease_b", "GRCh38_chrom", "start_a", "start_b"]
    start = F.greatest("start_a", "start_b")
    pairs = stored(
        side(met, "a").join(side(met, "b"), ["GRCh38_chrom", "bin"])
        .where((F.col("disease_a") < F.col("disease_b")) & (start <= F.least("end_a", "end_b")) & (F.floor(start / gap) == F.col("bin")))
        .select(*key, start.alias("overlap_start"), F.least("end_a", "end_b").alias("overlap_end"), "n_a", "n_b"),
        "locus-pairs",
    )
    a, b = (F.struct(F.col(f"disease_{x}").alias("disease"), F.col(f"start_{x}").alias("start")) for x in "ab")
    fewer = F.col("n_a") <= F.col("n_b")
    compared = pairs.where("n_a > 0 and n_b > 0").select(*key, F.when(fewer, a).otherwise(b).alias("small"), F.when(fewer, b).otherwise(a).alias("large"))
    shared = (
        compared.select(*key, "large", F.col("small.disease").alias("disease_efo_id"), F.col("small.start").alias("start_pos")).join(held, locus)
        .select(*key, "ld_snp_rsID", F.col("large.disease").alias("disease_efo_id"), F.col("large.start").alias("start_pos"))
        .join(held, [*locus, "ld_snp_rsID"], "left_semi")
        .groupBy(*key).agg(F.count("*").alias("n_shared_variants"))
    )
    return pairs.drop("n_a", "n_b").join(shared, key, "left").fillna(0, ["n_shared_variants"])


def nearest_genes(associations: DataFrame, width: int = MAX_DISTANCE) -> DataFrame:
    """The nearest gene on the chromosome of each variant, and whether rows name it and flag it as nearest.

    The gene places next to a variant on either side are in its own bin, or at the near end of
    the closest bins that have any. Equally near genes: the smallest id. Variants on a chromosome without gene
    places give no row.
    """
    genes = (
        associations.where("gene_id is not null and GRCh38_gene_chrom is not null and GRCh38_gene_pos is not null")
        .groupBy(F.col("GRCh38_gene_chrom").alias("GRCh38_chrom"), F.col("GRCh38_gene_pos").alias("GRCh38_pos"))
        .agg(F.min("gene_id").alias("gene_id"))
    )
    variants = associations.select(*_VARIANT).dropna().distinct()
    gene = F.when(F.col("gene_id").isNotNull(), F.struct("GRCh38_pos", "gene_id"))
    points = stored(
        variants.withColumn("gene_id", F.lit(None).cast("string"))
        .unionByName(genes.withColumn("ld_snp_rsID", F.lit(None).cast("string")))
        .select(*_VARIANT, gene.alias("gene"), _bin("GRCh38_pos", width).alias("bin")),
        "gene-places",
    )
    along, back = (Window.partitionBy("GRCh38_chrom").orderBy(order) for order in (F.asc("bin"), F.desc("bin")))
    bins = points.groupBy("GRCh38_chrom", "bin").agg(F.min("gene").alias("first"), F.max("gene").alias("last"))
    bins = bins.select(
        "GRCh38_chrom", "bin",
        F.last("last", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.last("first", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("after"),
    )
    # These windows take in all rows at the same position.
    up, down = (Window.partitionBy("GRCh38_chrom", "bin").orderBy(order) for order in (F.asc("GRCh38_pos"), F.desc("GRCh38_pos")))
    placed = points.withColumns({"left": F.last("gene", ignorenulls=True).over(up), "right": F.last("gene", ignorenulls=True).over(down)})

    def away(side: Column) -> Column:
        distance = F.abs(F.col("GRCh38_pos").cast("long") - side["GRCh38_pos"])
        return F.when(side.isNotNull(), F.struct(distance.alias("distance"), side["gene_id"].alias("gene_id")))

    nearest = (
        placed.where("ld_snp_rsID is not null").join(bins, ["GRCh38_chrom", "bin"])
        .select(*_VARIANT, F.least(away(F.coalesce("left", "before")), away(F.coalesce("right", "after"))).alias("nearest"))
        .where("nearest is not null")
        .select(*_VARIANT, F.col("nearest.gene_id").alias("gene_id"), F.col("nearest.distance").alias("nearest_distance"))
    )
    flagged = F.coalesce((F.col("Nearest") > 0) & ~F.isnan("Nearest"), F.lit(False))
    named = associations.groupBy(*_VARIANT, "gene_id").agg(F.bool_or(flagged).alias("is_flagged"))
    return nearest.join(named, [*_VARIANT, "gene_id"], "left").select(
        *_VARIANT, F.col("gene_id").alias("nearest_gene_id"), "nearest_distance",
        F.col("is_flagged").isNotNull().alias("is_candidate"), F.coalesce("is_flagged", F.lit(False)).alias("is_flagged"),
    )


def linked_clusters(associations: DataFrame) -> DataFrame:
    """The locus of each LD cluster: clusters that share variants, directly or through others, are one.

    Each variant links its clusters to the smallest of them, so a very common variant gives no more links than it has clusters.
    """
    held = associations.where("cluster_id is not null").select("cluster_id", "ld_snp_rsID").distinct()
    held = stored(held, "cluster-variants")
    variants = held.where("ld_snp_rsID is not null").groupBy("ld_snp_rsID").agg(F.min("cluster_id").alias("first_id"))
    links = held.join(variants, "ld_snp_rsID").select(F.col("cluster_id").alias("a"), F.col("first_id").alias("b"))
    loci = connected_components(links).select(F.col("node").alias("cluster_id"), F.col("component").alias("locus_id"))
    clusters = held.select("cluster_id").distinct().join(loci, "cluster_id", "left")
    clusters = clusters.select("cluster_id", F.coalesce("locus_id", "cluster_id").alias("locus_id"))
    # A variant is in one locus only, that of its first cluster.
    n_variants = (
        variants.join(clusters, F.col("first_id") == F.col("cluster_id")).groupBy("locus_id").agg(F.count("*").alias("n_variants"))
    )
    n_clusters = clusters.groupBy("locus_id").agg(F.count("*").alias("n_clusters"))
    return (
        clusters.join(n_clusters, "locus_id").join(n_variants, "locus_id", "left")
        .select("cluster_id", "locus_id", "n_clusters", F.coalesce("n_variants", F.lit(0).cast("long")).alias("n_variants"))
    )


def leading_genes(associations: DataFrame) -> DataFrame:
    """The best supported genes of each signal, with the next lower support: all of them if tied.

    A signal is a lead variant and a disease. A gene's support is its largest score there; null and NaN don't count.
    Rows come down to one for each gene of a signal before signals are looked at.
    """
    signal = ["gwas_snp", "disease_efo_id"]
    near = source_condition() & chromosome_condition() & distance_condition()
    rows = associations.where(near).dropna(subset=[*signal, "gene_id"])
    support = F.max(F.when(~F.isnan("score"), F.col("score")))
    genes = rows.groupBy(*signal, "gene_id").agg(support.alias("support"))
    place = F.dense_rank().over(Window.partitionBy(*signal).orderBy(F.desc_nulls_last("support")))
    whole = Window.partitionBy(*signal)
    return (
        genes.withColumn("place", place)
        .withColumns({"next_score": F.max(F.when(F.col("place") == 2, F.col("support"))).over(whole), "n_genes": F.count("*").over(whole)})
        .where("place = 1 and support is not null")
        .select(*signal, "gene_id", F.col("support").alias("top_score"), "next_score", "n_genes")
    )


def lead_variants(associations: DataFrame) -> DataFrame:
    """The rows of `disease_variants` whose variant is itself the lead variant of a study signal."""
    return disease_variants(associations).where("ls_snp_is_gwas_snp = 1")


def independent_signals(associations: DataFrame, gap: int = MAX_DISTANCE) -> DataFrame:
    """The lead variants of each disease that no stronger signal lies near, and how many others each one absorbs.

    Variants are taken by rising p-value, then position, then id. One becomes a signal unless a
    signal taken before it is at most ``gap`` away, and the first taken of those absorbs it.
    Null and NaN p-values don't count.

    All regions are worked on at once. A bin's strongest open variant that is also stronger than
    the neighbouring bins is a signal whatever happens elsewhere; what lies near it is then closed.
    Steps go on until no variant is open. Their number depends on how long p-values keep rising from
    bin to bin, not on the number of rows, and is at most that of the bins of a chromosome.
    """
    spark = associations.sparkSession
    rank = F.struct("best_pvalue", "GRCh38_pos", "ld_snp_rsID")
    candidates = stored(
        lead_variants(associations).where("gwas_pvalue is not null and not isnan(gwas_pvalue)")
        .groupBy(*_PLACE, "GRCh38_pos", "ld_snp_rsID").agg(F.min("gwas_pvalue").alias("best_pvalue"))
        .select(*_PLACE, _bin("GRCh38_pos", gap).alias("bin"), F.col("GRCh38_pos").cast("long").alias("pos"), rank.alias("rank")),
        "lead-variants",
    )
    near = Window.partitionBy(*_PLACE).orderBy("bin").rangeBetween(-1, 1)
    found, step, still_open = new_folder_path(spark, "signals"), 0, candidates
    while step == 0 or not still_open.isEmpty():
        best = still_open.groupBy(*_PLACE, "bin").agg(F.min("rank").alias("rank"))
        signal = F.when(F.col("rank") == F.min("rank").over(near), F.col("rank"))
        bins = stored(best.withColumn("signal", signal), "signal-bins")
        bins.where("signal is not null").select(*_PLACE, "bin", "signal").write.parquet(f"{found}/step={step}")
        # New signals are never in neighbouring bins, so a bin has one near it on either side at most.
        places = F.col("signal.GRCh38_pos").cast("long")
        reach = bins.select(*_PLACE, "bin", F.min(places).over(near).alias("left"), F.max(places).over(near).alias("right"))
        far = (F.abs(F.col("pos") - F.col("left")) > gap) & (F.abs(F.col("pos") - F.col("right")) > gap)
        still_open = stored(
            still_open.join(reach, [*_PLACE, "bin"]).where(F.col("left").isNull() | far).select(*candidates.columns), "open-variants"
        )
        step += 1
    signals = spark.read.schema(bins.select(*_PLACE, "bin", "signal").schema).parquet(found)
    # A bin holds one signal at most, so three can reach into it.
    around = (
        signals.select(*_PLACE, F.explode(F.sequence(F.col("bin") - 1, F.col("bin") + 1)).alias("bin"), "signal")
        .groupBy(*_PLACE, "bin").agg(F.collect_list("signal").alias("signals"))
    )
    first = F.array_min(F.filter("signals", lambda s: F.abs(F.col("pos") - s["GRCh38_pos"]) <= gap))
    return (
        candidates.join(around, [*_PLACE, "bin"]).groupBy(*_PLACE, first.alias("signal")).agg(F.count("*").alias("members"))
        .select(*_PLACE, "signal.GRCh38_pos", "signal.ld_snp_rsID", "signal.best_pvalue", (F.col("members") - 1).alias("n_absorbed"))
    )


def signal_replication(associations: DataFrame, gap: int = MAX_DISTANCE) -> DataFrame:
    """How many publications report each lead variant of a disease, and how many any lead variant within ``gap`` bases.

    The places near a publication's variants are merged into stretches that don't overlap. As many
    publications are near a variant as there are stretches around it: those begun so far, less
    those that have ended. So no variants are paired, and a publication counts once.
    """
    rows = lead_variants(associations).select(*_PLACE, "GRCh38_pos", "ld_snp_rsID", "gwas_pmid")
    # The variants of one bin are near each other: only its first and last one matter.
    bins = (
        rows.where("gwas_pmid is not null").groupBy(*_PLACE, "gwas_pmid", _bin("GRCh38_pos", gap).alias("bin"))
        .agg(F.min("GRCh38_pos").cast("long").alias("first"), F.max("GRCh38_pos").cast("long").alias("last"))
    )
    along = Window.partitionBy(*_PLACE, "gwas_pmid").orderBy("bin")
    begins = F.coalesce(F.col("first") - F.lag("last").over(along) > 2 * gap, F.lit(True))
    ends = F.coalesce(F.lead("first").over(along) - F.col("last") > 2 * gap, F.lit(True))
    edges = F.array(
        F.when(begins, F.struct((F.col("first") - gap).alias("pos"), F.lit(1).alias("change"))),
        F.when(ends, F.struct((F.col("last") + gap + 1).alias("pos"), F.lit(-1).alias("change"))),
    )
    changes = (
        bins.select(*_PLACE, edges.alias("edges")).select(*_PLACE, F.explode("edges").alias("edge")).where("edge is not null")
        .groupBy(*_PLACE, F.col("edge.pos").alias("pos")).agg(F.sum("edge.change").alias("change"))
    )
    variants = rows.groupBy(*_PLACE, "GRCh38_pos", "ld_snp_rsID").agg(F.count_distinct("gwas_pmid").alias("n_publications"))
    points = stored(
        variants.withColumns({"pos": F.col("GRCh38_pos").cast("long"), "change": F.lit(0).cast("long")})
        .unionByName(changes, allowMissingColumns=True).withColumn("bin", _bin("pos", gap)),
        "publication-edges",
    )
    earlier = Window.partitionBy(*_PLACE).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    totals = points.groupBy(*_PLACE, "bin").agg(F.sum("change").alias("change"))
    before = totals.select(*_PLACE, "bin", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    # This window takes in all rows at the same position.
    so_far = F.sum("change").over(Window.partitionBy(*_PLACE, "bin").orderBy("pos"))
    return (
        points.withColumn("so_far", so_far).where("ld_snp_rsID is not null").join(before, [*_PLACE, "bin"])
        .select(*_PLACE, "GRCh38_pos", "ld_snp_rsID", "n_publications", (F.col("before") + F.col("so_far")).alias("n_nearby_publications"))
    )
