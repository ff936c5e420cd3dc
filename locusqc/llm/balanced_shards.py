"""Deal documents to shards of near equal size, as contiguous runs of one global order.

Documents are ordered by the hash of their text and then by id, so copies lie side by side.
Partitions of that order are summed each for itself; running sums of those totals, of which
there is one for each partition, place every document on a global scale of bytes. The scale
is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusqc.llm.tables import stored


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard and slot.

    ``docs`` has doc_id and text; other columns are ignored. size is the UTF-8 bytes of the text
    (null: none) plus 8. A document goes to the shard that its middle byte falls into, so
    shards differ by a document's size at most. slot counts the shard's documents from 0 in
    order. A document larger than a shard's share can leave a shard empty. Every row of
    ``docs`` gives a row, repeated ids and rows without an id too.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(
        rows.repartitionByRange(partitions, "content", "doc_id").withColumn("part", F.spark_partition_id()), "ordered-documents"
    )
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = totals.select(
        "part", F.coalesce(F.sum("bytes").over(so_far), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("rows_before"),
    )
    everything = totals.agg(F.sum("bytes").alias("all_bytes"))
    within = Window.partitionBy("part").orderBy("content", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ordered.withColumn("end", F.sum("size").over(within)).withColumn("row", F.count("*").over(within))
        .join(before, "part").crossJoin(F.broadcast(everything))  # one row
        .withColumn("middle", F.col("bytes_before") + F.col("end") - F.expr("size div 2"))
        .withColumn("shard", F.least(F.expr(f"middle * {shards} div all_bytes"), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.col("row"))
    )
    placed = stored(placed.select("doc_id", "size", "text_crc32", "shard", "place"), "placed-documents")
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(first), "shard").select(  # a row for each shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )
