"""Streaming jobs over delivered association lines.

``HourlyDeliveryCounts``  lines and files per one-hour window of arrival time
``SourceCounts``          running row counts per study source
``LatestPerKey``          one row per association key, the largest p-value so far,
                          optionally after scoring and the QC filter (the QC job
                          run continuously); it needs no state store

Stored copies of a line count once. The counting jobs remember which line numbers of a
file they have counted as bitmaps, which take a bit for each line and merge in any order,
so no state store is needed and lines count however late they arrive. ``LatestPerKey``
needs no such memory, as a copy can never change a maximum.

``run`` processes what the source holds and stops; ``start`` with an interval keeps a job
running. The next run with the same work folder continues from the checkpoint, so a job
can be stopped and restarted without counting anything twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from locusqc.functions import association_key
from locusqc.operators.dedup import one_per_group
from locusqc.operators.filters import qc_condition
from locusqc.operators.scoring import score_associations
from locusqc.schema import ASSOCIATION_COLUMNS, SCORED_COLUMNS
from locusqc.sources.lines import classify_lines, parse_association_lines
from locusqc.sources.tables import TableFolder
from locusqc.storage import new_folder_path
from locusqc.streaming.runner import BatchFolders, Snapshots, start_stream
from locusqc.streaming.sources import line_stream

_HOUR_MICROS = 3_600_000_000
_SOURCE_FIELD = 23  # 1-based position of gwas_source in a line


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


class _Job:
    """A streaming job whose micro-batches land in batch folders.

    ``combine`` merges stored rows into fewer rows of the same shape (sums of
    counts, best row per key). ``compact`` stores the combination of everything
    so far as a snapshot, so that reading the result stays proportional to the
    data, not to the number of batches a long-running job has written.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        work_folder: str,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.source_path = source_path
        self.work_folder = work_folder
        self.max_files_per_trigger = max_files_per_trigger
        self.checkpoint = os.path.join(work_folder, "checkpoint")
        self.sink = BatchFolders(spark, os.path.join(work_folder, "batches"), self.partial_schema())
        self.snapshots = Snapshots(spark, os.path.join(work_folder, "snapshots"), self.partial_schema())

    def partial_schema(self) -> T.StructType:
        raise NotImplementedError

    def lines(self) -> DataFrame:
        return line_stream(self.spark, self.source_path, self.max_files_per_trigger)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the job; with ``every`` (such as '1 minute') it keeps running until the returned query is stopped."""
        raise NotImplementedError

    def run(self) -> None:
        """Process what the source holds now, then stop."""
        self.start().awaitTermination()

    def prepare(self) -> None:
        self.sink.prepare()
        self.snapshots.prepare()

    def combine(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def combined(self) -> DataFrame:
        """Everything stored so far, combined: the newest snapshot and the batches after it."""
        upto = self.snapshots.latest()
        return self.combine(self.snapshots.read(upto).unionByName(self.sink.read(after=upto)))

    def compact(self) -> int:
        """Store a snapshot of all batches written so far; returns the last batch it covers."""
        upto, last = self.snapshots.latest(), self.sink.last_batch()
        if last > upto:
            merged = self.combine(self.snapshots.read(upto).unionByName(self.sink.read(after=upto, upto=last)))
            self.snapshots.write(merged, last)
        return last


class _LineCounts(_Job):
    """Counts distinct lines (file name and line number) per group.

    Each batch stores one bitmap of line numbers for each group, file and bucket of
    32,768 numbers. A line with copies in several batches sets the same bit in each.
    """

    GROUP: T.StructField

    def partial_schema(self) -> T.StructType:
        return T.StructType([
            self.GROUP,
            T.StructField("file_name", T.StringType()),
            T.StructField("bucket", T.LongType()),
            T.StructField("line_bits", T.BinaryType()),
        ])

    def grouped(self, lines: DataFrame) -> DataFrame:
        """The lines to count: the group's column, file_name and line_no."""
        raise NotImplementedError

    def start(self, every: str | None = None) -> StreamingQuery:
        self.prepare()
        number = F.coalesce(F.col("line_no"), F.lit(-1))  # lines without a number count as one line

        def per_batch(lines: DataFrame, batch_id: int) -> None:
            keyed = self.grouped(lines).withColumn("bucket", F.bitmap_bucket_number(number))
            bits = F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("line_bits")
            self.sink.write(keyed.groupBy(self.GROUP.name, "file_name", "bucket").agg(bits), batch_id)

        return start_stream(self.lines(), per_batch, self.checkpoint, every)

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.GROUP.name, "file_name", "bucket").agg(F.bitmap_or_agg("line_bits").alias("line_bits"))


class HourlyDeliveryCounts(_LineCounts):
    """``window_start, n_lines, n_files`` per UTC hour of ``delivered_at``."""

    GROUP = T.StructField("window_start", T.TimestampType())

    def grouped(self, lines: DataFrame) -> DataFrame:
        return lines.select(hour_start(F.col("delivered_at")).alias("window_start"), "file_name", "line_no")

    def result(self) -> DataFrame:
        return self.combined().groupBy("window_start").agg(
            F.sum(F.bitmap_count("line_bits")).cast("long").alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
        )


class SourceCounts(_LineCounts):
    """``gwas_source, n_rows``: rows (valid data lines) per study source, as lines arrive."""

    GROUP = T.StructField("gwas_source", T.StringType())

    def grouped(self, lines: DataFrame) -> DataFrame:
        rows = classify_lines(lines).where(~F.col("is_header_slot") & ~F.col("is_empty") & F.col("is_valid"))
        field = F.split(F.col("line"), "\t", -1)[_SOURCE_FIELD - 1]
        return rows.select(F.when(field != F.lit(""), field).alias("gwas_source"), "file_name", "line_no")

    def result(self) -> DataFrame:
        return self.combined().groupBy("gwas_source").agg(F.sum(F.bitmap_count("line_bits")).cast("long").alias("n_rows"))


class LatestPerKey(_Job):
    """One row per association key with the largest p-value seen so far.

    With ``terms`` the rows are scored and must pass the five QC conditions first,
    which makes this the QC job run continuously. Each micro-batch keeps its best
    row per key (the batch job's one-row-per-key, with its partial top-1 before the
    shuffle) and stores them in the batch's folder; the result takes the best
    stored row per key. A maximum of maxima is the overall maximum, so no state
    store is needed, and rows are ranked exactly as the batch job ranks them, so
    the continuous result equals the batch result over the same lines.
    """

    def __init__(self, spark, source_path, work_folder, terms: DataFrame | None = None, max_files_per_trigger=None):
        self.terms = terms
        self.columns = list(SCORED_COLUMNS if terms is not None else ("ck",) + ASSOCIATION_COLUMNS)
        super().__init__(spark, source_path, work_folder, max_files_per_trigger)

    def partial_schema(self) -> T.StructType:
        from locusqc.schema import ASSOCIATION_SCHEMA, DERIVED_FIELDS

        fields = {f.name: f.dataType for f in ASSOCIATION_SCHEMA.fields}
        fields.update(dict(DERIVED_FIELDS))
        return T.StructType([T.StructField(c, fields[c]) for c in self.columns])

    def _rows(self, lines: DataFrame) -> DataFrame:
        parsed = parse_association_lines(lines, dedupe=False)
        if self.terms is None:
            return parsed.select(association_key().alias("ck"), *ASSOCIATION_COLUMNS)
        scored = score_associations(parsed, self.terms)
        return scored.where(qc_condition()).select(*SCORED_COLUMNS)

    def _best(self, df: DataFrame) -> DataFrame:
        return one_per_group(df.select(*self.columns), keys=("ck",))

    def start(self, every: str | None = None) -> StreamingQuery:
        self.prepare()

        def per_batch(lines: DataFrame, batch_id: int) -> None:
            # Each micro-batch of lines (a plain file scan) goes through the batch code path.
            self.sink.write(self._best(self._rows(lines)), batch_id)

        return start_stream(self.lines(), per_batch, self.checkpoint, every)

    def combine(self, rows: DataFrame) -> DataFrame:
        return self._best(rows)

    def result(self) -> DataFrame:
        return self.combined()


def _lines_path(spark: SparkSession, folder: str) -> str:
    return TableFolder(spark, folder).path("association_lines")


def hourly_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered lines once through ``HourlyDeliveryCounts`` and return its result."""
    job = HourlyDeliveryCounts(spark, _lines_path(spark, folder), new_folder_path(spark, "hourly-delivery-counts"))
    job.run()
    return job.result()


def streaming_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered lines once through ``SourceCounts`` and return its result."""
    job = SourceCounts(spark, _lines_path(spark, folder), new_folder_path(spark, "source-counts"))
    job.run()
    return job.result()


def streaming_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered lines once through ``LatestPerKey`` (no QC) and return its result."""
    job = LatestPerKey(spark, _lines_path(spark, folder), new_folder_path(spark, "latest-per-key"))
    job.run()
    return job.result()


def streaming_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered lines once through the continuous QC job and return its result."""
    terms = TableFolder(spark, folder).term_scores()
    job = LatestPerKey(spark, _lines_path(spark, folder), new_folder_path(spark, "streaming-qc"), terms=terms)
    job.run()
    return job.result()
