"""Jobs over delivered association files (the ``association_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusqc.operators import deliveries
from locusqc.operators.known_keys import KnownKeys
from locusqc.operators.store import AssociationStore
from locusqc.schema import ASSOCIATION_COLUMNS
from locusqc.sources.lines import malformed_lines as _malformed_lines
from locusqc.sources.lines import parse_association_lines
from locusqc.sources.tables import TableFolder
from locusqc.storage import new_folder_path


def read_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 44-column rows from delivered lines; headers and malformed lines dropped."""
    return parse_association_lines(TableFolder(spark, folder).association_lines())


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report: lines the reader drops, with the reason."""
    return _malformed_lines(TableFolder(spark, folder).association_lines())


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: arrival, line count, header, parsed rows and malformed lines."""
    return deliveries.file_summary(TableFolder(spark, folder).association_lines())


def files_without_header(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose line 1 is not the expected header."""
    return deliveries.files_missing_header(TableFolder(spark, folder).association_lines())


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent files paired with their original delivery, and whether they match."""
    return deliveries.resent_files(TableFolder(spark, folder).association_lines())


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Days between each file's release date and its first arrival."""
    return deliveries.delivery_lateness(TableFolder(spark, folder).association_lines())


def association_store(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered files taken into a new store of typed rows, of which re-sent files replace their originals."""
    store = AssociationStore(spark, new_folder_path(spark, "association-store"))
    store.deliver(TableFolder(spark, folder).association_lines())
    return store.rows.read().select("file_name", "line_no", "release_date", *ASSOCIATION_COLUMNS)


def known_keys_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each day of deliveries, and about how many distinct association keys are known after it."""
    known = KnownKeys(spark, new_folder_path(spark, "known-keys"))
    known.take_in(TableFolder(spark, folder).association_lines())
    return known.by_day()


def release_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column's values moved from release to release, to catch upstream changes that no single line shows."""
    return deliveries.release_drift(TableFolder(spark, folder).association_lines())
