"""Scan texts for secrets, each distinct text once, with a ledger of what has been scanned.

Every text is addressed by the hash of its content (a blob). The ledger holds a row for
each blob and rule version scanned so far, with the secrets found. A run scans only the
pairs that the ledger lacks and joins findings back to every document with that content.
`SecretLedger` keeps the ledger in a folder from run to run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusqc.llm.tables import stored
from locusqc.sources.parts import PartTable

#: Changes with the rules below; texts scanned under other rules are scanned again.
RULES = "2024-1"

#: Kinds of secrets in the order in which they are listed: pattern, then least length of its last group.
KINDS = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
_HINTS = ("passw", "secret", "token", "api")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: str = RULES) -> tuple[DataFrame, DataFrame]:
    """(findings, ledger): the secrets in every document, and the ledger with the newly scanned texts.

    ``docs`` has doc_id and text; other columns are ignored. ``ledger`` is what an earlier run
    returned (blob, rules, spans), None at first. Findings have doc_id, blob and spans: kind, start
    and end in characters, ordered by start and then kind.

    A null text is scanned as an empty one. Every row of ``docs`` gives one finding row,
    repeated ids and rows without an id too.
    """
    versions = _versions(docs)
    scanned = stored(_newly_scanned(docs, versions, ledger, rules), "scanned-blobs")
    ledger = scanned if ledger is None else ledger.select("blob", "rules", "spans").union(scanned)
    return _findings(versions, ledger, rules), ledger


class SecretLedger:
    """The ledger in the folder ``path``, which is made when first used.

    Each run adds a part with the texts that it was the first to scan. A run that was cut short
    adds nothing, and its texts are scanned by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = T.StructType.fromDDL(f"blob string, rules string, spans {SPANS}, run int")
        self.table = PartTable(spark, path, schema, "run")

    def scan(self, docs: DataFrame, rules: str = RULES) -> DataFrame:
        """The findings for ``docs`` as `scan_secrets` gives them, scanning only texts that are new to the ledger."""
        runs = self.table.current()
        run = max(map(int, runs), default=0) + 1
        versions = _versions(docs)
        new = _newly_scanned(docs, versions, self.table.read() if runs else None, rules)
        self.table.replace(new.withColumn("run", F.lit(run)), [str(run)])
        return _findings(versions, self.table.read(), rules)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _versions(docs: DataFrame) -> DataFrame:
    """The blob of each document."""
    return stored(_texts(docs).select("doc_id", F.sha2("text", 256).alias("blob")), "blob-versions")


def _newly_scanned(docs: DataFrame, versions: DataFrame, ledger: DataFrame | None, rules: str) -> DataFrame:
    """Ledger rows of the blobs that the ledger lacks under these rules."""
    new = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    if ledger is not None:
        new = new.join(ledger.where(F.col("rules") == rules).select("blob"), "blob", "left_anti")
    new = new.select(F.col("doc_id").alias("at"), F.col("blob").alias("new_blob")).hint("shuffle_hash")
    return (
        _texts(docs).join(new, F.col("doc_id").eqNullSafe(F.col("at")) & (F.sha2("text", 256) == F.col("new_blob")))
        .select("new_blob", "text")
        .mapInArrow(_scan, f"blob string, spans {SPANS}")
        .dropDuplicates(["blob"])
        .select("blob", F.lit(rules).alias("rules"), "spans")
    )


def _findings(versions: DataFrame, ledger: DataFrame, rules: str) -> DataFrame:
    hits = ledger.where((F.col("rules") == rules) & (F.size("spans") > 0)).select("blob", "spans")
    found = versions.join(hits, "blob", "left")
    return found.select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def secrets_in(text: str) -> list[dict]:
    """Leftmost matches of each kind that don't overlap, without those that are too short."""
    found = []
    lower = text.lower()
    for order, (kind, (pattern, least)) in enumerate(KINDS.items()):
        if (kind == "assign" and not any(hint in lower for hint in _HINTS)) or (kind == "access" and "AKIA" not in text):
            continue
        if kind == "hex":  # a run of these characters matches as a whole, so short ones can be passed over
            pattern = f"([0-9a-f]{{{least},}})"
        for match in re.finditer(pattern, text):
            if match.end(1) - match.start(1) >= least:
                found.append((match.start(), order, {"kind": kind, "start": match.start(), "end": match.end()}))
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = pa.array([secrets_in(text.as_py()) for text in batch.column(1)], kind)
        yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["blob", "spans"])


def redacted(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the found secrets in ``text`` replaced by ``mark``; other columns stay as they are.

    ``found`` are the findings for the same ``docs``; they are matched by the hash of the text.
    """
    spans = found.where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"])
    # Keep what lies between the secrets; overlapping secrets get one mark.
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(done, span):
        between = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(done["done"].alias("done"), F.greatest(done["at"], span["end"]).alias("at"))).otherwise(
            F.struct(F.concat(done["done"], between, F.lit(mark)).alias("done"), span["end"].alias("at"))
        )

    def finish(done):
        return F.concat(done["done"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))

    joined = docs.join(spans, F.sha2("text", 256) == F.col("_blob"), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", start, step, finish))
    return joined.withColumn("text", text).select(*docs.columns)
