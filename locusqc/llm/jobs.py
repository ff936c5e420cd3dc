"""Named jobs on the tables documents, benchmark and labels of a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusqc.llm import language_codes
from locusqc.llm.balanced_shards import balanced_shards
from locusqc.llm.benchmark_leaks import benchmark_leaks
from locusqc.llm.block_repeats import remove_repeated_passages
from locusqc.llm.circulant_minhash import near_duplicates
from locusqc.llm.importance_sampling import resampled
from locusqc.llm.license_alignment import license_notices
from locusqc.llm.ngram_join import similar_groups
from locusqc.llm.packing import packed
from locusqc.llm.quality_rules import judged
from locusqc.llm.secret_ledger import SecretLedger
from locusqc.llm.suffix_repeats import remove_repeated_strings
from locusqc.llm.tables import table
from locusqc.storage import shared_folder


def tokenizer_file() -> str:
    """The tokenizer that documents are packed with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a learned list of quality rules keeps, with their statistics and the rule that told a poor one."""
    return judged(table(spark, folder, "documents"), table(spark, folder, "labels"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is passages of 35 words that also occur elsewhere, and a digest of the rest."""
    rest = remove_repeated_passages(table(spark, folder, "documents"))
    return rest.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", _digest(F.col("kept")).alias("kept_sha256"), "n_spans")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in the documents."""
    return license_notices(table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 24 shards of near equal bytes."""
    placed = balanced_shards(table(spark, folder, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words they cover."""
    found = benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: how many of each kind, and where.

    Each folder of tables has its ledger under the shared folder, so a later run scans only texts that changed.
    """
    name = hashlib.sha256(folder.encode()).hexdigest()[:16]
    ledger = SecretLedger(spark, os.path.join(shared_folder(spark), "locusqc", f"secret-ledger-{name}"))
    found = ledger.scan(table(spark, folder, "documents"))
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [
        (F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select("doc_id", *counts, _digest(places).alias("base_sha256"), places.alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document is in, named by its smallest id."""
    return similar_groups(table(spark, folder, "documents"))


def training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4096 tokens."""
    return packed(table(spark, folder, "documents"), tokenizer_file())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from a model fitted on labelled documents that aren't held out."""
    docs = table(spark, folder, "documents")
    out = language_codes.held_out(F.col("doc_id"))
    found = language_codes.identify(docs, language_codes.fit(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "ambiguous")


def string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is strings of 100 bytes that occurred earlier, and a digest of the rest."""
    rest = remove_repeated_strings(table(spark, folder, "documents"))
    return rest.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", _digest(F.col("kept")).alias("kept_sha256"))


def resampling(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that is drawn for its likeness to the benchmark texts, and how each document scores."""
    drawn = resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when one of each group of near-duplicates is kept."""
    return near_duplicates(table(spark, folder, "documents"), n=3, percent=85)
