"""The corpus jobs over a folder of Parquet tables: one function ``(spark, tables_dir) -> DataFrame`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphcrate import storage
from graphcrate.llm import (
    benchmark_templates,
    bytepair,
    dart_minhash,
    license_templates,
    page_content,
    quality_rules,
    repeated_passages,
    sequence_packing,
    source_divergence,
    token_files,
    token_rollups,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = license_templates.scan_licenses(_table(spark, tables_dir, "documents"))
    return found.drop("places")


def token_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from what is read back."""
    path = storage.new_work_path(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, bytepair.tokenizer_path())
    return token_files.read_token_files(spark, path)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    return bytepair.encode_decode(_table(spark, tables_dir, "documents"), bytepair.tokenizer_path())


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return dart_minhash.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are gone."""
    return repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.learn(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, scores).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers and names in it."""
    return benchmark_templates.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit the token counts of all documents to a new ledger and return its totals."""
    ledger = token_rollups.TokenLedger(spark, storage.new_work_path(spark, "ledger"))
    counts = token_rollups.count_tokens(_table(spark, tables_dir, "documents"), bytepair.tokenizer_path(), "byte_bpe_50k")
    ledger.commit("documents", token_rollups.signed(counts, "insert"))
    return ledger.totals()


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_content.extract(_table(spark, tables_dir, "pages"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart."""
    return source_divergence.audit_sources(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return sequence_packing.pack_documents(_table(spark, tables_dir, "documents"), sequence_packing.word_tokenizer_path())
