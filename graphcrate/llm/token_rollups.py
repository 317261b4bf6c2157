"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is summed to one small row for each group and stored under
its batch id. Totals are the sum of all committed batches, so inserts, deletes
and recounts cost as much as they change, not as much as the corpus holds.

A batch counts once its commit file exists, which names the folder with its
sums. A batch id that is already committed is skipped, and what a killed
attempt left behind is never read, so any job can simply be run again.

Defined results: null sources and languages are groups of their own; a null
count adds nothing; groups whose documents are all deleted are left out.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphcrate import storage
from graphcrate.llm.bytepair import load_encoder, text_blocks

GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` of every document; null texts have 0."""

    def count(batches):
        encoder = load_encoder(tokenizer_file)
        for part, texts in text_blocks(batches):
            sizes = pa.array([len(x) // 4 for x in encoder.encode(texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "source", "lang")), sizes], ["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), *(docs[c].cast("string").alias(c) for c in ("source", "lang", "text")))
    return rows.mapInArrow(count, "doc_id bigint, source string, lang string, n_tokens bigint").withColumn("tokenizer", F.lit(version))


def signed(counts: DataFrame, change: str, old_tokens: str | None = None) -> DataFrame:
    """Counted documents as changes: ``insert``, ``delete``, or ``revise`` from the count in column ``old_tokens``."""
    sign = {"insert": 1, "delete": -1, "revise": 0}[change]
    tokens = F.coalesce("n_tokens", F.lit(0))
    before = F.coalesce(F.col(old_tokens), F.lit(0)) if change == "revise" else F.lit(0)
    return counts.select(*GROUP, F.lit(sign).cast("long").alias("n_docs"), (tokens * (sign or 1) - before).cast("long").alias("n_tokens"))


class TokenLedger:
    """Committed batches of changes in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def batches(self) -> list[str]:
        return [name for name, folder in storage.children(self.spark, f"{self.path}/commits") if not folder and not name.startswith((".", "_"))]

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch; False if it was committed before."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9.-]*", batch_id):
            raise ValueError(f"batch id {batch_id!r}: letters, digits, dots and hyphens only")
        if storage.exists(self.spark, f"{self.path}/commits/{batch_id}"):
            return False
        folder = f"sums/{batch_id}_{uuid.uuid4().hex}"
        sums = changes.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        sums.write.parquet(f"{self.path}/{folder}")
        storage.write_text(self.spark, f"{self.path}/commits/{batch_id}", folder)
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``n_docs`` and ``n_tokens`` over all committed batches."""
        folders = [f"{self.path}/{storage.read_text(self.spark, f'{self.path}/commits/{b}')}" for b in self.batches()]
        sums = self.spark.read.schema(SUMS).parquet(*folders) if folders else self.spark.createDataFrame([], SUMS)
        totals = sums.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return totals.where("n_docs <> 0 or n_tokens <> 0")
