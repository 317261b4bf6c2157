"""Keeping an edge (or tag) target current from a stream of row versions.

Versions may arrive late and out of order. The job keeps, per key, the
greatest version seen so far (greatest ``updated_at``, ties broken by the
other columns in schema order) as a streaming aggregation: Spark's state
store holds one winner per key and each micro-batch emits only the keys whose
winner changed. A late version older than the stored one changes nothing.

Each micro-batch's changed winners are written to ``<target>/changes/batch=<id>``
by ``foreachBatch``; a replayed batch after a restart finds its folder and
writes nothing, and the checkpoint records source progress, so no row's
effect is lost or applied twice. The current table is, per key, the change
from the latest batch (``current``); ``compact`` writes it as a plain table.

State grows with the number of distinct keys; on a cluster use the RocksDB
state store provider for large key counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphcrate import storage
from graphcrate.functions.ordering import col
from graphcrate.plans.common import commit_parquet

CHANGES = "changes"


def latest_versions(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Streaming winners per key: key columns plus a ``win`` struct of (order..., rest...)."""
    rest = [c for c in stream.columns if c not in keys and c not in order]
    packed = F.struct(*[col(c) for c in list(order) + rest])
    return stream.groupBy(*[col(k) for k in keys]).agg(F.max(packed).alias("win"))


def start_upsert_stream(
    stream: DataFrame,
    keys: Sequence[str],
    target: str,
    checkpoint: str,
    order: Sequence[str] = ("updated_at",),
    available_now: bool = True,
):
    """Start the streaming upsert; returns the ``StreamingQuery``."""
    columns = stream.columns
    winners = latest_versions(stream, keys, order)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[col(k) for k in keys], "win.*").select(*[col(c) for c in columns])
        commit_parquet(rows, f"{target}/{CHANGES}/batch={batch_id:012d}")

    writer = winners.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The target's rows now: per key, the change written by the latest batch."""
    changes = spark.read.parquet(f"{target}/{CHANGES}")
    columns = [c for c in changes.columns if c != "batch"]
    latest = changes.groupBy(*[col(k) for k in keys]).agg(
        F.max_by(F.struct(*[col(c) for c in columns]), "batch").alias("row")
    )
    return latest.select("row.*")


def compact(spark: SparkSession, target: str, keys: Sequence[str], out: str) -> DataFrame:
    """Write the current rows to ``out`` as a plain table and return it."""
    commit_parquet(current(spark, target, keys), out)
    return spark.read.parquet(out)


def run_upsert_stream(
    stream: DataFrame,
    keys: Sequence[str],
    target: str,
    checkpoint: str | None = None,
    order: Sequence[str] = ("updated_at",),
) -> DataFrame:
    """Process everything the source holds now, then return the current rows."""
    spark = stream.sparkSession
    checkpoint = checkpoint or f"{target}/_checkpoint"
    q = start_upsert_stream(stream, keys, target, checkpoint, order, available_now=True)
    q.awaitTermination()
    if not storage.exists(spark, f"{target}/{CHANGES}"):
        return spark.createDataFrame([], stream.schema)
    return current(spark, target, keys)
