"""Keeping an external graph store current while its source changes.

The store only puts rows in place of rows with the same key, so an old version
that arrives late must never be sent after a newer one. The stream keeps the
greatest version of each key in Spark's state and sends, after each
micro-batch, the greatest versions so far of the keys that had rows in it. A
micro-batch sends a key once, so the order of its batches doesn't matter.

The receipts of a micro-batch appear together once all its rows are sent. One
that stopped is sent again with the same rows, since the state and the rows
read are those of its first attempt; one with receipts isn't. A store that can
compare versions should still do so: a task that Spark has given up on may
send its last rows late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphcrate import storage
from graphcrate.functions.ordering import col
from graphcrate.graph import DST_ID, RANK, TAG, LabelRef
from graphcrate.operators.batches import Sender, sending
from graphcrate.operators.upsert import UPDATED_AT
from graphcrate.plans.common import commit_parquet
from graphcrate.streaming.upsert_stream import latest_versions

HELD_SCHEMA = "space string, kind string, label string, source_id string, destination_id string, rank bigint, updated_at timestamp_ntz"


def replicate(
    stream: DataFrame,
    ref: LabelRef,
    sender_for: Callable[[int], Sender],
    receipts: str,
    checkpoint: str,
    batch_size: int = 512,
    order_by: str = UPDATED_AT,
    available_now: bool = True,
) -> StreamingQuery:
    """Forward a label's rows in batches of 1 to ``batch_size``; ``sender_for`` gives the sender of a micro-batch by number.

    Receipts go to ``receipts/batch=<number>``. Started again with the same ``checkpoint``, the stream goes on
    where it stopped. With ``available_now`` it ends once everything there is has been sent.
    """
    columns = stream.columns

    def send(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(*[col(k) for k in ref.keys], "win.*").select(*[col(c) for c in columns])
        commit_parquet(sending(rows, sender_for(batch_id), batch_size), f"{receipts}/batch={batch_id}")

    winners = latest_versions(stream, ref.keys, [order_by])
    writer = winners.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(send)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def held_rows(spark: SparkSession, folder: str, ref: LabelRef) -> DataFrame:
    """Key and version of each row in a store of JSON lines, ``<folder>/batch=<number>``, that keeps the last row it got."""
    if not storage.exists(spark, folder):
        return spark.createDataFrame([], HELD_SCHEMA)
    fields = ", ".join(f"`{k}` {'bigint' if k == RANK else 'string'}" for k in ref.keys)
    rows = spark.read.schema(f"{fields}, {UPDATED_AT} string, batch bigint").json(folder)
    last = rows.groupBy(*[col(k) for k in ref.keys]).agg(F.max_by(UPDATED_AT, "batch").cast("timestamp_ntz").alias(UPDATED_AT))
    text, number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    return last.select(
        F.lit(ref.space).alias("space"),
        F.lit(ref.kind).alias("kind"),
        F.lit(ref.label).alias("label"),
        col(ref.keys[0]).alias("source_id"),
        (text if ref.kind == TAG else col(DST_ID)).alias("destination_id"),
        (number if ref.kind == TAG else col(RANK)).alias("rank"),
        UPDATED_AT,
    )
