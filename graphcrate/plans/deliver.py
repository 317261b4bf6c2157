"""Sending every row of every label to an external store in bounded batches.

``deliver_graph`` sends each label through ``write_batches`` (senders run on
executors; receipts written once per label), all tags before any edge.
``deliver_graph_resumable`` records acknowledgements durably per group of
batches and, when run again, resumes every partition from its first
unacknowledged batch; the final tally counts each acknowledged row once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphcrate.graph import Graph, LabelRef
from graphcrate.operators.batches import deliver_resumable, read_acks, write_batches
from graphcrate.plans.common import in_load_order

SUMMARY_SCHEMA = "space string, kind string, label string, rows_sent bigint, batches bigint"
ACK_SUMMARY_SCHEMA = "space string, kind string, label string, rows_acknowledged bigint, all_batches_within_limit boolean"


def deliver_graph(
    graph: Graph,
    sender_for: Callable[[LabelRef], Callable],
    receipts_root: str,
    batch_size: int = 512,
) -> DataFrame:
    """Deliver every label that has rows; one summary row per such label."""
    spark = graph.spark
    labels = [r for r in graph.labels() if r in graph]

    def send(ref: LabelRef):
        receipts = write_batches(graph[ref], sender_for(ref), f"{receipts_root}/{ref.dir_name}", batch_size)
        return receipts.agg(F.sum("n_rows").alias("rows"), F.count(F.lit(1)).alias("batches")).first()

    done = in_load_order(labels, send)
    rows = [(r.space, r.kind, r.label, done[r].rows or 0, done[r].batches) for r in labels if (done[r].rows or 0) > 0]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def deliver_graph_resumable(
    graph: Graph,
    sender_for: Callable[[LabelRef], Callable],
    ack_root: str,
    batch_size: int = 512,
    ack_every: int = 16,
    max_batches_per_partition: int | None = None,
) -> None:
    """Deliver every label, skipping batches acknowledged under ``ack_root`` by earlier runs.

    ``max_batches_per_partition`` bounds one run's work (a delivery window);
    running again continues where the acknowledgements end.
    """
    labels = [r for r in graph.labels() if r in graph]

    def send(ref: LabelRef):
        deliver_resumable(
            graph[ref], ref.dir_name, sender_for(ref), ack_root, batch_size, ack_every, max_batches_per_partition
        )

    in_load_order(labels, send)


def acknowledged(graph: Graph, ack_root: str, batch_size: int = 512) -> DataFrame:
    """Rows acknowledged per label, each (partition, batch) counted once."""
    spark = graph.spark
    parts = []
    for ref in graph.labels():
        if ref not in graph:
            continue
        acks = read_acks(spark, ack_root, ref.dir_name).dropDuplicates(["partition", "batch"])
        parts.append(
            acks.agg(
                F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows_acknowledged"),
                F.coalesce(F.max("n_rows") <= batch_size, F.lit(True)).alias("all_batches_within_limit"),
            ).select(F.lit(ref.space).alias("space"), F.lit(ref.kind).alias("kind"), F.lit(ref.label).alias("label"), "*")
        )
    if not parts:
        return spark.createDataFrame([], ACK_SUMMARY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
