"""Delivering rows to an external store in bounded batches.

``write_batches`` runs the user's ``send`` on executors through
``mapInArrow``: each task regroups its partition's Arrow record batches into
batches of at most ``batch_size`` rows and calls ``send(rows)`` with a list of
row dicts. Batches never mix partitions. One receipt row per batch comes back
(partition, batch, n_rows) and is written to a receipts table once, so later
actions read the receipts instead of sending again.

Delivery is at-least-once: a retried task sends its batches again, so
``send`` must be idempotent (for example keyed by label, partition and batch).

``deliver_resumable`` adds durable acknowledgements: after every
``ack_every`` batches a task writes a small acknowledgement file (through
``pyarrow.fs``, so any shared store pyarrow can open). A restarted delivery
skips every acknowledged batch of a partition and resumes from the first
unacknowledged one; batches are rebuilt identically because the input's
partitioning and row order are deterministic for a given table and session.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphcrate import storage

RECEIPT_SCHEMA = "partition int, batch int, n_rows int"
ACK_SCHEMA = "label string, partition int, batch int, first_row long, n_rows int"

Sender = Callable[[list[dict]], object]


def _batching(size: int):
    """Functions regrouping Arrow record batches into lists of slices of ``size`` rows.

    Built as closures so that they travel to executors by value with the task
    code that uses them.
    """

    def chunks(batches):
        buf, n = [], 0
        for rb in batches:
            off = 0
            while off < rb.num_rows:
                take = min(size - n, rb.num_rows - off)
                buf.append(rb.slice(off, take))
                n += take
                off += take
                if n == size:
                    yield buf, n
                    buf, n = [], 0
        if n:
            yield buf, n

    def rows(slices) -> list[dict]:
        import pyarrow as pa

        return pa.Table.from_batches(slices).to_pylist()

    return chunks, rows


def sending(df: DataFrame, send: Sender, batch_size: int = 512) -> DataFrame:
    """The receipts of sending ``df``, one for each batch. Whatever reads them sends all rows, so write them once."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    chunks, rows_of = _batching(batch_size)

    def deliver(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        receipts = []
        for b, (slices, n) in enumerate(chunks(batches)):
            send(rows_of(slices))
            receipts.append((part, b, n))
        if receipts:
            p, bt, n = zip(*receipts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(p, pa.int32()), pa.array(bt, pa.int32()), pa.array(n, pa.int32())],
                names=["partition", "batch", "n_rows"],
            )

    return df.mapInArrow(deliver, RECEIPT_SCHEMA)


def write_batches(df: DataFrame, send: Sender, receipts_path: str, batch_size: int = 512) -> DataFrame:
    """Send every row of ``df`` in batches of at most ``batch_size`` rows; return the receipts.

    The receipts are written to ``receipts_path`` (a new location) by the same
    job that sends, and read back from there.
    """
    sending(df, send, batch_size).write.mode("errorifexists").parquet(receipts_path)
    return df.sparkSession.read.parquet(receipts_path)


def read_acks(spark: SparkSession, ack_path: str, label: str) -> DataFrame:
    """Acknowledged batches of one label from an acknowledgement folder."""
    if not storage.exists(spark, f"{ack_path}/{label}"):
        return spark.createDataFrame([], ACK_SCHEMA)
    return spark.read.schema(ACK_SCHEMA).json(f"{ack_path}/{label}")


def deliver_resumable(
    df: DataFrame,
    label: str,
    send: Sender,
    ack_path: str,
    batch_size: int = 512,
    ack_every: int = 16,
    max_batches_per_partition: int | None = None,
) -> None:
    """Send ``df`` in batches, skipping batches already acknowledged under ``ack_path``.

    Acknowledgements are JSON lines files ``<ack_path>/<label>/p<partition>-<first batch>.json``,
    one per group of up to ``ack_every`` batches. With
    ``max_batches_per_partition`` a run stops each partition after that many
    newly sent batches; the next run resumes after them.
    """
    spark = df.sparkSession
    # Which rows make up a batch must not depend on the cluster's size or split settings: rows are
    # dealt out by their values, to as many partitions as the first run noted down.
    plan = f"{ack_path.rstrip('/')}/{label}/_partitions"
    if not storage.exists(spark, plan):
        storage.write_text(spark, plan, spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [F.col(f"`{c}`") for c in df.columns]
    df = df.repartition(int(storage.read_text(spark, plan)), F.xxhash64(*columns)).sortWithinPartitions(*columns)
    done_rows = {
        r.partition: (r.batches, r.rows)
        for r in read_acks(spark, ack_path, label)
        .groupBy("partition")
        .agg(F.max(F.col("batch") + 1).alias("batches"), F.sum("n_rows").alias("rows"))
        .collect()
    }
    # One entry per input partition at most: bounded by the partition count.
    done = spark.sparkContext.broadcast(done_rows)
    target = f"{ack_path.rstrip('/')}/{label}"
    chunks, rows_of = _batching(batch_size)

    def deliver(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.fs as pafs
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        skip_batches, _ = done.value.get(part, (0, 0))
        fs, base = pafs.FileSystem.from_uri(target)
        fs.create_dir(base, recursive=True)
        pending: list[dict] = []
        first_row = 0

        def flush():
            if pending:
                name = f"{base}/p{part:06d}-{pending[0]['batch']:09d}.json"
                with fs.open_output_stream(name) as out:
                    out.write("".join(json.dumps(a) + "\n" for a in pending).encode())
                pending.clear()

        sent = 0
        for b, (slices, n) in enumerate(chunks(batches)):
            if max_batches_per_partition is not None and sent >= max_batches_per_partition:
                break
            if b >= skip_batches:
                send(rows_of(slices))
                sent += 1
                pending.append(
                    {"label": label, "partition": part, "batch": b, "first_row": first_row, "n_rows": n}
                )
                if len(pending) >= ack_every:
                    flush()
            first_row += n
        flush()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32())], names=["partition"])

    df.mapInArrow(deliver, "partition int").write.format("noop").mode("overwrite").save()
