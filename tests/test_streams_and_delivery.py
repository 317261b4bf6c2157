"""Streaming upsert and import with restarts; batch delivery limits, receipts and resume."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq

from graphcrate import jobs
from graphcrate.plans import deliver, restore
from graphcrate.sinks.batchfiles import folder_sender
from graphcrate.streaming import dump_stream, upsert_stream
from rows import assert_same


def _split_parquet(src: str, folder: str, n: int, key=None) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    paths = []
    if key is None:
        step = (table.num_rows + n - 1) // n
        parts = [table.slice(i * step, step) for i in range(n)]
    else:
        values = sorted(set(table.column(key).to_pylist()))
        import pyarrow.compute as pc

        parts = [table.filter(pc.equal(table.column(key), v)) for v in values]
    for i, p in enumerate(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(p, path)
        paths.append(path)
    return paths


def test_upsert_stream_with_restart_equals_batch_upsert(spark, tables_dir, scratch):
    # Rows arrive in reverse order of their file position, in four files, with a restart between.
    landing = f"{scratch}/landing"
    staged = _split_parquet(os.path.join(tables_dir, "transfer.parquet"), f"{scratch}/all", 4)
    schema = jobs.table(spark, tables_dir, "transfer").schema
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"
    os.makedirs(landing)
    for i, p in enumerate(reversed(staged)):
        os.rename(p, os.path.join(landing, os.path.basename(p)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        q = upsert_stream.start_upsert_stream(stream, ["_srcId", "_dstId", "_rank"], target, ckpt)
        q.awaitTermination()
    got = upsert_stream.current(spark, target, ["_srcId", "_dstId", "_rank"]).collect()
    expected = duckdb.connect().execute(
        jobs.LATEST_TRANSFER_PER_KEY_SQL.replace("FROM transfer", f"FROM '{tables_dir}/transfer.parquet'")
    ).fetchall()
    assert_same(expected, [tuple(r) for r in got])


def test_dump_stream_equals_batch_import(spark, tables_dir, scratch):
    landing = f"{scratch}/landing"
    staged = _split_parquet(os.path.join(tables_dir, "dump_lines.parquet"), f"{scratch}/all", 0, key="dump_id")
    schema = jobs.table(spark, tables_dir, "dump_lines").schema
    cat = jobs.catalog_of(spark, tables_dir)
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"
    os.makedirs(landing)
    for p in staged:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        dump_stream.start_dump_stream(stream, target, ckpt, cat).awaitTermination()
    streamed = dump_stream.read_version(spark, dump_stream.latest_version(spark, target), cat)
    batch = f"{scratch}/batch"
    restore.import_dumps(jobs.lines_of(spark, tables_dir), batch, cat)
    for ref in cat:
        a = spark.read.parquet(f"{batch}/{ref.dir_name}").collect()
        assert_same([tuple(r) for r in a], [tuple(r) for r in streamed.table(ref).collect()])
    assert len(dump_stream.committed_versions(spark, target)) == len(staged)


def test_write_batches_limits_and_receipts(spark, tables_dir, scratch):
    df = jobs.table(spark, tables_dir, "transfer").repartition(5)
    receipts = __import__("graphcrate.operators.batches", fromlist=["x"]).write_batches(
        df, folder_sender(f"{scratch}/store"), f"{scratch}/receipts", 512
    ).collect()
    assert sum(r.n_rows for r in receipts) == df.count()
    assert all(1 <= r.n_rows <= 512 for r in receipts)
    assert len({(r.partition, r.batch) for r in receipts}) == len(receipts)
    delivered = spark.read.json(f"{scratch}/store").count()
    assert delivered == df.count()


def test_deliver_graph_tags_then_edges(spark, tables_dir):
    got = {(r.space, r.kind, r.label): (r.rows_sent, r.batches) for r in jobs.deliver_graph(spark, tables_dir).collect()}
    for name, key in [("person", ("social", "tag", "person")), ("transfer", ("pay", "edge", "transfer"))]:
        n = jobs.table(spark, tables_dir, name).count()
        assert got[key][0] == n
        assert got[key][1] >= (n + 511) // 512


def test_resumed_delivery_acknowledges_every_row_once(spark, tables_dir, scratch):
    g = jobs.source_graph(spark, tables_dir)

    def sender(ref):
        return folder_sender(f"{scratch}/store/{ref.dir_name}")

    deliver.deliver_graph_resumable(g, sender, f"{scratch}/acks", max_batches_per_partition=1, ack_every=1)
    partial = {r.label: r.rows_acknowledged for r in deliver.acknowledged(g, f"{scratch}/acks").collect()}
    deliver.deliver_graph_resumable(g, sender, f"{scratch}/acks", ack_every=3)
    deliver.deliver_graph_resumable(g, sender, f"{scratch}/acks", ack_every=3)
    final = {r.label: (r.rows_acknowledged, r.all_batches_within_limit) for r in deliver.acknowledged(g, f"{scratch}/acks").collect()}
    assert final["transfer"] == (jobs.table(spark, tables_dir, "transfer").count(), True)
    assert final["person"][0] == jobs.table(spark, tables_dir, "person").count()
    assert partial["transfer"] < final["transfer"][0]
