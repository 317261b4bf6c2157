"""Nothing is lost on the way: target-only columns, odd label names, equal batches, resumed deliveries, folder tables."""

from __future__ import annotations

import os

from graphcrate import jobs
from graphcrate.graph import LabelRef
from graphcrate.operators import batches, bind
from graphcrate.operators.upsert import upsert_vertices
from graphcrate.plans import restore
from graphcrate.sinks.batchfiles import folder_sender


def test_upsert_keeps_columns_that_only_the_target_has(spark):
    stored = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "_vertexId string, n bigint, note string")
    incoming = spark.createDataFrame([("a", 5), ("c", 6)], "_vertexId string, n int")
    got = upsert_vertices(stored, incoming, None)
    assert got.schema["n"].dataType.simpleString() == "bigint"
    assert sorted(tuple(r) for r in got.select("_vertexId", "n", "note").collect()) == [("a", 5, None), ("b", 2, "y"), ("c", 6, None)]


def test_an_unbound_rank_column_gives_way(spark):
    df = spark.createDataFrame([(1, 2, 7, "p")], "_srcId bigint, _dstId bigint, _rank bigint, p string")
    assert [tuple(r) for r in bind.as_edges(df, rank=None).collect()] == [(1, 2, 0, "p")]


def test_vertices_named_by_their_owner(spark, small_tables_dir):
    got = jobs.as_vertices(spark, small_tables_dir)
    assert got.columns[:2] == ["_vertexId", "account_id"] and "owner" not in got.columns
    assert got.count() == jobs.table(spark, small_tables_dir, "account").count()


def test_labels_keep_their_names(spark, scratch):
    folder = f"{scratch}/my dump+1"
    os.makedirs(folder)
    names = ["my label", "007", "7", "2024"]
    for name in names:
        with open(f"{folder}/tag__s__{name}.csv", "w") as f:
            f.write(f"_vertexId,p\n{name}-id,x\n")
    restore.import_graph(spark, [folder], f"{scratch}/graph", sep=",").collect()
    for name in names:
        ref = LabelRef("s", "tag", name)
        rows = restore.read_graph(spark, f"{scratch}/graph")[ref].collect()
        assert [tuple(r) for r in rows] == [(f"{name}-id", "x")]


def test_resumed_delivery_sends_every_row_under_other_partitions(spark, scratch):
    df = spark.range(20_000).selectExpr("id", "id % 7 as n")
    send = folder_sender(f"{scratch}/store")
    batches.deliver_resumable(df.repartition(2), "l", send, f"{scratch}/acks", max_batches_per_partition=2)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        batches.deliver_resumable(df.repartition(6), "l", send, f"{scratch}/acks")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    sent = spark.read.json(f"{scratch}/store")
    assert sent.count() == sent.distinct().count() == 20_000


def test_equal_batches_each_keep_their_file(spark, scratch):
    df = spark.createDataFrame([(1,)] * 40, "n int").coalesce(1)
    batches.write_batches(df, folder_sender(f"{scratch}/store"), f"{scratch}/receipts", 10)
    assert spark.read.json(f"{scratch}/store").count() == 40


def test_streams_read_tables_stored_as_folders(spark, small_tables_dir, scratch):
    jobs.table(spark, small_tables_dir, "transfer").repartition(3).write.parquet(f"{scratch}/transfer.parquet")
    expected = jobs.upsert_transfer_stream(spark, small_tables_dir).count()
    assert jobs.upsert_transfer_stream(spark, scratch).count() == expected > 0
