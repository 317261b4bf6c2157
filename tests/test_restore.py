"""Restoring exports, guarding import targets, odd headers, integer ids and stream counts."""

from __future__ import annotations

import os

import pytest
from rows import assert_same

from graphcrate import jobs
from graphcrate.graph import Graph, LabelRef
from graphcrate.plans import restore
from graphcrate.plans.renumber import renumber_space


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)
    return folder


def test_a_finished_target_refuses_other_records(spark, scratch):
    first = write(f"{scratch}/a", "tag__s__p.csv", "_vertexId,n\n1,x\n")
    other = write(f"{scratch}/b", "tag__s__p.csv", "_vertexId,n\n2,y\n")
    restore.import_graph(spark, first, f"{scratch}/graph")
    again = restore.import_graph(spark, first, f"{scratch}/graph").collect()
    assert [r.rows_stored for r in again] == [1]
    with pytest.raises(FileExistsError):
        restore.import_graph(spark, other, f"{scratch}/graph")


def test_one_bad_header_does_not_stop_the_import(spark, scratch):
    dump = write(f"{scratch}/d", "tag__s__p.csv", "_vertexId,name,\n1,x,y\n")
    write(f"{dump}/tag__s__p", "part-1.csv", "_vertexId,Name\n2,x\n")
    write(dump, "tag__s__q.csv", "_vertexId,_rank\n3,4\n")
    restore.import_graph(spark, dump, f"{scratch}/graph")
    assert [tuple(r) for r in restore.read_graph(spark, f"{scratch}/graph")[LabelRef("s", "tag", "p")].collect()] == [("1", "x")]
    skipped = spark.read.parquet(f"{scratch}/graph/_skipped").collect()
    assert sorted((r.file_name, r.reason) for r in skipped) == [("tag__s__p/part-1.csv", "bad_header"), ("tag__s__q.csv", "bad_header")]


def test_stored_tables_give_the_types(spark, scratch):
    dump = write(f"{scratch}/d", "tag__s__p.csv", "_vertexId,n\n1,5\n2,x\n3,7\n")
    p = LabelRef("s", "tag", "p")
    stored = Graph(spark, {p: spark.createDataFrame([(1, 1), (9, 9)], "_vertexId bigint, n int")})
    restore.import_graph(spark, dump, f"{scratch}/graph", existing=stored)
    got = restore.read_graph(spark, f"{scratch}/graph")[p]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5), (3, 7), (9, 9)]
    summary = spark.read.parquet(f"{scratch}/graph/{restore.SUMMARY_DIR}").collect()
    assert [tuple(r) for r in summary] == [("s", "tag", "p", 2, 3, 1, 1, 1, 3)]


def test_integer_ids_follow_code_point_order(spark, scratch):
    people = spark.createDataFrame([("b", 1), ("é", 2), (" b", 3), ("b", 0)], "_vertexId string, updated_at int")
    edges = spark.createDataFrame([("b", "Z", 0, 1), ("é", "é", 0, 1), (None, "b", 0, 1)], "_srcId string, _dstId string, _rank bigint, updated_at int")
    graph = Graph(spark, {LabelRef("s", "tag", "p"): people, LabelRef("s", "edge", "e"): edges})
    new = renumber_space(graph, "s", "t", f"{scratch}/graph")
    assert sorted(tuple(r) for r in new[LabelRef("t", "tag", "p")].collect()) == [(1, 3), (3, 1), (4, 2)]
    assert_same([(3, 2, 0, 1), (4, 4, 0, 1), (None, 3, 0, 1)], [tuple(r) for r in new[LabelRef("t", "edge", "e")].collect()])


def test_stream_counts_equal_the_reject_report(spark, small_tables_dir):
    counts = jobs.conform_stream_rejects(spark, small_tables_dir).collect()
    got = {(r.dump_id, r.space, r.kind, r.label, x): r[f"n_{x}"] for r in counts for x in ("unknown_column", "malformed", "null_key", "bad_value") if r[f"n_{x}"]}
    report = jobs.reject_report(spark, small_tables_dir).collect()
    assert got == {tuple(r)[:5]: r.n_records for r in report}
    read = {(r.dump_id, r.space, r.kind, r.label): r.rows_read for r in jobs.import_graph(spark, small_tables_dir).collect()}
    assert all(read[r.dump_id, r.space, r.kind, r.label] == r.n_records for r in counts)
