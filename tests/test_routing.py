"""Routing of dump entries, on real folders."""

from __future__ import annotations

import os

import pytest

from graphcrate.plans import restore
from graphcrate.sources import dumps


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


@pytest.fixture()
def folder(scratch):
    root = f"{scratch}/dump"
    _write(root, "tag__s__a.csv", "_vertexId,x\n1,2\n")
    _write(root, "edge__s__b.csv", "_srcId,_dstId,_rank\n1,2,0\n")
    _write(root, "tag__s__h.csv", "_vertexId\n")
    _write(root, "tag__s__u.CSV", "_vertexId\n9\n")
    _write(root, "sub/tag__s__n.csv", "_vertexId\n9\n")
    _write(root, "index__s__i.csv", "a\n")
    _write(root, "tag__s__d/part-00000.csv", "_vertexId\n5\n")
    _write(root, "notes.csv", "hello\n")
    _write(root, "tag__s__a__b.csv", "_vertexId\n1\n")
    _write(root, "tag__s__a.csv_x.csv", "_vertexId\n1\n")
    return root


def test_routing_of_a_real_folder(spark, folder):
    lines = dumps.read_dump_files(spark, folder, ",", dump_id="d")
    routed = {r.file_name: (r.kind, r.space, r.label, r.reason) for r in dumps.route(dumps.entries(lines)).collect()}
    assert routed["tag__s__a.csv"][:3] == ("tag", "s", "a")
    assert routed["edge__s__b.csv"][:3] == ("edge", "s", "b")
    assert routed["tag__s__h.csv"][:3] == ("tag", "s", "h")
    assert routed["tag__s__u.CSV"][3] == "not_csv"
    assert routed["sub/tag__s__n.csv"][3] == "nested"
    assert routed["index__s__i.csv"][3] == "unknown_kind"
    assert routed["tag__s__d/part-00000.csv"][:3] == ("tag", "s", "d")
    assert routed["notes.csv"][3] == "bad_name"
    assert routed["tag__s__a__b.csv"][3] == "bad_name"
    assert routed["tag__s__a.csv_x.csv"][:3] == ("tag", "s", "a.csv_x")


def test_untyped_import_of_a_real_folder(spark, folder, scratch):
    report = restore.import_graph(spark, folder, f"{scratch}/out", ",").collect()
    got = {(r.kind, r.label): (r.rows_read, r.rows_stored) for r in report}
    assert got[("tag", "a")] == (1, 1)
    assert got[("tag", "h")] == (0, 0)
    assert got[("tag", "d")] == (1, 1)
    skipped = {r.file_name for r in spark.read.parquet(f"{scratch}/out/_skipped").collect()}
    assert {"notes.csv", "tag__s__u.CSV", "sub/tag__s__n.csv", "index__s__i.csv", "tag__s__a__b.csv"} <= skipped


def test_dump_graph_routes_labels(spark, folder):
    from graphcrate.sources.labels import dump_graph

    g = dump_graph(spark, folder, ",")
    got = {(r.space, r.kind, r.label): g[r].count() for r in g}
    assert got == {("s", "tag", "a"): 1, ("s", "edge", "b"): 1, ("s", "tag", "h"): 0, ("s", "tag", "d"): 1, ("s", "tag", "a.csv_x"): 1}
