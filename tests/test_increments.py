"""Monthly increments and the graph restored from their chain, on invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from graphcrate import storage
from graphcrate.graph import Graph, LabelRef
from graphcrate.plans import increments, restore

A, B = LabelRef("s", "tag", "a"), LabelRef("s", "edge", "b")


def month(m, day=1):
    return dt.datetime(2025, m, day, 12, 0, 0, 1)


@pytest.fixture()
def graph(spark):
    a = [("x", "first, \\N", -0.0, month(1)), ("x", None, float("nan"), month(3)), ("x", "tie", 1.0, month(3)), ("y", "", None, month(2)),
         ("y", "", None, month(2)), ("z", "none", 2.0, None)]
    b = [("x", "y", 0, month(3)), ("x", "y", 1, month(3, 2)), ("x", "y", 0, month(3, 9))]
    return Graph(spark, {
        A: spark.createDataFrame(a, "_vertexId string, `text,a` string, n double, updated_at timestamp_ntz"),
        B: spark.createDataFrame(b, "_srcId string, _dstId string, _rank bigint, updated_at timestamp_ntz"),
    })


def before(graph, m):
    return Graph(graph.spark, {ref: graph[ref].where(F.coalesce("updated_at", F.lit(month(1))) < F.lit(month(m))) for ref in graph})


def test_each_increment_is_a_dump_of_its_own(spark, scratch, graph):
    increments.back_up(graph, f"{scratch}/chain")
    path = increments.read_chain(spark, f"{scratch}/chain")["increments"]["2025-02-01"]["path"]
    restore.import_graph(spark, f"{scratch}/chain/{path}", f"{scratch}/out")
    stored = restore.read_graph(spark, f"{scratch}/out")
    assert [tuple(r) for r in stored[A].collect()] == [("y", "", None, month(2))] and stored[B].count() == 0


def test_broken_chains_and_other_columns_are_refused(spark, scratch, graph):
    chain = f"{scratch}/chain"
    increments.back_up(graph, chain)
    recorded = increments.read_chain(spark, chain)["increments"]
    january = f"{chain}/{recorded['2025-01-01']['path']}"
    with pytest.raises(ValueError, match="other columns"):
        increments.back_up(Graph(spark, {A: graph[A].drop("n"), B: graph[B]}), chain)
    storage.rename(spark, january, f"{scratch}/taken-away")
    with pytest.raises(ValueError, match="lacks the increments of \\['2025-01-01'\\]"):
        increments.restore_chain(spark, chain, f"{scratch}/out")
    storage.rename(spark, f"{scratch}/taken-away", january)
    part = next(n for n, _ in storage.children(spark, f"{january}/{A.dir_name}") if n.startswith("part-"))
    text = storage.read_text(spark, f"{january}/{A.dir_name}/{part}").replace("first", "other")
    storage.write_text(spark, f"{january}/{A.dir_name}/altered-{part}", text)
    with pytest.raises(ValueError, match="tag__s__a holds other rows .* \\['2025-01-01'\\]"):
        increments.restore_chain(spark, chain, f"{scratch}/out")
