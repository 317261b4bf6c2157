"""Spaces made from other spaces and from relational tables, on invented rows."""

from __future__ import annotations

import pytest

from graphcrate.graph import Graph, LabelRef
from graphcrate.plans.merge_spaces import degrees, merge_spaces
from graphcrate.plans.relational import Edges, Vertices, load_tables

PERSON, ACCOUNT, KNOWS = LabelRef("p", "tag", "person"), LabelRef("q", "tag", "account"), LabelRef("p", "edge", "knows")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_spaces_merge_with_links_to_owners(spark, scratch):
    graph = Graph(spark, {
        PERSON: spark.createDataFrame([("1", 1), ("", 1), ("A ", 1)], "_vertexId string, updated_at int"),
        ACCOUNT: spark.createDataFrame([(1, "1", 1), (1, "a ", 2), (2, None, 1), (3, "", 1)], "_vertexId bigint, owner string, updated_at int"),
        KNOWS: spark.createDataFrame([("1", "1", 0, 1), ("1", "1", 0, 2), ("1", "", 7, 1)], "_srcId string, _dstId string, _rank bigint, updated_at int"),
    })
    merged = merge_spaces(graph, "all", f"{scratch}/out", {"owns": (ACCOUNT, "owner", "p")})
    assert rows(merged[LabelRef("all", "edge", "owns")]) == [("p:", "q:3", 0), ("p:a ", "q:1", 0)]
    assert rows(merged[LabelRef("all", "edge", "knows")]) == [("p:1", "p:", 7, 1), ("p:1", "p:1", 0, 2)]
    assert rows(degrees(merged)) == sorted([
        ("p:", "person", 1, 1), ("p:1", "person", 2, 1), ("p:A ", "person", 0, 0), ("p:a ", None, 1, 0),
        ("q:1", "account", 0, 1), ("q:2", "account", 0, 0), ("q:3", "account", 0, 1),
    ], key=repr)
    with pytest.raises(ValueError, match="same kind and name"):
        merge_spaces(graph.with_table(LabelRef("q", "tag", "person"), graph[PERSON]), "all", f"{scratch}/other", {})


def test_rows_without_a_key_are_refused_for_that_label_only(spark, scratch):
    shop = spark.createDataFrame([(1, "one"), (2, "two"), (2, "two"), (None, "none")], "id int, name string")
    sale = spark.createDataFrame([(1, 1, 5, "2024"), (1, 1, 5, "2025"), (1, None, 5, "a"), (1, 9, None, "b"), (8, 9, 1, "c")], "shop int, good int, line int, day string")
    report = load_tables(
        "trade",
        {"shop": Vertices(shop, "id"), "good": Vertices(sale, "good")},
        {"sells": Edges(sale, ("shop", "shop"), ("good", "good")), "sold": Edges(sale, ("shop", "shop"), ("good", "good"), "line", True, "day")},
        f"{scratch}/out",
    )
    assert [tuple(r)[2:] for r in report.collect()] == [("shop", 4, 1, 2, 0), ("good", 5, 1, 2, 0), ("sells", 5, 1, 3, 1), ("sold", 5, 2, 2, 1)]
    stored = lambda name: rows(spark.read.parquet(f"{scratch}/out/{name}"))
    assert stored("edge__trade__sold") == [("shop:1", "good:1", 5, "2025"), ("shop:8", "good:9", 1, "c")]
    assert stored("_rejects/edge__trade__sold") == [(1, 9, None, "b"), (1, None, 5, "a")]
    assert stored("tag__trade__shop") == [("shop:1", "one"), ("shop:2", "two")]
