"""Label scans, binding, strict typing of text, and counting during a write."""

from __future__ import annotations

from pyspark.sql import types as T

from graphcrate import jobs
from graphcrate.operators import bind, dumpread, upsert
from graphcrate.plans.common import count_transferred
from graphcrate.sources import labels
from rows import assert_same


def test_scans_put_keys_first(spark, tables_dir):
    g = jobs.source_graph(spark, tables_dir)
    assert labels.scan_vertices(g, "social", "person").columns[0] == "_vertexId"
    assert labels.scan_edges(g, "pay", "transfer").columns[:3] == ["_srcId", "_dstId", "_rank"]
    assert labels.scan_vertices(g, "social", "city").count() == 0


def test_as_vertices_and_as_edges(spark):
    df = spark.createDataFrame([("x", "a", 1)], "name string, id string, n int")
    assert bind.as_vertices(df, "id").columns == ["_vertexId", "name", "n"]
    e = bind.as_edges(spark.createDataFrame([("a", "b", 3, 1.0)], "s string, d string, r int, w double"), "s", "d", "r")
    assert e.columns == ["_srcId", "_dstId", "_rank", "w"] and e.schema["_rank"].dataType == T.LongType()


def test_edge_identity_cases(spark):
    # The target holds (a, b, 0, 1.0); five incoming edges differing in a key column all stay.
    schema = "_srcId string, _dstId string, _rank bigint, weight double"
    existing = spark.createDataFrame([("a", "b", 0, 1.0)], schema)
    incoming = spark.createDataFrame(
        [("a", "b", 0, 2.0), ("a", "b", 1, 3.0), ("b", "a", 0, 4.0), ("a", "a", -1, 5.0), ("a", "ghost", 0, 6.0)], schema
    )
    got = upsert.upsert_edges(existing, incoming, order_by=None).collect()
    assert_same([("a", "b", 0, 2.0), ("a", "b", 1, 3.0), ("b", "a", 0, 4.0), ("a", "a", -1, 5.0), ("a", "ghost", 0, 6.0)],
                [tuple(r) for r in got])


def test_conform_text_rules(spark):
    schema = T.StructType([T.StructField("_vertexId", T.LongType()), T.StructField("v", T.DoubleType()),
                           T.StructField("m", T.DecimalType(18, 2)), T.StructField("d", T.DateType())])
    rows = [("1", "NaN", "-0", "2024-02-29"), ("2", "1e400", None, None), ("3", "1.5", "12.345", None),
            ("12a", None, None, None), ("", None, None, None), ("4", " 1", None, None), ("5", None, None, "2023-02-29"),
            ("6", "-Infinity", "1234567890123456.78", "2024-01-01")]
    df = spark.createDataFrame(rows, "_vertexId string, v string, m string, d string")
    ok, bad = dumpread.conform_text(df, schema, ["_vertexId"])
    assert sorted(r._vertexId for r in ok.collect()) == [1, 6]
    reasons = {r._vertexId: r.reason for r in bad.collect()}
    assert reasons == {"2": "bad_value", "3": "bad_value", "12a": "bad_value", "": "null_key", "4": "bad_value", "5": "bad_value"}


def test_count_transferred_counts_while_writing(spark, tables_dir, scratch):
    df = jobs.table(spark, tables_dir, "transfer")
    n = count_transferred(df, lambda d: d.write.parquet(f"{scratch}/t"))
    assert n == df.count() == spark.read.parquet(f"{scratch}/t").count()
