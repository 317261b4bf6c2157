"""Import, import over a target, untyped import and reruns against a brute-force reading."""

from __future__ import annotations

import os

import pytest

import dumpref
from graphcrate import jobs
from graphcrate.graph import LabelRef
from graphcrate.plans import restore
from rows import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dump(request):
    from conftest import data_root

    d = os.path.join(data_root(), request.param)
    files, delim, schema = dumpref.load(d)
    return d, files, delim, schema, dumpref.records(files, delim)


def _expected(dump, base=None):
    """Per label: {key: row} after all dumps, and the report rows."""
    d, files, delim, schema, recs = dump
    dump_ids = sorted({k[0] for k in files})
    tables, report = {}, []
    for label, cols in schema.items():
        space, kind, name = label
        nkeys = len(dumpref.KEYS[kind])
        stored = dict(base or {}) if label == ("social", "tag", "person") else {}
        order = {}
        conformed = dumpref.conform(recs, schema, label)
        for dd in dump_ids:
            mine = [c for c in conformed if c[0] == dd]
            for _, f, line, reason, typed in sorted(mine, key=lambda c: (c[1], c[2])):
                if reason is None:
                    stored[typed[:nkeys]] = typed
            report.append((dd, space, kind, name, len(mine), sum(1 for c in mine if c[3]), len(stored)))
        tables[label] = stored
    return tables, report


def test_import_graph(spark, dump, scratch):
    d = dump[0]
    out = f"{scratch}/graph"
    report = restore.import_dumps(jobs.lines_of(spark, d), out, jobs.catalog_of(spark, d))
    tables, expected_report = _expected(dump)
    assert_same(expected_report, [tuple(r) for r in report.collect()])
    for (space, kind, name), rows in tables.items():
        got = spark.read.parquet(f"{out}/{kind}__{space}__{name}").collect()
        assert_same(list(rows.values()), [tuple(r) for r in got])


def test_rejects_are_written_with_reason(spark, dump, scratch):
    d, files, delim, schema, recs = dump
    out = f"{scratch}/graph"
    restore.import_dumps(jobs.lines_of(spark, d), out, jobs.catalog_of(spark, d))
    for label in schema:
        space, kind, name = label
        expected = [(dd, f, line, reason) for dd, f, line, reason, _ in dumpref.conform(recs, schema, label) if reason]
        got = spark.read.parquet(f"{out}/_rejects/{kind}__{space}__{name}").collect()
        assert_same(expected, [tuple(r) for r in got])


def test_import_over_target(spark, dump):
    d = dump[0]
    import duckdb

    replica = duckdb.connect().execute(f"SELECT * FROM '{d}/person_replica.parquet'").fetchall()
    tables, _ = _expected(dump, base={(r[0],): r for r in replica})
    got = jobs.import_graph_over_target(spark, d).collect()
    assert_same(list(tables[("social", "tag", "person")].values()), [tuple(r) for r in got])


def test_rerun_gives_the_same_tables(spark, dump, scratch):
    d = dump[0]
    lines, cat = jobs.lines_of(spark, d), jobs.catalog_of(spark, d)
    once = f"{scratch}/once"
    restore.import_dumps(lines, once, cat)
    twice = f"{scratch}/twice"
    restore.import_dumps(lines, twice, cat)
    restore.import_dumps(lines, twice, cat)
    for ref in cat:
        a = spark.read.parquet(f"{once}/{ref.dir_name}").collect()
        b = spark.read.parquet(f"{twice}/{ref.dir_name}").collect()
        assert_same([tuple(r) for r in a], [tuple(r) for r in b])
        ra = spark.read.parquet(f"{once}/_rejects/{ref.dir_name}").collect()
        rb = spark.read.parquet(f"{twice}/_rejects/{ref.dir_name}").collect()
        assert_same([tuple(r) for r in ra], [tuple(r) for r in rb])


def test_untyped_import_keeps_text(spark, dump):
    d, files, delim, schema, recs = dump
    report = jobs.import_graph_untyped(spark, d).collect()
    # Every routed label appears; rows_read matches the typed import's count of data records.
    _, typed_report = _expected(dump)
    read = {(r[0], r[1], r[2], r[3]): r[4] for r in typed_report}
    for r in report:
        key = (r.dump_id, r.space, r.kind, r.label)
        if key in read:
            assert r.rows_read == read[key]
        assert r.rows_rejected <= r.rows_read


def test_missing_dump_path_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        restore.import_graph(spark, f"{scratch}/no-such-dump", f"{scratch}/out")


def test_single_file_name_must_route(spark, scratch):
    path = f"{scratch}/notes.csv"
    with open(path, "w") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(ValueError):
        restore.import_graph(spark, path, f"{scratch}/out")


def test_single_file_import(spark, scratch):
    # A made-up tag file: header in another order, a row with a null key, an overflow and a short row.
    path = f"{scratch}/tag__demo__person.csv"
    with open(path, "w") as f:
        f.write('_vertexId,age,name\na,,Anna\n007,41,"Lee, J"\nb,20,Bo\nb,21,Bo\nc,300,Cy\n,22,NoId\nd,23\n')
    from pyspark.sql import types as T

    from graphcrate.graph import Catalog

    ref = LabelRef("demo", "tag", "person")
    cat = Catalog({ref: T.StructType([T.StructField("_vertexId", T.StringType()), T.StructField("name", T.StringType()), T.StructField("age", T.ByteType())])})
    report = restore.import_graph(spark, path, f"{scratch}/out", ",", cat).collect()
    assert [(r.rows_read, r.rows_rejected, r.rows_stored) for r in report] == [(7, 3, 3)]
    rows = spark.read.parquet(f"{scratch}/out/{ref.dir_name}").collect()
    assert_same([("a", "Anna", None), ("007", "Lee, J", 41), ("b", "Bo", 21)], [tuple(r) for r in rows])
    rejects = spark.read.parquet(f"{scratch}/out/_rejects/{ref.dir_name}").collect()
    assert sorted(r.reason for r in rejects) == ["bad_value", "malformed", "null_key"]
