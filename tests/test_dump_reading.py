"""Dump routing, record assembly, header binding and typing against a brute-force reading."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import dumpref
from graphcrate import jobs
from graphcrate.plans import restore
from rows import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dump(request):
    from conftest import data_root

    d = os.path.join(data_root(), request.param)
    files, delim, schema = dumpref.load(d)
    return d, files, delim, schema, dumpref.records(files, delim)


def test_scan_dump(spark, dump):
    d, files, delim, schema, recs = dump
    expected = []
    for (dump_id, f) in files:
        r = dumpref.route(f)
        if isinstance(r, tuple):
            kind, space, label = r
            expected.append((dump_id, f, kind, space, label, len(recs[(dump_id, f)]) - 1))
    assert_same(expected, [tuple(r) for r in jobs.scan_dump(spark, d).collect()])


def test_skipped_and_routed_cover_all_entries(spark, dump):
    d, files, *_ = dump
    skipped = {(r.dump_id, r.file_name): r.reason for r in jobs.dump_skipped_files(spark, d).collect()}
    expected = {k: dumpref.route(k[1]) for k in files if not isinstance(dumpref.route(k[1]), tuple)}
    assert skipped == expected


def _text_rows(files, recs, schema, label, require_keys=False):
    space, kind, name = label
    cols = [n for n, _ in schema[label]]
    out = []
    for (d, f), rs in recs.items():
        if dumpref.route(f) != (kind, space, name):
            continue
        header = rs[0][1]
        if require_keys and not all(k in header for k in dumpref.KEYS[kind]):
            continue
        for line, fields in rs[1:]:
            if len(fields) == len(header):
                out.append((d, f, line, *[fields[header.index(c)] if c in header else None for c in cols]))
    return out


def test_read_vertex_csv(spark, dump):
    d, files, delim, schema, recs = dump
    expected = _text_rows(files, recs, schema, ("social", "tag", "person"))
    assert_same(expected, [tuple(r) for r in jobs.read_vertex_csv(spark, d).collect()])


def test_read_edge_csv(spark, dump):
    d, files, delim, schema, recs = dump
    expected = _text_rows(files, recs, schema, ("pay", "edge", "transfer"), require_keys=True)
    assert_same(expected, [tuple(r) for r in jobs.read_edge_csv(spark, d).collect()])


def test_malformed_records(spark, dump):
    d, files, delim, schema, recs = dump
    expected = [
        (dump_id, f, line, len(fields), len(rs[0][1]))
        for (dump_id, f), rs in recs.items()
        for line, fields in rs[1:]
        if len(fields) != len(rs[0][1])
    ]
    assert_same(expected, [tuple(r) for r in jobs.malformed_records(spark, d).collect()])


def test_header_check(spark, dump):
    d, files, delim, schema, recs = dump
    expected = []
    for (dump_id, f), rs in recs.items():
        kind, space, label = dumpref.route(f)
        header = rs[0][1]
        cols = [n for n, _ in schema.get((space, kind, label), [])]
        known = (space, kind, label) in schema
        if known:
            missing = [c for c in cols if c not in header]
            unknown = [h for h in header if h not in cols]
            present = [h for h in header if h in cols]
            same = present == [c for c in cols if c in present]
        else:
            missing, unknown, same = [], list(header), True
        expected.append((dump_id, f, space, kind, label, known, missing, unknown, same))
    assert_same(expected, [tuple(r) for r in jobs.header_check(spark, d).collect()])


@pytest.mark.parametrize(
    "label,job",
    [
        (("social", "tag", "person"), jobs.conform_person),
        (("pay", "tag", "account"), jobs.conform_account),
        (("pay", "edge", "transfer"), jobs.conform_transfer),
        (("social", "edge", "follows"), jobs.conform_follows),
    ],
)
def test_conform(spark, dump, label, job):
    d, files, delim, schema, recs = dump
    expected = [(dd, f, line, *typed) for dd, f, line, reason, typed in dumpref.conform(recs, schema, label) if reason is None]
    assert_same(expected, [tuple(r) for r in job(spark, d).collect()])


def test_reject_report(spark, dump):
    d, files, delim, schema, recs = dump
    counts = Counter()
    for label in schema:
        for dd, f, line, reason, typed in dumpref.conform(recs, schema, label):
            if reason:
                counts[(dd, label[0], label[1], label[2], reason)] += 1
    expected = [(*k, n) for k, n in counts.items()]
    assert_same(expected, [tuple(r) for r in jobs.reject_report(spark, d).collect()])


def test_delimiters_are_found_from_headers(spark, dump):
    d = dump[0]
    expected = []
    for name in ("dump_lines", "backup_lines"):
        files, delim, _ = dumpref.load(d, name)
        expected += [(i, sep, sum(1 for f in files if f[0] == i and isinstance(dumpref.route(f[1]), tuple))) for i, sep in delim.items()]
    assert_same(expected, [tuple(r) for r in jobs.detect_dump_delimiter(spark, d).collect()])


def test_a_dump_whose_delimiter_stays_unknown_is_refused(spark, scratch):
    """Invented headers: one dump fits a semicolon, one nothing, one two delimiters."""
    texts = {"semicolon": "x;_vertexId\n1,5;2\n", "none": "x _vertexId\n1 2\n", "two": "_vertexId,a|_vertexId\n"}
    for name, text in texts.items():
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/tag__s__a.csv", "w") as f:
            f.write(text)
    restore.import_graph(spark, f"{scratch}/semicolon", f"{scratch}/out", sep=None)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/tag__s__a").collect()] == [("2", "1,5")]
    with pytest.raises(ValueError, match="delimiter"):
        restore.import_graph(spark, f"{scratch}/none", f"{scratch}/out2", sep=None)
    # A file that reads well with two delimiters can't decide.
    with pytest.raises(ValueError, match="delimiter"):
        restore.import_graph(spark, f"{scratch}/two", f"{scratch}/out3", sep=None)
