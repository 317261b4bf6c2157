"""Registered jobs not covered elsewhere, checked against brute-force readings or exact counts."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb

import dumpref
from graphcrate import jobs
from rows import assert_same


def test_dump_inventory(spark, tables_dir):
    files, delim, schema = dumpref.load(tables_dir)
    recs = dumpref.records(files, delim)
    per = defaultdict(lambda: [0, 0, 0, set(), 0, 0])
    for (d, f) in files:
        p = per[d]
        p[0] += 1
        r = dumpref.route(f)
        if isinstance(r, tuple):
            p[1] += 1
            p[3].add(r)
            n = len(recs[(d, f)]) - 1
            p[4] += n == 0
            p[5] += n
        else:
            p[2] += 1
    expected = [(d, delim[d], p[0], p[1], p[2], len(p[3]), p[4], p[5]) for d, p in per.items()]
    assert_same(expected, [tuple(r) for r in jobs.dump_inventory(spark, tables_dir).collect()])


def test_label_inventory_approx_within_five_percent(spark, tables_dir):
    exact = {(r.space, r.kind, r.label): (r.n_rows, r.n_keys) for r in jobs.label_inventory(spark, tables_dir).collect()}
    for r in jobs.label_inventory_approx(spark, tables_dir).collect():
        n_rows, n_keys = exact[(r.space, r.kind, r.label)]
        assert r.n_rows == n_rows
        if n_keys == 0:
            assert r.n_keys_estimate == 0
        else:
            assert abs(r.n_keys_estimate - n_keys) / n_keys <= 0.05


def test_upsert_transfer_stream_job(spark, tables_dir):
    got = jobs.upsert_transfer_stream(spark, tables_dir).collect()
    sql = jobs.LATEST_TRANSFER_PER_KEY_SQL.replace("FROM transfer", f"FROM '{tables_dir}/transfer.parquet'")
    assert_same(duckdb.connect().execute(sql).fetchall(), [tuple(r) for r in got])


def test_import_dump_stream_job_matches_import(spark, tables_dir):
    streamed = {(r.space, r.kind, r.label): r.rows_stored for r in jobs.import_dump_stream(spark, tables_dir).collect()}
    report = jobs.import_graph(spark, tables_dir).collect()
    last = max(r.dump_id for r in report)
    assert streamed == {(r.space, r.kind, r.label): r.rows_stored for r in report if r.dump_id == last}


def test_deliver_graph_resume_job(spark, tables_dir):
    got = {r.label: (r.rows_acknowledged, r.all_batches_within_limit) for r in jobs.deliver_graph_resume(spark, tables_dir).collect()}
    for name in ["person", "follows", "account", "transfer"]:
        assert got[name] == (jobs.table(spark, tables_dir, name).count(), True)


def test_import_graph_rerun_job(spark, tables_dir):
    report = jobs.import_graph(spark, tables_dir).collect()
    last = max(r.dump_id for r in report)
    expected = {(r.space, r.kind, r.label): r.rows_stored for r in report if r.dump_id == last}
    got = {(r.space, r.kind, r.label): r.rows_stored for r in jobs.import_graph_rerun(spark, tables_dir).collect()}
    assert got == expected
