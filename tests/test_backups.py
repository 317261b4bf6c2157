"""Damaged backups and differences between backups, against plain Python readings of whole files."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

import dumpref
from graphcrate import jobs
from graphcrate.graph import Catalog
from rows import assert_same
from textref import file_text, parse_file


def read_backups(tables_dir):
    """Files listed, and per (dump, file) its records and the start lines of damaged ones."""
    files, delim, schema = dumpref.load(tables_dir, "backup_lines")
    listed = duckdb.sql(f"SELECT dump_id, file_name FROM '{tables_dir}/backup_files.parquet'").fetchall()
    recs, damaged = {}, {}
    for (dump, name), lines in files.items():
        lost = []
        recs[dump, name] = parse_file(file_text(lines), delim[dump], lost)
        damaged[dump, name] = set(lost)
    return listed, schema, recs, damaged


def judged(schema, recs, damaged):
    """{(dump, file): [(line, typed row or None)]} of undamaged data records; none count after a damaged header."""
    out = {key: [] for key in recs}
    for label in schema:
        for dump, name, line, reason, row in dumpref.conform(recs, schema, label):
            if line not in damaged[dump, name]:
                out[dump, name].append((line, None if reason or 1 in damaged[dump, name] else row))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def backup_dir(request):
    from conftest import data_root

    return os.path.join(data_root(), request.param)


def test_salvage_accounts_for_every_file(spark, backup_dir):
    listed, schema, recs, damaged = read_backups(backup_dir)
    rows, expected = judged(schema, recs, damaged), []
    for dump, name in listed:
        label = dumpref.route(name)
        if isinstance(label, tuple) and (label[1], label[0], label[2]) in schema:
            kept, lost = rows.get((dump, name), []), damaged.get((dump, name), set())
            state = "empty" if (dump, name) not in recs else "damaged" if lost else "intact"
            accepted = sum(r is not None for _, r in kept)
            expected.append((dump, name, label[1], label[0], label[2], state, len(kept) + len(lost - {1}), len(lost - {1}), len(kept) - accepted, accepted))
    assert any(r[5] == "damaged" for r in expected)
    assert_same(expected, [tuple(r) for r in jobs.salvage_backup(spark, backup_dir).collect()])


def comparable(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_changes_between_backups(spark, backup_dir):
    listed, schema, recs, damaged = read_backups(backup_dir)
    rows, expected = judged(schema, recs, damaged), []
    for label in schema:
        n_keys, previous, before = len(dumpref.KEYS[label[1]]), None, {}
        for dump in sorted({d for d, _ in listed}):
            now = {}
            for (d, name), kept in sorted(rows.items()):
                if d == dump and dumpref.route(name) == (label[1], label[0], label[2]):
                    now |= {row[:n_keys]: comparable(row) for _, row in sorted(kept, key=lambda r: r[0]) if row}
            both = now.keys() & before.keys()
            changed = sum(now[k] != before[k] for k in both)
            expected.append((dump, previous, *label, len(now) - len(both), len(before) - len(both), changed, len(both) - changed))
            previous, before = dump, now
    assert_same(expected, [tuple(r) for r in jobs.backup_changes(spark, backup_dir).collect()])


SCHEMA = [("s", "tag", "a", 0, "_vertexId", "bigint", True), ("s", "tag", "a", 1, "x", "double", False), ("s", "tag", "a", 2, "t", "string", False)]


def invented(spark, *dumps):
    """Backups from made-up file texts, the catalog of their label, and the list of their files."""
    lines = [(f"b{i}", "tag__s__a.csv", n + 1, ",", l) for i, text in enumerate(dumps) for n, l in enumerate(text.split("\n")) if text]
    files = spark.createDataFrame([(f"b{i}", "tag__s__a.csv") for i in range(len(dumps))], "dump_id string, file_name string")
    catalog = Catalog.from_table(spark.createDataFrame(SCHEMA, "space string, kind string, label string, position int, column_name string, data_type string, is_key boolean"))
    return files, spark.createDataFrame(lines, "dump_id string, file_name string, line_no bigint, delimiter string, line string"), catalog
