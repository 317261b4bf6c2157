"""A standby graph brought from backup to backup, against a plain Python version and on invented backups."""

from __future__ import annotations

import pytest

import dumpref
from graphcrate import jobs
from rows import assert_same
from test_backups import backup_dir, comparable, invented, read_backups  # the fixture is used by name

__all__ = ["backup_dir"]


def test_each_backup_changes_what_differs_and_deletes_what_is_surely_gone(spark, backup_dir):
    listed, schema, recs, damaged = read_backups(backup_dir)
    expected = []
    for label, columns in schema.items():
        keys, types, graph = dumpref.KEYS[label[1]], dict(columns), {}
        n_keys, names = len(keys), [c for c, _ in columns]
        for dump in sorted({d for d, _ in listed}):
            files = sorted(f for d, f in listed if d == dump and dumpref.route(f) == (label[1], label[0], label[2]))
            sure = bool(files) and all((dump, f) in recs and not damaged[dump, f] and set(recs[dump, f][0][1]) <= set(names) for f in files)
            mine = {key: r for key, r in recs.items() if key[0] == dump and key[1] in files}
            now, held = {}, set()
            for d, f, line, reason, row in dumpref.conform(mine, schema, label):
                if line in damaged[d, f]:
                    continue
                if reason is None:
                    now[row[:n_keys]] = comparable(row)
                elif reason == "bad_value":
                    header, fields = mine[d, f][0][1], dict(mine[d, f])[line]
                    key = [dumpref.convert(fields[header.index(k)], types[k]) for k in keys]
                    held |= {tuple(v for _, v in key)} if all(ok for ok, _ in key) else set()
            gone = graph.keys() - now.keys()
            kept = {k for k in gone if not sure or k in held}
            same = sum(graph[k] == now[k] for k in now.keys() & graph.keys())
            counts = (len(now.keys() - graph.keys()), len(now.keys() & graph.keys()) - same, len(gone - kept), len(kept), same)
            graph = {k: graph[k] for k in kept} | now
            expected.append((dump, *label, *counts, len(graph)))
    assert any(r[6] for r in expected) and any(r[7] for r in expected)
    assert_same(expected, [tuple(r) for r in jobs.roll_forward_graph(spark, backup_dir).collect()])
