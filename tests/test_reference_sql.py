"""Jobs whose result plain SQL can state, checked against that SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from graphcrate import jobs
from rows import assert_same

TABLES = ["person", "person_replica", "follows", "account", "transfer", "label_schema", "dump_lines", "customer", "supplier", "part", "orders", "lineitem"]

CASES = {
    "scan_vertices": (jobs.scan_vertices, jobs.SCAN_PERSON_SQL),
    "scan_edges": (jobs.scan_edges, jobs.SCAN_TRANSFER_SQL),
    "as_edges_default_rank": (jobs.as_edges_default_rank, jobs.FOLLOWS_WITH_RANK_ZERO_SQL),
    "upsert_edges": (jobs.upsert_edges, jobs.LATEST_TRANSFER_PER_KEY_SQL),
    "upsert_follows": (jobs.upsert_follows, jobs.LATEST_FOLLOWS_PER_KEY_SQL),
    "upsert_account": (jobs.upsert_account, jobs.LATEST_ACCOUNT_PER_ID_SQL),
    "upsert_vertices": (jobs.upsert_vertices, jobs.PERSON_OVER_REPLICA_SQL),
    "upsert_change_summary": (jobs.upsert_change_summary, jobs.PERSON_OVER_REPLICA_OUTCOMES_SQL),
    "label_inventory": (jobs.label_inventory, jobs.LABEL_CENSUS_SQL),
    "export_graph": (jobs.export_graph, jobs.EXPORT_ROWS_PER_LABEL_SQL),
    "export_graph_plain": (jobs.export_graph_plain, jobs.EXPORT_ROWS_PER_LABEL_SQL),
    "verify_export": (jobs.verify_export, jobs.EXPORT_CHECK_SQL),
    "copy_graph": (jobs.copy_graph_job, jobs.COPY_OVER_REPLICA_SQL),
    "count_transferred": (jobs.count_transferred, jobs.TRANSFER_COUNT_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, jobs.REPEATED_KEYS_SQL),
    "dangling_edge_report": (jobs.dangling_edge_report, jobs.DANGLING_ENDPOINTS_SQL),
    "export_label_schemas": (jobs.export_label_schemas, jobs.LABEL_SCHEMA_SQL),
    "create_label_tables": (jobs.create_label_tables, jobs.EMPTY_LABEL_TABLES_SQL),
    "dump_skipped_files": (jobs.dump_skipped_files, jobs.SKIPPED_DUMP_ENTRIES_SQL),
    "write_vertex_csv": (jobs.write_vertex_csv, jobs.SCAN_PERSON_SQL),
    "write_edge_csv": (jobs.write_edge_csv, jobs.SCAN_TRANSFER_SQL),
    "upsert_transfer_stream": (jobs.upsert_transfer_stream, jobs.LATEST_TRANSFER_PER_KEY_SQL),
    "incremental_backup": (jobs.incremental_backup, jobs.MONTHLY_CHANGES_SQL),
    "merge_spaces": (jobs.merge_all_spaces, jobs.MERGED_SPACES_SQL),
    "load_warehouse_graph": (jobs.load_warehouse_graph, jobs.WAREHOUSE_GRAPH_SQL),
    "replicate_graph_stream": (jobs.replicate_graph_stream, jobs.REPLICATED_KEYS_SQL),
    "deliver_graph_resume": (jobs.deliver_graph_resume, jobs.ACKNOWLEDGED_ROWS_SQL),
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    got = job(spark, tables_dir)
    con = duck(tables_dir)
    cur = con.execute(sql)
    expected = cur.fetchall()
    assert [d[0] for d in cur.description] == got.columns
    assert_same(expected, [tuple(r) for r in got.collect()])


@pytest.mark.parametrize("name", ["upsert_edges", "upsert_follows", "upsert_vertices", "duplicate_key_report", "dangling_edge_report",
                                  "incremental_backup", "merge_spaces", "load_warehouse_graph", "replicate_graph_stream"])
def test_matches_sql_on_odd_rows(spark, name):
    from conftest import data_root

    odd = os.path.join(data_root(), "odd")
    job, sql = CASES[name]
    got = job(spark, odd)
    expected = duck(odd).execute(sql).fetchall()
    assert_same(expected, [tuple(r) for r in got.collect()])
