"""Physical plans: JVM-side evaluation, no funnelling into one partition, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphcrate import jobs
from graphcrate.sources import dumps

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.read_vertex_csv,
        jobs.conform_transfer,
        jobs.malformed_records,
        jobs.upsert_edges,
        jobs.upsert_vertices,
        jobs.duplicate_key_report,
        jobs.dangling_edge_report,
        jobs.label_inventory,
        jobs.upsert_change_summary,
    ],
)
def test_no_python_and_no_single_partition(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan
    # A single-partition exchange may only carry partial aggregates (one row per
    # task, for a global count), never rows of data.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1], plan


def test_projection_and_filter_reach_the_scan(spark, tables_dir):
    g = jobs.source_graph(spark, tables_dir)
    df = g.table(jobs.TRANSFER).filter(F.col("amount") > 100).select("_srcId", "amount")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,100" in plan
    assert "ReadSchema: struct<_srcId:bigint,amount:decimal(18,2)>" in plan


def test_latest_version_is_combined_before_the_shuffle(spark, tables_dir):
    plan = plan_of(jobs.upsert_edges(spark, tables_dir))
    assert "partial_max(" in plan


def test_lines_that_are_records_by_themselves_are_not_shuffled(spark):
    lines = spark.createDataFrame([("d", "tag__s__a.csv", 1, ",", "_vertexId")], "dump_id string, file_name string, line_no bigint, delimiter string, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables too large to send to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(dumps.records(lines, resume=True))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "LeftAnti" not in plan and "LeftOuter, BuildRight" in plan, plan
