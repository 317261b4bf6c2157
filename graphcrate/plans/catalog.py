"""Label schemas as tables: describing a graph, and creating empty typed label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphcrate import storage
from graphcrate.graph import Catalog, Graph
from graphcrate.plans.common import commit_parquet

CREATE_REPORT_SCHEMA = "space string, kind string, label string, n_columns int, n_rows bigint"


def label_schemas(graph: Graph) -> DataFrame:
    """One row per column of every label, from the tables' own schemas where a table exists.

    Labels without a table take their columns from the graph's catalog.
    """
    return Catalog({ref: graph.schema(ref) for ref in graph.labels()}).to_table(graph.spark)


def create_label_tables(spark: SparkSession, catalog: Catalog, root: str) -> DataFrame:
    """Create an empty typed Parquet table per label under ``root``.

    A label whose table exists with the same columns and types is left as it
    is. A different existing schema fails the job before anything is written;
    so do column names that differ only in case and properties named like key
    columns (checked when the catalog is built).
    """
    existing = {}
    for ref in catalog:
        path = f"{root}/{ref.dir_name}"
        if storage.exists(spark, path):
            found = spark.read.parquet(path).schema
            want = catalog[ref]
            same = [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in want.fields]
            if not same:
                raise ValueError(f"{ref}: existing table {found.simpleString()} differs from {want.simpleString()}")
            existing[ref] = path
    report = []
    for ref in catalog:
        path = f"{root}/{ref.dir_name}"
        if ref in existing:
            n = spark.read.parquet(path).count()
        else:
            commit_parquet(spark.createDataFrame([], catalog[ref]), path)
            n = 0
        report.append((ref.space, ref.kind, ref.label, len(catalog[ref].fields), n))
    return spark.createDataFrame(report, CREATE_REPORT_SCHEMA)
