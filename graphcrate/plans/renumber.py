"""Copying a space into a new one whose vertex ids are the integers 1, 2, 3 ...

Ids are numbered in code point order, so the numbers depend on the set of
ids alone. They are sorted in ranges by many tasks; only the number of ids in
each range is summed up across ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphcrate import storage
from graphcrate.functions.ordering import col
from graphcrate.graph import RANK, Graph, LabelRef
from graphcrate.operators.upsert import UPDATED_AT, dedupe
from graphcrate.plans.common import commit_parquet, in_load_order

IDS_DIR = "_ids"


def numbered(ids: DataFrame) -> DataFrame:
    """``(id, number)`` for every distinct non-null ``id``, without gaps from 1 on."""
    spark = ids.sparkSession
    path = storage.new_work_path(spark, "ids")
    ids.where("id is not null").distinct().repartitionByRange("id").sortWithinPartitions("id").select(
        "id",
        F.spark_partition_id().alias("part"),
        # The lower 33 bits count rows within a partition.
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"),
    ).write.parquet(path)
    ranges = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # One row per range: as many as there were partitions.
    return ranges.join(F.broadcast(starts), "part").select("id", (F.col("start") + F.col("place") + 1).alias("number"))


def renumber_space(graph: Graph, space: str, new_space: str, out: str, order_by: str = UPDATED_AT) -> Graph:
    """Write every label of ``space`` to ``out`` as a label of ``new_space`` with integer ids.

    Keys collapse to their latest version first. Ids that only edges mention
    are numbered too; a null id stays null. ``out/_ids`` holds old and new ids.
    """
    spark = graph.spark
    labels = [ref for ref in graph.labels() if ref.space == space]
    ends = {ref: [k for k in ref.keys if k != RANK] for ref in labels}
    ids = [graph.table(ref).select(col(k).alias("id")).distinct() for ref in labels for k in ends[ref]]
    commit_parquet(numbered(reduce(DataFrame.union, ids)), f"{out}/{IDS_DIR}")
    ids = spark.read.parquet(f"{out}/{IDS_DIR}")

    def write(ref: LabelRef) -> DataFrame:
        rows = dedupe(graph.table(ref), order_by, ref.keys)
        for key in ends[ref]:
            rows = rows.join(ids.select(F.col("id").alias(key), F.col("number").alias("__number")), key, "left")
            rows = rows.drop(key).withColumnRenamed("__number", key)
        path = f"{out}/{LabelRef(new_space, ref.kind, ref.label).dir_name}"
        commit_parquet(rows.select(*[col(c) for c in graph.table(ref).columns]), path)
        return spark.read.parquet(path)

    tables = in_load_order(labels, write)
    return Graph(spark, {LabelRef(new_space, ref.kind, ref.label): df for ref, df in tables.items()})
