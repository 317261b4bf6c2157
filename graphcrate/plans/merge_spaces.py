"""Several spaces of a graph merged into one, with edges that link them.

Vertex ids become text, ``<space>:<id>``, so that ids of different spaces never
meet, and edges follow their vertices. A link is a new edge label made from a
property that holds an id of another label, such as the owner of an account.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphcrate.functions.ordering import col
from graphcrate.graph import DST_ID, EDGE, RANK, SRC_ID, TAG, VERTEX_ID, Catalog, Graph, LabelRef, check_columns
from graphcrate.operators.upsert import UPDATED_AT, dedupe
from graphcrate.plans.common import commit_parquet, in_load_order


def _renamed(space: str, value: Column) -> Column:
    return F.concat(F.lit(f"{space}:"), value.cast("string"))


def merge_spaces(graph: Graph, space: str, out: str, links: Mapping[str, tuple[LabelRef, str, str]], order_by: str = UPDATED_AT) -> Graph:
    """Write all labels that have a table as labels of the new ``space`` to ``out``, one row per key; returns that graph.

    ``links`` names new edge labels: ``{"owns": (account, "owner", "social")}`` leads from the vertex of space
    ``social`` that the property ``owner`` names to the account, with rank 0, where the property isn't null.
    Two labels of one kind and name can't be merged. The source is only read.
    """
    spark = graph.spark
    source = {LabelRef(space, ref.kind, ref.label): ref for ref in graph}
    new = [LabelRef(space, EDGE, name) for name in links]
    if len(source) < len(graph) or set(new) & set(source):
        raise ValueError("labels of the same kind and name can't be merged into one space")

    def move(target: LabelRef) -> None:
        ref = source[target]
        ids = {k: _renamed(ref.space, col(k)) for k in ref.keys if k != RANK}
        commit_parquet(dedupe(graph.ordered(ref), order_by, ref.keys).withColumns(ids), f"{out}/{target.dir_name}")

    def stored(ref: LabelRef) -> DataFrame:
        return spark.read.parquet(f"{out}/{ref.dir_name}")

    def link(target: LabelRef) -> None:
        ref, prop, owner_space = links[target.label]
        held = stored(LabelRef(space, TAG, ref.label)).where(col(prop).isNotNull())
        edges = held.select(_renamed(owner_space, col(prop)).alias(SRC_ID), col(VERTEX_ID).alias(DST_ID), F.lit(0).cast("bigint").alias(RANK))
        commit_parquet(edges, f"{out}/{target.dir_name}")

    in_load_order(source, move)
    in_load_order(new, link)
    tables = {ref: stored(ref) for ref in [*source, *new]}
    for ref, df in tables.items():
        check_columns(ref, df.schema)
    return Graph(spark, tables, Catalog({ref: df.schema for ref, df in tables.items()}))


def degrees(graph: Graph) -> DataFrame:
    """Every id of a one-space graph with its tag and its edges out and in, ids that are only endpoints included.

    Parallel edges each count, and a loop counts on both sides. An id with several tags shows the first by
    name. Everything is one sum per id, combined before the shuffle, so an id with most of the edges is no
    burden to any task.
    """
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def part(ref: LabelRef) -> DataFrame:
        if ref.kind == TAG:
            return graph[ref].select(col(VERTEX_ID), F.lit(ref.label).alias("tag"), none.alias("n_out"), none.alias("n_in"))
        end = lambda name, n_out, n_in: F.struct(col(name).alias(VERTEX_ID), F.lit(None).cast("string").alias("tag"), n_out.alias("n_out"), n_in.alias("n_in"))
        return graph[ref].select(F.inline(F.array(end(SRC_ID, one, none), end(DST_ID, none, one))))

    rows = reduce(DataFrame.union, [part(ref) for ref in graph])
    return rows.groupBy(VERTEX_ID).agg(F.min("tag").alias("tag"), F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"))
