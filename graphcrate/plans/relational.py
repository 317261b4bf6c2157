"""Relational tables loaded into a graph space: rows become vertices, foreign keys become edges.

Vertex ids are text, ``<tag>:<key>``, so ids from different tables never
coincide. A row with a null in a label's key is refused for that label only
and stored with the others of its label. Vertices are written before edges.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphcrate.functions.ordering import col, latest_per_key
from graphcrate.graph import DST_ID, EDGE, RANK, SRC_ID, TAG, VERTEX_ID, LabelRef, check_columns
from graphcrate.operators.census import dangling_edges
from graphcrate.plans.common import commit_parquet, in_load_order
from graphcrate.plans.restore import REJECTS_DIR

REPORT_SCHEMA = "space string, kind string, label string, rows_read bigint, rows_rejected bigint, rows_stored bigint, n_dangling bigint"


@dataclass(frozen=True)
class Vertices:
    """One vertex for each value of ``key``; the other columns are its properties."""

    table: DataFrame
    key: str


@dataclass(frozen=True)
class Edges:
    """Edges from ``source`` to ``target``, each a tag and the column that holds its key.

    ``rank`` names the column that tells parallel edges apart; without one, the rank is 0. With ``properties``,
    the columns that aren't keys become properties, and of rows with one key the greatest ``order_by`` stays.
    """

    table: DataFrame
    source: tuple[str, str]
    target: tuple[str, str]
    rank: str | None = None
    properties: bool = False
    order_by: str | None = None


def _vertex_id(tag: str, key: str) -> Column:
    return F.concat(F.lit(f"{tag}:"), col(key).cast("string"))


def _bound(rule: Vertices | Edges, label: str) -> DataFrame:
    """The rows that have a key, with the label's key columns first."""
    if isinstance(rule, Vertices):
        keys, used = [_vertex_id(label, rule.key).alias(VERTEX_ID)], {rule.key}
    else:
        rank = col(rule.rank).cast("bigint") if rule.rank else F.lit(0).cast("bigint")
        keys = [_vertex_id(*rule.source).alias(SRC_ID), _vertex_id(*rule.target).alias(DST_ID), rank.alias(RANK)]
        used = {rule.source[1], rule.target[1], rule.rank} if rule.properties else set(rule.table.columns)
    return rule.table.where(_has_key(rule)).select(*keys, *[col(c) for c in rule.table.columns if c not in used])


def _has_key(rule: Vertices | Edges) -> Column:
    """Whether a table's row has all parts of the label's key."""
    if isinstance(rule, Vertices):
        return col(rule.key).isNotNull()
    has_ends = col(rule.source[1]).isNotNull() & col(rule.target[1]).isNotNull()
    return has_ends & col(rule.rank).isNotNull() if rule.rank else has_ends


def load_tables(space: str, tags: Mapping[str, Vertices], edges: Mapping[str, Edges], out: str) -> DataFrame:
    """Write one typed table for each label to ``out``, and refused rows to ``out/_rejects``; report rows per label.

    ``n_dangling`` counts stored edges with an endpoint that isn't a stored vertex. They are kept.
    """
    rules = {LabelRef(space, TAG, name): rule for name, rule in tags.items()} | {LabelRef(space, EDGE, name): rule for name, rule in edges.items()}
    spark = next(iter(rules.values())).table.sparkSession

    def stored(ref: LabelRef) -> DataFrame:
        return spark.read.parquet(f"{out}/{ref.dir_name}")

    def load(ref: LabelRef) -> tuple[int, int, int, int]:
        rule = rules[ref]
        rows = _bound(rule, ref.label)
        check_columns(ref, rows.schema)
        order = [rule.order_by] if isinstance(rule, Edges) and rule.order_by else []
        commit_parquet(latest_per_key(rows, ref.keys, order), f"{out}/{ref.dir_name}")
        # The whole source row, so that it can be mended and loaded again.
        commit_parquet(rule.table.where(~_has_key(rule)), f"{out}/{REJECTS_DIR}/{ref.dir_name}")
        n_dangling = 0
        if ref.kind == EDGE:
            ends = [stored(LabelRef(space, TAG, tag)).select(VERTEX_ID) for tag in sorted({rule.source[0], rule.target[0]})]
            vertices = ends[0].union(ends[1]) if len(ends) > 1 else ends[0]
            n_dangling = dangling_edges(stored(ref), vertices, space, ref.label).first().n_dangling_any
        return rule.table.count(), spark.read.parquet(f"{out}/{REJECTS_DIR}/{ref.dir_name}").count(), stored(ref).count(), n_dangling

    counts = in_load_order(rules, load)
    return spark.createDataFrame([(ref.space, ref.kind, ref.label, *counts[ref]) for ref in rules], REPORT_SCHEMA)
