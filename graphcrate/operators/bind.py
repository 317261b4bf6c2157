"""Turning user tables into label tables: binding the key columns.

Key columns come first and are not repeated among the properties; the other
columns keep their order and values. Ids are not hashed or converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphcrate.graph import DST_ID, RANK, SRC_ID, VERTEX_ID
from graphcrate.functions.ordering import col


def as_vertices(df: DataFrame, id_col: str = VERTEX_ID) -> DataFrame:
    """Bind ``id_col`` as ``_vertexId``; every other column is a property."""
    rest = [c for c in df.columns if c != id_col]
    return df.select(col(id_col).alias(VERTEX_ID), *[col(c) for c in rest])


def as_edges(df: DataFrame, src: str = SRC_ID, dst: str = DST_ID, rank: str | None = RANK) -> DataFrame:
    """Bind source, destination and rank; with ``rank=None`` every edge gets rank 0.

    The rank becomes a bigint. The remaining columns are the properties; a
    ``_rank`` column that isn't bound gives way to the new one.
    """
    used = {src, dst, rank or RANK}
    rest = [c for c in df.columns if c not in used]
    rank_col = col(rank).cast("bigint") if rank else F.lit(0).cast("bigint")
    return df.select(
        col(src).alias(SRC_ID), col(dst).alias(DST_ID), rank_col.alias(RANK), *[col(c) for c in rest]
    )
