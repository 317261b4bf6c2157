"""Choosing one version per key.

Both upsert and import keep, for every key, the single greatest version under
some ordering. That is expressed as ``max(struct(order..., rest...))`` grouped
by the key: an aggregate, so Spark combines partially on the map side before
the shuffle. A hot key (one id holding a third of all rows) therefore ships
at most one row per map task, never its whole group.

Struct comparison orders fields left to right with null lowest, NaN above
every other double, and strings by UTF-8 bytes, which is code point order.
Exact copies compare equal and collapse into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col`` and ``select``."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order``, then in the remaining columns in their order.

    The result keeps ``df``'s columns and column order.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[col(c) for c in order + rest])
    winners = df.groupBy(*[col(k) for k in keys]).agg(F.max(packed).alias("__win"))
    return winners.select(*[col(k) for k in keys], "__win.*").select(*[col(c) for c in df.columns])
