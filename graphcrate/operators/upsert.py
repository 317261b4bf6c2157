"""Insert-or-replace of label rows, the write semantics of import and copy.

New keys are added, matching keys are replaced whole by the incoming winner
(an incoming null erases the stored value), and stored rows with other keys
stay. Expressed as ``existing LEFT ANTI JOIN winners`` plus the winners: both
sides hold one row per key, so the join has no hot key however skewed the
input was before deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphcrate.graph import KEY_COLUMNS
from graphcrate.functions.ordering import col, latest_per_key

UPDATED_AT = "updated_at"


def _keys_of(df: DataFrame) -> list[str]:
    for kind in ("edge", "tag"):
        keys = list(KEY_COLUMNS[kind])
        if all(k in df.columns for k in keys):
            return keys
    raise ValueError(f"no key columns in {df.columns}")


def dedupe(incoming: DataFrame, order_by: Sequence[str] | str | None = UPDATED_AT, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per key among incoming rows.

    The greatest ``order_by`` wins; ties are broken by the remaining columns in
    schema order (null lowest, NaN highest, strings by code point); exact
    copies are one row.
    """
    keys = list(keys) if keys else _keys_of(incoming)
    if isinstance(order_by, str):
        order_by = [order_by]
    order = [c for c in (order_by or []) if c in incoming.columns]
    return latest_per_key(incoming, keys, order)


def replace_into(existing: DataFrame | None, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key has no winner, plus every winner (already one per key).

    Columns that only the stored rows have stay, and are null in winners.
    """
    if existing is None:
        return winners
    keys = list(keys)
    kept = existing.join(winners.select(*[col(k) for k in keys]), keys, "left_anti")
    own = [c for c in existing.columns if c not in winners.columns]
    return kept.select(*[col(c) for c in [*winners.columns, *own]]).unionByName(winners, allowMissingColumns=True)


def upsert(existing: DataFrame | None, incoming: DataFrame, order_by: Sequence[str] | str | None = UPDATED_AT, keys: Sequence[str] | None = None) -> DataFrame:
    """Insert-or-replace ``incoming`` into ``existing`` (None: an empty target), whose column types hold."""
    keys = list(keys) if keys else _keys_of(incoming)
    if existing is not None:
        missing = [c for c in incoming.columns if c not in existing.columns]
        if missing:
            raise ValueError(f"incoming columns missing from the target: {missing}")
        incoming = incoming.select(*[col(c).cast(existing.schema[c].dataType).alias(c) for c in incoming.columns])
    return replace_into(existing, dedupe(incoming, order_by, keys), keys)


def upsert_vertices(existing: DataFrame | None, incoming: DataFrame, order_by: Sequence[str] | str | None = UPDATED_AT) -> DataFrame:
    return upsert(existing, incoming, order_by, KEY_COLUMNS["tag"])


def upsert_edges(existing: DataFrame | None, incoming: DataFrame, order_by: Sequence[str] | str | None = UPDATED_AT) -> DataFrame:
    return upsert(existing, incoming, order_by, KEY_COLUMNS["edge"])


def change_summary(existing: DataFrame, incoming: DataFrame, order_by: Sequence[str] | str | None = UPDATED_AT, keys: Sequence[str] | None = None) -> DataFrame:
    """What an upsert does to each key: inserted, replaced, unchanged or kept.

    Returns (outcome, n_ids). A winner is ``unchanged`` when it equals the
    stored row in every column, null equal to null and NaN equal to NaN.
    """
    keys = list(keys) if keys else _keys_of(incoming)
    winners = dedupe(incoming, order_by, keys)
    props = [c for c in incoming.columns if c not in keys]
    w = winners.select(*[col(k) for k in keys], F.struct(*[col(c) for c in props]).alias("__new"))
    e = existing.select(*[col(k) for k in keys], F.struct(*[col(c) for c in props]).alias("__old"))
    both = w.join(e, keys, "full_outer")
    outcome = (
        F.when(F.col("__old").isNull(), F.lit("inserted"))
        .when(F.col("__new").isNull(), F.lit("kept"))
        .when(F.col("__new").eqNullSafe(F.col("__old")), F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return both.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_ids"))
