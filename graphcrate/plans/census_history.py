"""A census of every column, kept current from dump to dump.

Each dump is counted once. Rows and filled values are exact; distinct values
are kept as sketches of fixed size, which can be merged, so the census after
a dump needs that dump's records and the sketches stored before it, but no
earlier record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphcrate import storage
from graphcrate.functions.ordering import col
from graphcrate.graph import Catalog, LabelRef
from graphcrate.operators import dumpread
from graphcrate.plans.common import commit_parquet

COLUMN = ["space", "kind", "label", "position", "column_name"]
#: Sketches have 2^14 registers: estimates are off by 0.8 %, as a standard deviation.
SKETCH_BITS = 14


def _value(name: str, kind: T.DataType) -> Column:
    """A value as text that is equal exactly for equal values. Sketches pass over empty text, so one letter goes first."""
    value = col(name) + F.lit(0.0) if isinstance(kind, (T.DoubleType, T.FloatType)) else col(name)
    return F.concat(F.lit("v"), value.cast("string"))


def _count(staged: DataFrame, ref: LabelRef, schema: T.StructType) -> DataFrame:
    """Accepted records, filled values and a sketch of the values, per dump and column of one label."""
    accepted = dumpread.accepted(dumpread.conform_records(dumpread.staged_label(staged, ref), ref, schema), schema)
    columns = [
        F.struct(
            F.lit(i).alias("position"),
            F.count(col(f.name)).alias("n_filled"),
            F.hll_sketch_agg(_value(f.name, f.dataType), SKETCH_BITS).alias("sketch"),
        )
        for i, f in enumerate(schema.fields)
    ]
    counts = accepted.groupBy("dump_id").agg(F.count(F.lit(1)).alias("n_records"), F.array(*columns).alias("columns"))
    names = [F.lit(v).alias(n) for n, v in (("space", ref.space), ("kind", ref.kind), ("label", ref.label))]
    return counts.select("dump_id", *names, "n_records", F.explode("columns").alias("c")).select("dump_id", *COLUMN[:3], "c.position", "n_records", "c.n_filled", "c.sketch")


def update_census(lines: DataFrame, store: str, catalog: Catalog) -> DataFrame:
    """Count the dumps in ``lines`` that ``store`` doesn't know yet; return the census after each dump so far.

    Dumps count in ``dump_id`` order, so a new one must come after those
    stored; one that is there already changes nothing. However many are new,
    they are read in one pass and each gets its own census. Returns dump_id, space,
    kind, label, position, column_name, n_records, n_filled and
    n_distinct_estimate, all for the accepted records of this and all earlier dumps.
    """
    spark = lines.sparkSession
    known, before = [], None
    if storage.children(spark, store):
        stored = spark.read.parquet(f"{store}/*")
        # One id for each dump.
        known = sorted(r.dump_id for r in stored.select("dump_id").distinct().collect())
        before = stored.where(F.col("dump_id") == known[-1])
    fresh = lines.where(~F.col("dump_id").isin(known)) if known else lines
    ids = sorted(r.dump_id for r in fresh.select("dump_id").distinct().collect())
    if ids and known and ids[0] < known[-1]:
        raise ValueError(f"dump {ids[0]} comes before {known[-1]}, which is already counted")
    if ids:
        run = storage.new_work_path(spark, "census")
        staged, _ = dumpread.stage_records(fresh, run)
        counts = reduce(DataFrame.unionByName, [_count(staged, ref, catalog[ref]) for ref in catalog])
        columns = catalog.to_table(spark).select(*COLUMN)
        every = spark.createDataFrame([(i,) for i in ids], "dump_id string").crossJoin(F.broadcast(columns))
        rows = every.join(counts, ["dump_id", *COLUMN[:4]], "left")
        rows = rows if before is None else rows.unionByName(before)
        so_far = Window.partitionBy(*COLUMN[:4]).orderBy("dump_id")
        total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
        merged = rows.select("dump_id", *COLUMN, total("n_records"), total("n_filled"), F.hll_union_agg("sketch").over(so_far).alias("sketch"))
        commit_parquet(merged.where(F.col("dump_id") >= ids[0]), f"{store}/{ids[0]}")
        storage.delete(spark, run)
    estimate = F.when(F.col("n_filled") > 0, F.hll_sketch_estimate("sketch")).otherwise(0).cast("double")
    return spark.read.parquet(f"{store}/*").select("dump_id", *COLUMN, "n_records", "n_filled", estimate.alias("n_distinct_estimate"))
