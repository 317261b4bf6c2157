"""Backups of what changed in each month, and the graph restored from their chain.

An increment is a dump like those of ``export_graph``, with its own schemas
and proofs. It holds one row for each key that has a version in its month: the
latest of that month. ``back_up`` writes all months that the chain lacks, in
one pass for each label. ``_chain`` lists the increments and is replaced last,
so what a stopped run leaves isn't part of the chain.

Taken in order, each increment replaces rows of the same keys whole. A key's
final row is therefore that of its last increment, and a key is new in its
first one. ``restore_chain`` finds both with one aggregate for each label
instead of a rewrite for each month.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphcrate import storage
from graphcrate.functions.digest import DIGEST, rows_digest
from graphcrate.functions.ordering import col, latest_per_key
from graphcrate.graph import Catalog, Graph, LabelRef
from graphcrate.operators.upsert import UPDATED_AT
from graphcrate.plans import export, restore
from graphcrate.plans.common import commit_parquet, in_load_order
from graphcrate.sinks import csv as csvsink

CHAIN_FILE = "_chain"
MONTH = "__month"
#: The month of rows without a time, before all others.
NO_TIME = "0001-01-01"
REPORT_SCHEMA = (
    "month date, space string, kind string, label string, rows_read bigint, rows_written bigint, "
    "n_new bigint, n_replaced bigint, rows_after bigint"
)


def _month(time: Column) -> Column:
    return F.coalesce(F.trunc(time.cast("date"), "month").cast("string"), F.lit(NO_TIME))


def _digests(rows: DataFrame, names: list[str]) -> dict[str, dict]:
    """Digest of each month's rows."""
    found = rows.groupBy(MONTH).agg(*rows_digest(rows, names)).collect()
    return {r[MONTH]: {name: int(r[name]) for name in DIGEST} for r in found}


def read_chain(spark: SparkSession, dest: str) -> dict | None:
    """What the chain in ``dest`` records: ``delimiter``, ``columns`` of each label, and ``increments`` by month."""
    path = f"{dest}/{CHAIN_FILE}"
    return json.loads(storage.read_text(spark, path)) if storage.exists(spark, path) else None


def back_up(graph: Graph, dest: str, sep: str = ",", order_by: str = UPDATED_AT) -> list[str]:
    """Add an increment to the chain in ``dest`` for each month after its last one; returns the new months.

    A month is that of ``order_by``, which every label must have. Run it once a month is over: versions that
    arrive later with a time in a month already backed up aren't looked at again. A graph whose columns
    aren't those of the chain is refused and needs a new chain.
    """
    spark = graph.spark
    catalog = Catalog({ref: graph.ordered(ref).schema for ref in graph.labels()})
    timeless = [str(ref) for ref in graph if order_by not in catalog[ref].fieldNames()]
    if timeless:
        raise ValueError(f"labels without a column {order_by!r}: {timeless}")
    columns = {ref.dir_name: json.loads(catalog[ref].json()) for ref in catalog}
    chain = read_chain(spark, dest) or {"delimiter": sep, "columns": columns, "increments": {}}
    if (chain["columns"], chain["delimiter"]) != (columns, sep):
        raise ValueError(f"{dest} holds increments with other columns or another delimiter")
    last = max(chain["increments"], default="")
    run, staging = f"run-{uuid.uuid4().hex[:12]}", storage.new_work_path(spark, "increments")

    def dump(ref: LabelRef) -> tuple[dict, dict]:
        """Rows read and digest of the rows written, by month."""
        if ref not in graph:
            return {}, {}
        rows = graph.ordered(ref).withColumn(MONTH, _month(col(order_by))).where(F.col(MONTH) > last)
        read = {r[MONTH]: r["count"] for r in rows.groupBy(MONTH).count().collect()}
        if not read:
            return {}, {}
        # Rebalancing gives each month few files, and a month with most of the rows many tasks.
        winners = latest_per_key(rows, [*ref.keys, MONTH], [order_by]).hint("rebalance", MONTH)
        winners.write.partitionBy(MONTH).parquet(f"{staging}/{ref.dir_name}")
        winners = spark.read.schema(rows.schema).parquet(f"{staging}/{ref.dir_name}")
        parts = f"{dest}/{run}/_parts/{ref.dir_name}"
        csvsink.write_label_csv(winners, parts, sep, folder_by=MONTH)
        for month in read:
            storage.rename(spark, f"{parts}/{MONTH}={month}", f"{dest}/{run}/{month}/{ref.dir_name}")
        return read, _digests(winners, catalog[ref].fieldNames())

    written = in_load_order(catalog, dump)
    months = sorted({month for read, _ in written.values() for month in read})
    # Written once and copied to every increment.
    export.write_schema(spark, catalog, staging, sep, csvsink.LOSSLESS)
    schemas = f"{staging}/{export.SCHEMA_DIR}"
    schema_files = {name: storage.read_text(spark, f"{schemas}/{name}") for name, _ in storage.children(spark, schemas) if name.endswith(".json")}
    for month in months:
        path = f"{dest}/{run}/{month}"
        for ref in catalog:
            proof = written[ref][1].get(month)
            if proof is None:
                csvsink.write_empty_label(spark, f"{path}/{ref.dir_name}", catalog[ref].fieldNames(), sep)
            storage.write_text(spark, f"{path}/{export.PROOFS_DIR}/{ref.dir_name}", json.dumps(proof or dict.fromkeys(DIGEST, 0)))
        for name, text in schema_files.items():
            storage.write_text(spark, f"{path}/{export.SCHEMA_DIR}/{name}", text)
        read = {ref.dir_name: written[ref][0][month] for ref in catalog if month in written[ref][0]}
        chain["increments"][month] = {"path": f"{run}/{month}", "rows_read": read}
    storage.write_text(spark, f"{staging}/{CHAIN_FILE}", json.dumps(chain))
    storage.replace(spark, f"{staging}/{CHAIN_FILE}", f"{dest}/{CHAIN_FILE}")
    storage.delete(spark, staging)
    return months


def restore_chain(spark: SparkSession, dest: str, out: str) -> DataFrame:
    """The graph after all increments in ``dest``, as typed tables in ``out``; what each increment did per label.

    Fails, naming them, if increments are missing or hold other rows than were backed up. Labels without any
    rows get empty tables and no line in the report.
    """
    chain = read_chain(spark, dest)
    if chain is None:
        raise FileNotFoundError(f"no chain of increments in {dest}")
    increments = dict(sorted(chain["increments"].items()))
    missing = [month for month, inc in increments.items() if not storage.exists(spark, f"{dest}/{inc['path']}/{export.SCHEMA_DIR}")]
    if missing:
        raise ValueError(f"{dest} lacks the increments of {missing}")
    catalog = Catalog({LabelRef.parse_dir_name(name): T.StructType.fromJson(c) for name, c in chain["columns"].items()})
    restore.claim(spark, out, {"chain": dest.rstrip("/"), "increments": list(increments)})
    staging = storage.new_work_path(spark, "chain")

    def load(ref: LabelRef) -> list[tuple]:
        schema, months = catalog[ref], [m for m, inc in increments.items() if ref.dir_name in inc["rows_read"]]
        if not months:
            commit_parquet(spark.createDataFrame([], schema), f"{out}/{ref.dir_name}")
            return []
        folders = [f"{dest}/{increments[m]['path']}/{ref.dir_name}" for m in months]
        absent = [m for m, folder in zip(months, folders) if not storage.exists(spark, folder)]
        if absent:
            raise ValueError(f"{ref.dir_name} is missing in the increments of {absent}")
        # Files lie in <month>/<label>/.
        rows = csvsink.read_label_csv(spark, folders, schema, chain["delimiter"], strict=False)
        rows = rows.withColumn(MONTH, F.element_at(F.split(F.input_file_name(), "/"), -3))
        rows.write.parquet(f"{staging}/{ref.dir_name}")
        rows = spark.read.schema(rows.schema).parquet(f"{staging}/{ref.dir_name}")
        found = _digests(rows, schema.fieldNames())
        proofs = {m: export.read_proof(spark, f"{dest}/{increments[m]['path']}", ref) for m in months}
        altered = [m for m in months if found.get(m) != proofs[m]]
        if altered:
            raise ValueError(f"{ref.dir_name} holds other rows than were backed up in the increments of {altered}")
        commit_parquet(latest_per_key(rows, ref.keys, [MONTH]).drop(MONTH), f"{out}/{ref.dir_name}")
        first = rows.groupBy(*[col(k) for k in ref.keys]).agg(F.min(MONTH).alias(MONTH)).groupBy(MONTH).count()
        new, after, report = {r[MONTH]: r["count"] for r in first.collect()}, 0, []
        for m in months:
            n_written, n_new = proofs[m]["n_rows"], new.get(m, 0)
            after += n_new
            report.append((m, ref.space, ref.kind, ref.label, increments[m]["rows_read"][ref.dir_name], n_written, n_new, n_written - n_new, after))
        return report

    reports = in_load_order(catalog, load)
    storage.delete(spark, staging)
    lines = [line for ref in catalog for line in reports[ref]]
    return spark.createDataFrame(lines, REPORT_SCHEMA.replace("month date", "month string")).withColumn("month", F.col("month").cast("date"))
