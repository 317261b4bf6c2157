"""Restoring dumps into typed label tables.

``import_dumps`` loads a lines DataFrame holding one or more dumps (see
``graphcrate.sources.dumps``) into a new graph folder ``out``:

* every entry that is not a data file is listed in ``out/_skipped`` with its
  reason, and so is every data file of a label the catalog does not know;
* each label's records are parsed, bound by header and typed; the refused
  ones, damaged ones among them, go to ``out/_rejects/<kind>__<space>__<label>``
  with file, line and reason, and ``out/_files/<kind>__<space>__<label>`` counts
  the records of each file;
* per key, the accepted record latest in (dump, file, line) wins and replaces
  any stored row with that key whole; stored rows with other keys stay;
* tag labels of a space are written before its edge labels; labels of
  ``existing`` that no dump touches are carried over.

Dumps count in ``dump_id`` order, so one pass over all dumps gives the same
tables as loading them one after another; the report still tells, per dump
and label, the records read and refused and the rows stored after that dump.

Each output folder is written to an attempt folder and renamed into place, so
a rerun after a stop skips finished labels, redoes the others, and never
stores a row or a reject twice. ``out/_inputs`` records what is being loaded:
only an import of the same records into the same columns may resume in it.

A folder that ``export_graph`` wrote describes itself, and ``import_graph``
restores it from its own record of types, delimiter and text form.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphcrate import storage
from graphcrate.functions.ordering import col, latest_per_key
from graphcrate.graph import ALL_KEY_NAMES, KEY_COLUMNS, REASON_TMP, Catalog, Graph, LabelRef, load_order
from graphcrate.operators import dumpread
from graphcrate.operators.upsert import replace_into
from graphcrate.plans.common import commit_parquet, in_load_order
from graphcrate.sinks import csv as csvsink
from graphcrate.sources import dumps

REPORT_SCHEMA = (
    "dump_id string, space string, kind string, label string, "
    "rows_read bigint, rows_rejected bigint, rows_stored bigint"
)
SKIPPED_DIR = "_skipped"
SKIPPED_SCHEMA = "dump_id string, file_name string, reason string"
REJECTS_DIR = "_rejects"
FILES_DIR = "_files"
REPORT_DIR = "_report"
SUMMARY_DIR = "_summary"
SUMMARY_SCHEMA = (
    "space string, kind string, label string, rows_before bigint, rows_read bigint, rows_rejected bigint, "
    "keys_inserted bigint, keys_replaced bigint, rows_after bigint"
)
INPUTS_FILE = "_inputs"


def skipped_entries(lines: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """Entries an import does not load: dump_id, file_name, reason.

    Reasons: ``nested``, ``not_csv``, ``bad_name``, ``unknown_kind``, and,
    when a catalog is given, ``unknown_label`` for data files of labels it lacks.
    """
    routed = dumps.route(dumps.entries(lines))
    reason = F.col("reason")
    if catalog is not None:
        known = F.lit(False)
        for ref in catalog:
            known = known | (
                (F.col("kind") == ref.kind) & (F.col("space") == ref.space) & (F.col("label") == ref.label)
            )
        reason = F.when(reason.isNull() & ~known, F.lit("unknown_label")).otherwise(reason)
    return routed.select("dump_id", "file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def untyped_catalog_of_staged(staged: DataFrame) -> tuple[Catalog, set[tuple[str, str]]]:
    """Catalog of all-string columns built from the headers of staged data files.

    A label's columns are its key columns, then the other header names in
    order of first appearance (by dump, file, position). Fields without a
    name are left out. Headers are one row per file, so only file metadata
    reaches the driver.

    Also returns the files (dump_id, file_name) that no table can take with
    the files before them: a name differs from another only in case, or is a
    key name of the other kind.
    """
    rows = staged.filter(F.col("line_no") == 1).select("dump_id", "file_name", "kind", "space", "label", "fields").collect()
    cols: dict[LabelRef, list[str]] = {}
    refused = set()
    for r in sorted(rows, key=lambda r: (r.dump_id, r.file_name)):
        ref = LabelRef(r.space, r.kind, r.label)
        names = cols.setdefault(ref, list(KEY_COLUMNS[ref.kind]))
        new = [n for n in dict.fromkeys(r.fields) if n and n not in names]
        if len({n.lower() for n in names + new}) < len(names + new) or set(new) & set(ALL_KEY_NAMES):
            refused.add((r.dump_id, r.file_name))
        else:
            names.extend(new)
    catalog = Catalog({ref: T.StructType([T.StructField(n, T.StringType()) for n in names]) for ref, names in cols.items()})
    return catalog, refused


def claim(spark: SparkSession, out: str, inputs: dict) -> None:
    """Record what ``out`` is made from; fail if it holds anything made from something else."""
    path, text = f"{out}/{INPUTS_FILE}", json.dumps(inputs, sort_keys=True)
    if storage.exists(spark, path):
        if storage.read_text(spark, path) != text:
            raise FileExistsError(f"{out} holds an import of other records or columns")
    elif not storage.is_empty_or_missing(spark, out):
        raise FileExistsError(f"import target is not empty: {out}")
    else:
        storage.write_text(spark, path, text)


def file_counts(conformed: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file with lines: data records, damaged and otherwise refused ones, and whether its header is damaged."""
    damaged = F.col(REASON_TMP) == dumpread.DAMAGED
    counts = conformed.groupBy(*dumps.FILE).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(damaged).alias("n_damaged"),
        F.count_if(F.col(REASON_TMP).isNotNull() & ~damaged).alias("n_rejected"),
    )
    return headers.select(*dumps.FILE, "bad_header").join(counts, dumps.FILE, "left").na.fill(0)


def _label_stats(conformed: DataFrame, files: DataFrame, ref: LabelRef, stored: DataFrame | None) -> DataFrame:
    """Per dump: records read, records refused, and keys stored for the first time by it.

    Keys already in ``stored`` before any dump count under dump_id null, where
    ``hit`` says how many of them some dump replaced.
    """
    keys = [col(k) for k in ref.keys]
    per_dump = files.groupBy("dump_id").agg(
        F.sum("n_records").alias("n"),
        F.sum(F.col("n_damaged") + F.col("n_rejected")).alias("rej"),
        F.lit(0).cast("bigint").alias("new"),
        F.lit(0).cast("bigint").alias("hit"),
    )
    firsts = conformed.filter(F.col(REASON_TMP).isNull()).groupBy(*keys).agg(F.min("dump_id").alias("first"))
    held = F.lit(False)
    if stored is not None:
        firsts = firsts.join(stored.select(*keys, F.lit(True).alias("held")).distinct(), list(ref.keys), "full_outer")
        held = F.col("held").isNotNull()
    new = firsts.groupBy(F.when(~held, F.col("first")).alias("dump_id")).agg(
        F.lit(0).cast("bigint").alias("n"),
        F.lit(0).cast("bigint").alias("rej"),
        F.count(F.lit(1)).alias("new"),
        F.count_if(held & F.col("first").isNotNull()).alias("hit"),
    )
    return per_dump.unionByName(new).select(
        F.lit(ref.space).alias("space"), F.lit(ref.kind).alias("kind"), F.lit(ref.label).alias("label"), "*"
    )


def import_dumps(
    lines: DataFrame,
    out: str,
    catalog: Catalog | None = None,
    existing: Graph | None = None,
) -> DataFrame:
    """Load every dump in ``lines`` into the graph folder ``out``; return the per-dump report.

    ``catalog`` gives each label's types. Without one, labels of ``existing``
    keep the columns and types they have there; other labels come from the
    dumps' headers, and all their columns stay strings. ``out/_summary`` tells
    per label what the whole import did to the rows stored before.
    """
    spark = lines.sparkSession
    run = storage.new_work_path(spark, "import")
    try:
        staged, digest = dumpread.stage_records(lines, f"{run}/records")
        refused: set[tuple[str, str]] = set()
        typed = set(catalog if catalog is not None else existing or ())
        if catalog is None:
            known = {ref: existing[ref].schema for ref in typed}
            unknown = staged
            for ref in typed:
                unknown = unknown.filter(~((F.col("kind") == ref.kind) & (F.col("space") == ref.space) & (F.col("label") == ref.label)))
            catalog, refused = untyped_catalog_of_staged(unknown)
            catalog = Catalog({**catalog, **known})
        if refused:
            bad = spark.createDataFrame(sorted(refused), "dump_id string, file_name string")
            staged = staged.join(bad, dumps.FILE, "left_anti")
        claim(spark, out, {"records": digest, "columns": {ref.dir_name: catalog[ref].simpleString() for ref in catalog}})
        # One row per file: metadata, bounded by the number of files.
        files = dumps.route(dumps.entries(lines)).select("dump_id", "file_name", "kind", "space", "label", "reason").collect()
        dump_ids = sorted({r.dump_id for r in files})
        skipped = [
            (r.dump_id, r.file_name, r.reason or ("bad_header" if (r.dump_id, r.file_name) in refused else "unknown_label"))
            for r in files
            if r.reason is not None or (r.dump_id, r.file_name) in refused or LabelRef(r.space, r.kind, r.label) not in catalog
        ]
        commit_parquet(spark.createDataFrame(skipped, SKIPPED_SCHEMA).coalesce(1), f"{out}/{SKIPPED_DIR}")

        def load(ref: LabelRef) -> DataFrame:
            schema = catalog[ref]
            keys = list(ref.keys)
            # Typed once; refused records, winners and counts all read it back.
            typed_path = f"{run}/typed/{ref.dir_name}"
            recs = dumpread.staged_label(staged, ref)
            dumpread.conform_records(recs, ref, schema, ref not in typed).write.parquet(typed_path)
            conformed = spark.read.parquet(typed_path)
            commit_parquet(dumpread.rejected(conformed), f"{out}/{REJECTS_DIR}/{ref.dir_name}")
            commit_parquet(file_counts(conformed, dumps.headers(recs)), f"{out}/{FILES_DIR}/{ref.dir_name}")
            stored = None
            if existing is not None and ref in existing:
                own = [c for c in existing[ref].columns if c not in schema.fieldNames()]
                stored = existing[ref].select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *[col(c) for c in own])
            acc = dumpread.accepted(conformed, schema)
            winners = latest_per_key(acc, keys, dumpread.META).select(*[col(n) for n in schema.fieldNames()])
            commit_parquet(replace_into(stored, winners, keys), f"{out}/{ref.dir_name}")
            return _label_stats(conformed, spark.read.parquet(f"{out}/{FILES_DIR}/{ref.dir_name}"), ref, stored)

        stats = list(in_load_order(catalog, load).values())
        if existing is not None:
            for ref in existing:
                if ref not in catalog:
                    commit_parquet(existing[ref], f"{out}/{ref.dir_name}")

        totals: dict[tuple, list] = {}
        if stats:
            all_stats = stats[0]
            for s_ in stats[1:]:
                all_stats = all_stats.unionByName(s_)
            for r in all_stats.groupBy("space", "kind", "label", "dump_id").agg(
                F.sum("n").alias("n"), F.sum("rej").alias("rej"), F.sum("new").alias("new"), F.sum("hit").alias("hit")
            ).collect():
                totals[(r.space, r.kind, r.label, r.dump_id)] = [r.n, r.rej, r.new, r.hit]
        report: list[tuple] = []
        summary: list[tuple] = []
        for ref in catalog:
            name = (ref.space, ref.kind, ref.label)
            _, _, before, hit = totals.get((*name, None), [0, 0, 0, 0])
            total, read, rejected = before, 0, 0
            for d in dump_ids:
                n, rej, new, _ = totals.get((*name, d), [0, 0, 0, 0])
                total, read, rejected = total + new, read + n, rejected + rej
                report.append((d, *name, n, rej, total))
            summary.append((*name, before, read, rejected, total - before, hit, total))
    finally:
        if storage.exists(spark, run):
            storage.delete(spark, run)
    commit_parquet(spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1), f"{out}/{SUMMARY_DIR}")
    result = spark.createDataFrame(report, REPORT_SCHEMA)
    commit_parquet(result.coalesce(1), f"{out}/{REPORT_DIR}")
    return spark.read.parquet(f"{out}/{REPORT_DIR}")


def restore_export(spark: SparkSession, dump: str, out: str, existing: Graph | None = None) -> tuple[DataFrame, list[LabelRef]]:
    """A dump that ``export_graph`` wrote, copied over ``existing`` into ``out``: the copy's report and the labels refused.

    A label is refused, and nothing of it stored, if its rows aren't those that
    the export recorded: some are lost, come more often or hold another value.
    Order and files don't matter. Every label is read once to tell, before any
    is stored. Dumps without such a record are taken as they are.
    """
    from graphcrate.plans import copy, export

    catalog, sep, _ = export.read_schema(spark, dump)

    def proven(ref: LabelRef) -> bool:
        path, proof = f"{dump}/{ref.dir_name}", export.read_proof(spark, dump, ref)
        if not storage.exists(spark, path):
            return False
        return proof is None or export.rows_of(csvsink.read_label_csv(spark, path, catalog[ref], sep, strict=False)) == proof

    proofs = in_load_order(catalog, proven)
    refused = [ref for ref in catalog if not proofs[ref]]
    graph = export.read_export(spark, dump, [ref for ref in catalog if proofs[ref]])
    claim(spark, out, {"export": dump.rstrip("/"), "columns": {ref.dir_name: catalog[ref].simpleString() for ref in catalog}})
    return copy.copy_graph(graph, existing or Graph(spark, {}), out), refused


def _restore_whole(spark: SparkSession, dump: str, out: str, existing: Graph | None) -> DataFrame:
    """``restore_export`` with the report of ``import_dumps``; fails by name for refused labels, once the others are stored."""
    report, refused = restore_export(spark, dump, out, existing)
    if refused:
        raise ValueError(f"{dump}: rows lost, repeated or altered since the export in {', '.join(r.dir_name for r in refused)}")
    name = F.lit(dump.rstrip("/").rsplit("/", 1)[-1]).alias("dump_id")
    return report.select(name, "space", "kind", "label", "rows_read", F.lit(0).cast("bigint").alias("rows_rejected"), "rows_stored")


def _label_of_file(path: str) -> LabelRef:
    """The label that a single data file routes to by its own name; fails if it routes to none."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    ref = LabelRef.parse_dir_name(name[:-4]) if name.endswith(".csv") else None
    if ref is None:
        raise ValueError(f"not a data file name: {name}")
    return ref


def import_single_files(spark: SparkSession, files: dict[str, str], out: str, catalog: Catalog) -> DataFrame:
    """Load dump files given by their own paths, each alone into an empty target, all in one pass; report each file.

    ``files`` maps each path to its delimiter. The rules are those of
    ``import_dumps`` for one file. A file's typed rows are in
    ``out/<label>/dump_id=<folder of the file>``, its refused records in
    ``out/_rejects/<label>/dump_id=<folder>``. Nothing is loaded if a path is
    missing or a name doesn't route. Returns dump_id, file_name, space, kind,
    label, rows_read, rows_rejected and rows_stored, which are 0 for labels
    that the catalog doesn't know.
    """
    labels = {tuple(path.rsplit("/", 2)[-2:]): _label_of_file(path) for path in files}
    if len(labels) < len(files):
        raise ValueError("two of the files have the same name and folder name")
    by_sep: dict[str, list[str]] = {}
    for path, sep in files.items():
        by_sep.setdefault(sep, []).append(path)
    lines = reduce(DataFrame.unionByName, [dumps.read_single_files(spark, paths, sep) for sep, paths in by_sep.items()])
    run = storage.new_work_path(spark, "single")
    staged, digest = dumpread.stage_records(lines, f"{run}/records")
    claim(spark, out, {"single": digest, "columns": {ref.dir_name: catalog[ref].simpleString() for ref in catalog}})

    def load(ref: LabelRef) -> DataFrame:
        schema, keys, recs = catalog[ref], ["dump_id", *ref.keys], dumpread.staged_label(staged, ref)
        dumpread.conform_records(recs, ref, schema).write.parquet(f"{run}/typed/{ref.dir_name}")
        conformed = spark.read.parquet(f"{run}/typed/{ref.dir_name}")
        commit_parquet(dumpread.rejected(conformed).repartitionByRange("dump_id", "line_no"), f"{out}/{REJECTS_DIR}/{ref.dir_name}", "dump_id")
        winners = latest_per_key(dumpread.accepted(conformed, schema), keys, dumpread.META).drop(*dumpread.META[1:])
        # By range, a file's rows lie in few tasks and a large file's rows in several.
        commit_parquet(winners.repartitionByRange(*[col(k) for k in keys]), f"{out}/{ref.dir_name}", "dump_id")
        commit_parquet(file_counts(conformed, dumps.headers(recs)), f"{out}/{FILES_DIR}/{ref.dir_name}")
        stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("dump_id", T.StringType())])).parquet(f"{out}/{ref.dir_name}")
        return spark.read.parquet(f"{out}/{FILES_DIR}/{ref.dir_name}").join(stored.groupBy("dump_id").agg(F.count(F.lit(1)).alias("n_stored")), "dump_id", "left")

    try:
        counts = reduce(DataFrame.unionByName, in_load_order(catalog, load).values())
    finally:
        storage.delete(spark, run)
    names = [(*file, ref.space, ref.kind, ref.label) for file, ref in labels.items()]
    listed = spark.createDataFrame(names, "dump_id string, file_name string, space string, kind string, label string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return listed.join(counts, dumps.FILE, "left").select(
        *listed.columns,
        count(F.col("n_records")).alias("rows_read"),
        count(F.col("n_damaged") + F.col("n_rejected")).alias("rows_rejected"),
        count(F.col("n_stored")).alias("rows_stored"),
    )


def import_graph(
    spark: SparkSession,
    dump_paths: Sequence[str] | str,
    out: str,
    sep: str | None = ",",
    catalog: Catalog | None = None,
    existing: Graph | None = None,
) -> DataFrame:
    """Load dump folders (or single dump files) into ``out``; later paths win over earlier ones.

    Fails when a path does not exist. A single file must route by its own
    name (``<kind>__<space>__<label>.csv``). With ``sep=None`` each dump's
    delimiter is found from its headers; a dump that fits none, or several, is refused.

    A folder that ``export_graph`` wrote is restored from what it records:
    ``sep`` and ``catalog`` are not used, and records with the same key collapse
    to the latest version, as when a graph is copied. It fails for labels whose
    rows aren't those exported (see ``restore_export``).
    Such a folder is imported on its own.
    """
    from graphcrate.plans import export

    if isinstance(dump_paths, str):
        dump_paths = [dump_paths]
    own = [p for p in dump_paths if storage.exists(spark, f"{p}/{export.SCHEMA_DIR}")]
    if own:
        if len(dump_paths) > 1:
            raise ValueError(f"{own[0]} describes itself: import it on its own, over the others as existing")
        return _restore_whole(spark, own[0], out, existing)
    parts = []
    for i, p in enumerate(dump_paths):
        if not storage.exists(spark, p):
            raise FileNotFoundError(f"dump path does not exist: {p}")
        if not storage.is_dir(spark, p):
            _label_of_file(p)
        lines = dumps.read_dump_files(spark, p, sep or dumps.DELIMITERS[0], dump_id=f"{i:06d}")
        if sep is None:
            found = dumps.detect_delimiters(lines).first()
            if found is None or found.delimiter is None:
                raise ValueError(f"the delimiter of {p} can't be told from its headers")
            lines = lines.withColumn("delimiter", F.lit(found.delimiter))
        parts.append(lines)
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return import_dumps(lines, out, catalog, existing)


def read_graph(spark: SparkSession, root: str, catalog: Catalog | None = None) -> Graph:
    """A graph folder: one Parquet dataset per ``<kind>__<space>__<label>`` folder."""
    tables = {}
    for name, is_dir in storage.children(spark, root):
        ref = LabelRef.parse_dir_name(name) if is_dir else None
        if ref is not None:
            tables[ref] = spark.read.parquet(f"{root}/{name}")
    return Graph(spark, tables, catalog)


def all_labels(*graphs: Graph) -> list[LabelRef]:
    return load_order([ref for g in graphs for ref in g.labels()])
