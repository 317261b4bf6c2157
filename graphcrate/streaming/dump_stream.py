"""Importing dumps continuously as they arrive.

The source is a stream of dump lines (dump_id, file_name, line_no, delimiter,
line) in which every dump arrives whole, for example one Parquet file of lines
per dump dropped into a landing folder, or dump folders turned into lines
before they land. Each micro-batch is imported with the same rules as
``import_dumps`` on top of the graph the previous batch left:

* batch ``n`` writes only the labels its dumps touch, to ``<target>/v=<n>``
  (those labels, their rejects and skipped entries, and the batch's report),
  plus a manifest ``_labels.json`` naming, for every label, the version
  folder that holds its current table; untouched labels are not rewritten;
* a batch's version becomes visible only when ``<target>/v=<n>/_COMMITTED``
  exists, written last; a replayed batch after a restart finds its finished
  folders and redoes only what is missing, so nothing is loaded twice;
* the checkpoint records which input files were consumed.

``latest_version`` finds the newest committed version and ``read_version``
the graph it describes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from graphcrate import storage
from graphcrate.graph import Catalog, Graph, LabelRef
from graphcrate.plans.common import commit_parquet
from graphcrate.plans.restore import SKIPPED_DIR, import_dumps, skipped_entries
from graphcrate.sources import dumps
from graphcrate.sources.dumps import LINES_COLUMNS

COMMITTED = "_COMMITTED"
MANIFEST = "_labels.json"


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    out = []
    for name, is_dir in storage.children(spark, target):
        if is_dir and name.startswith("v=") and storage.exists(spark, f"{target}/{name}/{COMMITTED}"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return f"{target}/v={versions[-1]:012d}" if versions else None


def read_manifest(spark: SparkSession, version: str | None) -> dict[str, str]:
    """``{label folder name: path}`` of a committed version (empty for none)."""
    if version is None:
        return {}
    return json.loads(storage.read_text(spark, f"{version}/{MANIFEST}"))


def read_version(spark: SparkSession, version: str, catalog: Catalog | None = None) -> Graph:
    """The graph a committed version describes, through its manifest."""
    tables = {}
    for name, path in read_manifest(spark, version).items():
        tables[LabelRef.parse_dir_name(name)] = spark.read.parquet(path)
    return Graph(spark, tables, catalog)


def start_dump_stream(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    catalog: Catalog,
    initial: Graph | None = None,
    available_now: bool = True,
):
    """Start importing a stream of dump lines into versioned graphs under ``target``."""
    spark = lines.sparkSession

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        version = f"{target}/v={batch_id:012d}"
        if storage.exists(spark, f"{version}/{COMMITTED}"):
            return
        batch = batch.select(*LINES_COLUMNS)
        previous = [v for v in committed_versions(spark, target) if v < batch_id]
        prev_version = f"{target}/v={previous[-1]:012d}" if previous else None
        manifest = read_manifest(spark, prev_version)
        existing = read_version(spark, prev_version, catalog) if prev_version else initial
        # Labels this batch's dumps touch: one row per file, metadata only.
        files = dumps.route(dumps.entries(batch)).filter("reason IS NULL").select("kind", "space", "label")
        touched = {LabelRef(r.space, r.kind, r.label) for r in files.distinct().collect()} & set(catalog)
        if prev_version is None and initial is None:
            touched = set(catalog)
        if touched:
            base = None
            if existing is not None:
                base = Graph(spark, {r: existing[r] for r in existing if r in touched}, catalog)
            import_dumps(batch, version, Catalog({r: catalog[r] for r in touched}), base)
        else:
            commit_parquet(skipped_entries(batch, catalog), f"{version}/{SKIPPED_DIR}")
        if initial is not None and prev_version is None:
            for ref in initial:
                if ref not in touched:
                    path = f"{version}/{ref.dir_name}"
                    commit_parquet(initial[ref], path)
                    manifest[ref.dir_name] = path
        for ref in touched:
            manifest[ref.dir_name] = f"{version}/{ref.dir_name}"
        storage.write_text(spark, f"{version}/{MANIFEST}", json.dumps(manifest, sort_keys=True))
        storage.write_text(spark, f"{version}/{COMMITTED}", str(batch_id))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_dump_stream(
    lines: DataFrame,
    target: str,
    catalog: Catalog,
    checkpoint: str | None = None,
    initial: Graph | None = None,
) -> Graph | None:
    """Import everything that has arrived, then return the newest committed graph."""
    spark = lines.sparkSession
    q = start_dump_stream(lines, target, checkpoint or f"{target}/_checkpoint", catalog, initial, available_now=True)
    q.awaitTermination()
    latest = latest_version(spark, target)
    return read_version(spark, latest, catalog) if latest else None
