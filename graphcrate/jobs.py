"""Ready-made jobs over a folder of tables, one function ``(spark, tables_dir) -> DataFrame`` each.

The folder holds one Parquet table per name: the label catalog
``label_schema``; one table per label named like the label (``person`` is
tag ``social.person``, ``transfer`` is edge ``pay.transfer``; a label without
a table is empty); ``person_replica``, the rows of ``social.person`` already
stored in a target graph; and ``dump_lines``, raw dumps as text lines
(dump_id, file_name, line_no, delimiter, line); ``backup_lines``, successive
full backups in the same form; and ``backup_files``, the files of each backup
(dump_id, file_name, size_bytes). The trade graph is made from the relational
tables ``customer``, ``supplier``, ``part``, ``orders`` and ``lineitem``.

Jobs that write files use fresh folders under the session's shared scratch
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphcrate import storage
from graphcrate.functions.ordering import col
from graphcrate.graph import Catalog, Graph, LabelRef
from graphcrate.operators import bind, census, dumpread, upsert
from graphcrate.operators.batches import write_batches
from graphcrate.plans import catalog as catalog_plans
from graphcrate.plans import backups, export, increments, restore
from graphcrate.plans.census_history import update_census
from graphcrate.plans.common import observed_count, observed_value
from graphcrate.plans.copy import copy_graph
from graphcrate.plans.merge_spaces import degrees, merge_spaces
from graphcrate.plans.relational import Edges, Vertices, load_tables
from graphcrate.plans.renumber import renumber_space
from graphcrate.plans.roll_forward import roll_forward
from graphcrate.sinks import csv as csvsink
from graphcrate.sources import dumps

PERSON = LabelRef("social", "tag", "person")
FOLLOWS = LabelRef("social", "edge", "follows")
ACCOUNT = LabelRef("pay", "tag", "account")
TRANSFER = LabelRef("pay", "edge", "transfer")

# Each edge label's endpoints must be ids of this tag.
ENDPOINTS = {FOLLOWS: PERSON, TRANSFER: ACCOUNT}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def catalog_of(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog.from_table(table(spark, tables_dir, "label_schema"))


def source_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The graph of the catalog's labels, each backed by the table named like it, if any."""
    cat = catalog_of(spark, tables_dir)
    tables = {}
    for ref in cat:
        path = f"{tables_dir}/{ref.label}.parquet"
        if storage.exists(spark, path):
            tables[ref] = spark.read.parquet(path)
    graph = Graph(spark, tables, cat)
    return Graph(spark, {ref: graph.ordered(ref) for ref in graph}, cat)


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "dump_lines").select(*dumps.LINES_COLUMNS)


# --- dumps: listing, routing, reading -----------------------------------------


def scan_dump(spark, tables_dir):
    """Data files of every dump with their kind, space, label and record count."""
    lines = lines_of(spark, tables_dir)
    files = dumps.route(dumps.entries(lines)).filter(F.col("reason").isNull())
    recs = dumps.records(dumpread.routed_lines(lines).select(*dumps.LINES_COLUMNS), resume=True)
    counts = recs.filter(F.col("line_no") > 1).groupBy(*dumps.FILE).agg(F.count(F.lit(1)).alias("n"))
    return files.join(counts, dumps.FILE, "left").select(
        *dumps.FILE, "kind", "space", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("data_records")
    )


def dump_skipped_files(spark, tables_dir):
    """Every dump entry an import must not load, with the first reason that applies."""
    return restore.skipped_entries(lines_of(spark, tables_dir))


def dump_inventory(spark, tables_dir):
    """Per dump: delimiter, entries, data files, skipped entries, labels, header-only files, records."""
    files = scan_dump(spark, tables_dir)
    ents = dumps.route(dumps.entries(lines_of(spark, tables_dir)))
    per_dump = ents.groupBy("dump_id").agg(
        F.first("delimiter").alias("delimiter"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("reason").isNull()).alias("n_data_files"),
        F.count_if(F.col("reason").isNotNull()).alias("n_skipped"),
    )
    data = files.groupBy("dump_id").agg(
        F.count_distinct("kind", "space", "label").alias("n_labels"),
        F.count_if(F.col("data_records") == 0).alias("n_header_only"),
        F.sum("data_records").alias("n_data_records"),
    )
    return per_dump.join(data, "dump_id", "left").select(
        "dump_id",
        "delimiter",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_entries", "n_data_files", "n_skipped", "n_labels", "n_header_only", "n_data_records")
        ],
    )


def detect_dump_delimiter(spark, tables_dir):
    """The delimiter of every dump and backup, found from their headers."""
    lines = [table(spark, tables_dir, name).drop("delimiter") for name in ("dump_lines", "backup_lines")]
    return dumps.detect_delimiters(lines[0].unionByName(lines[1]))


def _text_records(spark, tables_dir, ref: LabelRef, require_keys: bool = False):
    cat = catalog_of(spark, tables_dir)
    names = cat[ref].fieldNames()
    recs = dumpread.parsed_staged(dumpread.label_lines(lines_of(spark, tables_dir), ref))
    # With require_keys, a file whose header lacks a key column contributes no rows.
    bound = dumpread.bind_records(recs, names, ref.keys if require_keys else ())
    return dumpread.well_formed(bound, names)


def read_vertex_csv(spark, tables_dir):
    """Records of the social.person files of every dump, as text under each file's own header."""
    return _text_records(spark, tables_dir, PERSON)


def read_edge_csv(spark, tables_dir):
    """Records of the pay.transfer files of every dump, as text, from files naming all three keys."""
    return _text_records(spark, tables_dir, TRANSFER, require_keys=True)


def header_check(spark, tables_dir):
    """Each routed file's header against its label's schema."""
    cat = catalog_of(spark, tables_dir)
    lines = lines_of(spark, tables_dir)
    # A quoted name may span lines, so headers are records, not first lines.
    routed = dumpread.routed_lines(lines)
    hdr = dumps.headers(dumpread.parsed(routed.select(*dumps.LINES_COLUMNS)))
    files = routed.filter(F.col("line_no") == 1).select(*dumps.FILE, "kind", "space", "label")
    cat_rows = cat.to_table(spark).groupBy("space", "kind", "label").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda s: s["column_name"]).alias(
            "cols"
        )
    )
    j = files.join(hdr, dumps.FILE).join(cat_rows, ["space", "kind", "label"], "left")
    known = F.col("cols").isNotNull()
    in_schema = F.filter("header", lambda h: F.array_contains("cols", h))
    order_ok = F.array_join(in_schema, "\u0000") == F.array_join(F.filter("cols", lambda c: F.array_contains(in_schema, c)), "\u0000")
    return j.select(
        *dumps.FILE,
        "space",
        "kind",
        "label",
        known.alias("known_label"),
        F.when(known, F.filter("cols", lambda c: ~F.array_contains("header", c))).otherwise(F.array().cast("array<string>")).alias("missing_columns"),
        F.when(known, F.filter("header", lambda h: h.isNull() | ~F.array_contains("cols", h))).otherwise(F.col("header")).alias("unknown_columns"),
        F.when(known, order_ok).otherwise(F.lit(True)).alias("same_order"),
    )


def malformed_records(spark, tables_dir):
    """Data records whose field count differs from their file's header."""
    lines = dumpread.routed_lines(lines_of(spark, tables_dir)).select(*dumps.LINES_COLUMNS)
    data = dumps.with_headers(dumpread.parsed_staged(lines))
    return data.select(
        *dumpread.META, F.size("fields").alias("n_fields"), F.size("header").alias("n_header")
    ).filter(F.col("n_fields") != F.col("n_header"))


def _conformed(spark, tables_dir, ref):
    cat = catalog_of(spark, tables_dir)
    return dumpread.accepted(dumpread.conform_label(lines_of(spark, tables_dir), ref, cat[ref]), cat[ref])


def conform_person(spark, tables_dir):
    """Dump records of social.person that convert to the label's types."""
    return _conformed(spark, tables_dir, PERSON)


def conform_account(spark, tables_dir):
    """Dump records of pay.account that convert (bigint ids, exact decimals, real dates)."""
    return _conformed(spark, tables_dir, ACCOUNT)


def conform_transfer(spark, tables_dir):
    """Dump records of pay.transfer that convert, all three key columns required."""
    return _conformed(spark, tables_dir, TRANSFER)


def conform_follows(spark, tables_dir):
    """Dump records of social.follows that convert, with text endpoints."""
    return _conformed(spark, tables_dir, FOLLOWS)


def reject_report(spark, tables_dir):
    """Per dump, label and reason, how many dump records an import refuses."""
    cat = catalog_of(spark, tables_dir)
    staged, _ = dumpread.stage_records(lines_of(spark, tables_dir), storage.new_work_path(spark, "records"))
    parts = []
    for ref in cat:
        c = dumpread.rejected(dumpread.conform_records(dumpread.staged_label(staged, ref), ref, cat[ref]))
        parts.append(
            c.groupBy("dump_id", "reason")
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select("dump_id", F.lit(ref.space).alias("space"), F.lit(ref.kind).alias("kind"), F.lit(ref.label).alias("label"), "reason", "n_records")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- label tables --------------------------------------------------------------


def scan_vertices(spark, tables_dir):
    """Every vertex of tag social.person: id, then properties in schema order."""
    return source_graph(spark, tables_dir).table(PERSON)


def scan_edges(spark, tables_dir):
    """Every edge of type pay.transfer: source, destination, rank, then properties."""
    return source_graph(spark, tables_dir).table(TRANSFER)


def as_edges_default_rank(spark, tables_dir):
    """follows without its rank column, bound as an edge label with rank 0."""
    user = table(spark, tables_dir, "follows").drop("_rank")
    return bind.as_edges(user, "_srcId", "_dstId", rank=None)


def upsert_vertices(spark, tables_dir):
    """person upserted into a target holding person_replica."""
    g = source_graph(spark, tables_dir)
    return upsert.upsert_vertices(table(spark, tables_dir, "person_replica"), g.table(PERSON))


def upsert_edges(spark, tables_dir):
    """pay.transfer upserted into an empty target: latest version per edge key."""
    return upsert.upsert_edges(None, source_graph(spark, tables_dir).table(TRANSFER))


def upsert_follows(spark, tables_dir):
    """social.follows upserted into an empty target."""
    return upsert.upsert_edges(None, source_graph(spark, tables_dir).table(FOLLOWS))


def upsert_account(spark, tables_dir):
    """pay.account upserted into an empty target."""
    return upsert.upsert_vertices(None, source_graph(spark, tables_dir).table(ACCOUNT))


def upsert_change_summary(spark, tables_dir):
    """What upserting person into person_replica does to each id."""
    g = source_graph(spark, tables_dir)
    return upsert.change_summary(table(spark, tables_dir, "person_replica"), g.table(PERSON))


def count_transferred(spark, tables_dir):
    """pay.transfer written to a new label table, counted during that same write."""
    df, obs = observed_count(source_graph(spark, tables_dir).table(TRANSFER))
    df.write.parquet(f"{storage.new_work_path(spark, 'count')}/{TRANSFER.dir_name}")
    n = observed_value(obs)
    return spark.createDataFrame(
        [(TRANSFER.space, TRANSFER.kind, TRANSFER.label, n)],
        "space string, kind string, label string, rows_counted bigint",
    )


def label_inventory(spark, tables_dir):
    """Rows and distinct keys of every label."""
    return census.label_inventory(source_graph(spark, tables_dir))


def label_inventory_approx(spark, tables_dir):
    """Exact rows and estimated distinct keys of every label."""
    return census.label_inventory_approx(source_graph(spark, tables_dir))


def duplicate_key_report(spark, tables_dir):
    """Repeated keys and exact copies per label with a table."""
    return census.duplicate_key_report(source_graph(spark, tables_dir))


def dangling_edge_report(spark, tables_dir):
    """Edges whose endpoints have no vertex in the same space."""
    return census.dangling_edge_report(source_graph(spark, tables_dir), ENDPOINTS)


def export_label_schemas(spark, tables_dir):
    """Each label's typed schema as a table."""
    return catalog_plans.label_schemas(source_graph(spark, tables_dir))


def create_label_tables(spark, tables_dir):
    """Empty typed tables for every label of the catalog, in a new graph folder."""
    return catalog_plans.create_label_tables(spark, catalog_of(spark, tables_dir), storage.new_work_path(spark, "create"))


# --- text dumps of label tables -----------------------------------------------


def _roundtrip(spark, tables_dir, ref: LabelRef, sep: str) -> DataFrame:
    g = source_graph(spark, tables_dir)
    path = f"{storage.new_work_path(spark, 'dump')}/{ref.dir_name}"
    csvsink.write_label_csv(g.table(ref), path, sep)
    return csvsink.read_label_csv(spark, path, g.schema(ref), sep)


def write_vertex_csv(spark, tables_dir):
    """social.person written to a lossless dump folder and read back."""
    return _roundtrip(spark, tables_dir, PERSON, "|")


def write_edge_csv(spark, tables_dir):
    """pay.transfer written to a lossless dump folder and read back."""
    return _roundtrip(spark, tables_dir, TRANSFER, "\t")


def write_vertex_csv_plain(spark, tables_dir):
    """pay.account as one flat plain file; its data lines."""
    g = source_graph(spark, tables_dir)
    dest = storage.new_work_path(spark, "plain")
    path = f"{dest}/{ACCOUNT.dir_name}.csv"
    csvsink.write_plain_file(g.table(ACCOUNT), path, ",")
    lines = dumps.read_dump_files(spark, path, ",")
    return lines.filter(F.col("line_no") > 1).select("line")


def plain_roundtrip_person(spark, tables_dir):
    """social.person through the plain form and back, typed."""
    g = source_graph(spark, tables_dir)
    dest = storage.new_work_path(spark, "plain")
    path = f"{dest}/{PERSON.dir_name}.csv"
    csvsink.write_plain_file(g.table(PERSON), path, ",")
    lines = dumps.read_dump_files(spark, path, ",")
    schema = g.schema(PERSON)
    conformed = dumpread.conform_label(lines, PERSON, schema)
    return dumpread.accepted(conformed, schema).select(*[col(n) for n in schema.fieldNames()])


def export_graph(spark, tables_dir):
    """Every label dumped losslessly with its schema; rows per label."""
    return export.export_graph(source_graph(spark, tables_dir), storage.new_work_path(spark, "export"), ",").drop("rows_kept")


def export_graph_plain(spark, tables_dir):
    """Every label as one flat plain file; rows per label."""
    return export.export_graph_plain(source_graph(spark, tables_dir), storage.new_work_path(spark, "exportplain"), ",")


def verify_export(spark, tables_dir):
    """An export read back with its recorded schema and compared with its source, label by label."""
    g = source_graph(spark, tables_dir)
    dest = storage.new_work_path(spark, "verify")
    export.export_graph(g, dest, ",")
    back = export.read_export(spark, dest)
    parts = []
    for ref in g.labels():
        cmp = export.compare_tables(g.table(ref), back.table(ref))
        parts.append(cmp.select(F.lit(ref.space).alias("space"), F.lit(ref.kind).alias("kind"), F.lit(ref.label).alias("label"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- import and copy -----------------------------------------------------------


def import_graph(spark, tables_dir):
    """Every dump restored into typed label tables; per dump and label, records read, refused and rows stored."""
    return restore.import_dumps(lines_of(spark, tables_dir), storage.new_work_path(spark, "import"), catalog_of(spark, tables_dir))


def import_graph_untyped(spark, tables_dir):
    """Every dump restored with all columns as text, labels and columns taken from the headers."""
    return restore.import_dumps(lines_of(spark, tables_dir), storage.new_work_path(spark, "importtext"), None)


def _replica_target(spark, tables_dir) -> Graph:
    cat = catalog_of(spark, tables_dir)
    return Graph(spark, {PERSON: table(spark, tables_dir, "person_replica")}, cat)


def import_graph_over_target(spark, tables_dir):
    """Every dump imported over a target whose social.person holds person_replica; that label's rows."""
    out = storage.new_work_path(spark, "importover")
    restore.import_dumps(lines_of(spark, tables_dir), out, catalog_of(spark, tables_dir), _replica_target(spark, tables_dir))
    return spark.read.parquet(f"{out}/{PERSON.dir_name}")


def import_graph_rerun(spark, tables_dir):
    """The import run twice into the same folder; the finished labels' row counts."""
    out = storage.new_work_path(spark, "importrerun")
    lines = lines_of(spark, tables_dir)
    cat = catalog_of(spark, tables_dir)
    restore.import_dumps(lines, out, cat)
    restore.import_dumps(lines, out, cat)
    return census.label_inventory(restore.read_graph(spark, out, cat)).select(
        "space", "kind", "label", F.col("n_rows").alias("rows_stored")
    )


def copy_graph_job(spark, tables_dir):
    """Every label copied over a target holding person_replica as social.person."""
    return copy_graph(source_graph(spark, tables_dir), _replica_target(spark, tables_dir), storage.new_work_path(spark, "copy"))


def restore_exported_graph(spark, tables_dir):
    """An export restored into an empty target from what the dump records itself; a profile of every restored column."""
    dump, out = storage.new_work_path(spark, "export"), storage.new_work_path(spark, "restored")
    export.export_graph(source_graph(spark, tables_dir), dump, "|")
    restore.import_graph(spark, dump, out)
    return census.column_profile(restore.read_graph(spark, out))


def import_into_live_graph(spark, tables_dir):
    """Every dump imported over the stored labels, whose tables give columns and types; what that did to each label."""
    live = {ref: upsert.dedupe(table(spark, tables_dir, ref.label), keys=ref.keys) for ref in (PERSON, FOLLOWS, ACCOUNT, TRANSFER)}
    before, out = storage.new_work_path(spark, "live"), storage.new_work_path(spark, "importlive")
    for ref, rows in live.items():
        rows.write.parquet(f"{before}/{ref.dir_name}")
    target = restore.read_graph(spark, before)
    restore.import_dumps(lines_of(spark, tables_dir), out, target.catalog, target)
    return spark.read.parquet(f"{out}/{restore.SUMMARY_DIR}")


def incremental_backup(spark, tables_dir):
    """Every month's changes backed up on their own, and the graph restored from them; what each month did per label."""
    base = storage.new_work_path(spark, "monthly")
    increments.back_up(source_graph(spark, tables_dir), f"{base}/chain")
    return increments.restore_chain(spark, f"{base}/chain", f"{base}/graph")


def merge_all_spaces(spark, tables_dir):
    """All people and accounts in one space, accounts linked to their owners; each id's tag and number of edges."""
    merged = merge_spaces(
        source_graph(spark, tables_dir), "all", storage.new_work_path(spark, "merged"), {"owns": (ACCOUNT, "owner", PERSON.space)}
    )
    return degrees(merged)


def load_warehouse_graph(spark, tables_dir):
    """Customers, suppliers, parts and orders as vertices, with what was placed, contained and supplied as edges."""
    customer, supplier, part, orders, lineitem = (table(spark, tables_dir, t) for t in ("customer", "supplier", "part", "orders", "lineitem"))
    tags = {
        "customer": Vertices(customer, "c_custkey"),
        "supplier": Vertices(supplier, "s_suppkey"),
        "part": Vertices(part, "p_partkey"),
        "orders": Vertices(orders, "o_orderkey"),
    }
    edges = {
        "placed": Edges(orders, ("customer", "o_custkey"), ("orders", "o_orderkey")),
        "contains": Edges(lineitem, ("orders", "l_orderkey"), ("part", "l_partkey"), "l_linenumber", properties=True, order_by="l_shipdate"),
        "supplies": Edges(lineitem, ("supplier", "l_suppkey"), ("part", "l_partkey")),
    }
    return load_tables("trade", tags, edges, storage.new_work_path(spark, "trade"))


def copy_space_integer_ids(spark, tables_dir):
    """Space social copied to a space with integer vertex ids; its follows edges."""
    labels = {ref: table(spark, tables_dir, ref.label) for ref in (PERSON, FOLLOWS)}
    copied = renumber_space(Graph(spark, labels), "social", "social_numbered", storage.new_work_path(spark, "numbered"))
    return copied[LabelRef("social_numbered", "edge", "follows")]


def conform_stream_rejects(spark, tables_dir):
    """dump_lines read as a stream of whole dumps; records and refusals by reason per dump and label."""
    from graphcrate.streaming.reject_stream import run_quality_stream

    stream = stream_of(spark, tables_dir, "dump_lines")
    return run_quality_stream(stream, catalog_of(spark, tables_dir), storage.new_work_path(spark, "dumpquality"))


def census_history(spark, tables_dir):
    """The census of every column after each dump; the latest dump arrives when all before it are counted."""
    lines, catalog, store = lines_of(spark, tables_dir), catalog_of(spark, tables_dir), storage.new_work_path(spark, "census")
    for latest in sorted(r.dump_id for r in lines.select("dump_id").distinct().collect())[-2:]:
        census_so_far = update_census(lines.where(F.col("dump_id") <= latest), store, catalog)
    return census_so_far


# --- backups --------------------------------------------------------------------


def _backups(spark, tables_dir) -> tuple[DataFrame, DataFrame, Catalog]:
    lines = table(spark, tables_dir, "backup_lines").select(*dumps.LINES_COLUMNS)
    return table(spark, tables_dir, "backup_files"), lines, catalog_of(spark, tables_dir)


def salvage_backup(spark, tables_dir):
    """Every intact record of damaged backups restored; what each file lost."""
    files, lines, catalog = _backups(spark, tables_dir)
    return backups.salvage(files, lines, storage.new_work_path(spark, "salvage"), catalog)


def backup_changes(spark, tables_dir):
    """What changed in the graph from each backup to the next, label by label."""
    files, lines, catalog = _backups(spark, tables_dir)
    return backups.changes(files, lines, storage.new_work_path(spark, "states"), catalog)


def roll_forward_graph(spark, tables_dir):
    """A standby graph brought from each backup to the next; what each one did to every label."""
    files, lines, catalog = _backups(spark, tables_dir)
    return roll_forward(files, lines, storage.new_work_path(spark, "standby"), catalog)


# --- reference SQL ---------------------------------------------------------------
# What some of the jobs above return, stated in plain SQL over the same tables
# (DuckDB dialect), used to test them.

SCAN_PERSON_SQL = "SELECT * FROM person"

SCAN_TRANSFER_SQL = "SELECT * FROM transfer"

FOLLOWS_WITH_RANK_ZERO_SQL = """
SELECT _srcId, _dstId, CAST(0 AS BIGINT) AS _rank, since, weight, note, updated_at FROM follows
"""

LATEST_TRANSFER_PER_KEY_SQL = """
SELECT * FROM transfer
QUALIFY row_number() OVER (
    PARTITION BY _srcId, _dstId, _rank
    ORDER BY updated_at DESC, amount DESC NULLS LAST, currency DESC NULLS LAST, ts DESC NULLS LAST,
             channel DESC NULLS LAST, status DESC NULLS LAST, memo DESC NULLS LAST) = 1
"""

LATEST_FOLLOWS_PER_KEY_SQL = """
SELECT * FROM follows
QUALIFY row_number() OVER (
    PARTITION BY _srcId, _dstId, _rank
    ORDER BY updated_at DESC, since DESC NULLS LAST, weight DESC NULLS LAST, note DESC NULLS LAST) = 1
"""

LATEST_ACCOUNT_PER_ID_SQL = """
SELECT * FROM account
QUALIFY row_number() OVER (
    PARTITION BY _vertexId
    ORDER BY updated_at DESC, owner DESC NULLS LAST, currency DESC NULLS LAST, opened DESC NULLS LAST,
             balance DESC NULLS LAST, status DESC NULLS LAST, cutoff DESC NULLS LAST) = 1
"""

_LATEST_PERSON = """
SELECT * FROM person
QUALIFY row_number() OVER (
    PARTITION BY _vertexId
    ORDER BY updated_at DESC, name DESC NULLS LAST, age DESC NULLS LAST, email DESC NULLS LAST,
             city DESC NULLS LAST, home DESC NULLS LAST, signup_ts DESC NULLS LAST,
             score DESC NULLS LAST, bio DESC NULLS LAST) = 1
"""

PERSON_OVER_REPLICA_SQL = f"""
WITH w AS ({_LATEST_PERSON})
SELECT * FROM w
UNION ALL
SELECT * FROM person_replica r WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p._vertexId = r._vertexId)
"""

PERSON_OVER_REPLICA_OUTCOMES_SQL = f"""
WITH w AS ({_LATEST_PERSON}),
j AS (
    SELECT CASE
        WHEN r._vertexId IS NULL THEN 'inserted'
        WHEN w._vertexId IS NULL THEN 'kept'
        WHEN w.name IS NOT DISTINCT FROM r.name AND w.age IS NOT DISTINCT FROM r.age
         AND w.email IS NOT DISTINCT FROM r.email AND w.city IS NOT DISTINCT FROM r.city
         AND w.home IS NOT DISTINCT FROM r.home AND w.signup_ts IS NOT DISTINCT FROM r.signup_ts
         AND w.score IS NOT DISTINCT FROM r.score AND w.bio IS NOT DISTINCT FROM r.bio
         AND w.updated_at IS NOT DISTINCT FROM r.updated_at THEN 'unchanged'
        ELSE 'replaced' END AS outcome
    FROM w FULL OUTER JOIN person_replica r ON w._vertexId = r._vertexId
)
SELECT outcome, count(*) AS n_ids FROM j GROUP BY outcome
"""

_LABEL_ROWS = """
    SELECT 'social' AS space, 'tag' AS kind, 'person' AS label, count(*) AS n_rows,
           count(DISTINCT _vertexId) AS n_keys FROM person
    UNION ALL SELECT 'social', 'edge', 'follows', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT _srcId, _dstId, _rank FROM follows)) FROM follows
    UNION ALL SELECT 'pay', 'tag', 'account', count(*), count(DISTINCT _vertexId) FROM account
    UNION ALL SELECT 'pay', 'edge', 'transfer', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT _srcId, _dstId, _rank FROM transfer)) FROM transfer
"""

LABEL_CENSUS_SQL = f"""
WITH labels AS (SELECT DISTINCT space, kind, label FROM label_schema),
counts AS ({_LABEL_ROWS})
SELECT l.space, l.kind, l.label, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(c.n_keys, 0) AS BIGINT) AS n_keys
FROM labels l LEFT JOIN counts c USING (space, kind, label)
"""

EXPORT_ROWS_PER_LABEL_SQL = f"""
WITH labels AS (SELECT DISTINCT space, kind, label FROM label_schema),
counts AS ({_LABEL_ROWS})
SELECT l.space, l.kind, l.label, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS rows_read,
       CAST(coalesce(c.n_rows, 0) AS BIGINT) AS rows_written
FROM labels l LEFT JOIN counts c USING (space, kind, label)
"""

EXPORT_CHECK_SQL = f"""
WITH labels AS (SELECT DISTINCT space, kind, label FROM label_schema),
counts AS ({_LABEL_ROWS})
SELECT l.space, l.kind, l.label, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS rows_source,
       CAST(coalesce(c.n_rows, 0) AS BIGINT) AS rows_dump, CAST(0 AS BIGINT) AS rows_missing,
       CAST(0 AS BIGINT) AS rows_extra
FROM labels l LEFT JOIN counts c USING (space, kind, label)
"""

COPY_OVER_REPLICA_SQL = f"""
WITH labels AS (SELECT DISTINCT space, kind, label FROM label_schema),
counts AS ({_LABEL_ROWS}),
stored AS (
    SELECT 'social' AS space, 'tag' AS kind, 'person' AS label, count(*) AS n FROM (
        SELECT _vertexId FROM person UNION SELECT _vertexId FROM person_replica)
)
SELECT l.space, l.kind, l.label, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS rows_read,
       CAST(coalesce(s.n, c.n_keys, 0) AS BIGINT) AS rows_stored
FROM labels l LEFT JOIN counts c USING (space, kind, label) LEFT JOIN stored s USING (space, kind, label)
"""

MONTHLY_CHANGES_SQL = """
WITH versions AS (
    SELECT 'social' AS space, 'tag' AS kind, 'person' AS label, [_vertexId] AS key, updated_at FROM person
    UNION ALL SELECT 'social', 'edge', 'follows', [_srcId, _dstId, CAST(_rank AS VARCHAR)], updated_at FROM follows
    UNION ALL SELECT 'pay', 'tag', 'account', [CAST(_vertexId AS VARCHAR)], updated_at FROM account
    UNION ALL SELECT 'pay', 'edge', 'transfer', [CAST(_srcId AS VARCHAR), CAST(_dstId AS VARCHAR), CAST(_rank AS VARCHAR)], updated_at
        FROM transfer
),
changed AS (
    SELECT space, kind, label, key, CAST(date_trunc('month', updated_at) AS DATE) AS month, count(*) AS n
    FROM versions GROUP BY ALL
),
numbered AS (SELECT *, month = min(month) OVER (PARTITION BY space, kind, label, key) AS is_new FROM changed),
months AS (
    SELECT month, space, kind, label, CAST(sum(n) AS BIGINT) AS rows_read, count(*) AS rows_written,
           count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_replaced
    FROM numbered GROUP BY month, space, kind, label
)
SELECT *, CAST(sum(n_new) OVER (PARTITION BY space, kind, label ORDER BY month) AS BIGINT) AS rows_after FROM months
"""

MERGED_SPACES_SQL = f"""
WITH latest_account AS ({LATEST_ACCOUNT_PER_ID_SQL}),
edges AS (
    SELECT DISTINCT 'social:' || _srcId AS s, 'social:' || _dstId AS d, _rank, 'follows' AS label FROM follows
    UNION ALL SELECT DISTINCT 'pay:' || _srcId, 'pay:' || _dstId, _rank, 'transfer' FROM transfer
    UNION ALL SELECT 'social:' || owner, 'pay:' || _vertexId, 0, 'owns' FROM latest_account WHERE owner IS NOT NULL
),
ids AS (
    SELECT DISTINCT 'social:' || _vertexId AS id, 'person' AS tag, 0 AS o, 0 AS i FROM person
    UNION ALL SELECT DISTINCT 'pay:' || _vertexId, 'account', 0, 0 FROM account
    UNION ALL SELECT s, NULL, 1, 0 FROM edges
    UNION ALL SELECT d, NULL, 0, 1 FROM edges
)
SELECT id AS _vertexId, max(tag) AS tag, CAST(sum(o) AS BIGINT) AS n_out, CAST(sum(i) AS BIGINT) AS n_in FROM ids GROUP BY id
"""

WAREHOUSE_GRAPH_SQL = """
WITH edges AS (
    SELECT 'placed' AS label, o_custkey AS s, o_orderkey AS d, 0 AS r FROM orders
    UNION ALL SELECT 'contains', l_orderkey, l_partkey, l_linenumber FROM lineitem
    UNION ALL SELECT 'supplies', l_suppkey, l_partkey, 0 FROM lineitem
),
stored AS (SELECT DISTINCT * FROM edges WHERE s IS NOT NULL AND d IS NOT NULL AND r IS NOT NULL),
vertices AS (
    SELECT DISTINCT 'customer' AS label, c_custkey AS id FROM customer
    UNION ALL SELECT DISTINCT 'supplier', s_suppkey FROM supplier
    UNION ALL SELECT DISTINCT 'part', p_partkey FROM part
    UNION ALL SELECT DISTINCT 'orders', o_orderkey FROM orders
),
ends(label, s_tag, d_tag) AS (VALUES ('placed', 'customer', 'orders'), ('contains', 'orders', 'part'), ('supplies', 'supplier', 'part')),
dangling AS (
    SELECT label, count(*) AS n FROM stored JOIN ends USING (label)
    WHERE (s_tag, s) NOT IN (SELECT (label, id) FROM vertices) OR (d_tag, d) NOT IN (SELECT (label, id) FROM vertices)
    GROUP BY label
),
read AS (
    SELECT label, count(*) AS n, count(*) FILTER (s IS NULL OR d IS NULL OR r IS NULL) AS refused FROM edges GROUP BY label
)
SELECT 'trade' AS space, 'edge' AS kind, read.label, read.n AS rows_read, refused AS rows_rejected,
       (SELECT count(*) FROM stored WHERE stored.label = read.label) AS rows_stored, coalesce(dangling.n, 0) AS n_dangling
FROM read LEFT JOIN dangling ON read.label = dangling.label
UNION ALL SELECT 'trade', 'tag', 'customer', count(*), 0, count(DISTINCT c_custkey), 0 FROM customer
UNION ALL SELECT 'trade', 'tag', 'supplier', count(*), 0, count(DISTINCT s_suppkey), 0 FROM supplier
UNION ALL SELECT 'trade', 'tag', 'part', count(*), 0, count(DISTINCT p_partkey), 0 FROM part
UNION ALL SELECT 'trade', 'tag', 'orders', count(*), 0, count(DISTINCT o_orderkey), 0 FROM orders
"""

TRANSFER_COUNT_SQL = """
SELECT 'pay' AS space, 'edge' AS kind, 'transfer' AS label, count(*) AS rows_counted FROM transfer
"""

REPEATED_KEYS_SQL = """
WITH per_key AS (
    SELECT 'social' AS space, 'tag' AS kind, 'person' AS label, count(*) AS c,
           count(DISTINCT (name, age, email, city, home, signup_ts, score, bio, updated_at)) AS d
    FROM person GROUP BY _vertexId
    UNION ALL SELECT 'social', 'edge', 'follows', count(*), count(DISTINCT (since, weight, note, updated_at))
    FROM follows GROUP BY _srcId, _dstId, _rank
    UNION ALL SELECT 'pay', 'tag', 'account', count(*),
           count(DISTINCT (owner, currency, opened, balance, status, cutoff, updated_at))
    FROM account GROUP BY _vertexId
    UNION ALL SELECT 'pay', 'edge', 'transfer', count(*),
           count(DISTINCT (amount, currency, ts, channel, status, memo, updated_at))
    FROM transfer GROUP BY _srcId, _dstId, _rank
)
SELECT space, kind, label, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_keys,
       count(*) FILTER (WHERE c > 1) AS n_repeated_keys, CAST(sum(c) - sum(d) AS BIGINT) AS n_extra_copies,
       max(c) AS max_rows_per_key
FROM per_key GROUP BY space, kind, label
"""

DANGLING_ENDPOINTS_SQL = """
SELECT 'social' AS space, 'follows' AS label, count(*) AS n_edges,
       count(*) FILTER (WHERE s._vertexId IS NULL) AS n_dangling_src,
       count(*) FILTER (WHERE d._vertexId IS NULL) AS n_dangling_dst,
       count(*) FILTER (WHERE s._vertexId IS NULL OR d._vertexId IS NULL) AS n_dangling_any,
       count(*) FILTER (WHERE e._srcId = e._dstId) AS n_self_loops
FROM follows e
LEFT JOIN (SELECT DISTINCT _vertexId FROM person) s ON e._srcId = s._vertexId
LEFT JOIN (SELECT DISTINCT _vertexId FROM person) d ON e._dstId = d._vertexId
UNION ALL
SELECT 'pay', 'transfer', count(*),
       count(*) FILTER (WHERE s._vertexId IS NULL),
       count(*) FILTER (WHERE d._vertexId IS NULL),
       count(*) FILTER (WHERE s._vertexId IS NULL OR d._vertexId IS NULL),
       count(*) FILTER (WHERE e._srcId = e._dstId)
FROM transfer e
LEFT JOIN (SELECT DISTINCT _vertexId FROM account) s ON e._srcId = s._vertexId
LEFT JOIN (SELECT DISTINCT _vertexId FROM account) d ON e._dstId = d._vertexId
"""

LABEL_SCHEMA_SQL = "SELECT * FROM label_schema"

EMPTY_LABEL_TABLES_SQL = """
SELECT space, kind, label, CAST(count(*) AS INTEGER) AS n_columns, CAST(0 AS BIGINT) AS n_rows
FROM (SELECT DISTINCT space, kind, label, position FROM label_schema) GROUP BY space, kind, label
"""

SKIPPED_DUMP_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT dump_id, file_name FROM dump_lines),
p AS (
    SELECT dump_id, file_name, string_split(file_name, '/') AS parts,
           len(string_split(file_name, '/')) AS depth
    FROM e
),
n AS (
    SELECT *, parts[len(parts)] AS name,
           string_split(parts[1], '__') AS folder_parts,
           CASE WHEN suffix(parts[len(parts)], '.csv')
                THEN string_split(left(parts[len(parts)], length(parts[len(parts)]) - 4), '__')
                ELSE string_split(parts[len(parts)], '__') END AS name_parts
    FROM p
),
c AS (
    SELECT *,
           len(folder_parts) = 3 AND len(list_filter(folder_parts, lambda x: x = '')) = 0
               AND folder_parts[1] IN ('tag', 'edge') AS folder_ok,
           len(name_parts) = 3 AND len(list_filter(name_parts, lambda x: x = '')) = 0 AS three,
           name_parts[1] IN ('tag', 'edge') AS kind_ok
    FROM n
)
SELECT dump_id, file_name,
       CASE WHEN depth > 2 THEN 'nested'
            WHEN depth = 2 AND NOT folder_ok THEN 'nested'
            WHEN NOT suffix(name, '.csv') THEN 'not_csv'
            WHEN depth = 1 AND NOT three THEN 'bad_name'
            WHEN depth = 1 AND NOT kind_ok THEN 'unknown_kind'
       END AS reason
FROM c
WHERE depth > 2 OR (depth = 2 AND NOT folder_ok) OR NOT suffix(name, '.csv')
   OR (depth = 1 AND (NOT three OR NOT kind_ok))
"""


# --- delivery and streams --------------------------------------------------------


def write_batches_job(spark, tables_dir):
    """Every pay.transfer row delivered in batches of at most 512 to a landing folder; the receipts."""
    from graphcrate.sinks.batchfiles import folder_sender

    base = storage.new_work_path(spark, "deliver")
    return write_batches(
        source_graph(spark, tables_dir).table(TRANSFER), folder_sender(f"{base}/store"), f"{base}/receipts", 512
    )


def deliver_graph(spark, tables_dir):
    """Every label delivered in batches of at most 512, tags before edges; a summary per label."""
    from graphcrate.plans import deliver
    from graphcrate.sinks.batchfiles import folder_sender

    base = storage.new_work_path(spark, "deliver")
    return deliver.deliver_graph(
        source_graph(spark, tables_dir), lambda ref: folder_sender(f"{base}/store/{ref.dir_name}"), f"{base}/receipts"
    )


def stream_of(spark, tables_dir, name):
    """A table as a stream, whether it is stored as one file or as a folder of part files."""
    reader = spark.readStream.schema(table(spark, tables_dir, name).schema)
    path = f"{tables_dir}/{name}.parquet"
    return reader.parquet(path) if storage.is_dir(spark, path) else reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def deliver_graph_resume(spark, tables_dir):
    """A delivery stopped after its first window of batches, then resumed; rows acknowledged per label."""
    from graphcrate.plans import deliver
    from graphcrate.sinks.batchfiles import folder_sender

    base = storage.new_work_path(spark, "deliver")
    g = source_graph(spark, tables_dir)
    def sender(ref):
        return folder_sender(f"{base}/store/{ref.dir_name}")

    deliver.deliver_graph_resumable(g, sender, f"{base}/acks", max_batches_per_partition=3, ack_every=2)
    deliver.deliver_graph_resumable(g, sender, f"{base}/acks", ack_every=16)
    return deliver.acknowledged(g, f"{base}/acks")


def as_vertices(spark, tables_dir):
    """Accounts as vertices named by their owner: one row for each input row."""
    return bind.as_vertices(table(spark, tables_dir, "account").withColumnRenamed("_vertexId", "account_id"), "owner")


def upsert_transfer_stream(spark, tables_dir):
    """pay.transfer read as a stream of edge versions and kept current per edge key."""
    from graphcrate.streaming.upsert_stream import run_upsert_stream

    stream = stream_of(spark, tables_dir, "transfer")
    return run_upsert_stream(stream, list(TRANSFER.keys), storage.new_work_path(spark, "transferstream"))


def replicate_graph_stream(spark, tables_dir):
    """Every label forwarded to a landing folder as its rows arrive; the key and version of each row it then holds."""
    from graphcrate.sinks.batchfiles import folder_sender
    from graphcrate.streaming.replicate_stream import held_rows, replicate

    base = storage.new_work_path(spark, "replicate")
    held = []
    for ref in (PERSON, FOLLOWS, ACCOUNT, TRANSFER):
        store = f"{base}/store/{ref.dir_name}"
        senders = lambda batch_id, store=store: folder_sender(f"{store}/batch={batch_id}")
        replicate(stream_of(spark, tables_dir, ref.label), ref, senders, f"{base}/receipts/{ref.dir_name}", f"{base}/progress/{ref.dir_name}").awaitTermination()
        held.append(held_rows(spark, store, ref))
    return reduce(DataFrame.union, held)


def import_dump_stream(spark, tables_dir):
    """dump_lines read as a stream of whole dumps, each imported as it arrives; rows stored per label."""
    from graphcrate.streaming.dump_stream import run_dump_stream

    cat = catalog_of(spark, tables_dir)
    stream = stream_of(spark, tables_dir, "dump_lines")
    graph = run_dump_stream(stream, storage.new_work_path(spark, "dumpstream"), cat)
    return census.label_inventory(graph).select("space", "kind", "label", F.col("n_rows").alias("rows_stored"))


REPLICATED_KEYS_SQL = """
SELECT 'social' AS space, 'tag' AS kind, 'person' AS label, _vertexId AS source_id, CAST(NULL AS VARCHAR) AS destination_id,
       CAST(NULL AS BIGINT) AS rank, max(updated_at) AS updated_at FROM person GROUP BY _vertexId
UNION ALL SELECT 'social', 'edge', 'follows', _srcId, _dstId, _rank, max(updated_at) FROM follows GROUP BY _srcId, _dstId, _rank
UNION ALL SELECT 'pay', 'tag', 'account', CAST(_vertexId AS VARCHAR), NULL, NULL, max(updated_at) FROM account GROUP BY _vertexId
UNION ALL SELECT 'pay', 'edge', 'transfer', CAST(_srcId AS VARCHAR), CAST(_dstId AS VARCHAR), _rank, max(updated_at)
    FROM transfer GROUP BY _srcId, _dstId, _rank
"""

ACKNOWLEDGED_ROWS_SQL = """
SELECT 'social' AS space, 'tag' AS kind, 'person' AS label, count(*) AS rows_acknowledged,
       true AS all_batches_within_limit FROM person
UNION ALL SELECT 'social', 'edge', 'follows', count(*), true FROM follows
UNION ALL SELECT 'pay', 'tag', 'account', count(*), true FROM account
UNION ALL SELECT 'pay', 'edge', 'transfer', count(*), true FROM transfer
"""
