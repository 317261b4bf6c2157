"""Reading label rows: from label tables, and from dump files on disk.

``scan_vertices`` / ``scan_edges`` read every row of one label, key columns
first, with no filter; projections and filters a caller adds later reach the
Parquet scan. ``read_vertex_csv`` / ``read_edge_csv`` read the text records
of dump files (one file or a folder) under each file's own header;
``scan_dump`` lists a dump folder's data files with their labels and record
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphcrate.functions.ordering import col
from graphcrate.graph import EDGE, KEY_COLUMNS, TAG, Graph, LabelRef
from graphcrate.operators import dumpread
from graphcrate.sources import dumps


def _scan(graph: Graph, ref: LabelRef) -> DataFrame:
    df = graph.table(ref)
    keys = list(ref.keys)
    return df.select(*[col(k) for k in keys], *[col(c) for c in df.columns if c not in keys])


def scan_vertices(graph: Graph, space: str, tag: str) -> DataFrame:
    """Every vertex of one tag: ``_vertexId``, then the properties."""
    return _scan(graph, LabelRef(space, TAG, tag))


def scan_edges(graph: Graph, space: str, edge: str) -> DataFrame:
    """Every edge of one type: ``_srcId``, ``_dstId``, ``_rank``, then the properties."""
    return _scan(graph, LabelRef(space, EDGE, edge))


def _header_names(recs: DataFrame) -> list[str]:
    """Union of header names of the files read, in order of first appearance (file metadata only)."""
    names: list[str] = []
    for r in dumps.headers(recs).orderBy(*dumps.FILE).collect():
        for n in r.header:
            if n is not None and n not in names:
                names.append(n)
    return names


def read_text_records(spark: SparkSession, path: str, sep: str = ",", columns: list[str] | None = None) -> DataFrame:
    """Text records of the dump files at ``path`` bound by each file's header.

    Returns file_name, line_no and one string column per name (``columns``,
    or every header name seen). Records whose field count differs from their
    header's are left out (see ``malformed``).
    """
    lines = dumps.read_dump_files(spark, path, sep)
    recs = dumpread.parsed_staged(lines)
    names = columns if columns is not None else _header_names(recs)
    bound = dumpread.bind_records(recs, names)
    return dumpread.well_formed(bound, names).drop("dump_id")


def read_vertex_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Tag records of dump files as text, under each file's own header; ``_vertexId`` first."""
    df = read_text_records(spark, path, sep)
    rest = [c for c in df.columns if c not in ("file_name", "line_no") + KEY_COLUMNS[TAG]]
    return df.select("file_name", "line_no", *KEY_COLUMNS[TAG], *[col(c) for c in rest])


def read_edge_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Edge records of dump files as text; the three key columns must be in the header."""
    df = read_text_records(spark, path, sep)
    missing = [k for k in KEY_COLUMNS[EDGE] if k not in df.columns]
    if missing:
        raise ValueError(f"edge files at {path} lack key columns {missing}")
    rest = [c for c in df.columns if c not in ("file_name", "line_no") + KEY_COLUMNS[EDGE]]
    return df.select("file_name", "line_no", *KEY_COLUMNS[EDGE], *[col(c) for c in rest])


def scan_dump(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Data files of one dump folder: file_name, kind, space, label, data_records.

    Fails when the path does not exist.
    """
    lines = dumps.read_dump_files(spark, path, sep)
    files = dumps.route(dumps.entries(lines)).filter(F.col("reason").isNull())
    recs = dumps.records(dumpread.routed_lines(lines).select(*dumps.LINES_COLUMNS), resume=True)
    counts = recs.filter(F.col("line_no") > 1).groupBy(*dumps.FILE).agg(F.count(F.lit(1)).alias("n"))
    return files.join(counts, dumps.FILE, "left").select(
        "file_name", "kind", "space", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("data_records")
    )


def dump_graph(spark: SparkSession, path: str, sep: str = ",", catalog=None) -> Graph:
    """A dump folder as a graph: one DataFrame of accepted records per routed label.

    With a catalog, records are typed with the strict rules and refused ones
    are left out (``graphcrate.plans.restore`` writes them as rejects); labels
    the catalog lacks are skipped. Without one, every column stays text. No
    deduplication: repeated keys all appear. Nothing runs until a table is used.
    """
    from graphcrate.graph import Catalog
    from pyspark.sql import types as T

    lines = dumps.read_dump_files(spark, path, sep)
    routed = dumps.route(dumps.entries(lines)).filter(F.col("reason").isNull())
    refs = {LabelRef(r.space, r.kind, r.label) for r in routed.select("kind", "space", "label").distinct().collect()}
    tables = {}
    schemas = {}
    for ref in sorted(refs):
        if catalog is not None:
            if ref not in catalog:
                continue
            schema = catalog[ref]
        else:
            recs = dumpread.parsed(dumpread.label_lines(lines, ref))
            names = list(KEY_COLUMNS[ref.kind]) + [n for n in _header_names(recs) if n not in KEY_COLUMNS[ref.kind]]
            schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        schemas[ref] = schema
        conformed = dumpread.conform_label(lines, ref, schema)
        tables[ref] = dumpread.accepted(conformed, schema).select(*[col(n) for n in schema.fieldNames()])
    return Graph(spark, tables, Catalog(schemas))
