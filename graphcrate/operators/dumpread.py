"""Reading one label's records out of dumps, binding them by header and typing them.

The pipeline for a label is

    lines --route--> the label's files --records/parse--> field arrays
          --bind by each file's own header--> text columns --conform--> typed rows

File names are routed once each, so only the label's own lines enter the
record assembly. Routes and headers are one row per file and go to every task;
what a header means for a label's columns is found out once per file, too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphcrate.graph import KEY_COLUMNS, REASON, REASON_TMP, LabelRef
from graphcrate.functions.typing import convert
from graphcrate.sources import dumps

META = ["dump_id", "file_name", "line_no"]

# A quoted field of the record never closes before its file ends.
DAMAGED = "damaged"

# Reasons a dump record is refused, in the order they are tested.
REJECT_REASONS = (DAMAGED, "unknown_column", "malformed", "null_key", "bad_value")


def routed_lines(lines: DataFrame) -> DataFrame:
    """Lines of data files only, with the kind, space and label of their file."""
    return _with_routes(lines, lines)


def _with_routes(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` of data files with their file's route, which is found once for each file name in ``lines``."""
    routes = dumps.route(lines.select("file_name").distinct()).filter(F.col("reason").isNull()).drop("reason")
    return rows.join(F.broadcast(routes), "file_name").select(*[F.col(c) for c in rows.columns], "kind", "space", "label")


def label_lines(lines: DataFrame, ref: LabelRef) -> DataFrame:
    """Lines of the data files routed to one label."""
    return (
        routed_lines(lines)
        .filter((F.col("kind") == ref.kind) & (F.col("space") == ref.space) & (F.col("label") == ref.label))
        .select(*dumps.LINES_COLUMNS)
    )


def parsed(lines: DataFrame) -> DataFrame:
    """Records with their field arrays: dump_id, file_name, line_no, delimiter, text, damaged, fields."""
    return dumps.parse(dumps.records(lines, resume=True))


def parsed_staged(lines: DataFrame) -> DataFrame:
    """``parsed`` records written once to the shared scratch folder and read back.

    Binding uses the records three times (data, the blocks of each file, the
    headers); reading them back from a written table assembles them once.
    """
    from graphcrate import storage

    path = storage.new_work_path(lines.sparkSession, "records")
    recs = parsed(lines).select(*META, "blk", "damaged", "fields")
    recs.write.parquet(path)
    return lines.sparkSession.read.schema(recs.schema).parquet(path)


def bind_records(recs: DataFrame, columns: Sequence[str], required: Sequence[str] = (), skip_nameless: bool = False) -> DataFrame:
    """Data records bound to ``columns`` by their file's header.

    Returns dump_id, file_name, line_no, damaged, n_fields, n_header, unknown_column
    (the file's header names a column outside ``columns``, or is damaged), then one text
    column per name (null when the header lacks it). Files whose header lacks
    a ``required`` column contribute no records. A header field without a name
    counts as an unknown column unless ``skip_nameless``.
    """
    header = dumps.headers(recs)
    if required:
        header = header.filter(F.forall(F.array(*[F.lit(c) for c in required]), lambda c: F.array_contains("header", c)))
    known = F.array(*[F.lit(c) for c in columns])
    named = F.filter("header", lambda h: F.length(h) > 0) if skip_nameless else F.col("header")
    unknown = F.exists(named, lambda h: h.isNull() | ~F.array_contains(known, h))
    header = header.select(
        *dumps.FILE,
        F.size("header").alias("n_header"),
        (unknown | F.col("bad_header")).alias("unknown_column"),
        F.array(*[F.array_position("header", F.lit(c)).cast("int") for c in columns]).alias("places"),
    )
    place = lambda i: F.col("places")[i]
    return dumps.data_records(recs).join(F.broadcast(header), dumps.FILE).select(
        *META,
        "damaged",
        F.size("fields").alias("n_fields"),
        "n_header",
        "unknown_column",
        *[F.when(place(i) > 0, F.try_element_at("fields", place(i))).alias(c) for i, c in enumerate(columns)],
    )


def label_text_records(lines: DataFrame, ref: LabelRef, columns: Sequence[str]) -> DataFrame:
    """All data records of one label's files, bound to ``columns`` (see ``bind_records``)."""
    return bind_records(parsed_staged(label_lines(lines, ref)), columns)


def well_formed(bound: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Undamaged records whose field count equals their header's, as text: meta columns then ``columns``."""
    return bound.filter(~F.col("damaged") & (F.col("n_fields") == F.col("n_header"))).select(*META, *columns)


def _key_missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _judged(bound: DataFrame, schema: T.StructType, keys: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """``bound`` with the first reason to refuse each record (null: none), and its typed columns."""
    checks = {f.name: convert(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields}
    all_ok = F.lit(True)
    for ok, _ in checks.values():
        all_ok = all_ok & ok
    key_missing = F.lit(False)
    for k in keys:
        key_missing = key_missing | _key_missing(F.col(f"`{k}`"))
    reason = (
        F.when(F.col("damaged"), F.lit(DAMAGED))
        .when(F.col("unknown_column"), F.lit("unknown_column"))
        .when(F.col("n_fields") != F.col("n_header"), F.lit("malformed"))
        .when(key_missing, F.lit("null_key"))
        .when(~all_ok, F.lit("bad_value"))
    )
    typed = [F.when(F.col(REASON_TMP).isNull(), checks[f.name][1]).cast(f.dataType).alias(f.name) for f in schema.fields]
    return bound.withColumn(REASON_TMP, reason), typed


def conform(bound: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Type bound text records against ``schema``.

    Returns the meta columns, ``__reason`` (null when accepted, else the first
    of ``REJECT_REASONS`` that applies) and the typed columns (null for
    refused records).
    """
    judged, typed = _judged(bound, schema, keys)
    return judged.select(*META, REASON_TMP, *typed)


def accepted(conformed: DataFrame, schema: T.StructType) -> DataFrame:
    """Accepted records with their typed columns."""
    return conformed.filter(F.col(REASON_TMP).isNull()).select(*META, *[f"`{n}`" for n in schema.fieldNames()])


def rejected(conformed: DataFrame) -> DataFrame:
    """Refused records: dump_id, file_name, line_no, reason."""
    return conformed.filter(F.col(REASON_TMP).isNotNull()).select(*META, F.col(REASON_TMP).alias(REASON))


def stage_records(lines: DataFrame, path: str) -> tuple[DataFrame, str]:
    """Parse the records of every data file once and write them to ``path``.

    The staged table (dump_id, file_name, line_no, blk, damaged, fields) is partitioned by
    kind, space and label, so each label's later work reads only its own
    partition. Returns the staged table and a digest of its records, which is
    taken while they are written.
    """
    recs = parsed(routed_lines(lines).select(*dumps.LINES_COLUMNS)).select(*META, "blk", "damaged", "fields")
    labelled = _with_routes(recs, lines)
    seen = Observation()
    digest = F.bit_xor(F.xxhash64(*META, "fields"))
    labelled.observe(seen, F.count(F.lit(1)).alias("n"), digest.alias("digest")).write.partitionBy("kind", "space", "label").parquet(path)
    # Labels such as 007 are names: without a schema Spark would read them as numbers.
    staged = lines.sparkSession.read.schema(labelled.schema).parquet(path)
    return staged, f"{seen.get.get('n') or 0}:{seen.get.get('digest') or 0}"


def staged_label(staged: DataFrame, ref: LabelRef) -> DataFrame:
    """One label's records out of a staged table."""
    return staged.filter(
        (F.col("kind") == ref.kind) & (F.col("space") == ref.space) & (F.col("label") == ref.label)
    ).select(*META, "blk", "damaged", "fields")


def conform_records(recs: DataFrame, ref: LabelRef, schema: T.StructType, skip_nameless: bool = False) -> DataFrame:
    """Type one label's parsed records (dump_id, file_name, line_no, blk, damaged, fields)."""
    return conform(bind_records(recs, schema.fieldNames(), skip_nameless=skip_nameless), schema, KEY_COLUMNS[ref.kind])


def keys_of_bad_records(recs: DataFrame, ref: LabelRef, schema: T.StructType) -> DataFrame:
    """Dump and typed key of the records of one label that are refused for a value, but whose key can be read."""
    judged, _ = _judged(bind_records(recs, schema.fieldNames()), schema, ref.keys)
    keys = {k: convert(F.col(f"`{k}`"), schema[k].dataType) for k in ref.keys}
    readable = F.col(REASON_TMP) == "bad_value"
    for ok, _ in keys.values():
        readable = readable & ok
    return judged.where(readable).select("dump_id", *[v.cast(schema[k].dataType).alias(k) for k, (_, v) in keys.items()]).distinct()


def conform_label(lines: DataFrame, ref: LabelRef, schema: T.StructType) -> DataFrame:
    """Type one label's dump records: meta, reason and typed columns for every data record."""
    bound = label_text_records(lines, ref, schema.fieldNames())
    return conform(bound, schema, KEY_COLUMNS[ref.kind])


def conform_text(df: DataFrame, schema: T.StructType, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Type an all-string DataFrame (columns named like ``schema``) with the strict rules.

    Returns (accepted rows with ``schema``'s types, refused rows as text with a
    ``reason``). Columns ``schema`` has but ``df`` lacks are null; a column
    ``df`` has but ``schema`` lacks refuses every row (``unknown_column``).
    """
    names = schema.fieldNames()
    extra = [c for c in df.columns if c not in names]
    bound = df.select(
        *[(F.col(f"`{n}`") if n in df.columns else F.lit(None).cast("string")).alias(n) for n in names],
        F.lit(False).alias("damaged"),
        F.lit(bool(extra)).alias("unknown_column"),
        F.lit(0).alias("n_fields"),
        F.lit(0).alias("n_header"),
    )
    judged, typed = _judged(bound, schema, keys)
    refused = judged.filter(F.col(REASON_TMP).isNotNull()).select(*[F.col(f"`{n}`") for n in names], F.col(REASON_TMP).alias(REASON))
    return judged.filter(F.col(REASON_TMP).isNull()).select(*typed), refused
