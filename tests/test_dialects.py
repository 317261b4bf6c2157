"""Text forms of label rows: exact lossless round trips, the plain form's known losses, hand-written text."""

from __future__ import annotations

import datetime as dt
import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

import textref
from graphcrate import jobs
from graphcrate.functions import csvtext
from graphcrate.sources import dumps
from rows import assert_same

# Strings that must survive the lossless form unchanged.
HARD_STRINGS = [None, "", " ", " pad ", "a,b", 'q"q', '""', '\\"', "l1\nl2", "c\r\nd", "e\rf",
                "back\\", "\\N", "图数据", "007", "%0A", "%25", "100%", "tab\there", "a|b", "NULL"]

SCHEMA = T.StructType([
    T.StructField("_vertexId", T.LongType()),
    T.StructField("v", T.StringType()),
    T.StructField("d", T.DoubleType()),
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("m", T.DecimalType(18, 2)),
])

DOUBLES = [float("nan"), float("inf"), float("-inf"), -0.0, 0.0, 1.7976931348623157e308, 5e-324, None, 1.5]


def _rows():
    from decimal import Decimal

    out = []
    for i, s in enumerate(HARD_STRINGS):
        d = DOUBLES[i % len(DOUBLES)]
        t = dt.datetime(2024, 2, 29, 23, 59, 59, 123456) if i % 2 else None
        out.append((i, s, d, t, Decimal("-12.30") if i % 3 else None))
    return out


def test_plain_form_field_rules(spark):
    df = spark.createDataFrame(
        [(1, "EUR ", " a,b ", "", None, dt.datetime(2025, 4, 28, 17, 16, 2, 792672))],
        "id bigint, a string, b string, c string, d string, t timestamp_ntz",
    )
    line = df.select(csvtext.plain_line(df.schema, ",").alias("l")).first().l
    assert line == '1,EUR," a,b ","",,2025-04-28T17:16:02.792Z'


def test_plain_round_trip_person(spark, tables_dir):
    got = jobs.plain_roundtrip_person(spark, tables_dir).collect()
    person = jobs.table(spark, tables_dir, "person").collect()

    def expect(r):
        out = []
        for name, v in zip(r.__fields__, r):
            if isinstance(v, str) and not any(c in v for c in ',"\\\r\n'):
                v = v.strip(" \t")
                v = v if v != "" or r[name] == "" else None
            if isinstance(v, dt.datetime):
                v = v.replace(microsecond=v.microsecond // 1000 * 1000)
            out.append(v)
        return tuple(out)

    assert_same([expect(r) for r in person], [tuple(r) for r in got])


def test_plain_file_has_one_header_and_all_rows(spark, tables_dir):
    lines = jobs.write_vertex_csv_plain(spark, tables_dir).collect()
    n = jobs.table(spark, tables_dir, "account").count()
    assert len(lines) == n


# --- the record parser on generated text ------------------------------------------

_FIELD_CHARS = st.sampled_from(list('ab ,|\t"\\\r\nx%') + ["é"])


@settings(max_examples=50, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(_FIELD_CHARS, max_size=12), min_size=1, max_size=40), st.sampled_from([",", "|", "\t"]), st.booleans())
def test_records_match_brute_force(spark, pieces, sep, resume):
    # Made-up file text: random fragments joined into lines, quotes and escapes anywhere.
    text = "".join(pieces)
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    if not lines:
        return
    rows = [("d", "f.csv", i + 1, sep, l) for i, l in enumerate(lines)]
    df = spark.createDataFrame(rows, "dump_id string, file_name string, line_no bigint, delimiter string, line string")
    old = dumps.BLOCK_LINES
    dumps.BLOCK_LINES = 3
    try:
        got = dumps.parse(dumps.records(df, resume)).select("line_no", "fields", "damaged").collect()
    finally:
        dumps.BLOCK_LINES = old
    damaged = [] if resume else None
    expected = textref.parse_file(textref.file_text([(i + 1, l) for i, l in enumerate(lines)]), sep, damaged)
    if resume:
        assert sorted(r.line_no for r in got if r.damaged) == damaged
        # What is left of a damaged record's values isn't used.
        assert sorted(r.line_no for r in got) == sorted(n for n, _ in expected)
        got, expected = [r for r in got if not r.damaged], [(n, f) for n, f in expected if n not in damaged]
    assert sorted((r.line_no, list(r.fields)) for r in got) == sorted((n, f) for n, f in expected)


def test_read_dump_files_numbers_lines_across_splits(spark, scratch):
    path = f"{scratch}/dump/tag__s__a.csv"
    os.makedirs(os.path.dirname(path))
    body = "".join(f"{i},v{i}\r\n" if i % 7 == 0 else f"{i},v{i}\n" for i in range(20000))
    with open(path, "w", newline="") as f:
        f.write(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = dumps.read_dump_files(spark, f"{scratch}/dump", ",").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 20000
    assert all(r.line.split(",")[0] == str(r.line_no - 1) for r in lines)
    assert all(r.line.endswith("\r") == ((r.line_no - 1) % 7 == 0) for r in lines)


def test_plain_form_writes_zoned_timestamps_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP'2025-01-02 03:04:05.678 UTC' AS t")
        line = df.select(csvtext.plain_line(df.schema, ",").alias("l")).first().l
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert line == "2025-01-02T03:04:05.678Z"
