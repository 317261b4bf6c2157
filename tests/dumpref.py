"""Brute-force, single-process reading of a dump_lines table, used as the expected side in tests.

Everything is done the direct way over whole files in plain Python; nothing
is shared with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal

import duckdb

from textref import file_text, parse_file

KEYS = {"tag": ["_vertexId"], "edge": ["_srcId", "_dstId", "_rank"]}


def load(tables_dir: str, table: str = "dump_lines"):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT dump_id, file_name, delimiter, line_no, line FROM '{tables_dir}/{table}.parquet'"
    ).fetchall()
    files = defaultdict(list)
    delim = {}
    for d, f, sep, n, line in rows:
        files[(d, f)].append((n, line))
        delim[d] = sep
    schema = defaultdict(list)
    for space, kind, label, pos, name, typ in con.execute(
        f"SELECT space, kind, label, position, column_name, data_type FROM '{tables_dir}/label_schema.parquet'"
    ).fetchall():
        schema[(space, kind, label)].append((pos, name, typ))
    schema = {k: [(n, t) for _, n, t in sorted(v)] for k, v in schema.items()}
    return files, delim, schema


def _three(stem):
    parts = stem.split("__")
    return parts if len(parts) == 3 and all(parts) else None


def route(file_name: str):
    """(kind, space, label) or a skip reason string."""
    parts = file_name.split("/")
    name = parts[-1]
    if len(parts) > 2:
        return "nested"
    if len(parts) == 2:
        lp = _three(parts[0])
        if not lp or lp[0] not in ("tag", "edge"):
            return "nested"
        if not name.endswith(".csv"):
            return "not_csv"
        return (lp[0], lp[1], lp[2])
    if not name.endswith(".csv"):
        return "not_csv"
    lp = _three(name[:-4])
    if not lp:
        return "bad_name"
    if lp[0] not in ("tag", "edge"):
        return "unknown_kind"
    return (lp[0], lp[1], lp[2])


def records(files, delim):
    """{(dump, file): [(start_line, fields), ...]} for routed files."""
    out = {}
    for (d, f), lines in files.items():
        if isinstance(route(f), tuple):
            out[(d, f)] = parse_file(file_text(lines), delim[d])
    return out


# --- typing -------------------------------------------------------------------

_RANGES = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def convert(v, typ):
    """(ok, value) for text v under a Spark SQL type name."""
    if v is None:
        return True, None
    if typ == "string":
        return True, v
    if typ in _RANGES:
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return False, None
        n = int(v)
        b = _RANGES[typ]
        return (-(2 ** (b - 1)) <= n < 2 ** (b - 1)), n
    if typ == "double":
        if v in ("NaN", "Infinity", "-Infinity"):
            return True, float(v.replace("Infinity", "inf"))
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return False, None
        x = float(v)
        return (not math.isinf(x)), x
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", typ)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        if not re.fullmatch(r"[+-]?[0-9]{1,%d}(\.[0-9]{0,%d})?" % (p - s, s), v):
            return False, None
        return True, Decimal(v).quantize(Decimal(1).scaleb(-s))
    if typ == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False, None
        try:
            return True, dt.date.fromisoformat(v)
        except ValueError:
            return False, None
    if typ == "timestamp_ntz":
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?Z?", v)
        if not m:
            return False, None
        try:
            day = dt.date.fromisoformat(m.group(1))
            frac = int((m.group(5) or ".")[1:].ljust(6, "0") or 0)
            return True, dt.datetime(day.year, day.month, day.day, int(m.group(2)), int(m.group(3)), int(m.group(4)), frac)
        except ValueError:
            return False, None
    raise ValueError(typ)


def conform(recs, schema, label):
    """[(dump, file, line, reason, typed_row)] for every data record of a label's files."""
    space, kind, name = label
    cols = [n for n, _ in schema[label]]
    types = dict(schema[label])
    out = []
    for (d, f), rs in sorted(recs.items()):
        if route(f) != (kind, space, name):
            continue
        header = rs[0][1]
        unknown = any(h is None or h not in cols for h in header)
        for line, fields in rs[1:]:
            bound = {c: (fields[header.index(c)] if c in header and header.index(c) < len(fields) else None) for c in cols}
            reason = None
            typed = None
            if unknown:
                reason = "unknown_column"
            elif len(fields) != len(header):
                reason = "malformed"
            elif any(bound[k] in (None, "") for k in KEYS[kind]):
                reason = "null_key"
            else:
                conv = [convert(bound[c], types[c]) for c in cols]
                if not all(ok for ok, _ in conv):
                    reason = "bad_value"
                else:
                    typed = tuple(v for _, v in conv)
            out.append((d, f, line, reason, typed))
    return out
