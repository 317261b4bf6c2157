"""Column expressions for the delimited text form of label rows.

Two text forms exist.

Plain form, the one older dump tools write and read:
  * null is an empty field, an empty string is ``""``;
  * a value holding the delimiter, a quote, a backslash, CR or LF is quoted,
    and inside the quotes every quote and backslash is preceded by a backslash;
  * any other value is written trimmed of outer spaces and tabs;
  * timestamps ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (wall time cut to milliseconds),
    dates ``yyyy-MM-dd``, decimals plain with their scale, doubles as
    ``NaN``, ``Infinity``, ``-Infinity`` or round-trip digits.

Reading the plain form: a field starting with a quote runs to the next quote
not escaped by a backslash and may span lines; inside it a backslash makes the
next character literal; text after the closing quote up to the delimiter is
kept as written. An empty unquoted field is null, ``""`` is the empty string,
and unquoted fields are kept exactly as written.

Lossless form, written and read by Spark's own CSV source: strings are
percent-escaped (``%``, backslash, CR and LF) so no record spans lines and files
stay splittable; null is ``\\N``; nothing is trimmed; timestamps keep
microseconds.

All parsing runs as JVM regular expressions (possessive quantifiers keep them
linear in the line length). The delimiter may differ per row, so the patterns
are built as column expressions; Spark reuses a compiled pattern while it
stays the same from row to row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Body of a quoted field: any character but quote and backslash, or a
# backslash followed by any character.
_QB = r'(?:[^"\\]|\\.)*+'
# One field at a field start: a closed quoted field with what follows it up to
# the delimiter, an unquoted field, or nothing.
_FIELD = '(?:"' + _QB + '"[^{D}]*+|[^"{D}][^{D}]*+|)'

# Line ends inside an open quote when it starts at a record start.
_OUT_TO_IN = "(?s)^(?:" + _FIELD + "{D})*+\"" + _QB + r"\\?\z"
# Line ends inside an open quote when it starts inside a quoted field.
_IN_TO_IN = (
    "(?s)^" + _QB + r"(?:\\?\z|\"[^{D}]*+{D}(?:" + _FIELD + "{D})*+\"" + _QB + r"\\?\z)"
)
# A line without the end of a quoted field that is open where it starts.
_STAYS_OPEN = "(?s)^" + _QB + r"\\?\z"
# Every field that is followed by a delimiter (group 1), and the last field.
_LEADING_FIELDS = r"(?s)\G(" + _FIELD + "){D}"
_LAST_FIELD = "(?s)^(?:" + _FIELD + "{D})*+(.*)\\z"

_QUOTED_BODY = '(?s)^"(' + _QB + ")"
_QUOTED_TAIL = '(?s)^"' + _QB + '"?(.*)\\z'


def _delim_class(delim: Column | str) -> Column:
    """The delimiter as a regex escape usable inside and outside character classes."""
    if isinstance(delim, str):
        if len(delim) != 1:
            raise ValueError(f"delimiter must be one character, got {delim!r}")
        return F.lit("\\x{%X}" % ord(delim))
    return F.concat(F.lit("\\x{"), F.hex(F.ascii(delim)), F.lit("}"))


def _pattern(template: str, delim: Column | str) -> Column:
    d = _delim_class(delim)
    pieces = template.split("{D}")
    out: list[Column] = [F.lit(pieces[0])]
    for p in pieces[1:]:
        out += [d, F.lit(p)]
    return F.concat(*out)


def _rlike(s: Column, pattern: Column) -> Column:
    return F.call_function("regexp_like", s, pattern)


def opens_quote_from_record_start(line: Column, delim: Column | str) -> Column:
    """True when a line read from a record start ends inside a quoted field."""
    return _rlike(line, _pattern(_OUT_TO_IN, delim))


def opens_quote_from_inside(line: Column, delim: Column | str) -> Column:
    """True when a line read from inside a quoted field still ends inside one."""
    return _rlike(line, _pattern(_IN_TO_IN, delim))


def closes_quote(line: Column) -> Column:
    """True when a quoted field that is open where the line starts ends in it."""
    return line.contains('"') & ~_rlike(line, F.lit(_STAYS_OPEN))


def unquote(field: Column) -> Column:
    """Raw field text to its value: null for empty, quotes and backslash escapes removed."""
    body = F.call_function("regexp_extract", field, F.lit(_QUOTED_BODY), F.lit(1))
    tail = F.call_function("regexp_extract", field, F.lit(_QUOTED_TAIL), F.lit(1))
    value = F.concat(F.regexp_replace(body, r"(?s)\\(.)", "$1"), tail)
    return F.when(field == "", F.lit(None)).when(field.startswith('"'), value).otherwise(field)


def split_fields(text: Column, delim: Column | str) -> Column:
    """Split one record's text into its field values (array<string>, nulls for empty fields)."""
    leading = F.call_function("regexp_extract_all", text, _pattern(_LEADING_FIELDS, delim), F.lit(1))
    last = F.call_function("regexp_extract", text, _pattern(_LAST_FIELD, delim), F.lit(1))
    quoted = F.transform(F.concat(leading, F.array(last)), unquote)
    # Most records hold no quote: every delimiter ends a field. An escaped character is split on without a pattern.
    char = F.lit(delim) if isinstance(delim, str) else F.substring(delim, 1, 1)
    plain = F.split(text, F.when(char.rlike("[0-9A-Za-z]"), char).otherwise(F.concat(F.lit("\\"), char)), -1)
    return F.when(text.contains('"'), quoted).otherwise(F.transform(plain, lambda v: F.nullif(v, F.lit(""))))


# --- plain form writer -------------------------------------------------------

_PLAIN_TS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _plain_text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.TimestampNTZType):
        return F.date_format(c, _PLAIN_TS)
    if isinstance(dt, T.TimestampType):
        # Rendered as UTC wall time, whatever the session time zone.
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), _PLAIN_TS)
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        raise TypeError(f"the text forms have no encoding for {dt.simpleString()}")
    return c.cast("string")


def plain_field(c: Column, dt: T.DataType, delim: str) -> Column:
    """One value in the plain form (see module docstring)."""
    s = _plain_text(c, dt)
    special = "[" + "\\x{%X}" % ord(delim) + '"\\\\\\r\\n]'
    quoted = F.concat(F.lit('"'), F.regexp_replace(s, r'(["\\])', r"\\$1"), F.lit('"'))
    trimmed = F.regexp_replace(s, r"^[ \t]+|[ \t]+\z", "")
    return (
        F.when(s.isNull(), F.lit(""))
        .when(s == "", F.lit('""'))
        .when(F.call_function("regexp_like", s, F.lit(special)), quoted)
        .otherwise(trimmed)
    )


def plain_line(schema: T.StructType, delim: str, prefix: str = "") -> Column:
    """A whole data line of the plain form for a row of ``schema``."""
    return F.concat_ws(
        delim, *[plain_field(F.col(f"`{prefix}{f.name}`"), f.dataType, delim) for f in schema.fields]
    )


# --- lossless form string escaping -------------------------------------------

# Percent escapes applied to strings in the lossless form, in writing order.
_ESCAPES = [("%", "%25"), ("\\", "%5C"), ("\r", "%0D"), ("\n", "%0A")]


def escape_lossless(c: Column) -> Column:
    for raw, esc in _ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def unescape_lossless(c: Column) -> Column:
    text = c
    for raw, esc in reversed(_ESCAPES):
        text = F.replace(text, F.lit(esc), F.lit(raw))
    # Few texts hold an escape; the others are searched once.
    return F.when(c.contains("%"), text).otherwise(c)
