"""Strict conversion of text fields to a label's column types.

Conversion is deliberately narrower than Spark's cast: no white space, no
type-name words (``yes``, ``inf``), no rounding and no overflow wrapping.

* integers: optional sign and digits, within the type's range;
* double/float: a decimal or exponent literal within range, or exactly
  ``NaN``, ``Infinity``, ``-Infinity``;
* decimal(p,s): optional sign, digits, at most s decimals and p-s integer digits;
* date: a real ``yyyy-MM-dd``;
* timestamp_ntz: ``yyyy-MM-ddTHH:mm:ss``, optional fraction up to 6 digits,
  optional ``Z``, read as that wall time;
* boolean: ``true`` or ``false``;
* string: as is.

Each rule is a regular expression (shape) plus ``try_cast`` (range and
calendar validity), all JVM built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = r"^[+-]?[0-9]+\z"
_FLOAT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_SPECIAL_FLOATS = ("NaN", "Infinity", "-Infinity")
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)Z?\z"


def _like(v: Column, pattern: str) -> Column:
    return F.coalesce(F.call_function("regexp_like", v, F.lit(pattern)), F.lit(False))


def convert(v: Column, dt: T.DataType) -> tuple[Column, Column]:
    """(ok, value): whether non-null text ``v`` converts to ``dt``, and the converted value.

    ``ok`` is true for a null ``v`` (null stays null).
    """
    name = dt.simpleString()
    if isinstance(dt, T.StringType):
        return F.lit(True), v
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        value = F.when(_like(v, _INT), v.try_cast(dt))
    elif isinstance(dt, (T.DoubleType, T.FloatType)):
        special = v.isin(*_SPECIAL_FLOATS)
        cast = v.try_cast(dt)
        finite_literal = _like(v, _FLOAT) & ~F.isnan(cast) & (F.abs(cast) != F.lit(float("inf")))
        value = F.when(special | finite_literal, cast)
    elif isinstance(dt, T.DecimalType):
        whole = dt.precision - dt.scale
        frac = f"(?:\\.[0-9]{{0,{dt.scale}}})?" if dt.scale > 0 else ""
        pattern = f"^[+-]?[0-9]{{1,{whole}}}{frac}\\z" if whole > 0 else f"^[+-]?0?{frac}\\z"
        value = F.when(_like(v, pattern), v.try_cast(dt))
    elif isinstance(dt, T.DateType):
        value = F.when(_like(v, _DATE), v.try_cast(dt))
    elif isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        wall = F.regexp_extract(v, _TS, 1)
        if isinstance(dt, T.TimestampType):
            # The wall time is read as UTC.
            wall = F.concat(wall, F.lit("Z"))
        value = F.when(_like(v, _TS), wall.try_cast(dt))
    elif isinstance(dt, T.BooleanType):
        value = F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))
    else:
        raise TypeError(f"no text conversion for {name}")
    return v.isNull() | value.isNotNull(), value
