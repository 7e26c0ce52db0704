"""Strict text-to-number parsing.

Each parser returns the typed value, or null when the text is not a valid
literal of that type.  Spark's casts are more lenient than the record format
(they trim spaces and accept a decimal point in integers), so every cast is
guarded by a pattern first.  The accepted forms are:

* integers: an optional ``+`` or ``-`` then ASCII digits, within the range
  of the target type;
* floating point: an optional sign, then ``NaN``, ``Infinity``, or a decimal
  number (point and exponent optional) or a hexadecimal one (``0x1.8p3``),
  numbers optionally ending in ``f`` or ``d``; characters up to U+0020 around
  it are ignored;
* booleans: ``true`` or ``false`` in any letter case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
HEXADECIMAL = r"0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
FLOAT_PATTERN = rf"\A[\x00-\x20]*[+-]?(NaN|Infinity|({DECIMAL}|{HEXADECIMAL})[fFdD]?)[\x00-\x20]*\z"


def _guarded(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def parse_int(text: Column) -> Column:
    return _guarded(text, INTEGER_PATTERN, "int")


def parse_bigint(text: Column) -> Column:
    return _guarded(text, INTEGER_PATTERN, "bigint")


def parse_smallint(text: Column) -> Column:
    return _guarded(text, INTEGER_PATTERN, "smallint")


def parse_float(text: Column) -> Column:
    return _guarded(text, FLOAT_PATTERN, "float")


def parse_double(text: Column) -> Column:
    return _guarded(text, FLOAT_PATTERN, "double")


def parse_boolean(text: Column) -> Column:
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


PARSERS = {
    "int": parse_int,
    "bigint": parse_bigint,
    "smallint": parse_smallint,
    "float": parse_float,
    "double": parse_double,
    "boolean": parse_boolean,
}
