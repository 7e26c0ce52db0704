"""Rendering typed values as message text.

Integers print as plain decimal digits, booleans as ``true``/``false`` and
floating-point values as the shortest text that reads back to the same
value (``NaN``, ``Infinity`` and exponent forms such as ``1.0E-4``
included), which the parsers in :mod:`keyflow.functions.parse` accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render(value: Column) -> Column:
    return value.cast("string")


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC of a timestamp, as a visit's ``time`` field holds."""
    return F.unix_millis(ts)
