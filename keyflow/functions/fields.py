"""Cutting a message line into fields.

Lines are split at every comma with no quoting, as a plain string split
does: quotes are ordinary characters, inner empty fields stay empty strings,
and trailing empty fields are dropped.  A line of commas only has no fields;
an empty line has the single field ``['']``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(value: Column | str) -> Column:
    """``array<string>`` of the comma-separated fields of ``value``.

    Trailing commas are trimmed (only commas at the very end; a final
    newline is kept), then the text is cut at every comma.
    """
    value = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(value, F.lit(","))
    only_commas = (trimmed == "") & (value != "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0), or null when the line has too few fields."""
    return F.get(fields, index)
