"""Encoding table rows as topic messages.

A message value is the row's fields joined by bare commas, with no quoting,
so a row can be encoded only when no field is null and no text field holds
a comma; otherwise the row is rejected with a reason.  Numbers and booleans
are rendered so that decoding the value gives the row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.render import render
from keyflow.operators.decode import ITEM_LAYOUT, REASON, VISIT_LAYOUT, VISIT_NONEMPTY


def encode(
    rows: DataFrame,
    layout: tuple[tuple[str, str], ...],
    key_column: str,
    carry: tuple[str, ...] = (),
    nonempty: tuple[str, ...] = (),
) -> DataFrame:
    """``carry`` columns, ``key``, ``value`` and ``reason`` (null when encodable)."""
    reason = None
    for name, kind in layout:
        cond_null = F.col(name).isNull()
        reason = F.when(cond_null, F.lit(f"null {name}")) if reason is None else reason.when(
            cond_null, F.lit(f"null {name}")
        )
        if kind == "text":
            reason = reason.when(F.col(name).contains(","), F.lit(f"comma in {name}"))
            if name in nonempty:
                reason = reason.when(F.col(name) == "", F.lit(f"empty {name}"))
    value = F.concat_ws(",", *[render(F.col(name)) for name, _ in layout])
    return rows.select(
        *carry,
        F.col(key_column).cast("string").alias("key"),
        F.when(reason.isNull(), value).alias("value"),
        reason.alias(REASON),
    )


def encodable(encoded: DataFrame) -> DataFrame:
    return encoded.where(F.col(REASON).isNull()).drop(REASON)


def encode_visits(rows: DataFrame, carry: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Visit rows keyed by IP: ``event_id,time,site,ip,user_id``."""
    return encode(rows, VISIT_LAYOUT, "ip", carry, VISIT_NONEMPTY)


def encode_items(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stock rows keyed by brand, in the topic's field order.

    The topic order (brand, name, price, units, expired, rack) holds for
    both stock tables, whatever their column order.
    """
    return encode(rows, ITEM_LAYOUT, "item_brand_name", carry)
