"""Decoding comma-joined message lines into typed records.

A layout lists the fields of a line in order with their types.  Decoding is
one projection: split the line, pick fields by position, parse each field
strictly, and give the first failure as a reject reason.  Accepted and
rejected rows come from the same projection, so together they are exactly
the input messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.fields import field_at, split_fields
from keyflow.functions.parse import PARSERS
from keyflow.sources.topic import MESSAGE_ID

REASON = "reason"
POSITION = ["msg_partition", "msg_offset", "msg_ts"]

# Page-visit line: event_id,time,site,ip,user_id
VISIT_LAYOUT = (
    ("event_id", "int"),
    ("time", "bigint"),
    ("site", "text"),
    ("ip", "text"),
    ("user_id", "text"),
)
VISIT_NONEMPTY = ("user_id",)

# Stock line: item_brand_name,item_name,item_price,available_units,expired,rack_number
ITEM_LAYOUT = (
    ("item_brand_name", "text"),
    ("item_name", "text"),
    ("item_price", "float"),
    ("available_units", "double"),
    ("expired", "boolean"),
    ("rack_number", "smallint"),
)

_FIELDS = "_fields"


def split_messages(messages: DataFrame) -> DataFrame:
    """Drop the message key and cut each non-null payload into fields."""
    return messages.where(F.col("value").isNotNull()).select(
        *MESSAGE_ID, split_fields("value").alias("fields")
    )


def _parsed(raw: Column, kind: str) -> Column:
    return raw if kind == "text" else PARSERS[kind](raw)


def decode(
    messages: DataFrame,
    layout: tuple[tuple[str, str], ...],
    nonempty: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed fields of every message, with ``reason`` null when it decodes.

    ``keep`` names extra input columns to carry along (such as ``value``).
    """
    carried = [*POSITION, *[c for c in keep if c not in POSITION and c != "value"]]
    with_fields = messages.select(*carried, "value", split_fields("value").alias(_FIELDS))
    fields = F.col(_FIELDS)
    typed = {name: _parsed(field_at(fields, i), kind) for i, (name, kind) in enumerate(layout)}
    reason = F.when(F.col("value").isNull(), F.lit("null value")).when(
        F.size(fields) < len(layout), F.lit(f"fewer than {len(layout)} fields")
    )
    for name, kind in layout:
        if kind != "text":
            reason = reason.when(typed[name].isNull(), F.lit(f"bad {name}"))
        elif name in nonempty:
            reason = reason.when(typed[name] == "", F.lit(f"empty {name}"))
    record = F.struct(*[typed[name].alias(name) for name, _ in layout], reason.alias(REASON))
    raw = ["value"] if "value" in keep else []
    # The one-row inline keeps later filters on the decoded fields above it,
    # so each line is split and parsed once rather than once per use.
    return with_fields.select(*carried, *raw, F.inline(F.array(record)))


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col(REASON).isNull()).drop(REASON)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col(REASON).isNotNull())


def fail_on_reject(decoded: DataFrame) -> DataFrame:
    """Strict mode: the first rejected message fails the job."""
    message = F.concat(
        F.lit("undecodable message at partition "),
        F.col("msg_partition").cast("string"),
        F.lit(" offset "),
        F.col("msg_offset").cast("string"),
        F.lit(": "),
        F.col(REASON),
    )
    return decoded.withColumn(
        REASON, F.when(F.col(REASON).isNotNull(), F.raise_error(message)).otherwise(F.col(REASON))
    )


def decode_visits(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode(messages, VISIT_LAYOUT, VISIT_NONEMPTY, keep)


def decode_items(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode(messages, ITEM_LAYOUT, (), keep)


def reject_rows(decoded: DataFrame) -> DataFrame:
    """Quarantine shape: position, timestamp, raw text and reason."""
    return rejected(decoded).select(*POSITION, "value", REASON)
