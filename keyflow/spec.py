"""Keyed table declarations.

A :class:`TableSpec` names a table's data columns and types, its partition
key, its clustering key, an optional time-to-live and the text columns that
must hold ASCII only.  Spark does not enforce primary keys, so the write
operators in :mod:`keyflow.operators.writes` do.

Stored rows carry two bookkeeping columns beside the data columns:

``write_ts``
    when the row was last written (a timestamp); the lifetime runs from it.
``write_order``
    a struct ``(tier, ts, partition, offset)`` giving the row's place in the
    write order.  Rows that were already stored before the current ingest
    have ``tier = 0``; rows written from topic messages have ``tier = 1`` and
    the message's timestamp, partition and offset.  The struct compares
    field by field, which is exactly the order writes are applied in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

WRITE_TS = "write_ts"
WRITE_ORDER = "write_order"

WRITE_ORDER_TYPE = T.StructType(
    [
        T.StructField("tier", T.IntegerType(), False),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: columns, primary key, lifetime and text rules."""

    name: str
    schema: T.StructType
    partition_key: tuple[str, ...]
    clustering_key: tuple[str, ...] = ()
    ttl_seconds: int | None = None
    ascii_columns: tuple[str, ...] = field(default=())
    first_write_wins: bool = False

    @property
    def primary_key(self) -> tuple[str, ...]:
        return self.partition_key + self.clustering_key

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.primary_key]

    @property
    def stored_columns(self) -> list[str]:
        """Data columns plus ``write_ts``: the table as readers see it."""
        return self.columns + [WRITE_TS]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    def float_key_columns(self) -> list[str]:
        return [
            c
            for c in self.primary_key
            if isinstance(self.type_of(c), (T.FloatType, T.DoubleType))
        ]


# Page visits: the latest visit of each user.
VISITS = TableSpec(
    name="visitdetails",
    schema=T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("event_id", T.IntegerType()),
            T.StructField("ip", T.StringType()),
            T.StructField("site", T.StringType()),
            T.StructField("time", T.LongType()),
        ]
    ),
    partition_key=("user_id",),
)

# Stock records: the latest record per brand, item and price, for one hour.
ITEMS = TableSpec(
    name="itemdata",
    schema=T.StructType(
        [
            T.StructField("item_brand_name", T.StringType()),
            T.StructField("item_name", T.StringType()),
            T.StructField("item_price", T.FloatType()),
            T.StructField("available_units", T.DoubleType()),
            T.StructField("expired", T.BooleanType()),
            T.StructField("rack_number", T.ShortType()),
        ]
    ),
    partition_key=("item_brand_name",),
    clustering_key=("item_name", "item_price"),
    ttl_seconds=3600,
    ascii_columns=("item_brand_name",),
)

# Stock records: the first record per brand, item and rack, kept for good.
RACKS = TableSpec(
    name="compound_primarykey_test",
    schema=T.StructType(
        [
            T.StructField("item_brand_name", T.StringType()),
            T.StructField("item_name", T.StringType()),
            T.StructField("rack_number", T.ShortType()),
            T.StructField("available_units", T.DoubleType()),
            T.StructField("expired", T.BooleanType()),
            T.StructField("item_price", T.FloatType()),
        ]
    ),
    first_write_wins=True,
    partition_key=("item_brand_name", "item_name"),
    clustering_key=("rack_number",),
)
