"""Writes into keyed tables: conform, last-write-wins, first-write-wins, lifetime.

Both merges are one aggregation over the union of the stored rows and the
new rows, grouped by primary key.  Each row carries ``write_order``
(see :mod:`keyflow.spec`), and the aggregation keeps the row with the
greatest (upsert) or least (insert-if-absent) order.  Spark aggregates
partially before the shuffle, so a hot key collapses to one row per task
before any data moves, and redelivered copies of a message, being equal,
collapse with it.  Because the result depends only on the set of rows and
not on how they are split into batches, applying a batch twice or in
pieces gives the same table.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.decode import REASON
from keyflow.spec import WRITE_ORDER, WRITE_ORDER_TYPE, WRITE_TS, TableSpec
from keyflow.sources.tables import bucket_keys, normalize_keys, with_bucket_keys, with_stored_order

ASCII_ONLY = r"\A[\x00-\x7F]+\z"


def to_instant(value: datetime | str) -> datetime:
    """A timezone-aware instant; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def hold_to_types(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast rows to the table's declared types, with ``reason`` for values that do not fit.

    For rows that do not come from the decoder (another table, a file): each
    data column is cast to its declared type; a non-null value the type
    cannot hold (an ``int`` over the ``smallint`` range, text that is not a
    number) gets a reason instead of being silently nulled.  Columns beyond
    the spec's are carried unchanged.
    """
    cast = {c: F.col(c).try_cast(spec.type_of(c)) for c in spec.columns}
    reason = None
    for c in spec.columns:
        bad = F.col(c).isNotNull() & cast[c].isNull()
        reason = F.when(bad, F.lit(f"bad {c}")) if reason is None else reason.when(bad, F.lit(f"bad {c}"))
    if REASON in rows.columns:
        reason = F.coalesce(F.col(REASON), reason)
    extra = [c for c in rows.columns if c not in spec.columns and c != REASON]
    return rows.select(*[cast[c].alias(c) for c in spec.columns], *extra, reason.alias(REASON))


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``reason`` for rows the table refuses: null or empty key, non-ASCII text.

    Keys must be present; a single-column partition key must also be
    non-empty, and the spec's ASCII columns must hold code points 0-127.
    """
    reason = F.lit(None).cast("string")
    checks = []
    for c in spec.primary_key:
        checks.append((F.col(c).isNull(), f"null {c}"))
    if len(spec.partition_key) == 1:
        checks.append((F.col(spec.partition_key[0]) == "", f"empty {spec.partition_key[0]}"))
    for c in spec.ascii_columns:
        checks.append((~F.col(c).rlike(ASCII_ONLY) & (F.col(c) != ""), f"non-ASCII {c}"))
    if checks:
        cond, text = checks[0]
        reason = F.when(cond, F.lit(text))
        for cond, text in checks[1:]:
            reason = reason.when(cond, F.lit(text))
    if REASON in rows.columns:
        reason = F.coalesce(F.col(REASON), reason)
    return rows.withColumn(REASON, reason)


def stamp_messages(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Table rows from decoded messages, written at the message's time and place."""
    order = F.struct(
        F.lit(1).alias("tier"),
        F.col("msg_ts").alias("ts"),
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
    ).cast(WRITE_ORDER_TYPE)
    return decoded.select(*spec.columns, F.col("msg_ts").alias(WRITE_TS), order.alias(WRITE_ORDER))


def _merge(current: DataFrame, changes: DataFrame, spec: TableSpec, pick) -> DataFrame:
    cols = [*spec.stored_columns, WRITE_ORDER]
    both = normalize_keys(
        with_stored_order(current).select(*cols).unionByName(with_stored_order(changes).select(*cols)),
        spec,
    )
    rest = [c for c in cols if c not in spec.primary_key]
    # The order leads the struct, so comparing structs compares write order.
    winner = pick(F.struct(F.col(WRITE_ORDER).alias("_o"), *[F.col(c) for c in rest])).alias("_w")
    return both.groupBy(*spec.primary_key).agg(winner).select(
        *spec.primary_key, *[F.col(f"_w.{c}").alias(c) for c in rest]
    ).select(*cols)


def upsert(current: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Last write wins: per key, the row with the greatest write order.

    Message rows always follow stored rows, so a key with messages takes
    its last message whole; other keys keep their stored row.
    """
    return _merge(current, changes, spec, F.max)


def insert_if_absent(current: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """First write wins: stored keys keep their row; a new key takes its first message."""
    return _merge(current, changes, spec, F.min)


def merge_batch(current: DataFrame, changes: DataFrame, spec: TableSpec, last: bool = True) -> DataFrame:
    """Merge a micro-batch into a table: last write wins (``last``) or first write wins.

    The result carries the table's bucket-key columns (see
    :func:`keyflow.sources.tables.bucket_keys`) beside its stored columns.

    Gives the same rows as :func:`upsert` / :func:`insert_if_absent`, but is
    shaped for a small batch and a large table: the batch is reduced to one
    row per key (its only shuffle), then joined to the table on the primary
    key.  When the table is bucketed by its primary key (see
    :class:`keyflow.sources.tables.SnapshotTable`), the join reads it bucket
    by bucket and the table itself is not shuffled.
    """
    keys = bucket_keys(spec)
    cols = [*spec.stored_columns, WRITE_ORDER]
    extra = [k for k in keys if k not in cols]
    rest = [c for c in cols if c not in keys]
    pick = F.max if last else F.min
    stamped = normalize_keys(with_stored_order(changes).select(*cols), spec)
    reduced = (
        with_bucket_keys(stamped, spec)
        .groupBy(*keys)
        .agg(pick(F.struct(F.col(WRITE_ORDER).alias("_o"), *[F.col(c) for c in rest])).alias("_n"))
    )
    table = with_bucket_keys(with_stored_order(current), spec).select(*cols, *extra)
    joined = table.alias("_c").join(reduced.alias("_r"), keys, "full_outer")
    new_order, old_order = F.col("_r._n._o"), F.col(f"_c.{WRITE_ORDER}")
    better = new_order > old_order if last else new_order < old_order
    take_new = F.col("_r._n").isNotNull() & (old_order.isNull() | better)
    merged = joined.select(
        *keys, *[F.when(take_new, F.col(f"_r._n.{c}")).otherwise(F.col(f"_c.{c}")).alias(c) for c in rest]
    )
    # Stored rows adopted as they were may still hold -0.0 in a key column.
    return normalize_keys(merged, spec).select(*cols, *extra)


def lifetime_filter(spec: TableSpec, as_of: datetime | str) -> Column:
    """True for rows alive at ``as_of``: ``write_ts + ttl > as_of``."""
    if spec.ttl_seconds is None:
        return F.lit(True)
    threshold = to_instant(as_of) - timedelta(seconds=spec.ttl_seconds)
    return F.col(WRITE_TS) > F.lit(threshold)


def expire(df: DataFrame, spec: TableSpec, as_of: datetime | str | None) -> DataFrame:
    """Rows still alive at ``as_of``; every row when the table has no lifetime."""
    if as_of is None or spec.ttl_seconds is None:
        return df
    return df.where(lifetime_filter(spec, as_of))
