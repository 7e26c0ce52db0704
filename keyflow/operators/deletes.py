"""Deletes on keyed tables.

A delete takes the current rows and returns the next ones.  A condition
that is null for a row (say, a range test on a nulled column) does not
hit it, so such rows are kept.  Column deletes null cells in one
projection, so the condition sees the old values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.spec import WRITE_ORDER, TableSpec


def hit(condition: Column | str) -> Column:
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return F.coalesce(condition, F.lit(False))


def delete_where(rows: DataFrame, condition: Column | str) -> DataFrame:
    """Remove the rows for which ``condition`` is true."""
    return rows.where(~hit(condition))


def partition_condition(spec: TableSpec, **values) -> Column:
    """Equality on every partition-key column, values cast to the column types."""
    missing = [c for c in spec.partition_key if c not in values]
    if missing:
        raise ValueError(f"partition key columns missing: {missing}")
    return key_condition(spec, **values)


def key_condition(spec: TableSpec, **values) -> Column:
    """Conjunction of equalities on the named columns of ``spec``."""
    cond = F.lit(True)
    for c, v in values.items():
        if v == 0 and isinstance(spec.type_of(c), (T.FloatType, T.DoubleType)):
            # A range, as an equality pushed down to Parquet tells 0.0 from -0.0.
            zero = [F.lit(z).cast(spec.type_of(c)) for z in (-0.0, 0.0)]
            cond = cond & (F.col(c) >= zero[0]) & (F.col(c) <= zero[1])
        else:
            cond = cond & (F.col(c) == F.lit(v).cast(spec.type_of(c)))
    return cond


def delete_partition(rows: DataFrame, spec: TableSpec, **values) -> DataFrame:
    """Remove a whole partition, named by all its partition-key values."""
    return delete_where(rows, partition_condition(spec, **values))


def delete_keys(rows: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Remove the rows whose primary key appears in ``keys``.

    An anti join: Spark broadcasts ``keys`` only when its measured size is
    under the broadcast threshold, and shuffles both sides otherwise.
    """
    return rows.join(keys.select(*spec.primary_key), list(spec.primary_key), "left_anti")


def delete_columns(rows: DataFrame, spec: TableSpec, condition: Column | str, columns: list[str]) -> DataFrame:
    """Null ``columns`` of the rows hit by ``condition``; rows and write times stay.

    Where the first write wins, a row that was hit ranks before every message
    from then on, so a late one can't bring the old values back.
    """
    bad = [c for c in columns if c in spec.primary_key]
    if bad:
        raise ValueError(f"key columns cannot be deleted: {bad}")
    hits = hit(condition)
    changes = {c: F.when(hits, F.lit(None).cast(spec.type_of(c))).otherwise(F.col(c)) for c in columns}
    if spec.first_write_wins and WRITE_ORDER in rows.columns:
        order = F.col(WRITE_ORDER)
        changes[WRITE_ORDER] = F.when(hits, order.withField("tier", F.lit(0))).otherwise(order)
    return rows.withColumns(changes)
