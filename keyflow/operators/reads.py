"""Reads on keyed tables: key and predicate filters, clustering order, limits.

A read applies its filters to the current rows first, then orders and
limits, and projects last, so a predicate may use columns that are not
returned.  Repeated filters are joined by AND.  The first ``n`` rows of a
read are the first in primary-key order (partition key, then clustering
key ascending), which Spark runs as a per-task top-k before one small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.deletes import key_condition
from keyflow.operators.ranking import number_within_groups
from keyflow.spec import TableSpec

# Spark plans a per-group limit as a bounded per-task top-k only up to this
# many rows per group.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _as_column(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def read(
    rows: DataFrame,
    spec: TableSpec,
    columns: list[str] | None = None,
    where: list[Column | str] | Column | str | None = None,
    limit: int | None = None,
    rank: str | None = None,
) -> DataFrame:
    """Filter, then take the first ``limit`` rows in key order, then project.

    ``rank`` names an optional output column numbering the returned rows
    1..n in key order.
    """
    conditions = [] if where is None else where if isinstance(where, list) else [where]
    for condition in conditions:
        rows = rows.where(_as_column(condition))
    order = [F.col(c).asc() for c in spec.primary_key]
    if limit is not None:
        rows = rows.orderBy(*order).limit(limit)
    if rank is not None:
        if limit is None:
            raise ValueError("rank needs a limit: numbering a whole read would use one task")
        # Numbers the at most ``limit`` rows left after the top-k.
        rows = rows.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return rows.select(*(columns or rows.columns), *([rank] if rank and columns else []))


def lookup(rows: DataFrame, spec: TableSpec, **key) -> DataFrame:
    """Rows matching the given key columns, values cast to the column types.

    A float key value is rounded to 32 bits first, and ``0.0`` matches
    ``-0.0``.
    """
    return rows.where(key_condition(spec, **key))


def clustering_rank(rows: DataFrame, spec: TableSpec, out: str = "rank") -> DataFrame:
    """Number every row by its clustering order within its partition."""
    return number_within_groups(rows, list(spec.partition_key), list(spec.clustering_key), out)


def bounded_clustering_rank(rows: DataFrame, spec: TableSpec, out: str = "rank") -> DataFrame:
    """As :func:`clustering_rank`, for tables whose partitions are small by type.

    Use only when the clustering key's type bounds a partition's size (a
    ``smallint`` rack number allows at most 65,536 rows); a plain window is
    then cheaper than the range-split numbering.
    """
    w = Window.partitionBy(*spec.partition_key).orderBy(*spec.clustering_key)
    return rows.withColumn(out, F.row_number().over(w))


def first_n_per_partition(
    rows: DataFrame,
    spec: TableSpec,
    n: int,
    where: list[Column | str] | Column | str | None = None,
    out: str = "rank",
) -> DataFrame:
    """For every partition, its first ``n`` matching rows in clustering order.

    For small ``n`` Spark keeps only the first ``n`` rows of each partition
    within every task before the shuffle, so a hot partition moves at most
    ``n`` rows per task.  Larger ``n`` falls back to the range-split
    numbering.
    """
    conditions = [] if where is None else where if isinstance(where, list) else [where]
    for condition in conditions:
        rows = rows.where(_as_column(condition))
    if n <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING, "1000")):
        w = Window.partitionBy(*spec.partition_key).orderBy(*spec.clustering_key)
        ranked = rows.withColumn(out, F.row_number().over(w))
    else:
        ranked = clustering_rank(rows, spec, out)
    return ranked.where(F.col(out) <= n)
