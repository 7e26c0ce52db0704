"""Numbering rows within groups without putting a whole group in one task.

A plain window ``row_number() over (partition by g order by o)`` sends
each group to a single task, which fails when one group holds a large
share of the table.  Here the rows are range-partitioned on ``(g, o)``, so
a large group is spread over many consecutive ranges.  Each row is numbered
within its (range, group) piece, which is bounded by the range size, and the
row counts of the earlier pieces of its group are added.  The piece counts
form a small table (at most ranges + groups rows).

The range-partitioned rows are checkpointed once (written to the session's
checkpoint folder) and both the numbering and the counting read that copy:
range boundaries come from sampling, and two separate evaluations of a
shuffled input need not sample the same rows, so they could disagree on
which range a row falls in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.sources import files

_PIECE = "_piece"
_LOCAL = "_local"
_COUNT = "_count"
_BEFORE = "_before"


def number_within_groups(
    df: DataFrame,
    group: list[str],
    order: list[str],
    out: str = "rank",
    ranges: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``out``, of the type ``kind``: the 1-based position of each row in its group's order.

    ``order`` should make rows unique within a group (a primary key does);
    rows tied on it get distinct numbers in no fixed order.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.work_root(spark)
    pieces = (
        df.repartitionByRange(ranges, *group, *order)
        .withColumn(_PIECE, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = pieces.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PIECE, *group).orderBy(*order))
    )
    counts = pieces.groupBy(*group, _PIECE).agg(F.count(F.lit(1)).alias(_COUNT))
    before = counts.withColumn(
        _BEFORE,
        F.coalesce(
            F.sum(_COUNT).over(
                Window.partitionBy(*group)
                .orderBy(_PIECE)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop(_COUNT)
    return (
        local.join(before, [*group, _PIECE], "inner")
        .withColumn(out, (F.col(_LOCAL) + F.col(_BEFORE)).cast(kind))
        .drop(_PIECE, _LOCAL, _BEFORE)
    )


def neighbours(
    df: DataFrame, group: list[str], stretch: Column, order: list[str], values: list[str], repeated: str | None = None
) -> DataFrame:
    """Each pair of rows that follow one another in their group: ``group``, ``before`` and ``after``.

    The structs ``before`` and ``after`` hold the columns ``order`` and ``values``.  ``stretch``
    cuts the order into stretches, a null one first.  Rows are put in order within a stretch, and of each
    stretch only the first and the last row meet those of the others, so a large group is spread over its stretches.

    If only rows close to one another matter, ``df`` may hold the last rows of a stretch again in the next one, with
    the column ``repeated`` true.  They are then all that a stretch knows of earlier ones, and its ends needn't be moved.
    """
    row = F.struct(*order, *values)
    if repeated:
        within = Window.partitionBy(*group, stretch).orderBy(*order, *values)
        pairs = df.select(*group, F.lag(row).over(within).alias("before"), row.alias("after"), repeated).where(~F.col(repeated))
    else:
        rows = df.select(*group, stretch.alias("_stretch"), row.alias("after"))
        within = Window.partitionBy(*group, "_stretch").orderBy("after")
        ends = rows.groupBy(*group, "_stretch").agg(F.min("after").alias("after"), F.max("after").alias("_last"))
        across = Window.partitionBy(*group).orderBy("_stretch")
        pairs = rows.withColumn("before", F.lag("after").over(within)).unionByName(
            ends.withColumn("before", F.lag("_last").over(across)).drop("_last")
        )
    return pairs.where("before is not null").select(*group, "before", "after")
