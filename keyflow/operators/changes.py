"""What turns one version of a keyed table into another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.spec import TableSpec


def table_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per primary key whose row isn't the same in both: the key, ``change``, and the row after.

    ``change`` is 'added', 'removed' or 'changed'.  Nulls are equal to each other
    only.  The values of a removed row are null.
    """
    key = list(spec.primary_key)
    values = [x for x in spec.stored_columns if x not in key]
    old = before.select(*key, F.struct(*values).alias("_old"))
    new = after.select(*key, F.struct(*values).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed").alias("change")
    )
    differ = old.join(new, key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return differ.select(*key, change, *[F.col(f"_new.{x}").alias(x) for x in values])
