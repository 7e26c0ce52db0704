"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.files import new_run_dir

#: Column that tells rows apart where ids are null or repeated.
ROW = "row_number"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Lost executors then cost a re-read, not a recomputation, and several
    later steps can use the rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a different number for each row in ``ROW``, stored so that every later read finds the same ones."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")
