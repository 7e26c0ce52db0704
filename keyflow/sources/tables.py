"""Keyed tables stored as numbered Parquet snapshots.

Parquet files cannot be updated in place, so every change writes a new
snapshot of the whole table (``snap-<version>``) and then records a small
commit file (``_commits/<version>.json``).  Readers load the highest
committed version; a snapshot without its commit file is ignored, so a
failed write is never visible.

A table may be kept bucketed by its primary key.  Its snapshots are then
written with ``bucketBy`` and registered in the session catalog, so that
Spark knows every row's bucket; merging a micro-batch into such a table
joins the batch against it bucket by bucket, and only the batch moves
across the network.  The commit file also records which stream
and micro-batch produced the snapshot, which lets a restarted stream skip
batches it has already applied.  One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.sources import files
from keyflow.spec import WRITE_ORDER, WRITE_ORDER_TYPE, WRITE_TS, TableSpec

COMMITS = "_commits"


KEY_TEXT_PREFIX = "_key_"


def normalize_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Treat ``-0.0`` and ``0.0`` in floating-point key columns as one key."""
    fixes = {
        c: F.when(F.col(c) == 0, F.lit(0.0).cast(spec.type_of(c))).otherwise(F.col(c))
        for c in spec.float_key_columns()
    }
    return df.withColumns(fixes) if fixes else df


def bucket_keys(spec: TableSpec) -> list[str]:
    """Columns a table is bucketed and joined on: its primary key, with each
    floating-point column replaced by its exact text.

    Spark normalises floating-point join keys with an expression, which hides
    a bucketed layout on the raw column; the text of a normalised float is
    an exact stand-in that needs no such step.
    """
    floats = set(spec.float_key_columns())
    return [f"{KEY_TEXT_PREFIX}{c}" if c in floats else c for c in spec.primary_key]


def with_bucket_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the text twins of floating-point key columns, unless present."""
    fixes = {
        f"{KEY_TEXT_PREFIX}{c}": F.when(F.col(c) == 0, F.lit("0.0")).otherwise(F.col(c).cast("string"))
        for c in spec.float_key_columns()
        if f"{KEY_TEXT_PREFIX}{c}" not in df.columns
    }
    return df.withColumns(fixes) if fixes else df


def load_stored_rows(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table as earlier runs stored it: data columns plus ``write_ts``.

    Rows read this way rank before every message in the write order.
    """
    df = spark.read.parquet(path).select(*spec.stored_columns)
    return with_stored_order(df)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """A table without rows, for builds from a topic alone."""
    return with_stored_order(spark.createDataFrame([], T.StructType(spec.schema.fields + [T.StructField(WRITE_TS, T.TimestampType())])))


def with_stored_order(df: DataFrame) -> DataFrame:
    """Give rows that predate the ingest the lowest write-order tier."""
    if WRITE_ORDER in df.columns:
        return df
    order = F.struct(
        F.lit(0).alias("tier"),
        F.col(WRITE_TS).alias("ts"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    ).cast(WRITE_ORDER_TYPE)
    return df.withColumn(WRITE_ORDER, order)


@dataclass
class Commit:
    version: int
    stream: str | None = None
    batch_id: int | None = None
    note: str | None = None
    path: str | None = None
    buckets: int | None = None


class SnapshotTable:
    """A keyed table kept as committed Parquet snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.buckets = buckets

    def _catalog_name(self, version: int) -> str:
        digest = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:16]
        return f"keyflow_{digest}_v{version:010d}"

    def _extra_keys(self) -> list[str]:
        return [k for k in bucket_keys(self.spec) if k not in self.spec.columns]

    def _columns_ddl(self, extra: list[str]) -> str:
        fields = [*self.spec.schema.fields, T.StructField(WRITE_TS, T.TimestampType())]
        fields.append(T.StructField(WRITE_ORDER, WRITE_ORDER_TYPE))
        fields.extend(T.StructField(k, T.StringType()) for k in extra)
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def _forget(self, version: int) -> None:
        """Drop an older version's catalog entry; its files stay where they are.

        Only external entries (those naming a location) are dropped, and
        dropping those never touches the data.
        """
        name = self._catalog_name(version)
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")

    def _bucketed(self, commit: Commit) -> DataFrame:
        """A bucketed snapshot, registered in this session's catalog if need be."""
        name = self._catalog_name(commit.version)
        keys = ", ".join(f"`{c}`" for c in bucket_keys(self.spec))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self._columns_ddl(self._extra_keys())}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {commit.buckets} BUCKETS "
            f"LOCATION '{self._snapshot_path(commit.version)}'"
        )
        return self.spark.table(name)

    def _snapshot_path(self, version: int) -> str:
        return f"{self.root}/snap-{version:010d}"

    def _key_filters(self) -> dict[str, str]:
        """Options that give text key columns a Bloom filter, by which lookups pass over row groups without the key."""
        texts = [x for x in self.spec.primary_key if isinstance(self.spec.type_of(x), T.StringType)]
        filters = {f"parquet.bloom.filter.enabled#{x}": "true" for x in texts}
        return filters | {"parquet.bloom.filter.adaptive.enabled": "true"}

    def _commit_names(self) -> list[str]:
        names = files.list_names(self.spark, f"{self.root}/{COMMITS}")
        return [n for n in names if n.endswith(".json")]

    def _load(self, name: str) -> Commit:
        return Commit(**json.loads(files.read_text(self.spark, f"{self.root}/{COMMITS}/{name}")))

    def commits(self) -> list[Commit]:
        """Every commit, oldest first."""
        return [self._load(n) for n in self._commit_names()]

    def latest(self) -> Commit | None:
        names = self._commit_names()
        return self._load(names[-1]) if names else None

    def _has_batches(self) -> bool:
        """Whether a stream has written to this table."""
        return any(self._load(name).batch_id is not None for name in reversed(self._commit_names()))

    def last_batch(self, stream: str) -> int:
        """The last micro-batch of ``stream`` applied to this table, or -1.

        Reads commits from the newest back to the latest one of ``stream``,
        which is usually the newest itself.  Commits made outside the stream
        (a delete run while it is stopped) carry no batch id and are passed
        over, so the record survives them.
        """
        for name in reversed(self._commit_names()):
            commit = self._load(name)
            if commit.stream == stream and commit.batch_id is not None:
                return commit.batch_id
        return -1

    def read(self, version: int | None = None) -> DataFrame:
        """The current rows, with ``write_ts`` and ``write_order``, or those of an earlier ``version``.

        A version stays as it is while streams go on writing later ones.
        """
        latest = self.latest()
        if version is not None and (latest is None or version != latest.version):
            latest = next((c for c in self.commits() if c.version == version), None)
        if latest is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}" + ("" if version is None else f" of version {version}"))
        if latest.path is not None:
            adopted = self.spark.read.parquet(latest.path).select(*self.spec.stored_columns)
            return with_stored_order(adopted)
        if latest.buckets and version is None:
            return self._bucketed(latest)
        # An empty snapshot may have no file that names the columns.
        return self.spark.read.schema(self._columns_ddl([])).parquet(self._snapshot_path(latest.version))

    def rows(self, version: int | None = None) -> DataFrame:
        """The rows as readers see them: data columns and ``write_ts``."""
        return self.read(version).select(*self.spec.stored_columns)

    def adopt(self, path: str, note: str | None = None) -> Commit:
        """Make existing stored rows at ``path`` the next version, without copying them.

        The folder is only read, never changed; the next write makes a new
        snapshot of its own.
        """
        latest = self.latest()
        version = 0 if latest is None else latest.version + 1
        commit = Commit(version=version, note=note, path=path)
        files.write_text(
            self.spark, f"{self.root}/{COMMITS}/{version:010d}.json", json.dumps(commit.__dict__)
        )
        return commit

    def commit(
        self, df: DataFrame, stream: str | None = None, batch_id: int | None = None, note: str | None = None
    ) -> Commit:
        """Write ``df`` as the next snapshot and record its commit."""
        latest = self.latest()
        version = 0 if latest is None else latest.version + 1
        if WRITE_ORDER not in df.columns and self._has_batches():
            raise ValueError("these rows have lost their write order; take them from read(), not rows()")
        df = with_stored_order(df)
        if self.buckets:
            # Rows merged into a bucketed table arrive partitioned by these
            # keys, so each task writes one file for its one bucket.
            keys = bucket_keys(self.spec)
            df = with_bucket_keys(df, self.spec).select(*self.spec.stored_columns, WRITE_ORDER, *self._extra_keys())
            if stream is None:
                df = df.repartition(self.buckets, *keys)
            (
                df.write.mode("overwrite")
                .options(**self._key_filters())
                .bucketBy(self.buckets, *keys)
                .sortBy(*keys)
                .option("path", self._snapshot_path(version))
                .saveAsTable(self._catalog_name(version))
            )
        else:
            df = df.select(*self.spec.stored_columns, WRITE_ORDER)
            df.sortWithinPartitions(*self.spec.primary_key).write.mode("overwrite").options(**self._key_filters()).parquet(
                self._snapshot_path(version)
            )
        commit = Commit(version=version, stream=stream, batch_id=batch_id, note=note, buckets=self.buckets)
        if latest is not None and latest.buckets:
            self._forget(latest.version)
        files.write_text(
            self.spark, f"{self.root}/{COMMITS}/{version:010d}.json", json.dumps(commit.__dict__)
        )
        return commit
