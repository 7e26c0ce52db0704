"""Micro-batch ingest: topic stream -> decode -> merge -> table snapshot.

Each micro-batch runs in ``foreachBatch``: the batch is persisted once and
fanned out to a preview and to one or more tables.  For each table, refused messages
go to quarantine, the others are merged, and the new
table state is committed as a snapshot that records the stream and the batch
id.  Spark's checkpoint tracks the source offsets; if a batch is replayed
after a failure, the recorded batch id makes the replay a no-op for the tables
that have it, and the others catch up.  The merge
itself is idempotent and independent of how the feed is split into
batches, so the final table equals a one-shot backfill of the same feed.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators import decode as dec
from keyflow.operators.writes import conform, expire, merge_batch, stamp_messages
from keyflow.sources import files
from keyflow.sources.tables import SnapshotTable
from keyflow.spec import ITEMS, RACKS, VISITS, TableSpec

PREVIEW_ROWS = 5
CLOCK = "clock"


def batch_path(root: str, batch_id: int, query_id: str | None) -> str:
    """Where a batch's side output goes; a query with a new checkpoint gets folders of its own."""
    return f"{root}/batch={batch_id}" + (f"/query={query_id}" if query_id else "")


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave to the query of a checkpoint; a new checkpoint at an old path has a new one."""
    return json.loads(files.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


@dataclass
class Quarantine:
    """Where rejected messages go, and whether a reject fails the run instead."""

    path: str | None = None
    strict: bool = False
    query_id: str | None = None

    def handle(self, decoded: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write or raise on rejects, each one once; return the accepted rows."""
        if self.strict:
            decoded = dec.fail_on_reject(decoded)
        elif self.path:
            target = self.path if batch_id is None else batch_path(self.path, batch_id, self.query_id)
            dec.reject_rows(decoded).distinct().write.mode("overwrite").parquet(target)
        return dec.accepted(decoded)


def visit_changes(messages: DataFrame, quarantine: Quarantine, batch_id: int | None = None) -> DataFrame:
    decoded = dec.decode_visits(messages, keep=("value",))
    return stamp_messages(quarantine.handle(decoded, batch_id), VISITS)


def item_changes(
    messages: DataFrame, spec: TableSpec, quarantine: Quarantine, batch_id: int | None = None
) -> DataFrame:
    """Stamped rows of the stock messages a stock table accepts (decoding and table rules)."""
    decoded = conform(dec.decode_items(messages, keep=("value",)), spec)
    return stamp_messages(quarantine.handle(decoded, batch_id), spec)


def merge_visits(current: DataFrame, messages: DataFrame, quarantine: Quarantine, batch_id=None) -> DataFrame:
    return merge_batch(current, visit_changes(messages, quarantine, batch_id), VISITS, last=True)


def merge_items(current: DataFrame, messages: DataFrame, quarantine: Quarantine, batch_id=None) -> DataFrame:
    return merge_batch(current, item_changes(messages, ITEMS, quarantine, batch_id), ITEMS, last=True)


def merge_racks(current: DataFrame, messages: DataFrame, quarantine: Quarantine, batch_id=None) -> DataFrame:
    return merge_batch(current, item_changes(messages, RACKS, quarantine, batch_id), RACKS, last=False)


MERGES = {VISITS.name: merge_visits, ITEMS.name: merge_items, RACKS.name: merge_racks}


def first_messages(batch: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` messages of a batch in write order (a top-k, no full sort)."""
    return batch.orderBy("msg_ts", "msg_partition", "msg_offset").limit(n)


@dataclass
class Sink:
    """A table that a stream keeps current.

    Rows whose lifetime is over at ``alive_at`` aren't copied into the next snapshot;
    it must not be later than any instant the table is read at.  ``CLOCK`` takes the time
    of each batch, and None keeps all rows.
    """

    table: SnapshotTable
    quarantine: Quarantine
    merge: Callable | None = None
    alive_at: datetime | str | None = None

    def take(self, batch: DataFrame, batch_id: int, stream_name: str) -> None:
        """Merge a micro-batch into the table, unless it has been."""
        if batch_id <= self.table.last_batch(stream_name):
            return
        merge = self.merge or MERGES[self.table.spec.name]
        merged = merge(self.table.read(), batch, self.quarantine, batch_id)
        # Dead rows go after the merge, as a message may replace a stored row and be dead itself.
        merged = expire(merged, self.table.spec, datetime.now(timezone.utc) if self.alive_at == CLOCK else self.alive_at)
        self.table.commit(merged, stream=stream_name, batch_id=batch_id)


def feed_writer(sinks: list[Sink], stream_name: str, preview: bool = True, preview_path: str | None = None):
    """The ``foreachBatch`` function of a stream that feeds several tables from one read.

    Each table remembers the batches that it has taken, so after a stop between two
    tables the replayed batch only reaches those that lack it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if all(batch_id <= sink.table.last_batch(stream_name) for sink in sinks):
            return
        batch.persist()
        try:
            if preview:
                head = first_messages(batch)
                if preview_path:
                    head = head.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                    head.write.mode("overwrite").parquet(batch_path(preview_path, batch_id, sinks[0].quarantine.query_id))
                else:
                    head.show(PREVIEW_ROWS, truncate=False)
            for sink in sinks:
                sink.take(batch, batch_id, stream_name)
        finally:
            batch.unpersist()

    return write_batch


def batch_writer(
    table: SnapshotTable,
    stream_name: str,
    quarantine: Quarantine,
    preview: bool = True,
    preview_path: str | None = None,
    merge: Callable | None = None,
    alive_at: datetime | str | None = None,
):
    """The ``foreachBatch`` function of a stream that feeds one table; see :class:`Sink`."""
    return feed_writer([Sink(table, quarantine, merge, alive_at)], stream_name, preview, preview_path)


def start_feed(
    stream: DataFrame,
    sinks: list[Sink],
    checkpoint: str,
    trigger: dict | None = None,
    preview: bool = True,
    preview_path: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps all ``sinks`` current; ``trigger`` defaults to a batch every 5 seconds.

    Pass ``{"availableNow": True}`` to process what has arrived and stop,
    as backfills and tests do.  Each stream needs its own ``checkpoint``,
    so two streams over one topic each see the whole feed.  Applied batches are
    remembered by the id of the query, so a fresh checkpoint starts anew.
    """
    trigger = trigger or {"processingTime": "5 seconds"}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = query_id(sinks[0].table.spark, checkpoint)
        named = [replace(sink, quarantine=replace(sink.quarantine, query_id=name)) for sink in sinks]
        feed_writer(named, name, preview, preview_path)(batch, batch_id)

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_ingest(
    stream: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    quarantine: Quarantine,
    trigger: dict | None = None,
    preview: bool = True,
    preview_path: str | None = None,
    merge: Callable | None = None,
    alive_at: datetime | str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps one table current; see :func:`start_feed` and :class:`Sink`."""
    return start_feed(stream, [Sink(table, quarantine, merge, alive_at)], checkpoint, trigger, preview, preview_path)


@dataclass
class IngestRun:
    """A started ingest: the table it writes and its streaming query."""

    table: SnapshotTable
    query: StreamingQuery


def wait_if_bounded(query: StreamingQuery, trigger: dict) -> None:
    """Block until an ``availableNow`` stream has caught up; leave other triggers running."""
    if trigger.get("availableNow") or trigger.get("once"):
        run_until_caught_up(query)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` stream stops; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_buckets(spark: SparkSession) -> int:
    """Bucket count for tables that streams merge into: one per shuffle partition,
    so a reduced micro-batch lines up with the table's buckets without a re-shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stream_table(spark: SparkSession, root: str, spec: TableSpec) -> SnapshotTable:
    """A snapshot table for a stream to merge into, bucketed by primary key."""
    return SnapshotTable(spark, root, spec, buckets=stream_buckets(spark))


def initial_table(spark: SparkSession, root: str, spec: TableSpec, stored_path: str) -> SnapshotTable:
    """A snapshot table under ``root`` starting from the stored rows at ``stored_path``.

    The stored folder is adopted as the first version rather than copied, so
    starting a stream costs nothing in proportion to the table.  A table
    already under ``root`` is resumed as it is.
    """
    table = stream_table(spark, root, spec)
    if table.latest() is None:
        table.adopt(stored_path, note="stored rows")
    return table
