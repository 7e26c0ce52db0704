"""Jobs that carry whole feeds on: both stock tables from one read, a re-keyed topic, changes and erasures reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.fields import field_at, split_fields
from keyflow.operators import decode as dec
from keyflow.operators.changes import table_changes
from keyflow.operators.writes import expire
from keyflow.plans import common as c
from keyflow.plans.items import INGEST_AS_OF, ITEMDATA_INGEST_LIVE_SQL
from keyflow.plans.racks import INSERT_RACKS_IF_ABSENT_SQL
from keyflow.plans.visits import VISITS_JOB_SQL, run_visits_job
from keyflow.sources import files
from keyflow.sources.topic import PARTITIONS, TOPIC_SCHEMA, distinct_messages, read_topic_stream, routed
from keyflow.spec import ITEMS, RACKS, VISITS
from keyflow.streaming.ingest import Quarantine, Sink, initial_table, start_feed, wait_if_bounded


def stock_feed_job(
    spark: SparkSession,
    base_dir: str,
    as_of: str = INGEST_AS_OF,
    trigger: dict | None = None,
    run_dir: str | None = None,
    strict: bool = False,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Keep both stock tables from one read of the topic; since when has each live item had its rack?

    Returns the rows of the lifetime table alive at ``as_of`` with ``rack_since`` and
    ``rack_units``: when the rack table's row of the same brand, name and rack was
    written, and its units.  Each table refuses messages by its own rules and
    remembers its own batches.  Call again with the same ``run_dir`` to resume, also after a stop
    between the two writes.
    """
    run = run_dir or files.new_run_dir(spark, "stock-feed")
    trigger = trigger or {"availableNow": True}
    items = initial_table(spark, f"{run}/items", ITEMS, c.path_of(base_dir, c.STOCK_STATE))
    racks = initial_table(spark, f"{run}/racks", RACKS, c.path_of(base_dir, c.RACK_STATE))
    sinks = [
        Sink(items, Quarantine(f"{run}/quarantine/items", strict), alive_at=as_of),
        Sink(racks, Quarantine(f"{run}/quarantine/racks", strict)),
    ]
    stream = stream if stream is not None else read_topic_stream(spark, c.path_of(base_dir, c.STOCK_TOPIC))
    wait_if_bounded(start_feed(stream, sinks, f"{run}/checkpoint", trigger, preview=False), trigger)
    place = ["item_brand_name", "item_name", "rack_number"]
    since = racks.rows().select(*place, F.col("write_ts").alias("rack_since"), F.col("available_units").alias("rack_units"))
    return (
        expire(items.rows(), ITEMS, as_of)
        .join(since, place, "left")
        .select(*ITEMS.primary_key, "available_units", "rack_number", "write_ts", "rack_since", "rack_units")
    )


STOCK_FEED_JOB_SQL = f"""
SELECT i.item_brand_name, i.item_name, i.item_price, i.available_units, i.rack_number, i.write_ts,
       r.write_ts AS rack_since, r.available_units AS rack_units
FROM ({ITEMDATA_INGEST_LIVE_SQL}) i LEFT JOIN ({INSERT_RACKS_IF_ABSENT_SQL}) r
  ON r.item_brand_name = i.item_brand_name AND r.item_name = i.item_name AND r.rack_number = i.rack_number
"""


def rekey_visit_topic(
    spark: SparkSession, base_dir: str, partitions: int = PARTITIONS, run_dir: str | None = None
) -> DataFrame:
    """Republish the visit topic keyed by user, so that each user's visits share a partition in write order.

    The new topic is written under ``run_dir/topic`` with the topic's columns and each
    message's old position; a topic stream can read it.  Messages that don't decode go to
    ``run_dir/quarantine``.  The decoded messages are checkpointed once, as the quarantine, the sampling
    of the new order and the move into it all read them.
    """
    run = run_dir or files.new_run_dir(spark, "visit-rekey")
    decoded = dec.decode_visits(distinct_messages(c.messages(spark, base_dir, c.VISIT_TOPIC)), keep=("value",))
    files.work_root(spark)
    decoded = decoded.select(*dec.POSITION, "value", "user_id", dec.REASON).checkpoint()
    old = {"msg_partition": "source_partition", "msg_offset": "source_offset", "user_id": "msg_key"}
    accepted = Quarantine(f"{run}/quarantine").handle(decoded).withColumnsRenamed(old)
    columns = ["source_partition", "source_offset", *TOPIC_SCHEMA.names]
    order = ["msg_ts", "source_partition", "source_offset"]
    keyed = accepted.select("source_partition", "source_offset", "msg_ts", "msg_key", "value")
    routed(keyed, "msg_key", order, partitions).select(*columns).write.parquet(f"{run}/topic")
    return spark.read.parquet(f"{run}/topic")


def visit_table_changes(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """What a run of the visit job adds, changes and removes, for copies of the table kept elsewhere.

    The stored table stays as it was; the changes are written under ``run_dir/changes``.
    """
    run = run_dir or files.new_run_dir(spark, "visit-changes")
    before = c.stored(spark, base_dir, c.VISIT_STATE, VISITS)
    job = run_visits_job(spark, before, read_topic_stream(spark, c.path_of(base_dir, c.VISIT_TOPIC)), run)
    after = job.table.rows(job.table.latest().version)
    changes = table_changes(before, after, VISITS)
    changes.select("user_id", "change", "event_id", "ip", "site", "time", "write_ts").write.parquet(f"{run}/changes")
    return spark.read.parquet(f"{run}/changes")


VISIT_TABLE_CHANGES_SQL = f"""
SELECT coalesce(b.user_id, a.user_id) AS user_id,
       CASE WHEN b.user_id IS NULL THEN 'added' WHEN a.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.event_id, a.ip, a.site, a.time, a.write_ts
FROM visit_state b FULL JOIN ({VISITS_JOB_SQL}) a ON a.user_id = b.user_id
WHERE b.user_id IS NULL OR a.user_id IS NULL
   OR (b.event_id, b.ip, b.site, b.time, b.write_ts) IS DISTINCT FROM (a.event_id, a.ip, a.site, a.time, a.write_ts)
"""


def erasure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per erasure request: what was held on the user, what the erasure removes, whom a mistyped id probably means.

    A user's messages are counted between their requests, each task first adding up its own,
    so a user with very many messages or requests costs one row for each request.
    """
    requests = c.erase_requests(spark, base_dir).select("request_id", "user_id", "requested_at")
    asked = requests.groupBy("user_id").agg(F.sort_array(F.collect_set("requested_at")).alias("_times"))
    messages = distinct_messages(c.messages(spark, base_dir, c.VISIT_TOPIC))
    user = field_at(split_fields("value"), len(dec.VISIT_LAYOUT) - 1)
    sent = messages.select(user.alias("user_id"), "msg_ts").where("user_id is not null")
    # The first request at or after a message erases it; null stands for none.
    erased_by = F.try_element_at(F.filter("_times", lambda t: t >= F.col("msg_ts")), F.lit(1)).alias("requested_at")
    counts = sent.join(asked, "user_id").groupBy("user_id", erased_by).agg(F.count("*").alias("_n"))
    events = requests.select("user_id", "requested_at").distinct().join(counts, ["user_id", "requested_at"], "left")
    until = Window.partitionBy("user_id").orderBy("requested_at")
    erased = events.select("user_id", "requested_at", F.coalesce(F.sum("_n").over(until), F.lit(0)).alias("erased_messages"))
    totals = counts.groupBy("user_id").agg(F.sum("_n").alias("_total"))

    stored = c.stored(spark, base_dir, c.VISIT_STATE, VISITS).select("user_id")
    known = stored.unionByName(sent.select("user_id")).distinct()
    folded = F.lower(F.trim("user_id"))
    alike = known.groupBy(folded.alias("_folded")).agg(F.min("user_id").alias("_alike"))
    return (
        requests.join(erased, ["user_id", "requested_at"], "left")
        .join(totals, "user_id", "left")
        .join(stored.withColumn("_stored", F.lit(True)), "user_id", "left")
        .withColumn("_folded", folded)
        .join(alike, "_folded", "left")
        .select(
            "request_id",
            "user_id",
            "requested_at",
            F.coalesce("_stored", F.lit(False)).alias("stored_visit"),
            F.coalesce("erased_messages", F.lit(0)).alias("erased_messages"),
            (F.coalesce("_total", F.lit(0)) - F.coalesce("erased_messages", F.lit(0))).alias("later_messages"),
            F.when(F.col("_stored").isNull() & F.col("_total").isNull(), F.col("_alike")).alias("meant_user"),
        )
    )


_SENT_SQL = f"(SELECT f[5] AS user_id, msg_ts FROM (SELECT *, {c.sql_fields()} AS f FROM {c.DISTINCT_VISITS_SQL}) WHERE f[5] IS NOT NULL)"
ERASURE_REPORT_SQL = f"""
WITH sent AS MATERIALIZED {_SENT_SQL},
     known AS (SELECT user_id FROM visit_state UNION SELECT user_id FROM sent)
SELECT r.request_id, r.user_id, r.requested_at,
       EXISTS (SELECT 1 FROM visit_state v WHERE v.user_id = r.user_id) AS stored_visit,
       (SELECT count(*) FROM sent s WHERE s.user_id = r.user_id AND s.msg_ts <= r.requested_at) AS erased_messages,
       (SELECT count(*) FROM sent s WHERE s.user_id = r.user_id AND s.msg_ts > r.requested_at) AS later_messages,
       CASE WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = r.user_id)
            THEN (SELECT min(k.user_id) FROM known k WHERE lower(trim(k.user_id)) = lower(trim(r.user_id))) END AS meant_user
FROM erase_requests r
"""
