"""Page-visit jobs: decode the visit topic, keep each user's latest visit, read and erase users.

The stored table holds one row per user (primary key ``user_id``) and
last write wins: a user's row is replaced whole by their latest accepted
message in write order ``(msg_ts, msg_partition, msg_offset)``.  The
payload's own ``time`` and ``event_id`` never decide the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.fields import field_at, split_fields
from keyflow.operators import decode as dec
from keyflow.operators.deletes import delete_keys, delete_where
from keyflow.operators.encode import encode_visits
from keyflow.operators.reads import read
from keyflow.operators.writes import stamp_messages, upsert
from keyflow.plans import common as c
from keyflow.sources import files
from keyflow.sources.tables import SnapshotTable, empty_table
from keyflow.sources.topic import TOPIC_SCHEMA, distinct_messages, publish, read_topic, read_topic_stream
from keyflow.spec import VISITS
from keyflow.streaming.ingest import (
    IngestRun,
    Quarantine,
    initial_table,
    merge_visits,
    start_ingest,
    stream_table,
    wait_if_bounded,
)

# The user whose last visit is read, and the user whose row is deleted.
READ_USER = "usr_efa80ca6c0462d5c"
DELETE_USER = "usr_003e8e91da6be4a6"

VISIT_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "event_id", "time", "site", "ip", "user_id"]


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.stored(spark, base_dir, c.VISIT_STATE, VISITS)


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return dec.decode_visits(distinct_messages(c.messages(spark, base_dir, c.VISIT_TOPIC)), keep=("value",))


def decode_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed visit records of the distinct messages that decode cleanly."""
    return dec.accepted(_decoded(spark, base_dir)).select(*VISIT_COLUMNS)


DECODE_VISITS_SQL = f"SELECT {', '.join(VISIT_COLUMNS)} FROM {c.ACCEPTED_VISITS_SQL}"


def visit_rejects(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Distinct messages that do not decode, with raw text and reason, as quarantined.

    With ``strict`` the first reject fails the run instead.
    """
    decoded = dec.decode_visits(c.messages(spark, base_dir, c.VISIT_TOPIC), keep=("value",))
    return c.quarantine(spark, decoded, "quarantine-visits", strict)


VISIT_REJECTS_SQL = (
    f"SELECT msg_partition, msg_offset, msg_ts, value, reason FROM {c.DECODED_VISITS_SQL} WHERE reason IS NOT NULL"
)


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, 1).otherwise(0)).cast("bigint")


def visit_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, how far accepted visits' own times lag their message times.

    Lag is ``msg_ts`` minus the payload's ``time`` in milliseconds, counted in
    bands (a visit whose lag overflows a long counts in no band): ahead (negative), under a minute, under an hour, under a day, and a
    day or more.  Sizes how late events arrive before any time-based logic
    is built on ``time``.  One hash aggregation by site, partial before the
    shuffle, so a dominant site does not load one task.
    """
    # An extreme payload time would overflow the difference; it then has no lag.
    lag = F.try_subtract(F.unix_millis("msg_ts"), F.col("time")).alias("lag_ms")
    visits = decode_visits(spark, base_dir).select("site", lag)
    return visits.groupBy("site").agg(
        F.count(F.lit(1)).alias("visits"),
        _count_where(F.col("lag_ms") < 0).alias("ahead"),
        _count_where((F.col("lag_ms") >= 0) & (F.col("lag_ms") < 60_000)).alias("under_minute"),
        _count_where((F.col("lag_ms") >= 60_000) & (F.col("lag_ms") < 3_600_000)).alias("under_hour"),
        _count_where((F.col("lag_ms") >= 3_600_000) & (F.col("lag_ms") < 86_400_000)).alias("under_day"),
        _count_where(F.col("lag_ms") >= 86_400_000).alias("day_or_more"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


VISIT_LATENESS_SQL = f"""
SELECT site, count(*) AS visits,
       count(*) FILTER (WHERE lag_ms < 0) AS ahead,
       count(*) FILTER (WHERE lag_ms >= 0 AND lag_ms < 60000) AS under_minute,
       count(*) FILTER (WHERE lag_ms >= 60000 AND lag_ms < 3600000) AS under_hour,
       count(*) FILTER (WHERE lag_ms >= 3600000 AND lag_ms < 86400000) AS under_day,
       count(*) FILTER (WHERE lag_ms >= 86400000) AS day_or_more,
       max(lag_ms) AS max_lag_ms
FROM (SELECT site,
             CASE WHEN d BETWEEN -9223372036854775808 AND 9223372036854775807 THEN d::BIGINT END AS lag_ms
      FROM (SELECT site, (epoch_us(msg_ts) // 1000)::HUGEINT - time::HUGEINT AS d FROM {c.ACCEPTED_VISITS_SQL}))
GROUP BY site
"""


def user_last_visit(spark: SparkSession, base_dir: str, user: str = READ_USER) -> DataFrame:
    """Site and IP of one user's stored visit; no row if the user has none."""
    return read(_stored(spark, base_dir), VISITS, columns=["site", "ip"], where=F.col("user_id") == user)


USER_LAST_VISIT_SQL = f"SELECT site, ip FROM visit_state WHERE user_id = '{READ_USER}'"


def delete_user_visit(spark: SparkSession, base_dir: str, user: str = DELETE_USER) -> DataFrame:
    """The stored visits without one user's row."""
    return c.visible(delete_where(_stored(spark, base_dir), F.col("user_id") == user), VISITS)


DELETE_USER_VISIT_SQL = (
    "SELECT user_id, event_id, ip, site, time, write_ts FROM visit_state "
    f"WHERE user_id IS DISTINCT FROM '{DELETE_USER}'"
)


def _requested(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per requested user id: how often and since when."""
    return c.erase_requests(spark, base_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")
    )


def erase_requested_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete the stored visit of every requested user; writes the new table."""
    kept = delete_keys(_stored(spark, base_dir), _requested(spark, base_dir).select("user_id"), VISITS)
    return c.save_new_table(spark, kept, VISITS, "erase-requested-users")


ERASE_REQUESTED_USERS_SQL = (
    "SELECT user_id, event_id, ip, site, time, write_ts FROM visit_state v "
    "WHERE NOT EXISTS (SELECT 1 FROM erase_requests e WHERE e.user_id = v.user_id)"
)


def requested_user_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored visit of every requested user, with request count and first request time."""
    stored = _stored(spark, base_dir).select("user_id", "site", "ip", "time")
    return stored.join(_requested(spark, base_dir), "user_id", "inner").select(
        "user_id", "site", "ip", "time", "requests", "first_requested_at"
    )


REQUESTED_USER_VISITS_SQL = (
    "SELECT v.user_id, v.site, v.ip, v.time, r.requests, r.first_requested_at FROM visit_state v "
    "JOIN (SELECT user_id, count(*) AS requests, min(requested_at) AS first_requested_at "
    "FROM erase_requests GROUP BY user_id) r ON r.user_id = v.user_id"
)


def visit_erasure_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rewrite the visit topic without the messages of users who asked to be erased.

    A message goes when its user, the fifth field whether or not it decodes, has a
    request made at or after the message's time; later visits of that user stay.
    The cleaned log is written under ``run_dir/topic`` with the topic's columns, and
    the stored visits without the requested users under ``run_dir/table``.
    """
    run = run_dir or files.new_run_dir(spark, "visit-erasure")
    last_request = c.erase_requests(spark, base_dir).groupBy("user_id").agg(F.max("requested_at").alias("_asked"))
    messages = distinct_messages(c.messages(spark, base_dir, c.VISIT_TOPIC))
    user = field_at(split_fields("value"), len(dec.VISIT_LAYOUT) - 1)
    # Messages without a user match no request; their offsets spread them over the tasks of the join.
    spread = F.when(F.col("_user").isNull(), F.col("msg_offset")).otherwise(0)
    requested = last_request.select(F.col("user_id").alias("_user"), F.lit(0).cast("bigint").alias("_spread"), "_asked")
    marked = messages.withColumn("_user", user).withColumn("_spread", spread).join(requested, ["_user", "_spread"], "left")
    kept = marked.where(F.col("_asked").isNull() | (F.col("_asked") < F.col("msg_ts")))
    kept.select(*TOPIC_SCHEMA.names).write.parquet(f"{run}/topic")
    remaining = delete_keys(_stored(spark, base_dir), last_request, VISITS)
    SnapshotTable(spark, f"{run}/table", VISITS).commit(remaining, note="erased requested users")
    return read_topic(spark, f"{run}/topic")


VISIT_ERASURE_JOB_SQL = f"""
SELECT msg_partition, msg_offset, msg_ts, msg_key, value
FROM (SELECT *, {c.sql_fields()} AS f FROM {c.DISTINCT_VISITS_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM erase_requests e WHERE e.user_id = m.f[5] AND e.requested_at >= m.msg_ts)
"""


def encode_visits_query(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Stored visits as topic messages keyed by IP; rows with nulls or commas go to the folder ``rejects``."""
    return c.keep_encodable(spark, encode_visits(_stored(spark, base_dir)), "unencodable-visits", rejects)


_VISIT_ENCODABLE = (
    "event_id IS NOT NULL AND time IS NOT NULL AND site IS NOT NULL AND ip IS NOT NULL "
    "AND user_id IS NOT NULL AND user_id <> '' AND NOT contains(site, ',') AND NOT contains(ip, ',') "
    "AND NOT contains(user_id, ',')"
)
ENCODE_VISITS_SQL = (
    "SELECT user_id, ip AS key, concat_ws(',', CAST(event_id AS VARCHAR), CAST(time AS VARCHAR), site, ip, user_id) "
    f"AS value FROM visit_state WHERE {_VISIT_ENCODABLE}"
)


def publish_visits(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Publish the encodable stored visits to a fresh landing folder; return what landed."""
    landing = files.new_run_dir(spark, "visit-topic")
    publish(encode_visits_query(spark, base_dir, rejects), landing)
    return read_topic(spark, landing).select(F.col("msg_key").alias("key"), "value")


PUBLISH_VISITS_SQL = "SELECT key, value FROM (" + ENCODE_VISITS_SQL + ")"


def visit_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored visit: does it survive encode, publish, read and decode unchanged?"""
    stored = _stored(spark, base_dir)
    landing = files.new_run_dir(spark, "visit-round-trip")
    publish(encode_visits_query(spark, base_dir), landing)
    back = dec.accepted(dec.decode_visits(read_topic(spark, landing))).select(
        "user_id", *[F.col(x).alias(f"_back_{x}") for x in ("event_id", "time", "site", "ip")]
    )
    same = F.lit(True)
    for x in ("event_id", "time", "site", "ip"):
        same = same & F.col(x).eqNullSafe(F.col(f"_back_{x}")) & F.col(x).isNotNull()
    return stored.join(back, "user_id", "left").select(
        "user_id", F.coalesce(same, F.lit(False)).alias("ok")
    )


VISIT_ROUND_TRIP_SQL = f"SELECT user_id, coalesce({_VISIT_ENCODABLE}, false) AS ok FROM visit_state"


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    # Redelivered copies are equal rows, so the merge folds them without a
    # separate de-duplication pass.
    decoded = dec.decode_visits(c.messages(spark, base_dir, c.VISIT_TOPIC))
    return stamp_messages(dec.accepted(decoded), VISITS)


def upsert_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every accepted visit message into the stored table, last write wins."""
    return c.visible(upsert(_stored(spark, base_dir), _changes(spark, base_dir), VISITS), VISITS)


def _sql_upsert(stored_sql: str) -> str:
    return f"""
SELECT user_id, event_id, ip, site, time, write_ts FROM (
  SELECT user_id, event_id, ip, site, time, msg_ts AS write_ts, 1 AS tier, msg_ts AS ts, msg_partition, msg_offset
  FROM {c.ACCEPTED_VISITS_SQL}
  UNION ALL
  SELECT user_id, event_id, ip, site, time, write_ts, 0, write_ts, NULL, NULL FROM {stored_sql})
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY tier DESC, ts DESC, msg_partition DESC, msg_offset DESC) = 1
"""


UPSERT_VISITS_SQL = _sql_upsert("visit_state")


def rebuild_visits_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the per-user table from the whole visit topic, with no stored rows."""
    empty = empty_table(spark, VISITS)
    return c.visible(upsert(empty, _changes(spark, base_dir), VISITS), VISITS)


REBUILD_VISITS_FROM_TOPIC_SQL = _sql_upsert("(SELECT * FROM visit_state WHERE false)")


def stream_visits_upsert(
    spark: SparkSession,
    base_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Stream the visit topic into the per-user table, starting from the stored rows.

    Call again with the same ``run_dir`` to resume.  With a processing-time
    trigger the stream goes on after the call, which returns the table of that moment.
    """
    run = run_dir or files.new_run_dir(spark, "stream-visits")
    trigger = trigger or {"availableNow": True}
    table = initial_table(spark, f"{run}/table", VISITS, c.path_of(base_dir, c.VISIT_STATE))
    stream = read_topic_stream(spark, c.path_of(base_dir, c.VISIT_TOPIC), max_files_per_trigger=max_files_per_trigger)
    query = start_ingest(
        stream,
        table,
        f"{run}/checkpoint",
        Quarantine(f"{run}/quarantine"),
        trigger,
        preview_path=f"{run}/preview",
    )
    wait_if_bounded(query, trigger)
    return table.rows()


STREAM_VISITS_UPSERT_SQL = UPSERT_VISITS_SQL


def run_visits_job(
    spark: SparkSession,
    stored_rows: DataFrame,
    stream: DataFrame,
    run_dir: str,
    read_user: str = READ_USER,
    delete_user: str = DELETE_USER,
    trigger: dict | None = None,
    strict: bool = False,
) -> IngestRun:
    """The whole visit job; a rerun with the same ``run_dir`` resumes.

    Before ingestion it reports ``read_user``'s site and IP (written under
    ``run_dir/reports``) and deletes ``delete_user``'s row.  Then it
    merges the stream into the table until caught up (or every 5 seconds
    with a processing-time trigger).  ``stream`` is any stream of topic messages, as
    :func:`keyflow.sources.topic.read_topic_stream` gives it from files or Kafka.
    """
    table = stream_table(spark, f"{run_dir}/table", VISITS)
    if table.latest() is None:
        report = read(stored_rows, VISITS, columns=["site", "ip"], where=F.col("user_id") == read_user)
        report.write.mode("overwrite").parquet(f"{run_dir}/reports/user_last_visit")
        pruned = delete_where(stored_rows, F.col("user_id") == delete_user)
        table.commit(pruned, note="before ingestion")
    trigger = trigger or {"availableNow": True}
    query = start_ingest(
        stream,
        table,
        f"{run_dir}/checkpoint",
        Quarantine(f"{run_dir}/quarantine", strict=strict),
        trigger,
        preview=True,
        merge=merge_visits,
    )
    wait_if_bounded(query, trigger)
    return IngestRun(table, query)


def visits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the visit job over the stored table and the whole topic; return the table."""
    run = files.new_run_dir(spark, "visits-job")
    job = run_visits_job(spark, _stored(spark, base_dir), read_topic_stream(spark, c.path_of(base_dir, c.VISIT_TOPIC)), run)
    return job.table.rows()


VISITS_JOB_SQL = _sql_upsert(
    f"(SELECT * FROM visit_state WHERE user_id IS DISTINCT FROM '{DELETE_USER}')"
)
