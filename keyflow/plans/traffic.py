"""Site traffic from the page-visit topic: sessions, moves between sites, busiest hours, return visits, hourly counts.

Messages that decode to the same five fields are one visit sent again, so
these jobs work on the distinct visits.  Only a visit's own ``time`` counts
here, never the message's.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators import decode as dec
from keyflow.operators.ranking import neighbours
from keyflow.plans import common as c
from keyflow.sources import files
from keyflow.sources.topic import read_topic_stream
from keyflow.spec import VISITS
from keyflow.streaming.ingest import Quarantine, batch_path, query_id, run_until_caught_up

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
SESSION_GAP_MS = 30 * MINUTE_MS
#: Longer stretches repeat fewer visits, shorter ones spread a crawler's visits over more tasks.
GAPS_IN_STRETCH = 8
VISIT_ORDER = ["time", "event_id", "site", "ip"]


def _remainder_below_zero(time: str, width: int) -> Column:
    return F.when(F.col(time) % width < 0, 1).otherwise(0)


def _stretch(time: str, width: int) -> Column:
    """The number of the stretch of ``width`` milliseconds that ``time`` lies in, rounded down below zero too."""
    return F.expr(f"{time} div {width}") - _remainder_below_zero(time, width)


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return dec.accepted(dec.decode_visits(c.messages(spark, base_dir, c.VISIT_TOPIC))).select(*VISITS.columns)


def _distinct_visits(spark: SparkSession, base_dir: str, gap_ms: int) -> DataFrame:
    return _distinct_by_stretch(_visits(spark, base_dir), _session_stretch(gap_ms), gap_ms)


def _session_stretch(gap_ms: int) -> int:
    return min(GAPS_IN_STRETCH * max(gap_ms, 1), 2**63 - 1)  # a bigint holds no longer stretch


def _near_end(time: str, width: int, gap_ms: int) -> Column:
    """Whether ``time`` lies in the last ``gap_ms`` of its stretch, so that a visit of the next one may follow within the gap."""
    return F.pmod(time, F.lit(width)) >= width - gap_ms


def _distinct_by_stretch(visits: DataFrame, width: int, gap_ms: int | None = None) -> DataFrame:
    """Distinct visits with their ``stretch`` of ``width`` milliseconds.

    Those of one user and stretch are in one task, so grouping them further moves nothing.  With ``gap_ms``, visits
    of a stretch's last ``gap_ms`` are ``repeated`` in the next one, so that its own can be told to follow on them or not.
    """
    if gap_ms is None:
        return visits.withColumn("stretch", _stretch("time", width)).repartition("user_id", "stretch").distinct()
    places = F.when(_near_end("time", width, gap_ms), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    placed = visits.withColumn("repeated", F.explode(places))
    placed = placed.withColumn("stretch", _stretch("time", width) + F.col("repeated").cast("int"))
    # Later steps need the visits in order anyway, and sorting takes less memory than a hash table of them all.
    copies = Window.partitionBy("user_id", "stretch", *VISIT_ORDER).orderBy("repeated")
    numbered = placed.repartition("user_id", "stretch").withColumn("copy", F.row_number().over(copies))
    return numbered.where("copy = 1").drop("copy")


def _visits_by_site(visits: DataFrame, session: list[str]) -> DataFrame:
    place = F.struct("time", "event_id")  # visits of one site that are equal in these needn't be told apart
    return visits.groupBy(*session, "site").agg(
        F.count(F.lit(1)).alias("visits"), F.min(place).alias("first"), F.max(place).alias("last")
    )


def _sessions(sites: DataFrame, session: list[str]) -> DataFrame:
    """One row per ``session`` from one row for each of its sites."""
    return sites.groupBy(*session).agg(
        F.max("last.time").alias("session_end"),
        F.sum("visits").alias("visits"),
        F.count(F.lit(1)).alias("sites"),
        F.min(F.struct("first", "site")).getField("site").alias("entry_site"),
        F.max(F.struct("last", "site")).getField("site").alias("exit_site"),
    ).select("user_id", "session_start", "session_end", "visits", "sites", "entry_site", "exit_site")


def visit_sessions(spark: SparkSession, base_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's visits grouped into sessions that end after more than ``gap_ms`` without a visit.

    Visits are put in order per user and stretch of several gaps, so a crawler's visits don't meet in one task.  Most
    sessions lie within a stretch and are complete there.  Those that may reach over its ends are
    reduced to one row per stretch and site, and only these rows are moved again, to their user's other ones.
    """
    if gap_ms < 1:
        raise ValueError("the gap must be at least one millisecond")
    width = _session_stretch(gap_ms)
    visits = _distinct_by_stretch(_visits(spark, base_dir), width, gap_ms)
    in_order = Window.partitionBy("user_id", "stretch").orderBy(*VISIT_ORDER)
    # A pause too long for a bigint is null, as is the one before the first visit.
    pause = F.try_subtract(F.col("time"), F.lag("time").over(in_order))
    opens = ~F.col("repeated") & F.coalesce(pause > gap_ms, F.lit(True))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_all = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    visits = visits.withColumn("opened", F.when(opens, F.col("time"))).select(
        "user_id", "stretch", "time", "event_id", "site", "repeated",
        F.last("opened", ignorenulls=True).over(so_far).alias("session_start"),  # null if an earlier stretch has it
        F.max("opened").over(in_all).alias("last_start"),
        F.max("time").over(in_all).alias("last_time"),
    )
    may_go_on = (F.col("session_start") == F.col("last_start")) & _near_end("last_time", width, gap_ms)
    reaches_over = F.col("session_start").isNull() | may_go_on
    visits = visits.where("not repeated")
    in_stretch = ["user_id", "stretch", "session_start"]
    within = _sessions(_visits_by_site(visits.where(~reaches_over), in_stretch), in_stretch)
    by_stretch = Window.partitionBy("user_id").orderBy("stretch", "session_start")
    joined = (
        _visits_by_site(visits.where(reaches_over), in_stretch)
        .withColumn("session_start", F.last("session_start", ignorenulls=True).over(by_stretch))
        .groupBy("user_id", "session_start", "site")
        .agg(F.sum("visits").alias("visits"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return within.unionByName(_sessions(joined, ["user_id", "session_start"]))


_DISTINCT_VISITS_SQL = f"(SELECT DISTINCT event_id, time, site, ip, user_id FROM {c.ACCEPTED_VISITS_SQL})"
VISIT_SESSIONS_SQL = f"""
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS visits,
       count(DISTINCT site) AS sites, first(site ORDER BY time, event_id, site, ip) AS entry_site,
       last(site ORDER BY time, event_id, site, ip) AS exit_site
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY time, event_id, site, ip
                                 ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, CASE WHEN time::HUGEINT - (lag(time) OVER (
                PARTITION BY user_id ORDER BY time, event_id, site, ip))::HUGEINT <= {SESSION_GAP_MS}
                THEN 0 ELSE 1 END AS opens FROM {_DISTINCT_VISITS_SQL}))
GROUP BY user_id, session
"""


def site_transitions(spark: SparkSession, base_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """How often, by how many users and with what share visitors move from one site to the next within a session.

    Two visits in a row to one site are a move too.  Visits are put in order per user and
    stretch of several gaps, so a crawler's visits don't meet in one task.
    """
    visits = _distinct_visits(spark, base_dir, gap_ms)
    steps = neighbours(visits, ["user_id"], F.col("stretch"), VISIT_ORDER, [], "repeated")
    return (
        # A pause too long for a bigint is null, and no move.
        steps.where(F.try_subtract("after.time", "before.time") <= gap_ms)
        .groupBy(F.col("before.site").alias("from_site"), F.col("after.site").alias("to_site"), "user_id")
        .agg(F.count(F.lit(1)).alias("moves"))
        .groupBy("from_site", "to_site")
        .agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))
        .withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_site")))
    )


SITE_TRANSITIONS_SQL = f"""
SELECT from_site, to_site, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_site) AS share
FROM (SELECT user_id, time, site AS to_site, lag(site) OVER in_order AS from_site, lag(time) OVER in_order AS earlier
      FROM {_DISTINCT_VISITS_SQL}
      WINDOW in_order AS (PARTITION BY user_id ORDER BY time, event_id, site, ip))
WHERE time::HUGEINT - earlier::HUGEINT <= {SESSION_GAP_MS}
GROUP BY from_site, to_site
"""


def user_visit_peaks(spark: SparkSession, base_dir: str, window_ms: int = HOUR_MS) -> DataFrame:
    """Each user's visits, and the stretch of ``window_ms`` from one of them that holds the most, the earliest of equals.

    Visits are first counted per user and millisecond.  A window reaches into the next
    stretch of its length at most, so each stretch is counted apart, with the counts of the next one beside it.
    Running sums give what each window holds, so a crawler's full windows cost no more than others.
    """
    if window_ms < 1:
        raise ValueError("the window must be at least one millisecond")
    visits = _distinct_by_stretch(_visits(spark, base_dir), window_ms)
    instants = visits.groupBy("user_id", "stretch", "time").agg(F.count(F.lit(1)).alias("n"))
    seen = instants.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "user_id", "time", "n", "ahead", (F.col("stretch") - F.col("ahead")).alias("stretch"),
        F.pmod("time", F.lit(window_ms)).alias("place"),
    )
    # As a window moves on, it loses visits of its own stretch and gains those at earlier places of the next one.
    so_far = Window.partitionBy("user_id", "stretch").orderBy("place", "ahead").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.coalesce(F.sum(F.when(F.col("ahead") == 0, -F.col("n")).otherwise(F.col("n"))).over(so_far), F.lit(0))
    peaks = (
        seen.withColumn("moved", moved)
        .where("ahead = 0")
        .groupBy("user_id", "stretch")
        # The complement puts the least time first, and can't overflow.
        .agg(F.sum("n").alias("visits"), F.max(F.struct("moved", F.bitwise_not("time").alias("late"))).alias("peak"))
        .select("user_id", "visits", F.struct((F.col("visits") + F.col("peak.moved")).alias("held"), "peak.late").alias("peak"))
        .groupBy("user_id")
        .agg(F.sum("visits").alias("visits"), F.max("peak").alias("peak"))
        .select("user_id", "visits", F.col("peak.held").alias("peak_visits"), F.bitwise_not("peak.late").alias("peak_start"))
    )
    first = _stretch("peak_start", window_ms)
    covered = peaks.withColumn("stretch", F.explode(F.array(first, first + 1)))
    into_peak = F.try_subtract("time", "peak_start")
    return (
        visits.select("user_id", "stretch", "time", "ip")
        .join(covered, ["user_id", "stretch"])
        .where((into_peak >= 0) & (into_peak < window_ms))
        .select(*peaks.columns, "ip")
        .distinct()
        .groupBy(*peaks.columns)
        .agg(F.count(F.lit(1)).alias("peak_ips"))
    )


USER_VISIT_PEAKS_SQL = f"""
WITH visits AS MATERIALIZED {_DISTINCT_VISITS_SQL},
     windows AS (SELECT a.user_id, a.time, count(*) AS held, count(DISTINCT b.ip) AS ips
                 FROM (SELECT DISTINCT user_id, time FROM visits) a JOIN visits b
                   ON b.user_id = a.user_id AND b.time >= a.time AND b.time::HUGEINT < a.time::HUGEINT + {HOUR_MS}
                 GROUP BY a.user_id, a.time)
SELECT user_id, (SELECT count(*) FROM visits v WHERE v.user_id = w.user_id) AS visits,
       held AS peak_visits, time AS peak_start, ips AS peak_ips
FROM windows w QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY held DESC, time) = 1
"""


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a UTC day, how many have visits one, two or more days later.

    Stored visits count beside those of the topic.  Every task reduces its visits to users and days first.
    """
    visits = dec.accepted(dec.decode_visits(c.messages(spark, base_dir, c.VISIT_TOPIC))).select("user_id", "time")
    stored = c.stored(spark, base_dir, c.VISIT_STATE, VISITS).select("user_id", "time").where("time is not null")
    days = visits.unionByName(stored).select("user_id", _stretch("time", DAY_MS).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    return (
        days.withColumn("cohort_day", first)
        .groupBy("cohort_day", (F.col("day") - F.col("cohort_day")).alias("days_later"))
        .agg(F.count(F.lit(1)).alias("users"))
        # All users of a cohort have a visit on its first day.
        .withColumn("cohort_users", F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day")))
    )


VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, ((time::HUGEINT - ((time % {DAY_MS}) + {DAY_MS}) % {DAY_MS}) // {DAY_MS})::BIGINT AS day
              FROM (SELECT user_id, time FROM {c.ACCEPTED_VISITS_SQL} UNION ALL SELECT user_id, time FROM visit_state)
              WHERE time IS NOT NULL),
     cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id)
SELECT cohort_day, day - cohort_day AS days_later, count(*) AS users,
       (SELECT count(*) FROM cohorts o WHERE o.cohort_day = c.cohort_day) AS cohort_users
FROM days JOIN cohorts c USING (user_id) GROUP BY cohort_day, days_later
"""


def site_hours(visits: DataFrame) -> DataFrame:
    """Visits and distinct users per site and UTC hour; copies of a visit count once.

    An hour that begins before the least ``bigint`` is null.
    """
    into_hour = F.pmod(F.col("time"), F.lit(HOUR_MS))
    return (
        visits.select(*VISITS.columns).distinct()
        .groupBy("site", F.try_subtract(F.col("time"), into_hour).alias("hour_start"), "user_id")
        .agg(F.count(F.lit(1)).alias("visits"))
        .groupBy("site", "hour_start")
        .agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("users"))
    )


def hourly_site_traffic(
    spark: SparkSession, base_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the visit topic in, then count visits and users per site and hour of visit.

    Every micro-batch adds its decoded visits under ``run_dir/visits``, in a folder
    that a replay writes anew, and its rejects under ``run_dir/quarantine``.
    The counts cover all visits so far, so no visit is too late to count.  Call
    again with the same ``run_dir`` to take in what has arrived since; each call
    writes its table to a folder of its own under ``run_dir/traffic``.
    """
    run = (run_dir or files.new_run_dir(spark, "site-traffic")).rstrip("/")
    checkpoint = f"{run}/checkpoint"

    def keep_visits(batch: DataFrame, batch_id: int) -> None:
        name = query_id(spark, checkpoint)
        decoded = dec.decode_visits(batch, keep=("value",))
        visits = Quarantine(f"{run}/quarantine", query_id=name).handle(decoded, batch_id)
        target = batch_path(f"{run}/visits", batch_id, name)
        visits.select(*VISITS.columns).distinct().write.mode("overwrite").parquet(target)

    stream = read_topic_stream(spark, c.path_of(base_dir, c.VISIT_TOPIC), max_files_per_trigger=max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(keep_visits)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    if files.exists(spark, f"{run}/visits"):
        visits = spark.read.schema(VISITS.schema).parquet(f"{run}/visits")
    else:
        visits = spark.createDataFrame([], VISITS.schema)
    target = f"{run}/traffic/{uuid.uuid4().hex}"
    site_hours(visits).write.parquet(target)
    return spark.read.parquet(target)


HOURLY_SITE_TRAFFIC_SQL = f"""
SELECT site, TRY_CAST(time::HUGEINT - ((time % {HOUR_MS}) + {HOUR_MS}) % {HOUR_MS} AS BIGINT) AS hour_start,
       count(*) AS visits, count(DISTINCT user_id) AS users
FROM {_DISTINCT_VISITS_SQL} GROUP BY ALL
"""
