"""Whole feeds: jobs on any stream, routing by key, bounded batches, redeliveries, and one read for two tables."""

import os

import pytest
from pyspark.sql import functions as F

from keyflow.operators.changes import table_changes
from keyflow.plans import feeds, visits
from keyflow.plans.items import run_items_job
from keyflow.plans.racks import run_racks_job
from keyflow.plans.visits import run_visits_job
from keyflow.sources.tables import SnapshotTable, empty_table
from keyflow.sources.topic import MESSAGE_ID, first_deliveries, publish, read_topic, read_topic_stream, routed
from keyflow.spec import ITEMS, RACKS, VISITS
from keyflow.streaming.ingest import Quarantine, Sink, feed_writer, run_until_caught_up, start_ingest
from tests.conftest import at, data_dir, topic_rows

SMALL = {"availableNow": True}
VISIT = "1,1000,www.site1.com,192.168.2.5,user1"
STOCK = "ABC,toys,1.5,150.0,true,1"


def _publish(spark, folder, *lines):
    publish(spark.createDataFrame([("k", line) for line in lines], "key string, value string"), folder)


@pytest.mark.parametrize(
    ("job", "spec", "line"), [(run_visits_job, VISITS, VISIT), (run_items_job, ITEMS, STOCK), (run_racks_job, RACKS, STOCK)]
)
def test_job_started_on_an_empty_folder_stores_a_later_message(spark, scratch, job, spec, line):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    run = job(spark, empty_table(spark, spec), read_topic_stream(spark, folder), f"{scratch}/run", trigger={"processingTime": "1 second"})
    try:
        run.query.processAllAvailable()
        assert run.table.rows().count() == 0
        _publish(spark, folder, line)
        run.query.processAllAvailable()
        assert run.table.rows().count() == 1
    finally:
        run.query.stop()


def test_options_reach_the_kafka_reader(spark):
    """Without the connector Spark names it; with it, it would ask for the topic that isn't given."""
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic_stream(spark, fmt="kafka", options={"kafka.bootstrap.servers": "nowhere.invalid:1"})


def test_publish_keeps_a_key_in_one_partition_in_order(spark, scratch):
    """Made-up messages, of which a third have one key and some have none."""
    rows = [("hot" if i % 3 == 0 else None if i % 50 == 1 else f"k{i % 20}", str(i)) for i in range(3000)]
    messages = spark.createDataFrame(rows, "key string, value string").withColumn("sent", F.col("value").cast("int"))
    publish(messages.repartition(5), scratch, order=["sent"], partitions=4)
    publish(messages.limit(10), scratch, order=["sent"], partitions=4)
    landed = read_topic(spark, scratch).orderBy("msg_partition", "msg_offset").collect()
    assert len({(r.msg_partition, r.msg_offset) for r in landed}) == 3010
    assert {r.msg_partition for r in landed} == set(range(4))
    seen = {}
    for r in landed:
        if r.msg_key:
            seen.setdefault(r.msg_key, []).append((r.msg_partition, r.msg_ts, int(r.value)))
    for messages_of_key in seen.values():
        assert len({partition for partition, *_ in messages_of_key}) == 1
        assert messages_of_key == sorted(messages_of_key)


def test_backlog_is_taken_in_bounded_batches(spark, scratch):
    for i in range(6):
        topic_rows(spark, [f"{i}|{i}|{i},1000,s{i},i,u{i % 2}"]).coalesce(1).write.parquet(f"{scratch}/feed/part-{i}")
    tables = []
    for name, options in (("whole", {}), ("cut", {"maxBytesPerTrigger": 1})):
        table = SnapshotTable(spark, f"{scratch}/{name}", VISITS)
        table.commit(empty_table(spark, VISITS))
        stream = read_topic_stream(spark, f"{scratch}/feed", options=options)
        run_until_caught_up(start_ingest(stream, table, f"{scratch}/{name}-checkpoint", Quarantine(), SMALL, preview=False))
        tables.append((len(table.commits()), sorted(map(tuple, table.rows().collect()))))
    (whole, rows), (cut, same) = tables
    assert whole == 2 and cut > 3 and rows == same


def test_redelivered_messages_count_once_across_batches_and_late_ones_stay(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table", VISITS)
    table.commit(empty_table(spark, VISITS))
    bad = "1|9000|1,oops,s,i,u"
    feed = [[bad, "2|9001|2,1000,s,i,new"], [bad, "3|5|3,1000,s,i,late"], ["2|9001|2,1000,s,i,new", "4|1|x"]]
    for i, lines in enumerate(feed):
        topic_rows(spark, lines).coalesce(1).write.parquet(f"{scratch}/feed/part-{i}")
        stream = first_deliveries(read_topic_stream(spark, f"{scratch}/feed"))
        quarantine = Quarantine(f"{scratch}/quarantine")
        run_until_caught_up(start_ingest(stream, table, f"{scratch}/checkpoint", quarantine, SMALL, preview=False))
    rejects = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/quarantine")
    assert sorted(r.msg_offset for r in rejects.collect()) == [1, 4]
    assert {r.user_id for r in table.rows().collect()} == {"new", "late"}


def test_stop_between_two_tables_loses_and_repeats_nothing(spark, scratch):
    items, racks = (SnapshotTable(spark, f"{scratch}/{s.name}", s) for s in (ITEMS, RACKS))
    for table in (items, racks):
        table.commit(empty_table(spark, table.spec))

    def stop(*_):
        raise RuntimeError("stopped between the tables")

    batch = topic_rows(spark, [f"0|10|{STOCK}", "1|20|,toys,1.5,1.0,true,1", "2|30|bad"])
    refused = [Quarantine(f"{scratch}/q/{s.name}") for s in (ITEMS, RACKS)]
    with pytest.raises(RuntimeError):
        feed_writer([Sink(items, refused[0]), Sink(racks, refused[1], merge=stop)], "feed", preview=False)(batch, 0)
    version = items.latest().version
    feed_writer([Sink(items, refused[0]), Sink(racks, refused[1])], "feed", preview=False)(batch, 0)
    assert items.latest().version == version
    # Only the lifetime table refuses an empty brand.
    assert items.rows().count() == 1 and racks.rows().count() == 2


def test_version_stays_readable_while_a_stream_goes_on(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table", VISITS, buckets=4)
    table.commit(empty_table(spark, VISITS))
    write = feed_writer([Sink(table, Quarantine())], "visits", preview=False)
    write(topic_rows(spark, [f"0|0|{VISIT}"]), 0)
    pinned = table.latest().version
    before = table.rows(pinned).collect()
    write(topic_rows(spark, ["1|1|2,1000,s,i,user1", "2|2|2,1000,s,i,user2"]), 1)
    assert table.rows(pinned).collect() == before and table.rows().count() == 2
    with pytest.raises(FileNotFoundError, match="version 9"):
        table.read(9)
    changes = table_changes(table.rows(pinned), table.rows(), VISITS).collect()
    assert {(r.user_id, r.change) for r in changes} == {("user1", "changed"), ("user2", "added")}
    assert {r.change for r in table_changes(table.rows(), table.rows(0), VISITS).collect()} == {"removed"}
    assert table_changes(table.rows(), table.rows(), VISITS).count() == 0


def test_lookup_of_an_absent_key_reads_no_row_group(spark, scratch):
    """Ids that are too many for a dictionary, so only a Bloom filter can tell that one is missing."""
    ids = spark.range(0, 200_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("user_id"))
    rest = [F.lit(None).cast(VISITS.type_of(x)).alias(x) for x in VISITS.columns if x != "user_id"]
    rows = ids.select("user_id", *rest, F.lit(at(0)).alias("write_ts"))
    table = SnapshotTable(spark, f"{scratch}/table", VISITS)
    table.commit(rows)
    rows.sortWithinPartitions("user_id").write.parquet(f"{scratch}/plain")

    def rows_read(df, user):
        found = df.where(F.col("user_id") == user)
        plan = found._jdf.queryExecution()
        found._jdf.collectToPython()
        scans = plan.executedPlan().collectLeaves()
        return scans.apply(0).metrics().get("numOutputRows").get().value()

    absent = "7" * 64
    assert rows_read(spark.read.parquet(f"{scratch}/plain"), absent) > 0
    assert rows_read(table.rows(), absent) == 0
    present = ids.first().user_id
    assert table.rows().where(F.col("user_id") == present).count() == 1


def test_rekeyed_topic_gives_the_same_table(spark, scratch):
    base = os.path.join(data_dir(), "sf0.001")
    topic = feeds.rekey_visit_topic(spark, base, 4, scratch)
    old = visits.decode_visits(spark, base)
    assert topic.count() == old.count()
    moved = topic.join(old.toDF(*[f"old_{x}" for x in old.columns]), (F.col("source_partition") == F.col("old_msg_partition")) & (F.col("source_offset") == F.col("old_msg_offset")))
    assert moved.where((F.col("msg_key") == F.col("old_user_id")) & (F.col("msg_ts") == F.col("old_msg_ts"))).count() == topic.count()
    assert topic.groupBy("msg_key").agg(F.countDistinct("msg_partition").alias("n")).where("n > 1").count() == 0
    rows = topic.orderBy(*MESSAGE_ID).collect()
    for partition in range(4):
        part = [r for r in rows if r.msg_partition == partition]
        assert [r.msg_offset for r in part] == list(range(len(part))) and part
        order = [(r.msg_ts, r.source_partition, r.source_offset) for r in part]
        assert order == sorted(order)
    os.makedirs(f"{scratch}/base")
    os.symlink(f"{scratch}/topic", f"{scratch}/base/visit_messages.parquet")
    again, before = (visits.rebuild_visits_from_topic(spark, b) for b in (f"{scratch}/base", base))
    assert again.exceptAll(before).count() == 0 and before.exceptAll(again).count() == 0


def test_rekeying_decodes_the_topic_once(spark, scratch, monkeypatch):
    """Made-up messages: one sent again, one sent anew with the same text, and three that don't decode."""
    lines = ["0|5|1,5,a,i,u", "1|3|2,6,b,i,u", "2|9|1,5,a,i,u", "3|1|1,5,a,i,", "4|1|x,5,a,i,u"]
    messages = topic_rows(spark, [*lines, lines[0], lines[4]])
    unsent = spark.createDataFrame([(1, 0, at(0), "k", None)], messages.schema)
    messages.unionByName(unsent).write.parquet(f"{scratch}/visit_messages.parquet")
    plans = []

    def planned(rows, *arguments):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return routed(rows, *arguments)

    monkeypatch.setattr(feeds, "routed", planned)
    topic = feeds.rekey_visit_topic(spark, scratch, 4, f"{scratch}/run")
    assert "Scan ExistingRDD" in plans[0] and "Scan parquet" not in plans[0]
    assert [(r.source_offset, r.msg_offset, r.msg_key) for r in topic.orderBy("msg_offset").collect()] == [(1, 0, "u"), (0, 1, "u"), (2, 2, "u")]
    refused = spark.read.parquet(f"{scratch}/run/quarantine").orderBy("msg_partition", "msg_offset").collect()
    assert [(r.msg_partition, r.msg_offset, r.reason) for r in refused] == [(0, 3, "fewer than 5 fields"), (0, 4, "bad event_id"), (1, 0, "null value")]
