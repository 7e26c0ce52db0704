"""Every ready-made job against its DuckDB expected-result query, as multisets of rows.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.  Floats are compared at 32-bit precision and timestamps as
UTC instants.
"""

import datetime
import math
import os

import duckdb
import numpy as np
import pytest

from keyflow.plans import feeds, items, racks, shortages, topics, traffic, visits
from tests.conftest import data_dir

TABLES = ["visit_messages", "stock_messages", "visit_state", "stock_state", "rack_state", "erase_requests"]

PAIRS = [
    (topics.read_visit_topic, topics.READ_VISIT_TOPIC_SQL),
    (topics.read_stock_topic, topics.READ_STOCK_TOPIC_SQL),
    (topics.split_visit_fields, topics.SPLIT_VISIT_FIELDS_SQL),
    (topics.split_stock_fields, topics.SPLIT_STOCK_FIELDS_SQL),
    (topics.topic_partition_summary, topics.TOPIC_PARTITION_SUMMARY_SQL),
    (topics.reject_summary, topics.REJECT_SUMMARY_SQL),
    (topics.delete_where_query, topics.DELETE_WHERE_SQL),
    (visits.decode_visits, visits.DECODE_VISITS_SQL),
    (visits.visit_rejects, visits.VISIT_REJECTS_SQL),
    (visits.visit_lateness, visits.VISIT_LATENESS_SQL),
    (visits.user_last_visit, visits.USER_LAST_VISIT_SQL),
    (visits.delete_user_visit, visits.DELETE_USER_VISIT_SQL),
    (visits.erase_requested_users, visits.ERASE_REQUESTED_USERS_SQL),
    (visits.requested_user_visits, visits.REQUESTED_USER_VISITS_SQL),
    (visits.encode_visits_query, visits.ENCODE_VISITS_SQL),
    (visits.publish_visits, visits.PUBLISH_VISITS_SQL),
    (visits.visit_round_trip, visits.VISIT_ROUND_TRIP_SQL),
    (visits.upsert_visits, visits.UPSERT_VISITS_SQL),
    (visits.rebuild_visits_from_topic, visits.REBUILD_VISITS_FROM_TOPIC_SQL),
    (visits.stream_visits_upsert, visits.STREAM_VISITS_UPSERT_SQL),
    (visits.visits_job, visits.VISITS_JOB_SQL),
    (items.decode_items, items.DECODE_ITEMS_SQL),
    (items.item_rejects, items.ITEM_REJECTS_SQL),
    (items.conform_itemdata_rows, items.CONFORM_ITEMDATA_ROWS_SQL),
    (items.live_itemdata, items.LIVE_ITEMDATA_SQL),
    (items.brand_items, items.BRAND_ITEMS_SQL),
    (items.brand_items_over_100, items.BRAND_ITEMS_OVER_100_SQL),
    (items.brand_first_two_at_most_80, items.BRAND_FIRST_TWO_AT_MOST_80_SQL),
    (items.itemdata_key_lookup, items.ITEMDATA_KEY_LOOKUP_SQL),
    (items.itemdata_clustering_rank, items.ITEMDATA_CLUSTERING_RANK_SQL),
    (items.first_n_per_brand, items.FIRST_N_PER_BRAND_SQL),
    (items.stock_units_between, items.STOCK_UNITS_BETWEEN_SQL),
    (items.expired_goods, items.EXPIRED_GOODS_SQL),
    (items.delete_brand_over_100, items.DELETE_BRAND_OVER_100_SQL),
    (items.delete_brand_partition, items.DELETE_BRAND_PARTITION_SQL),
    (items.null_units_expired_brand, items.NULL_UNITS_EXPIRED_BRAND_SQL),
    (items.column_delete_then_range_delete, items.COLUMN_DELETE_THEN_RANGE_DELETE_SQL),
    (items.encode_items_query, items.ENCODE_ITEMS_SQL),
    (items.publish_items, items.PUBLISH_ITEMS_SQL),
    (items.item_round_trip, items.ITEM_ROUND_TRIP_SQL),
    (items.upsert_itemdata, items.UPSERT_ITEMDATA_SQL),
    (items.itemdata_ingest_live, items.ITEMDATA_INGEST_LIVE_SQL),
    (items.rebuild_itemdata_from_topic, items.REBUILD_ITEMDATA_FROM_TOPIC_SQL),
    (items.stream_items_upsert, items.STREAM_ITEMS_UPSERT_SQL),
    (items.items_job, items.ITEMS_JOB_SQL),
    (racks.decode_items_reordered, racks.DECODE_ITEMS_REORDERED_SQL),
    (racks.rack_pair_items, racks.RACK_PAIR_ITEMS_SQL),
    (racks.rack_pair_first_three_at_least_20, racks.RACK_PAIR_FIRST_THREE_AT_LEAST_20_SQL),
    (racks.rack_point_lookup, racks.RACK_POINT_LOOKUP_SQL),
    (racks.racks_clustering_rank, racks.RACKS_CLUSTERING_RANK_SQL),
    (racks.delete_rack_pair_over_100, racks.DELETE_RACK_PAIR_OVER_100_SQL),
    (racks.delete_rack_pair, racks.DELETE_RACK_PAIR_SQL),
    (racks.null_rack_pair_units, racks.NULL_RACK_PAIR_UNITS_SQL),
    (racks.encode_racks, racks.ENCODE_RACKS_SQL),
    (racks.insert_racks_if_absent, racks.INSERT_RACKS_IF_ABSENT_SQL),
    (racks.delete_then_reinsert_racks, racks.DELETE_THEN_REINSERT_RACKS_SQL),
    (racks.column_delete_then_insert_racks, racks.COLUMN_DELETE_THEN_INSERT_RACKS_SQL),
    (racks.rebuild_racks_from_topic, racks.REBUILD_RACKS_FROM_TOPIC_SQL),
    (racks.stream_racks_insert, racks.STREAM_RACKS_INSERT_SQL),
    (racks.racks_job, racks.RACKS_JOB_SQL),
    (racks.racks_job_reports, racks.RACKS_JOB_REPORTS_SQL),
    (racks.stale_racks, racks.STALE_RACKS_SQL),
    (items.items_job_reports, items.ITEMS_JOB_REPORTS_SQL),
    (items.itemdata_history, items.ITEMDATA_HISTORY_SQL),
    (visits.visit_erasure_job, visits.VISIT_ERASURE_JOB_SQL),
    (traffic.visit_sessions, traffic.VISIT_SESSIONS_SQL),
    (traffic.hourly_site_traffic, traffic.HOURLY_SITE_TRAFFIC_SQL),
    (traffic.site_transitions, traffic.SITE_TRANSITIONS_SQL),
    (traffic.user_visit_peaks, traffic.USER_VISIT_PEAKS_SQL),
    (traffic.visitor_retention, traffic.VISITOR_RETENTION_SQL),
    (items.stock_movements, items.STOCK_MOVEMENTS_SQL),
    (shortages.low_stock_spells, shortages.LOW_STOCK_SPELLS_SQL),
    (feeds.stock_feed_job, feeds.STOCK_FEED_JOB_SQL),
    (feeds.visit_table_changes, feeds.VISIT_TABLE_CHANGES_SQL),
    (feeds.erasure_report, feeds.ERASURE_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(np.float32(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return v.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    base = os.path.join(data_dir(), request.param)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is missing")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return base, con


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_duckdb(spark, scale, query, sql):
    base, con = scale
    df = query(spark, base)
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert _rows(df.collect()) == _rows(expected.fetchall())
