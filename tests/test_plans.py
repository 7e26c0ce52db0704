"""Plan checks: filters and column pruning reach the scan, no Python evaluation, partial aggregation."""

import os

import pytest

from keyflow.plans import items, racks, topics, visits
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return os.path.join(data_dir(), "sf0.01")


def test_brand_read_pushes_filters_and_prunes(spark, base):
    plan = _plan(items.brand_items_over_100(spark, base))
    assert "PushedFilters" in plan and "item_brand_name" in plan and "available_units" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "EqualTo(item_brand_name,MIVENWYN)" in scan
    assert "GreaterThan(write_ts" in scan
    assert "rack_number" not in scan.split("ReadSchema")[1]


def test_limited_read_is_top_k(spark, base):
    plan = _plan(items.brand_first_two_at_most_80(spark, base))
    assert "TakeOrderedAndProject" in plan


def test_upsert_aggregates_before_shuffle(spark, base):
    plan = _plan(visits.upsert_visits(spark, base))
    assert "Partial" in plan or "partial_" in plan
    assert plan.count("Exchange") == 1


def test_per_brand_limit_is_bounded_per_task(spark, base):
    plan = _plan(items.first_n_per_brand(spark, base))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "query",
    [visits.decode_visits, items.decode_items, racks.insert_racks_if_absent, topics.topic_partition_summary],
)
def test_no_python_evaluation(spark, base, query):
    plan = _plan(query(spark, base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("which", ["visits", "items"])
def test_batch_merge_does_not_shuffle_a_bucketed_table(spark, base, tmp_path, which):
    from keyflow.sources.tables import SnapshotTable
    from keyflow.operators.writes import merge_batch
    from keyflow.spec import ITEMS, VISITS

    spec, module = (VISITS, visits) if which == "visits" else (ITEMS, items)
    table = SnapshotTable(spark, str(tmp_path / "t"), spec, buckets=8)
    table.commit(module._stored(spark, base))
    plan = _plan(merge_batch(table.read(), module._changes(spark, base), spec))
    assert "Bucketed: true" in plan
    # The only shuffle is the batch's own reduction by key.
    assert plan.count("Exchange") == 1


def test_bucketed_table_is_registered_again_in_a_new_catalog(spark, base, tmp_path):
    from keyflow.operators.writes import merge_batch
    from keyflow.sources.tables import SnapshotTable
    from keyflow.spec import VISITS

    table = SnapshotTable(spark, str(tmp_path / "t"), VISITS, buckets=8)
    first = table.commit(visits._stored(spark, base))
    table.commit(table.read())
    # The older entry was dropped from the catalog; its files remain readable.
    assert not spark.catalog.tableExists(table._catalog_name(first.version))
    latest = table.latest()
    spark.sql(f"DROP TABLE {table._catalog_name(latest.version)}")
    plan = _plan(merge_batch(table.read(), visits._changes(spark, base), VISITS))
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert table.rows().count() == visits._stored(spark, base).count()
