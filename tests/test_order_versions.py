"""Differences and history of order versions, order documents, buyer summaries and handover alerts."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from emporium.plans import customer_activity, order_documents, order_versions
from emporium.plans.layers import Layers
from emporium.reference_sql import EXACT_COUNTERPARTS, reference_query
from emporium.session import work_dir
from emporium.streaming import handover_alerts
from tests.builders import order, raw_schema, ts
from tests.compare import duck_connection


def orders(spark, *rows):
    return spark.createDataFrame(list(rows), raw_schema("shop_orders"))


def test_kinds_of_change(spark):
    old = orders(spark, order("same", "c"), order("same", "c"), order("gone", "c"), order("moved", "c", bought="2022-01-03 10:00:00"),
                 order("two", "c"), order("two", "d"), order("both", "c"), order("both", "d"))
    new = orders(spark, order("same", "c"), order("new", None), order("moved", None, bought="2022-01-03 10:00:00.5"),
                 order("two", "c"), order("both", "d"), order("both", "c"))
    moved = {("customer_id", "c", None), ("order_purchase_timestamp", "2022-01-03 10:00:00", "2022-01-03 10:00:00.5")}
    want = {("gone", "removed", None, None, None), ("new", "added", None, None, None), ("two", "ambiguous", None, None, None)}
    got = order_versions.version_diff(old, new).collect()
    assert {tuple(r) for r in got} == want | {("moved", "changed", *m) for m in moved} and len(got) == 5
    turned = {(r[0], {"added": "removed", "removed": "added"}.get(r[1], r[1]), r[2], r[4], r[3]) for r in got}
    assert {tuple(r) for r in order_versions.version_diff(new, old).collect()} == turned


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_diff_of_a_folder_names_only_changed_orders(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    found = order_versions.order_version_diff(spark, tables).cache()
    assert found.groupBy("order_id", "column_name").count().filter("count > 1").count() == 0
    changed = spark.read.parquet(f"{tables}/order_changes.parquet").select(F.trim("order_id").alias("order_id"))
    assert found.count() > 0 and found.join(changed, "order_id", "left_anti").count() == 0
    same = Layers.from_folder(spark, tables).silver("shop_orders")
    assert order_versions.version_diff(same, same).count() == 0


def test_history_does_not_depend_on_batches(spark, odd_dir):
    table = f"{work_dir(spark, 'test-history')}/versions"
    order_versions.start_history(Layers.from_folder(spark, odd_dir).bronze("shop_orders"), table)
    changes = spark.read.parquet(f"{odd_dir}/order_changes.parquet")
    for part in (1, 0, 1):
        order_versions.add_changes(changes.filter(f"change_id % 2 = {part}"), table)
    history = order_versions.order_history(spark.read.parquet(table))
    want = order_versions.order_history_job(spark, odd_dir)
    assert history.exceptAll(want).count() == want.exceptAll(history).count() == 0
    before = order_versions.as_of(history, "2000-01-01")
    first = Layers.from_folder(spark, odd_dir).cleaned("shop_orders").select(before.columns).distinct()
    assert before.exceptAll(first).count() == first.exceptAll(before).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_unpack_to_the_silver_tables(spark, data_root, folder):
    layers = Layers.from_folder(spark, os.path.join(data_root, folder))
    documents = order_documents.order_documents_job(spark, os.path.join(data_root, folder))
    for name, table in order_documents.PARTS.items():
        got, want = order_documents.unpack(documents, name), layers.silver(table)
        want = want.select(got.columns)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert documents.filter("items is null or payments is null or reviews is null").count() == 0
    price = F.try_variant_get("document", "$.items[0].price", "double").alias("price")
    by_path = order_documents.as_variant(documents).select("order_id", price)
    assert by_path.exceptAll(documents.select("order_id", F.get("items", F.lit(0))["price"].alias("price"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_customers_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {(r[0], r[1]): r for r in customer_activity.active_customers_job(spark, tables).collect()}
    exact = duck_connection(tables).sql(reference_query(EXACT_COUNTERPARTS["active_customers_job"])).fetchall()
    assert len(got) == len(exact)
    for state, day, n, items in exact:
        assert got[state, day]["total_items"] == items
        assert abs(got[state, day]["active_customers"] - n) <= 0.05 * n


def test_new_day_leaves_other_summaries(spark):
    table = f"{work_dir(spark, 'test-activity')}/days"
    sale = lambda person, day: ("SP", person, ts(f"{day} 12:00:00"))
    fact = lambda *rows: spark.createDataFrame(list(rows), "customer_state string, customer_unique_id string, order_purchase_timestamp timestamp")
    customer_activity.store_days(fact(sale("a", "2022-01-01"), sale("b", "2022-01-01"), sale("a", "2022-01-02")), table)
    before = set(spark.read.parquet(table).inputFiles())
    customer_activity.store_days(fact(sale("a", "2022-01-05"), sale("c", "2022-01-05")), table)
    summaries = spark.read.parquet(table)
    assert before < set(summaries.inputFiles())
    count = lambda a, b: customer_activity.distinct_buyers(summaries, date(2022, 1, a), date(2022, 1, b)).collect()[0][1]
    assert (count(1, 5), count(2, 4), count(2, 5)) == (3, 1, 2)


def expected_alerts(rows):
    """Plain version: the first overdue version of each order."""
    last, by_order = max(r["_ingested_at"] for r in rows), {}
    for r in sorted(rows, key=lambda r: (r["_ingested_at"], r["change_id"])):
        if (r["order_id"] or "").strip(" "):
            by_order.setdefault(r["order_id"].strip(" "), []).append(r)
    out = set()
    for order_id, versions in by_order.items():
        for r, after in zip(versions, [*versions[1:], None]):
            status = (r["order_status"] or "").strip(" ").lower()
            if not r["order_approved_at"] or r["order_delivered_carrier_date"] or r["order_delivered_customer_date"] or status in ("canceled", "unavailable"):
                continue
            due = max(r["_ingested_at"], r["order_approved_at"] + timedelta(hours=72))
            if (after is None or after["_ingested_at"] > due) and last >= due:
                out.add((order_id, r["order_approved_at"], due))
                break
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_plain_version_however_the_stream_is_split(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    changes = spark.read.parquet(f"{tables}/order_changes.parquet")
    want = expected_alerts(changes.collect())
    got = handover_alerts.late_handover_alerts_job(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0

    root = work_dir(spark, "test-alerts")
    times = sorted(r[0] for r in changes.select("_ingested_at").distinct().collect())
    cuts = [None, times[len(times) // 3], times[len(times) // 2], None]
    for low, high in zip(cuts, cuts[1:]):
        part = changes.filter(F.lit(True) if low is None else F.col("_ingested_at") > F.lit(low)).filter(F.lit(True) if high is None else F.col("_ingested_at") <= F.lit(high))
        part.coalesce(1).write.mode("append").parquet(f"{root}/changes")
        # Each start resumes where the one before it ended.
        handover_alerts.start_handover_alerts(spark, f"{root}/changes", f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{root}/alerts").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_alert_at_the_very_last_instant(spark):
    root, start = work_dir(spark, "test-alerts"), datetime(2023, 7, 1, tzinfo=timezone.utc)
    row = lambda i, oid, at: (i, at, *order(oid, "c", status="approved")[:4], start, None, None, None)
    rows = [row(1, "late", start), row(2, "other", start + timedelta(hours=72))]
    schema = "change_id long, _ingested_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in raw_schema("shop_orders"))
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/order_changes.parquet")
    assert {r["order_id"] for r in handover_alerts.late_handover_alerts_job(spark, root).collect()} == {"late", "other"}
