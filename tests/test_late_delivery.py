"""Late-delivery risk: held-out accuracy, and the rules for odd orders."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from emporium.plans.late_delivery import CUTOFF, assess, late_delivery_risk
from emporium.plans.layers import Layers

ORDERS = (
    "order_id string, order_purchase_timestamp timestamp, order_delivered_customer_date timestamp, "
    "order_estimated_delivery_date timestamp"
)


def new_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_orders(spark, data_root, folder):
    layers, root = Layers.from_folder(spark, os.path.join(data_root, folder)), new_root()
    scored = late_delivery_risk(layers.silver("shop_orders"), layers.silver("order_items"), root)
    assert scored.filter("late_risk is null or late_risk not between 0 and 1").count() == 0
    assert scored.count() == scored.select("order_id").distinct().count()
    report = spark.read.parquet(f"{root}/report").first()
    print(report)
    assert report["late_orders"] >= 20
    assert report["ordered_share"] >= 0.7
    assert report["late_share"] / 2 <= report["mean_risk"] <= report["late_share"] * 2


def made_up_orders(changed):
    """Old orders that take 1 to 20 days, and new ones; ``changed`` is when the new ones arrive."""
    day, old = timedelta(days=1), datetime(2022, 3, 1, tzinfo=timezone.utc)
    past = [(f"p{i}", old, old + (i % 20 + 1) * day, old + 10 * day) for i in range(200)]
    new = [("short", CUTOFF, changed, CUTOFF + 3 * day), ("long", CUTOFF, changed, CUTOFF + 18 * day)]
    odd = [("none", CUTOFF, None, None), ("long", CUTOFF, changed, CUTOFF + 18 * day), ("before", CUTOFF, None, CUTOFF - day)]
    return past + new + odd


def test_later_events_change_no_risk(spark):
    items = spark.createDataFrame([("short", "s1"), ("p1", "s1"), ("p1", "s1"), ("long", None)], "order_id string, seller_id string")
    found = []
    for changed in (None, CUTOFF + timedelta(days=1), CUTOFF + timedelta(days=90)):
        scored = late_delivery_risk(spark.createDataFrame(made_up_orders(changed), ORDERS), items, new_root())
        found.append(dict(map(tuple, scored.collect())))
    assert found[0] == found[1] == found[2]
    risk = found[0]
    assert set(risk) == {"short", "long", "none", "before"}
    assert risk["before"] > risk["short"] > risk["none"] > risk["long"] > 0


def test_no_past(spark):
    orders = spark.createDataFrame([("a", CUTOFF, None, CUTOFF), ("b", CUTOFF, None, None)], ORDERS)
    items = spark.createDataFrame([], "order_id string, seller_id string")
    assert {r["late_risk"] for r in late_delivery_risk(orders, items, new_root()).collect()} == {0.5}
    assert late_delivery_risk(orders.limit(0), items, new_root()).count() == 0


def test_report_counts_pairs(spark):
    scored = spark.createDataFrame([("a", 0.4), ("b", 0.2), ("c", 0.2), ("d", 0.9)], "order_id string, late_risk double")
    at = lambda d: CUTOFF + timedelta(days=d)
    orders = spark.createDataFrame([("a", CUTOFF, at(9), at(5)), ("b", CUTOFF, at(9), at(5)), ("c", CUTOFF, at(1), at(5)), ("d", CUTOFF, None, at(5))], ORDERS)
    report = assess(scored, orders).first()
    assert (report["orders"], report["late_orders"], report["ordered_share"]) == (3, 2, 0.75)
