"""Paging, filters and single-row reads over marts."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from emporium import queries
from emporium.operators import reports, serving


@pytest.fixture(scope="module")
def clv(spark, sf001):
    return queries.customer_lifetime_value(spark, sf001).cache()


@pytest.mark.parametrize("page,limit", [(1, 0), (1, 501), (0, 50)])
def test_bad_pages_are_rejected(page, limit):
    with pytest.raises(ValueError):
        serving.page_bounds(page, limit)


def test_pages_are_disjoint_and_complete(clv):
    pages = [serving.serve_customer_segments(clv, "", p, 500).collect() for p in range(1, 7)]
    keys = [r["customer_unique_id"] for page in pages for r in page]
    assert len(keys) == len(set(keys)) == clv.count()
    values = [r["lifetime_value"] for page in pages for r in page]
    assert values == sorted(values, reverse=True)


def test_first_page_has_at_most_limit_rows(spark, sf001):
    assert len(queries.serve_daily_sales(spark, sf001, 1, 5).collect()) == 5


def test_segment_filter_is_exact_and_case_sensitive(clv):
    vip = serving.serve_customer_segments(clv, "VIP").collect()
    assert vip and all(r["customer_segment"] == "VIP" for r in vip)
    assert serving.serve_customer_segments(clv, "vip").count() == 0


def test_category_pattern_wildcards(spark):
    df = spark.createDataFrame(
        [("p1", "bedXbath", 1.0), ("p2", "bed_bath", 2.0), ("p3", None, 3.0), ("p4", "kitchen", 4.0)],
        "product_id string, product_category_name_english string, total_revenue double",
    )
    got = [r["product_id"] for r in serving.serve_top_products(df, "BED_bath").collect()]
    assert got == ["p2", "p1"]
    assert serving.serve_top_products(df, "").count() == 4


def test_empty_single_row_marts_give_one_null_row(spark):
    empty = spark.createDataFrame([], "total_orders long, success_rate_percent double")
    rows = serving.serve_success_rates(empty).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])
    full = spark.createDataFrame([(3, 50.0)], "total_orders long, success_rate_percent double")
    assert [tuple(r) for r in serving.serve_success_rates(full).collect()] == [(3, 50.0)]


def test_sellers_without_deliveries_sort_last(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 1, 3.0), ("c", 1, 1.0)], "seller_id string, items_shipped long, avg_shipping_duration_days double")
    assert [r[0] for r in serving.serve_seller_shipping(df).collect()] == ["c", "b", "a"]


def test_kpi_summary_and_empty_kpis(spark, sf001):
    rows = queries.kpi_summary(spark, sf001).collect()
    assert [r["position"] for r in rows] == list(range(1, 8))
    empty = spark.createDataFrame([], queries.executive_kpis(spark, sf001).schema)
    assert reports.kpi_summary(empty).count() == 0


def test_leaderboards_are_bounded_and_ranked(spark, sf001):
    df = queries.dashboard_leaderboards(spark, sf001)
    sizes = {r["board"]: r["n"] for r in df.groupBy("board").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes["categories"] <= 12 and sizes["states"] <= 10 and sizes["customers"] == 20
    ranks = df.filter(F.col("board") == "customers").orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == list(range(1, 21))
    values = [r["value"] for r in ranks]
    assert values == sorted(values, reverse=True)


def test_delivery_quantiles_within_rank_tolerance(spark, sf001):
    import math

    from emporium.plans.layers import Layers

    oc = Layers.from_folder(spark, sf001).orders_with_customers()
    values = {}
    for r in oc.filter(F.col("delivery_duration_days").isNotNull()).select("customer_state", "delivery_duration_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in queries.approx_delivery_time_quantiles(spark, sf001).collect():
        xs = sorted(values[r["customer_state"]])
        n = len(xs)
        assert r["delivered_orders"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks) or (
                min(ranks) <= target <= max(ranks)
            )


def test_late_shipping_rate_matches_brute_force(spark, sf001):
    from emporium.plans.layers import Layers

    got = {r["seller_id"]: r.asDict() for r in queries.seller_late_shipping_rate(spark, sf001).collect()}
    layers = Layers.from_folder(spark, sf001)
    items = layers.silver("order_items").select("order_id", "seller_id", "shipping_limit_date").toPandas()
    orders = layers.silver("shop_orders").select("order_id", "order_delivered_carrier_date").toPandas()
    joined = items.merge(orders, on="order_id")
    assert sum(r["items_shipped"] for r in got.values()) == len(joined)
    for seller, rows in joined.groupby("seller_id"):
        handed_over = rows.dropna(subset=["order_delivered_carrier_date", "shipping_limit_date"])
        late = int((handed_over["order_delivered_carrier_date"] > handed_over["shipping_limit_date"]).sum())
        r = got[seller]
        assert (r["items_shipped"], r["items_with_carrier_date"], r["late_items"]) == (len(rows), len(handed_over), late)
        if len(handed_over):
            exact = Decimal(100 * late) / Decimal(len(handed_over))
            assert r["late_rate_percent"] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        else:
            assert r["late_rate_percent"] is None
