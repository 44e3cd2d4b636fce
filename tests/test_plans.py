"""Physical plan shapes that matter at scale."""

import contextlib
import io

import pytest

from emporium import queries

LAZY_QUERIES = [
    "daily_sales", "monthly_sales", "revenue_by_seller", "customer_lifetime_value", "product_performance",
    "payment_method_distribution", "delivery_by_state", "seller_shipping_performance", "executive_kpis",
    "integrity_cascade", "duplicate_keys", "profile_missing", "dashboard_leaderboards", "revenue_reconciliation",
]
PAGED_QUERIES = ["serve_daily_sales", "serve_top_cities", "serve_customer_segments", "serve_top_products",
                 "serve_seller_shipping", "product_leaderboard", "worst_selling_products"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_QUERIES + PAGED_QUERIES)
def test_no_python_in_plan(spark, sf001, name):
    text = formatted_plan(getattr(queries, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text


@pytest.mark.parametrize("name", PAGED_QUERIES)
def test_pages_are_top_k(spark, sf001, name):
    assert "TakeOrderedAndProject" in formatted_plan(getattr(queries, name)(spark, sf001))


def test_date_range_reaches_the_scan(spark, sf001):
    text = formatted_plan(queries.sales_in_date_range(spark, sf001))
    orders_scan = [block for block in text.split("\n\n") if "shop_orders.parquet" in block and "Scan parquet" in block]
    assert orders_scan and "order_purchase_timestamp" in orders_scan[0].split("PushedFilters")[1]


def test_lookup_is_broadcast_after_size_check(spark, sf001):
    text = formatted_plan(queries.clean_products(spark, sf001))
    assert "BroadcastHashJoin LeftOuter" in text
