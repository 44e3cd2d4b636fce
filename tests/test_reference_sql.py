"""Each query with reference SQL returns the same rows as DuckDB on the same raw tables."""

import os

import pytest

from emporium import queries
from emporium.plans import order_versions, sales_store
from emporium.streaming import order_ingest, sales_stream
from emporium.reference_sql import EXACT_COUNTERPARTS, query_names, reference_query
from tests.compare import assert_rows_equal, duck_connection

ORDERED = {"recent_trend", "recent_monthly_trend", "sales_in_date_range", "serve_payment_methods", "serve_installments"}


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    """The regular tables, and a small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


ELSEWHERE = {
    "incremental_order_ingest": order_ingest.incremental_order_ingest,
    "streaming_daily_sales": sales_stream.streaming_daily_sales,
    "order_history_job": order_versions.order_history_job,
    "partitioned_sales_store_job": sales_store.partitioned_sales_store_job,
}


@pytest.mark.parametrize("name", query_names())
def test_matches_reference(spark, tables, name):
    query = ELSEWHERE.get(name) or getattr(queries, name)
    df = query(spark, tables)
    got = df.collect()
    con = duck_connection(tables)
    rel = con.sql(reference_query(name))
    assert list(df.columns) == list(rel.columns)
    assert_rows_equal(got, rel.fetchall(), df.columns, ordered=name in ORDERED)


def test_approx_distinct_within_five_percent(spark, tables):
    got = {r["customer_state"]: r for r in queries.approx_distinct_customers_by_state(spark, tables).collect()}
    con = duck_connection(tables)
    exact = con.sql(reference_query(EXACT_COUNTERPARTS["approx_distinct_customers_by_state"])).fetchall()
    assert len(got) == len(exact)
    for state, n, items in exact:
        assert got[state]["total_items"] == items
        assert abs(got[state]["approx_customers"] - n) <= 0.05 * n
