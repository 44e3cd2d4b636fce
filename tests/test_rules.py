"""Edge cases of the cleansing rules, the key cascade and the marts, on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.functions.numeric import mean_2dp, percent_2dp
from emporium.functions.time import duration_days, parse_utc_timestamp, utc_week
from emporium.operators import integrity
from emporium.operators.cleansing import clean_payments, translate_category
from emporium.functions.text import flatten_line_breaks
from emporium.plans.gold import Marts
from tests.builders import customer, item, layers, order, product, seller, ts


def test_duration_days(spark):
    rows = [
        (ts("2022-01-01 00:00:00"), ts("2022-01-02 12:00:00")),
        (ts("2022-01-01 00:00:00"), ts("2022-01-01 00:00:00")),
        (ts("2022-01-01 00:00:00"), ts("2021-12-31 23:59:59")),
        (ts("2022-01-01 00:00:00"), None),
        (ts("2022-01-01 00:00:00"), ts("2022-01-01 00:07:12")),  # 0.005 days rounds up
    ]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(duration_days(F.col("a"), F.col("b"))).collect()]
    assert got == [1.5, 0.0, None, None, 0.01]


def test_flatten_line_breaks(spark):
    df = spark.createDataFrame([("a\r\n\tb",), ("a\n",), (None,), ("é 🙂",)], "t string")
    got = [r[0] for r in df.select(flatten_line_breaks(F.col("t"))).collect()]
    assert got == ["a b", "a ", "", "é 🙂"]


def test_text_timestamps_read_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2022-03-04 05:06:07",), ("2022-03-04",), ("bad",), ("",), (None,), ("2022-02-30",)], "t string")
        got = [r[0] for r in df.select(F.unix_seconds(parse_utc_timestamp(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[:2] == [int(ts("2022-03-04 05:06:07").timestamp()), int(ts("2022-03-04 00:00:00").timestamp())]
    assert got[2:] == [None, None, None, None]


def test_week_starts_monday(spark):
    df = spark.createDataFrame([(ts("2018-01-07 23:00:00"),), (ts("2018-01-08 00:00:00"),)], "t timestamp")
    got = [r[0] for r in df.select(utc_week(F.col("t"))).collect()]
    assert got == [dt.date(2018, 1, 1), dt.date(2018, 1, 8)]


def test_half_up_means_are_exact(spark):
    df = spark.createDataFrame([(1.0,), (1.01,)], "v double")  # mean 1.005 exactly
    assert df.agg(mean_2dp("v")).first()[0] == 1.01
    df = spark.createDataFrame([(-1.0,), (-1.01,)], "v double")
    assert df.agg(mean_2dp("v")).first()[0] == -1.01
    empty = spark.createDataFrame([], "v double")
    assert empty.agg(mean_2dp("v")).first()[0] is None
    counts = spark.createDataFrame([(1, 8), (0, 0)], "a long, b long")
    assert [r[0] for r in counts.select(percent_2dp(F.col("a"), F.col("b"))).collect()] == [12.5, None]


def test_payments_rules(spark):
    raw = spark.createDataFrame(
        [("o1", 1, " CREDIT_card ", None, None), ("o2", 1, "voucher", 0, -0.01), ("o3", 1, "x", 0, 5.0), (" ", 1, "x", 1, 1.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    )
    got = sorted(tuple(r) for r in clean_payments(raw).collect())
    assert got == [("o1", 1, "credit_card", 1, 0.0), ("o3", 1, "x", 0, 5.0)]


def test_translate_category(spark):
    products = spark.createDataFrame([("p1", "cama"), ("p2", "outra"), ("p3", None)], "product_id string, product_category_name string")
    lookup = spark.createDataFrame([("cama", "bed"), ("outra", None)], "product_category_name string, product_category_name_english string")
    got = dict(tuple(r) for r in translate_category(products, lookup).select("product_id", "product_category_name_english").collect())
    assert got == {"p1": "bed", "p2": "outra", "p3": "unknown"}
    none = translate_category(products, None).select("product_category_name_english").distinct().collect()
    assert [r[0] for r in none] == ["unknown"]


def test_cascade_blames_first_failed_key(spark):
    L = layers(
        spark,
        customers=[customer("c1")],
        shop_orders=[order("o1", "c1"), order("o2", "ghost"), order("o3", None)],
        order_items=[
            item("o1", 1, "p1", "s1"),
            item("o2", 1, "p1", "s1"),  # order lost its customer
            item("o1", 2, "nope", "nope"),  # neither product nor seller: one violation, on product
            item("o1", 3, "p1", "nope"),
        ],
        order_payments=[("o2", 1, "voucher", 1, 5.0), ("o1", 1, "voucher", 1, 5.0)],
        order_reviews=[("r1", "o3", "5", None, None, None, None)],
        products=[product("p1"), product("p1")],  # a repeated parent key must not multiply survivors
        sellers=[seller("s1")],
    )
    got = {(r[0], r[1]): r[2] for r in integrity.violation_counts(L.tagged()).collect()}
    assert got == {
        ("shop_orders", "customer_id"): 2,
        ("order_items", "order_id"): 1,
        ("order_items", "product_id"): 1,
        ("order_items", "seller_id"): 1,
        ("order_payments", "order_id"): 1,
        ("order_reviews", "order_id"): 1,
    }
    survivors = sorted(tuple(r) for r in L.silver_from_tags("order_items").select("order_id", "order_item_id").collect())
    assert survivors == [("o1", 1)]
    assert sorted(tuple(r) for r in L.silver("order_items").select("order_id", "order_item_id").collect()) == survivors


def _marts(spark, **rows):
    return Marts(layers(spark, **rows))


def test_order_value_and_counts(spark):
    m = _marts(
        spark,
        customers=[customer("c1")],
        shop_orders=[order("o1", "c1")],
        order_items=[item("o1", 1, price=10.0, freight=1.0), item("o1", 2, price=20.0, freight=2.0)],
        products=[product("p1")],
        sellers=[seller("s1")],
    )
    assert [tuple(r) for r in m.get("daily_sales").collect()] == [(dt.date(2022, 1, 3), 33.0, 2)]
    assert m.get("average_order_value").first()[0] == 33.0


@pytest.mark.parametrize("value,segment", [(150.00, "Standard"), (150.01, "High Value"), (500.00, "High Value"), (500.01, "VIP")])
def test_segments(spark, value, segment):
    m = _marts(
        spark,
        customers=[customer("c1")],
        shop_orders=[order("o1", "c1")],
        order_items=[item("o1", 1, price=value, freight=0.0)],
        products=[product("p1")],
        sellers=[seller("s1")],
    )
    assert m.get("customer_lifetime_value").first()["customer_segment"] == segment


def test_late_and_success_rates(spark):
    m = _marts(
        spark,
        customers=[customer("c1")],
        shop_orders=[
            order("o1", "c1", "delivered", delivered="2022-01-10 10:00:00", estimated="2022-01-10 00:00:00"),
            order("o2", "c1", "shipped", delivered=None, estimated="2022-01-10 00:00:00"),
        ],
    )
    row = m.get("delivery_success_rates").first().asDict()
    assert row == {"total_orders": 2, "total_delivered": 1, "total_late_orders": 1,
                   "success_rate_percent": 50.0, "late_rate_percent": 100.0}
    none_delivered = _marts(spark, customers=[customer("c1")], shop_orders=[order("o2", "c1", "shipped")])
    assert none_delivered.get("delivery_success_rates").first()["late_rate_percent"] is None
    empty = _marts(spark).get("delivery_success_rates").first().asDict()
    assert empty["total_orders"] == 0 and empty["success_rate_percent"] is None


def test_kpis_on_empty_input_are_zero(spark):
    row = _marts(spark).get("executive_kpis").first().asDict()
    assert row == {"total_revenue": 0.0, "total_orders": 0, "total_customers": 0, "total_products": 0,
                   "total_sellers": 0, "average_delivery_time_days": 0.0, "average_review_score": 0.0}


def test_repeated_parent_key_multiplies_fact_rows(spark):
    m = _marts(
        spark,
        customers=[customer("c1", city="a"), customer("c1", city="b")],
        shop_orders=[order("o1", "c1")],
        order_items=[item("o1", 1)],
        products=[product("p1")],
        sellers=[seller("s1")],
    )
    assert m.sales_fact().count() == 2
    assert m.layers.silver("order_items").count() == 1


def test_half_up_mean_matches_exact_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=12))
    def check(cents):
        values = [c / 100 for c in cents]
        df = spark.createDataFrame([(v,) for v in values], "v double")
        got = df.agg(mean_2dp("v")).first()[0]
        exact = Decimal(sum(cents)) / Decimal(100 * len(cents))
        want = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * (1 if exact >= 0 else -1)
        assert got == float(want)

    check()


def test_cascade_matches_brute_force_on_random_tables(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    ids = st.sampled_from(["a", "b", "c", " a", "", None])

    @settings(max_examples=15, deadline=None)
    @given(
        st.lists(ids, max_size=4),
        st.lists(st.tuples(ids, ids), max_size=5),
        st.lists(st.tuples(ids, ids, ids), max_size=6),
        st.lists(ids, max_size=3),
        st.lists(ids, max_size=3),
    )
    def check(customer_ids, orders, items, product_ids, seller_ids):
        L = layers(
            spark,
            customers=[customer(c) for c in customer_ids],
            shop_orders=[order(o, c) for o, c in orders],
            order_items=[item(o, n, p, s) for n, (o, p, s) in enumerate(items)],
            products=[product(p) for p in product_ids],
            sellers=[seller(s) for s in seller_ids],
        )

        def clean(v):
            return None if v is None else v.strip(" ")

        def present(v):
            return v is not None and v != ""

        customers_ok = {clean(c) for c in customer_ids if present(clean(c))}
        products_ok = {clean(p) for p in product_ids if present(clean(p))}
        sellers_ok = {clean(s) for s in seller_ids if present(clean(s))}
        cleaned_orders = [(clean(o), clean(c)) for o, c in set(orders) if present(clean(o))]
        orders_ok = {o for o, c in cleaned_orders if c in customers_ok}
        want = {
            ("shop_orders", "customer_id"): sum(1 for o, c in cleaned_orders if c not in customers_ok),
            ("order_items", "order_id"): 0, ("order_items", "product_id"): 0, ("order_items", "seller_id"): 0,
            ("order_payments", "order_id"): 0, ("order_reviews", "order_id"): 0,
        }
        survivors = 0
        for n, (o, p, s) in enumerate(items):
            o, p, s = clean(o), clean(p), clean(s)
            if not (present(o) and present(p) and present(s)):
                continue
            if o not in orders_ok:
                want[("order_items", "order_id")] += 1
            elif p not in products_ok:
                want[("order_items", "product_id")] += 1
            elif s not in sellers_ok:
                want[("order_items", "seller_id")] += 1
            else:
                survivors += 1
        got = {(r[0], r[1]): r[2] for r in integrity.violation_counts(L.tagged()).collect()}
        assert got == want
        assert L.silver("order_items").count() == survivors == L.silver_from_tags("order_items").count()

    check()
