"""Ready-made queries over a folder of raw tables.

Each function takes a session and the folder holding the nine raw tables
(``customers.parquet``, ``shop_orders.parquet``, ...) and returns a lazy
DataFrame: typing, cleansing, key enforcement and aggregation all happen inside
the one Spark plan when the caller acts on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.contracts import KEYS, RAW_TABLES
from emporium.functions.numeric import exact_sum, money
from emporium.operators import bronze as b
from emporium.operators import insights, integrity, places, profiling, quality, reports, serving, timelines
from emporium.operators import marts as m
from emporium.plans import jobs
from emporium.plans.gold import Marts
from emporium.plans.layers import Layers
from emporium.session import work_dir
from emporium.sources.sinks import write_parquet


def _marts(spark: SparkSession, data_dir: str) -> Marts:
    return Marts(Layers.from_folder(spark, data_dir))


def _mart(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return _marts(spark, data_dir).get(name)

    query.__name__ = name
    query.__doc__ = f"The {name.replace('_', ' ')} mart over the raw tables in ``data_dir``."
    return query


# Profiling and bronze -------------------------------------------------------------


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of each raw table."""
    return profiling.profile_tables(Layers.from_folder(spark, data_dir).raw_tables())


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw table and column, with their share of rows."""
    return profiling.profile_missing(Layers.from_folder(spark, data_dir).raw_tables())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and differently typed columns of each raw table against its contract."""
    return b.schema_drift(spark, Layers.from_folder(spark, data_dir).raw_tables())


def imputation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: bronze rows with a null in a column that cleansing imputes (0 where none is)."""
    layers = Layers.from_folder(spark, data_dir)
    parts = [
        layers.bronze(name).agg(quality.imputation_count(name, layers.bronze(name)).alias("null_imputed")).select(
            F.lit(name).alias("table_name"), F.col("null_imputed").cast("long")
        )
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with a null declared-key column, per table."""
    layers = Layers.from_folder(spark, data_dir)
    return quality.all_null_keys({name: layers.bronze(name) for name in KEYS})


# Silver -----------------------------------------------------------------------------


def _cleaned(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return Layers.from_folder(spark, data_dir).cleaned(name)

    query.__name__ = f"clean_{name}"
    query.__doc__ = f"Bronze {name} after its cleansing rules, before keys are enforced."
    return query


clean_customers = _cleaned("customers")
clean_sellers = _cleaned("sellers")
clean_geolocation = _cleaned("geolocation")
clean_orders = _cleaned("shop_orders")
clean_order_items = _cleaned("order_items")
clean_payments = _cleaned("order_payments")
clean_reviews = _cleaned("order_reviews")
clean_products = _cleaned("products")


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned child rows without a cleaned parent, per relation, each relation on its own."""
    layers = Layers.from_folder(spark, data_dir)
    children = {name: layers.cleaned(name) for name in ("shop_orders", "order_items", "order_payments", "order_reviews")}
    parents = {name: layers.keys(name, surviving=False) for name in ("customers", "shop_orders", "products", "sellers")}
    return integrity.orphan_counts(children, parents)


def integrity_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per relation when keys are enforced in cascade, first failed key only."""
    return integrity.violation_counts(Layers.from_folder(spark, data_dir).tagged())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key values that repeat in the silver tables."""
    layers = Layers.from_folder(spark, data_dir)
    return quality.all_duplicate_keys({name: layers.silver(name) for name in KEYS})


# Facts and marts -------------------------------------------------------------------------


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-grain sales with order, customer and English category; revenue includes freight."""
    return _marts(spark, data_dir).sales_fact()


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-grain values joined to order and customer."""
    return _marts(spark, data_dir).customer_orders()


daily_sales = _mart("daily_sales")
weekly_sales = _mart("weekly_sales")
monthly_sales = _mart("monthly_sales")
yearly_sales = _mart("yearly_sales")
revenue_by_state = _mart("revenue_by_state")
revenue_by_city = _mart("revenue_by_city")
revenue_by_seller = _mart("revenue_by_seller")
revenue_by_category = _mart("revenue_by_category")
top_selling_products = _mart("top_selling_products")
average_order_value = _mart("average_order_value")
customer_lifetime_value = _mart("customer_lifetime_value")
top_customer_cities = _mart("top_customer_cities")
repeat_customer_stats = _mart("repeat_customer_stats")
product_performance = _mart("product_performance")
category_performance = _mart("category_performance")
payment_method_distribution = _mart("payment_method_distribution")
payment_installments_analysis = _mart("payment_installments_analysis")
delivery_by_state = _mart("delivery_by_state")
delivery_success_rates = _mart("delivery_success_rates")
seller_shipping_performance = _mart("seller_shipping_performance")
executive_kpis = _mart("executive_kpis")


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase day: item units, distinct orders and revenue."""
    return m.daily_order_counts(_marts(spark, data_dir).sales_fact())


def sales_in_date_range(
    spark: SparkSession, data_dir: str, start_date: str = "2022-01-01", end_date: str = "2022-03-31"
) -> DataFrame:
    """Daily sales for purchase days in ``[start_date, end_date]``, newest first."""
    fact = _marts(spark, data_dir).sales_fact()
    return m.sales_in_date_range(fact, start_date, end_date).orderBy(F.col("sale_date").desc())


def promised_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and promised delivery days per customer state."""
    return m.promised_delivery_by_state(Layers.from_folder(spark, data_dir).orders_with_customers())


def seller_late_shipping_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each seller's items handed to the carrier after the shipping limit."""
    return m.seller_late_shipping_rate(_marts(spark, data_dir).items_orders())


# Quality ------------------------------------------------------------------------------------


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each of the 21 marts, with its domain, computed in one plan."""
    mm = _marts(spark, data_dir)
    parts = [
        mm.get(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart_name"), F.lit(domain).alias("domain"), "row_count"
        )
        for name, domain in m.MART_DOMAINS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def mart_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three mart acceptance checks with the overall acceptance rate."""
    mm = _marts(spark, data_dir)
    return quality.mart_quality_gate(
        mm.get("product_performance"), mm.get("customer_lifetime_value"), mm.get("payment_method_distribution")
    )


def accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments outside the allowed set."""
    clv = _marts(spark, data_dir).get("customer_lifetime_value")
    return quality.accepted_values(clv, "customer_segment", m.SEGMENTS)


def column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared unique and not-null tests on the mart models.

    Several tests read the same model and several models the same tables, so tables, sales and models are
    stored once, in the session's shared folder.
    """
    root = work_dir(spark, "column-tests")
    tables = [name for name in RAW_TABLES if name not in ("geolocation", "order_payments")]
    jobs.run_bronze(spark, data_dir, f"{root}/bronze", tables=tables)
    mm = Marts(Layers.from_bronze(spark, jobs.read_layer(spark, f"{root}/bronze", tables)))
    for name in ("orders_with_customers", "sales_fact"):
        mm.use_stored_inputs(**{name: write_parquet(mm.input(name), f"{root}/{name}")})
    models = {
        "fct_sales_daily": mm.get("daily_sales"),
        "dim_sales_revenue_by_state": mm.get("revenue_by_state"),
        "dim_customers_clv": mm.get("customer_lifetime_value"),
        "dim_sales_revenue_by_city": mm.get("revenue_by_city"),
        "fct_executive_kpis": mm.get("executive_kpis"),
    }
    return quality.column_tests({name: write_parquet(model, f"{root}/{name}") for name, model in models.items()})


REVENUE_MARTS = (
    "daily_sales",
    "weekly_sales",
    "monthly_sales",
    "yearly_sales",
    "revenue_by_state",
    "revenue_by_city",
    "revenue_by_seller",
    "revenue_by_category",
    "top_selling_products",
    "product_performance",
    "category_performance",
    "executive_kpis",
)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue totals of the revenue marts against the silver item revenue."""
    mm = _marts(spark, data_dir)
    items = mm.layers.silver("order_items")
    item_revenue = exact_sum(money("price") + money("freight_value"))
    reference = items.agg(F.coalesce(item_revenue, F.lit(0)).alias("reference_revenue"))
    return quality.revenue_reconciliation({name: mm.get(name) for name in REVENUE_MARTS}, reference)


# Serving --------------------------------------------------------------------------------------


def serve_daily_sales(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 50) -> DataFrame:
    return serving.serve_daily_sales(_marts(spark, data_dir).get("daily_sales"), page, limit)


def serve_monthly_sales(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 50) -> DataFrame:
    return serving.serve_monthly_sales(_marts(spark, data_dir).get("monthly_sales"), page, limit)


def serve_sales_by_state(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 50) -> DataFrame:
    return serving.serve_sales_by_state(_marts(spark, data_dir).get("revenue_by_state"), page, limit)


def serve_customer_segments(
    spark: SparkSession, data_dir: str, segment: str = "VIP", page: int = 1, limit: int = 50
) -> DataFrame:
    clv = _marts(spark, data_dir).get("customer_lifetime_value")
    return serving.serve_customer_segments(clv, segment, page, limit)


def serve_top_cities(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 50) -> DataFrame:
    return serving.serve_top_cities(_marts(spark, data_dir).get("top_customer_cities"), page, limit)


def serve_repeat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.serve_repeat_stats(_marts(spark, data_dir).get("repeat_customer_stats"))


def serve_top_products(
    spark: SparkSession, data_dir: str, category: str = "HOME_", page: int = 1, limit: int = 50
) -> DataFrame:
    perf = _marts(spark, data_dir).get("product_performance")
    return serving.serve_top_products(perf, category, page, limit)


def serve_categories(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 50) -> DataFrame:
    return serving.serve_categories(_marts(spark, data_dir).get("category_performance"), page, limit)


def serve_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.serve_payment_methods(_marts(spark, data_dir).get("payment_method_distribution"))


def serve_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.serve_installments(_marts(spark, data_dir).get("payment_installments_analysis"))


def serve_delivery_by_state(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 50) -> DataFrame:
    return serving.serve_delivery_by_state(_marts(spark, data_dir).get("delivery_by_state"), page, limit)


def serve_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.serve_success_rates(_marts(spark, data_dir).get("delivery_success_rates"))


def serve_seller_shipping(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 50) -> DataFrame:
    return serving.serve_seller_shipping(_marts(spark, data_dir).get("seller_shipping_performance"), page, limit)


def serve_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.serve_kpis(_marts(spark, data_dir).get("executive_kpis"))


# Reports ----------------------------------------------------------------------------------------


def segment_mix(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return reports.segment_mix(_marts(spark, data_dir).get("customer_lifetime_value"), n)


def repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_share(_marts(spark, data_dir).get("repeat_customer_stats"))


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_share(_marts(spark, data_dir).get("payment_method_distribution"))


def recent_trend(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    return reports.recent_trend(_marts(spark, data_dir).get("daily_sales"), n)


def recent_monthly_trend(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return reports.recent_monthly_trend(_marts(spark, data_dir).get("monthly_sales"), n)


def product_leaderboard(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return reports.product_leaderboard(_marts(spark, data_dir).get("product_performance"), n)


def worst_selling_products(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return reports.worst_selling_products(_marts(spark, data_dir).get("product_performance"), n)


def dashboard_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = _marts(spark, data_dir)
    return reports.dashboard_leaderboards(
        mm.get("category_performance"),
        mm.get("revenue_by_state"),
        mm.get("top_customer_cities"),
        mm.get("customer_lifetime_value"),
        mm.get("delivery_by_state"),
        mm.get("seller_shipping_performance"),
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(_marts(spark, data_dir).get("executive_kpis"))


def approx_distinct_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_state(_marts(spark, data_dir).sales_fact())


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_delivery_time_quantiles(Layers.from_folder(spark, data_dir).orders_with_customers())


# Analyses ---------------------------------------------------------------------------------------


def payment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's item total against its payments."""
    layers = Layers.from_folder(spark, data_dir)
    return insights.payment_settlement(layers.keys("shop_orders"), layers.items_for_orders(), layers.cleaned("order_payments"))


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, freight and delivery time between seller and customer states."""
    layers = Layers.from_folder(spark, data_dir)
    return insights.shipping_lanes(
        layers.items_for_orders(), layers.orders_with_customers(), layers.silver("sellers"), layers.silver("geolocation")
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers per first-purchase month."""
    return insights.customer_cohorts(_marts(spark, data_dir).customer_orders())


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in one order."""
    return insights.bought_together(Layers.from_folder(spark, data_dir).silver("order_items"))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score per day of delay."""
    layers = Layers.from_folder(spark, data_dir)
    return insights.review_score_by_delay(layers.cleaned("order_reviews"), layers.silver("shop_orders"))


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in review comments with their mean score."""
    return insights.review_words(Layers.from_folder(spark, data_dir).silver("order_reviews"))


# Along time -------------------------------------------------------------------------------------


def item_changes_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each later item change with the order's status as known at that time."""
    changes = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    orders = Layers.from_folder(spark, data_dir).raw("shop_orders")
    return timelines.item_changes_as_of_order(changes("item_changes"), changes("order_changes"), orders)


def seller_orders_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other orders of the seller under way when an order comes in."""
    layers = Layers.from_folder(spark, data_dir)
    return timelines.seller_orders_in_transit(layers.items_for_orders(), layers.silver("shop_orders"))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each person's purchases."""
    return timelines.purchase_intervals(_marts(spark, data_dir).customer_orders())


def rolling_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category over the last 28 days beside the 28 days before."""
    return timelines.rolling_category_sales(_marts(spark, data_dir).sales_fact())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders by state, category and month, with all subtotals."""
    return timelines.sales_cube(_marts(spark, data_dir).sales_fact())


def delivery_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders still undelivered after n days, per customer state."""
    layers = Layers.from_folder(spark, data_dir)
    return timelines.delivery_survival(layers.orders_with_customers(), layers.silver("shop_orders"))


# Places -----------------------------------------------------------------------------------------


def nearest_seller_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three seller areas nearest to each customer area."""
    silver = Layers.from_folder(spark, data_dir).silver
    return places.nearest_seller_areas(silver("customers"), silver("sellers"), silver("geolocation"), work_dir(spark, "nearest-areas"))


def city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name for all spellings of a city."""
    silver = Layers.from_folder(spark, data_dir).silver
    return places.city_names(silver("customers"), silver("sellers"), silver("geolocation"))
