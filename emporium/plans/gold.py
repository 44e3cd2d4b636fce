"""The 21 marts over one ``Layers`` stack, built lazily and shared."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.time import utc_day
from emporium.operators import facts
from emporium.operators import marts as m
from emporium.plans.layers import Layers


class Marts:
    """Named, lazily built marts. Shared inputs (the sales fact, customer orders,
    item joins) are built once per instance so several marts in one action reuse them.
    """

    def __init__(
        self,
        layers: Layers,
        vip_threshold: float = m.VIP_THRESHOLD,
        high_value_threshold: float = m.HIGH_VALUE_THRESHOLD,
    ):
        self.layers = layers
        self.vip = vip_threshold
        self.high = high_value_threshold
        self._cache: dict[str, DataFrame] = {}
        self._stored_fact = False
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "daily_sales": lambda: m.sales_mart(self.sales_by_day()),
            "weekly_sales": lambda: self._sales_by_period("sale_week", F.trunc("sale_date", "week")),
            "monthly_sales": lambda: self._sales_by_period("sale_month", F.trunc("sale_date", "month")),
            "yearly_sales": lambda: self._sales_by_period("sale_year", F.trunc("sale_date", "year")),
            "revenue_by_state": lambda: m.sales_mart(m.add_up(self.sales_by_city(), "customer_state")),
            "revenue_by_city": lambda: m.sales_mart(self.sales_by_city()),
            "revenue_by_seller": lambda: m.revenue_by_seller(self.sales_fact()),
            "revenue_by_category": lambda: m.sales_mart(
                m.add_up(self.sales_by_product(), "product_category_name_english")
            ),
            "top_selling_products": lambda: m.sales_mart(self.sales_by_product(), "total_units_sold"),
            "average_order_value": self._average_order_value,
            "customer_lifetime_value": lambda: m.customer_lifetime_value(self.customer_orders(), self.vip, self.high),
            "top_customer_cities": lambda: m.top_customer_cities(self.layers.silver("customers")),
            "repeat_customer_stats": lambda: m.repeat_customer_stats(self.get("customer_lifetime_value")),
            "product_performance": lambda: m.product_performance(self.product_sales()),
            "category_performance": lambda: m.category_performance(self.product_sales()),
            "payment_method_distribution": lambda: m.payment_method_distribution(self.layers.silver("order_payments")),
            "payment_installments_analysis": lambda: m.payment_installments_analysis(
                self.layers.silver("order_payments")
            ),
            "delivery_by_state": lambda: m.delivery_by_state(self.layers.orders_with_customers()),
            "delivery_success_rates": lambda: m.delivery_success_rates(self.layers.silver("shop_orders")),
            "seller_shipping_performance": lambda: m.seller_shipping_performance(self.items_orders()),
            "executive_kpis": lambda: m.executive_kpis(
                self.layers.silver("order_items"),
                self.layers.silver("shop_orders"),
                self.layers.people(),
                self.layers.silver("products"),
                self.layers.silver("sellers"),
                self.layers.silver("order_reviews"),
            ),
        }

    names = tuple(m.MART_DOMAINS)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._builders[name]()
        return self._cache[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self.get(name) for name in self.names}

    # Shared inputs -------------------------------------------------------------

    # What several marts are made from, each group from those before it; the gold job stores each once.
    shared_inputs = (
        ("marked_orders", "repeated_products"),
        ("order_lines", "product_sales"),
        ("sales_by_day", "sales_by_city", "sales_by_product"),
    )
    # What the marts read of the shared inputs that have further columns.
    input_columns = {
        "orders_with_customers": (
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            "delivery_duration_days",
            "customer_id",
            "customer_unique_id",
            "customer_city",
            "customer_state",
        ),
        "sales_fact": (
            "order_id",
            "product_id",
            "seller_id",
            "revenue",
            "order_purchase_timestamp",
            "customer_city",
            "customer_state",
            "product_category_name_english",
        ),
    }

    def input(self, name: str) -> DataFrame:
        """The shared input ``name`` with the columns that marts read."""
        owner = self.layers if name == "orders_with_customers" else self
        df = getattr(owner, name)()
        return df.select(*self.input_columns.get(name, df.columns))

    def use_stored_inputs(self, **inputs: DataFrame) -> None:
        """Build the marts from already stored copies of the shared inputs named."""
        for name in ("orders_with_customers", "marked_orders"):
            if name in inputs:
                self.layers.use_orders_with_customers(inputs[name])
        self._cache.update({f"__{name}": df for name, df in inputs.items()})
        self._stored_fact = self._stored_fact or "sales_fact" in inputs

    def use_stored_marts(self, **marts: DataFrame) -> None:
        """Build further marts from already stored ones."""
        self._cache.update(marts)

    def _shared(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def marked_orders(self) -> DataFrame:
        """Orders with customers, where ``first_account`` is true once per order row."""
        customers = facts.mark_first(self.layers.silver("customers"), "customer_id", "customer_unique_id", "first_account")
        joined = self.layers.silver("shop_orders").join(customers, "customer_id")
        columns = (*self.input_columns["orders_with_customers"], "first_account")
        return self._shared("__marked_orders", lambda: joined.select(*columns))

    def repeated_products(self) -> DataFrame:
        return self._shared("__repeated_products", lambda: facts.repeated_products(self.layers.silver("products")))

    def order_lines(self) -> DataFrame:
        orders = self.marked_orders().drop("customer_id", "order_status")
        return self._shared(
            "__order_lines",
            lambda: facts.order_lines(self.layers.silver("order_items"), orders, self.repeated_products()),
        )

    def _stored_lines(self) -> DataFrame | None:
        """The order lines, where they are stored already."""
        return self._cache.get("__order_lines")

    def _average_order_value(self) -> DataFrame:
        lines = self._stored_lines()
        return m.average_order_value(self.sales_fact()) if lines is None else m.average_order_value_of_lines(lines)

    def sales_fact(self) -> DataFrame:
        lines = self._stored_lines()
        if lines is not None:
            # An item counts once for each product of its id.
            return lines.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("product_rows").cast("int")))).drop("__copy")
        return self._shared(
            "__sales_fact",
            lambda: facts.sales_fact(
                self.layers.items_for_fact(), self.layers.orders_with_customers(), self.layers.silver("products")
            ),
        )

    def sales_by_day(self) -> DataFrame:
        day = utc_day(F.col("order_purchase_timestamp")).alias("sale_date")
        return self._shared("__sales_by_day", lambda: m.sales_totals(self.sales_fact(), day))

    def _sales_by_period(self, key: str, period: Column) -> DataFrame:
        return m.sales_mart(m.add_up(self.sales_by_day(), period.alias(key)))

    def sales_by_city(self) -> DataFrame:
        return self._shared(
            "__sales_by_city", lambda: m.sales_totals(self.sales_fact(), "customer_city", "customer_state")
        )

    def sales_by_product(self) -> DataFrame:
        """From order lines or the sales fact where they are stored already, else straight from the items."""
        lines = self._stored_lines()
        if lines is not None:
            build = lambda: m.with_categories(m.sales_totals(lines, "product_id"), self.layers.silver("products"))
        elif self._stored_fact:
            build = lambda: m.sales_totals(self.sales_fact(), "product_id", "product_category_name_english")
        else:
            build = lambda: m.product_totals(
                self.layers.items_for_fact(), self.layers.orders_with_customers(), self.layers.silver("products")
            )
        return self._shared("__sales_by_product", build)

    def customer_orders(self) -> DataFrame:
        lines = self._stored_lines()
        if lines is not None:
            return lines.filter("first_item").select("order_id", "customer_unique_id", "order_value")
        return self._shared(
            "__customer_orders",
            lambda: facts.customer_orders(self.layers.items_for_orders(), self.layers.orders_with_customers()),
        )

    def product_sales(self) -> DataFrame:
        return self._shared(
            "__product_sales",
            lambda: m.product_sales(self.layers.items_for_products(), self.layers.silver("products")),
        )

    def items_orders(self) -> DataFrame:
        lines = self._stored_lines()
        if lines is not None:
            return lines.filter("first_account").select("seller_id", "delivery_duration_days")
        return self._shared(
            "__items_orders",
            lambda: m.items_with_orders(self.layers.items_for_orders(), self.layers.silver("shop_orders")),
        )
