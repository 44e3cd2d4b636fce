"""The layer stack over one set of raw tables, built lazily.

``Layers`` turns raw tables into bronze, cleaned and silver DataFrames on demand
and hands the marts the inputs they need. Nothing runs until an action; each
layer is built once per instance, so a query that uses a table twice refers to
one subplan and Spark can reuse its shuffle.

Two facts keep the mart inputs cheap. A key check only needs the set of
parent keys, which removing exact repeated rows cannot change, so parents enter
semi-joins as their key column read straight from the scan (``keys``), without
the whole-row deduplication. And an inner join to a parent already drops child
rows without that parent, so inputs that are inner-joined to orders, customers
or products later only need semi-joins for the remaining keys. The results
equal those over fully cascaded silver tables (see ``silver``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.contracts import CONTRACTS, RAW_TABLES
from emporium.functions.text import present, trim_spaces
from emporium.operators.bronze import bronze_table, conform_types
from emporium.operators.cleansing import CLEANERS, clean_products, contract_columns
from emporium.operators.integrity import VIOLATION, cascade, enforce_foreign_key
from emporium.sources.raw import read_raw_table


class Layers:
    """Bronze, cleaned and silver views of one set of raw tables.

    Build with ``from_folder`` (raw files), ``from_bronze`` (written bronze
    tables) or ``from_silver`` (written silver tables, used as they are).
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame] | None = None,
        bronze: dict[str, DataFrame] | None = None,
        silver: dict[str, DataFrame] | None = None,
        ingested_at: datetime | None = None,
    ):
        self.spark = spark
        self.ingested_at = ingested_at
        self._raw = dict(raw or {})
        self._bronze = dict(bronze or {})
        self._given_silver = silver is not None
        self._silver = dict(silver or {})
        self._cleaned: dict[str, DataFrame] = {}
        self._tagged: dict[str, DataFrame] | None = None
        self._cache: dict[str, DataFrame] = {}
        # Folder, format and encoding of raw tables read on first use.
        self._source: tuple[str, str, str] | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        fmt: str = "parquet",
        ingested_at: datetime | None = None,
        encoding: str = "UTF-8",
    ) -> Layers:
        layers = cls(spark, ingested_at=ingested_at)
        layers._source = (folder, fmt, encoding)
        return layers

    @classmethod
    def from_bronze(cls, spark: SparkSession, bronze: dict[str, DataFrame]) -> Layers:
        return cls(spark, bronze=bronze)

    @classmethod
    def from_silver(cls, spark: SparkSession, silver: dict[str, DataFrame]) -> Layers:
        return cls(spark, silver=silver)

    # Raw and bronze ---------------------------------------------------------

    def raw(self, name: str) -> DataFrame:
        """Raw table ``name``; tables of a folder are read when first used."""
        if name not in self._raw and self._source is not None:
            folder, fmt, encoding = self._source
            self._raw[name] = read_raw_table(self.spark, folder, name, fmt, encoding)
        return self._raw[name]

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = bronze_table(self.raw(name), name, ingested_at=self.ingested_at)
        return self._bronze[name]

    # Cleaned (rules applied, keys not yet enforced) --------------------------

    def cleaned(self, name: str) -> DataFrame:
        if self._given_silver:
            return self._silver[name]
        if name not in self._cleaned:
            if name == "products":
                self._cleaned[name] = clean_products(self.bronze("products"), self.translation())
            elif name == "category_translation":
                self._cleaned[name] = self.translation()
            else:
                self._cleaned[name] = CLEANERS[name](self.bronze(name))
        return self._cleaned[name]

    def translation(self) -> DataFrame:
        """The category lookup, typed and deduplicated, passed on unchanged."""
        if "translation" not in self._cache:
            if self._given_silver:
                self._cache["translation"] = self._silver["category_translation"]
            else:
                self._cache["translation"] = contract_columns(self.bronze("category_translation"), "category_translation")
        return self._cache["translation"]

    # Silver (foreign keys enforced in cascade) -------------------------------

    def keys(self, name: str, surviving: bool = True) -> DataFrame:
        """Key column of parent table ``name``'s cleaned rows, for existence checks.

        Read from the typed rows before deduplication (the set of keys is the
        same), so the scan reads only the key columns. With ``surviving``, orders
        keep only those whose customer exists, as in the cascade.
        """
        key = {"customers": "customer_id", "products": "product_id", "sellers": "seller_id", "shop_orders": "order_id"}[name]
        if self._given_silver:
            return self._silver[name].select(key)
        cascaded = surviving and name == "shop_orders"
        cache_key = f"keys:{name}:{cascaded}"
        if cache_key not in self._cache:
            if name in self._bronze:
                typed = self._bronze[name]
            else:
                typed = conform_types(self.raw(name), CONTRACTS[name])
            if cascaded:
                rows = typed.select(trim_spaces(F.col(key)).alias(key), trim_spaces(F.col("customer_id")).alias("customer_id"))
                rows = enforce_foreign_key(rows.filter(present(F.col(key))), self.keys("customers"), "customer_id")
                df = rows.select(key)
            else:
                df = typed.select(trim_spaces(F.col(key)).alias(key)).filter(present(F.col(key)))
            self._cache[cache_key] = df
        return self._cache[cache_key]

    def people(self) -> DataFrame:
        """``customer_unique_id`` of the cleaned customer rows, before deduplication.

        For distinct counts of persons, which exact repeated rows cannot change;
        the scan reads two columns.
        """
        if self._given_silver:
            return self._silver["customers"].select("customer_unique_id")
        if "people" not in self._cache:
            typed = self._bronze.get("customers")
            if typed is None:
                typed = conform_types(self.raw("customers"), CONTRACTS["customers"])
            rows = typed.select(
                trim_spaces(F.col("customer_id")).alias("customer_id"),
                trim_spaces(F.col("customer_unique_id")).alias("customer_unique_id"),
            )
            self._cache["people"] = rows.filter(present(F.col("customer_id"))).select("customer_unique_id")
        return self._cache["people"]

    def tagged(self) -> dict[str, DataFrame]:
        """Child tables with each row's first failed key (``__violation``), for the ledger."""
        if self._tagged is None:
            children = {name: self.cleaned(name) for name in ("shop_orders", "order_items", "order_payments", "order_reviews")}
            parents = {name: self.keys(name) for name in ("customers", "products", "sellers", "shop_orders")}
            self._tagged = cascade(children, parents)
        return self._tagged

    def silver(self, name: str) -> DataFrame:
        """Silver table ``name``: cleaned rows whose parents survive.

        Built with semi-joins, which keep each child row once; the job writes the
        same rows from the tagged tables.
        """
        if self._given_silver:
            return self._silver[name]
        key = f"silver:{name}"
        if key not in self._cache:
            c = self.cleaned
            if name == "shop_orders":
                df = enforce_foreign_key(c("shop_orders"), self.keys("customers"), "customer_id")
            elif name == "order_items":
                df = self._items(order=True, product=True, seller=True)
            elif name in ("order_payments", "order_reviews"):
                df = enforce_foreign_key(c(name), self.keys("shop_orders"), "order_id")
            else:
                df = c(name)
            self._cache[key] = df
        return self._cache[key]

    def silver_from_tags(self, name: str) -> DataFrame:
        """Silver table ``name`` from the tagged tables (what the silver job writes)."""
        tagged = self.tagged()
        if name in tagged:
            return tagged[name].filter(F.col(VIOLATION).isNull()).drop(VIOLATION)
        return self.cleaned(name)

    def _items(self, order: bool, product: bool, seller: bool) -> DataFrame:
        """Cleaned items semi-joined to the parents named; inner joins later cover the rest."""
        if self._given_silver:
            return self._silver["order_items"]
        df = self.cleaned("order_items")
        if seller:
            df = enforce_foreign_key(df, self.keys("sellers"), "seller_id")
        if product:
            df = enforce_foreign_key(df, self.keys("products"), "product_id")
        if order:
            df = enforce_foreign_key(df, self.keys("shop_orders"), "order_id")
        return df

    # Inputs of the marts ------------------------------------------------------

    def orders_with_customers(self) -> DataFrame:
        """Orders inner-joined to customers (order grain; repeated customer ids multiply)."""
        if "orders_customers" not in self._cache:
            orders, customers = self.cleaned("shop_orders"), self.cleaned("customers")
            self._cache["orders_customers"] = orders.join(customers, "customer_id", "inner")
        return self._cache["orders_customers"]

    def use_orders_with_customers(self, stored: DataFrame) -> None:
        """Take orders with customers from a stored copy from now on."""
        self._cache["orders_customers"] = stored

    def items_for_products(self) -> DataFrame:
        """Silver items, less the product check (the caller inner-joins products)."""
        return self._items(order=True, product=False, seller=True)

    def items_for_orders(self) -> DataFrame:
        """Silver items, less the order check (the caller inner-joins silver orders)."""
        return self._items(order=False, product=True, seller=True)

    def items_for_fact(self) -> DataFrame:
        """Silver items, less the order and product checks (the fact joins both)."""
        return self._items(order=False, product=False, seller=True)
