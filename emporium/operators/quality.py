"""Data-quality checks, each returning a small DataFrame of findings."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.contracts import IMPUTED_COLUMNS, KEYS
from emporium.functions.numeric import percent_2dp


def key_text(keys: Sequence[str]) -> Column:
    """Key columns as text joined by '|'."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def duplicate_keys(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values present in more than one row (rows with a null key column are ignored).

    A grouped count with map-side combining: a hot key is reduced per task first.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counts = df.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"), "occurrences"
    )


def all_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated declared keys across every table that has a key."""
    return reduce(
        DataFrame.unionByName,
        [duplicate_keys(name, tables[name], keys) for name, keys in KEYS.items()],
    )


def null_keys(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where any key column is null (empty strings are not null)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.agg(F.count_if(any_null).alias("null_key_rows")).select(
        F.lit(table_name).alias("table_name"), F.col("null_key_rows").cast("long")
    )


def all_null_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_keys(name, tables[name], keys) for name, keys in KEYS.items()])


def imputation_count(table_name: str, df: DataFrame) -> Column:
    """Aggregate: rows with a null in any column that cleansing imputes for this table."""
    cols = IMPUTED_COLUMNS.get(table_name, ())
    if not cols:
        return F.lit(0).cast("long")
    return F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


# Mart acceptance -----------------------------------------------------------------


def mart_quality_gate(product_performance: DataFrame, clv: DataFrame, payments_dist: DataFrame) -> DataFrame:
    """The three mart checks and the share that passed.

    The distinct count needs its own aggregate; the three one-row results are
    combined without a driver round trip.
    """
    product_unique = product_performance.agg(
        (F.count(F.lit(1)) == F.count_distinct("product_id")).alias("passed")
    ).select(F.lit("product_unique").alias("check_name"), "passed")
    clv_present = clv.agg((F.count_if(F.col("lifetime_value").isNull()) == 0).alias("passed")).select(
        F.lit("clv_value_present").alias("check_name"), "passed"
    )
    payment_present = payments_dist.agg(
        (F.count_if(F.col("total_payment_value").isNull()) == 0).alias("passed")
    ).select(F.lit("payment_total_present").alias("check_name"), "passed")
    checks = product_unique.unionByName(clv_present).unionByName(payment_present)
    rate = checks.agg(
        percent_2dp(F.count_if(F.col("passed")), F.count(F.lit(1))).alias("acceptance_rate")
    )
    return checks.crossJoin(rate)


# Model tests ------------------------------------------------------------------------


def not_null_test(model: str, df: DataFrame, column: str) -> DataFrame:
    failures = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
    return _test_row(model, column, "not_null", failures)


def unique_test(model: str, df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values that occur more than once (nulls ignored)."""
    repeated = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)
    failures = repeated.agg(F.count(F.lit(1)).alias("failures"))
    return _test_row(model, column, "unique", failures)


def _test_row(model: str, column: str, test: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        F.col("failures").cast("long"),
        F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


# Declared model tests: (model, column, test).
COLUMN_TESTS: tuple[tuple[str, str, str], ...] = (
    ("fct_sales_daily", "sale_date", "unique"),
    ("fct_sales_daily", "sale_date", "not_null"),
    ("dim_sales_revenue_by_state", "customer_state", "unique"),
    ("dim_sales_revenue_by_state", "customer_state", "not_null"),
    ("dim_customers_clv", "customer_unique_id", "unique"),
    ("dim_customers_clv", "customer_unique_id", "not_null"),
    ("dim_sales_revenue_by_city", "customer_city", "not_null"),
    ("dim_sales_revenue_by_city", "customer_state", "not_null"),
    ("fct_sales_daily", "total_revenue", "not_null"),
    ("fct_executive_kpis", "total_revenue", "not_null"),
)


def column_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Run the declared unique and not-null tests on the named models."""
    rows = [
        (unique_test if test == "unique" else not_null_test)(model, models[model], column)
        for model, column, test in COLUMN_TESTS
    ]
    return reduce(DataFrame.unionByName, rows)


def accepted_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Non-null values outside ``allowed`` with their occurrences (case-sensitive)."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# Revenue reconciliation --------------------------------------------------------------


def revenue_reconciliation(marts: dict[str, DataFrame], reference_revenue: DataFrame) -> DataFrame:
    """Check that every revenue mart's total equals the item revenue, up to per-row rounding.

    ``reference_revenue`` is one row with ``reference_revenue``. A mart agrees when
    its exact total is within half a cent per row (plus half a cent) of it.
    """
    parts = [
        df.agg(
            F.sum(F.col("total_revenue").cast("decimal(18,2)")).alias("mart_revenue"),
            F.count(F.lit(1)).alias("mart_rows"),
        ).select(F.lit(name).alias("mart_name"), "mart_revenue", "mart_rows")
        for name, df in marts.items()
    ]
    totals = reduce(DataFrame.unionByName, parts).crossJoin(reference_revenue)
    gap = F.abs(F.coalesce(F.col("mart_revenue"), F.lit(0)) - F.col("reference_revenue").cast("decimal(18,2)"))
    return totals.select(
        "mart_name",
        F.col("mart_revenue").cast("double").alias("mart_revenue"),
        F.col("reference_revenue").cast("double").alias("reference_revenue"),
        F.col("mart_rows").cast("long"),
        (gap <= (F.col("mart_rows") + 1) * F.lit(Decimal("0.005"))).alias("agrees"),
    )
