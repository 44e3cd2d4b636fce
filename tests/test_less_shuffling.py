"""Jobs move few whole rows between tasks: only those that repeat, and none to check keys."""

import pytest
from pyspark.sql import functions as F

from emporium import queries
from emporium.operators.integrity import VIOLATION, missing_keys, tag_missing, tag_violations
from emporium.operators.prefilter import with_possible_match
from emporium.plans import jobs
from emporium.plans.gold import Marts
from emporium.plans.layers import Layers
from emporium.plans.serving_tables import repeated_keys
from emporium.session import work_dir
from emporium.sources.sinks import write_parquet
from tests.builders import customer, item, order, product, raw_tables, seller
from tests.test_jobs import same_rows


@pytest.mark.parametrize("limit", [jobs.MAX_REPEATED, 0])
def test_only_repeated_rows_are_deduplicated(spark, monkeypatch, limit):
    """Made-up sellers: one comes three times, two are equal up to a null."""
    sellers = [("a", 1, "x", "SP"), ("b", 2, None, "SP"), ("b", 2, "y", "SP"), *[("c", 3, None, None)] * 3]
    folder = work_dir(spark, "test-repeats")
    spark.createDataFrame(sellers, "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string").write.parquet(
        f"{folder}/sellers.parquet"
    )
    seen, dedup = [], jobs.dedup_exact
    monkeypatch.setattr(jobs, "MAX_REPEATED", limit)
    monkeypatch.setattr(jobs, "dedup_exact", lambda df: seen.append(df.count()) or dedup(df))
    report = jobs.run_bronze(spark, folder, f"{folder}/bronze", tables=["sellers"]).first()
    stored = spark.read.parquet(f"{folder}/bronze/sellers").drop("_ingested_at", "_source_file")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(set(sellers), key=str)
    assert (report["input_rows"], report["output_rows"]) == (6, 4)
    assert seen == [3 if limit else 6]


def test_column_tests_read_stored_models(spark, sf001):
    """Ten tests on five models: none goes back to the raw tables."""
    assert not [f for f in queries.column_tests(spark, sf001).inputFiles() if sf001 in f]


def test_missing_keys_tag_like_parents(spark):
    """Made-up rows with known, unknown and null keys; parents repeat and have nulls."""
    rows = [(a, b, n) for a in ("a1", "a2", None) for b in ("b1", "b2", None) for n in (1, 1)]
    child = spark.createDataFrame(rows, "a string, b string, n int")
    parents = {"a": spark.createDataFrame([("a1",), ("a1",), (None,)], "a string"), "b": spark.createDataFrame([("b2",)], "b string")}
    want = tag_violations(child, list(parents.items()))
    found = tag_missing(child, [(key, missing_keys(child, parent, key)) for key, parent in parents.items()])
    tagged = lambda df: sorted(map(tuple, df.select("a", "b", "n", VIOLATION).collect()), key=str)
    assert tagged(found) == tagged(want)


def test_tables_are_stored_small(spark):
    """Long keys take about half the space with zstd, in serving tables and every layer before."""
    path = work_dir(spark, "test-small")
    assert write_parquet(spark.range(3), path).select(F.input_file_name()).first()[0].endswith(".zstd.parquet")


def test_marts_build_on_stored_marts(spark):
    """Made-up customers: counts of repeat customers come from the stored values, not from all orders again."""
    marts = Marts(Layers.from_silver(spark, {}))
    marts.use_stored_marts(customer_lifetime_value=spark.sql("SELECT 'x' AS customer_unique_id, true AS is_repeat_customer"))
    assert [tuple(r) for r in marts.get("repeat_customer_stats").collect()] == [(True, 1)]


def test_rows_without_a_match_are_told_apart(spark):
    """Every row with a match is flagged, and hardly any other."""
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("code"))
    flagged = with_possible_match(rows, rows.filter("id % 4 = 0"), "code", "possible").filter("possible")
    assert flagged.filter("id % 4 = 0").count() == 5_000
    assert flagged.count() < 5_050


def test_marts_from_order_lines_count_repeated_keys(spark):
    """Made-up tables where ids of orders, customers and products repeat: no mart joins items to orders again."""
    orders = [order("o1", "c1"), order("o1", "c2", delivered="2022-01-05 10:00:00"), order("o2", "c1", delivered="2022-01-04 10:00:00")]
    raw = raw_tables(
        spark,
        customers=[customer("c1"), customer("c1", "u2", "other"), customer("c2", "u3")],
        shop_orders=orders,
        order_items=[item("o1"), item("o1", 2, "p2"), item("o1", 2, "p2", "s2", 7.0), item("o2", 1, "p2", price=None)],
        products=[product("p1"), product("p2"), product("p2", "dog"), product("p2", "fish")],
        sellers=[seller("s1"), seller("s2")],
    )
    folder = work_dir(spark, "test-lines")
    for name, df in raw.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    jobs.run_bronze(spark, folder, f"{folder}/bronze")
    jobs.run_silver(spark, f"{folder}/bronze", f"{folder}/silver")
    jobs.run_gold(spark, f"{folder}/silver", f"{folder}/gold")
    lazy = Marts(Layers.from_folder(spark, folder))
    for name in Marts.names:
        assert same_rows(jobs.read_mart(spark, f"{folder}/gold", name), lazy.get(name)), name

    marts = Marts(Layers.from_silver(spark, jobs.read_layer(spark, f"{folder}/silver")))
    marts.use_stored_inputs(order_lines=spark.read.parquet(f"{folder}/gold/_work/order_lines"))
    for name in ("customer_lifetime_value", "seller_shipping_performance", "average_order_value"):
        assert "Join" not in marts.get(name)._jdf.queryExecution().optimizedPlan().toString()


def test_only_keys_with_equal_hashes_are_compared(spark):
    """Made-up cities: one key comes twice, one twice with a null, the others once."""
    rows = [("a", "x"), ("a", "x"), ("a", None), ("a", None), ("a", "y"), ("b", "x")]
    found = repeated_keys(spark.createDataFrame(rows, "city string, state string"), ("city", "state"))
    assert {tuple(r) for r in found.collect()} == {("a", "x", 2), ("a", None, 2)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("xxhash64") >= 1
