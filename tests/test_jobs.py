"""The batch jobs write the same rows the lazy queries compute, and rerun cleanly."""

import pytest
from pyspark.sql import functions as F

from emporium import queries
from emporium.contracts import RAW_TABLES
from emporium.operators.marts import MART_DOMAINS
from emporium.plans import jobs
from emporium.plans.gold import Marts
from emporium.plans.layers import Layers
from emporium.session import work_dir


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def built(spark, sf001):
    root = work_dir(spark, "test-jobs")
    bronze = jobs.run_bronze(spark, sf001, f"{root}/bronze").collect()
    ledger = jobs.run_silver(spark, f"{root}/bronze", f"{root}/silver").collect()
    gold = jobs.run_gold(spark, f"{root}/silver", f"{root}/gold").collect()
    return root, bronze, ledger, gold


def test_bronze_report(built):
    _, bronze, _, _ = built
    rows = {r["table_name"]: r for r in bronze}
    assert set(rows) == set(RAW_TABLES)
    for r in bronze:
        assert r["duplicates_removed"] == r["input_rows"] - r["output_rows"] >= 0
        assert r["schema_valid"]
    assert rows["order_reviews"]["schema_warnings"] == 3


def test_silver_tables_equal_lazy_silver(spark, sf001, built):
    root, _, ledger, _ = built
    lazy = Layers.from_folder(spark, sf001)
    for name in RAW_TABLES:
        written = spark.read.parquet(f"{root}/silver/{name}")
        assert same_rows(written, lazy.silver(name).select(*written.columns)), name
    cascade = {(r[0], r[1]): r[2] for r in queries.integrity_cascade(spark, sf001).collect()}
    for r in ledger:
        assert r["rejected_rows"] == r["input_rows"] - r["output_rows"]
        assert r["output_rows"] == spark.read.parquet(f"{root}/silver/{r['table_name']}").count()
        assert r["ref_violations"] == sum(v for (child, _), v in cascade.items() if child == r["table_name"])


def test_gold_marts_equal_lazy_marts(spark, sf001, built):
    root, _, _, gold = built
    assert {(r["mart_name"], r["domain"]) for r in gold} == set(MART_DOMAINS.items())
    lazy = Marts(Layers.from_folder(spark, sf001))
    for r in gold:
        stored = jobs.read_mart(spark, f"{root}/gold", r["mart_name"])
        assert stored.count() == r["row_count"]
        assert same_rows(stored, lazy.get(r["mart_name"]).select(*stored.columns)), r["mart_name"]


def test_bronze_rerun_is_identical(spark, sf001, built):
    root, _, _, _ = built
    again = work_dir(spark, "test-bronze-rerun")
    jobs.run_bronze(spark, sf001, again)
    for name in RAW_TABLES:
        a = spark.read.parquet(f"{root}/bronze/{name}").drop("_ingested_at")
        b = spark.read.parquet(f"{again}/{name}").drop("_ingested_at")
        assert same_rows(a, b), name


def test_publish_and_semantic_layer(spark, built):
    root, _, _, gold = built
    report = jobs.run_publish(spark, f"{root}/gold", f"{root}/serving", database="serving_test").collect()
    assert len(report) == 21 and all(r["status"] == "MATCH" for r in report)
    daily = spark.table("serving_test.fact_sales_daily")
    assert dict(daily.dtypes)["total_revenue"] == "decimal(18,2)" and "_loaded_at" in daily.columns
    models = jobs.build_semantic_layer(spark, f"{root}/models", "serving_test", "analytics_test").collect()
    assert len(models) == 42
    assert spark.sql("SELECT count(*) FROM analytics_test.fct_sales_daily").first()[0] == daily.count()
    assert spark.sql("SELECT count(*) FROM analytics_test.stg_dim_customers_clv").first()[0] > 0
    tests = jobs.test_models(spark, "analytics_test").collect()
    assert len(tests) == 11 and all(r["status"] == "PASS" for r in tests)
    again = jobs.run_publish(spark, f"{root}/gold", f"{root}/serving", database="serving_test").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in report]


def test_publish_stops_at_first_violation(spark, built):
    root, _, _, _ = built
    bad_gold = work_dir(spark, "test-bad-gold")
    for name in MART_DOMAINS:
        mart = jobs.read_mart(spark, f"{root}/gold", name)
        if name == "revenue_by_state":  # a state label longer than its 5 characters
            mart = mart.withColumn("customer_state", F.concat(F.col("customer_state"), F.lit("-TOO-LONG")))
        mart.write.parquet(jobs.mart_path(bad_gold, name))
    report = {r["table_name"]: r for r in jobs.run_publish(spark, bad_gold, f"{bad_gold}/serving", "serving_bad").collect()}
    assert report["fact_sales_yearly"]["status"] == "MATCH"
    assert report["dim_sales_revenue_by_state"]["source_rows"] == 0
    assert report["dim_customers_clv"]["target_rows"] == 0
    # tables never loaded exist empty, with their serving types
    clv = spark.table("serving_bad.dim_customers_clv")
    assert clv.count() == 0 and dict(clv.dtypes)["lifetime_value"] == "decimal(18,2)"


def test_daily_refresh_resumes_after_a_stop(spark, sf001, monkeypatch):
    root = work_dir(spark, "test-refresh")
    calls = []
    real_gold = jobs.run_gold

    def failing_gold(*args, **kwargs):
        calls.append("gold")
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "run_gold", failing_gold)
    with pytest.raises(RuntimeError):
        jobs.run_daily_refresh(spark, sf001, root, database="serving_refresh")
    counted = []
    real_bronze, real_silver = jobs.run_bronze, jobs.run_silver
    monkeypatch.setattr(jobs, "run_gold", real_gold)
    monkeypatch.setattr(jobs, "run_bronze", lambda *a, **k: counted.append("bronze") or real_bronze(*a, **k))
    monkeypatch.setattr(jobs, "run_silver", lambda *a, **k: counted.append("silver") or real_silver(*a, **k))
    first = {r[0]: r[1] for r in jobs.run_daily_refresh(spark, sf001, root, database="serving_refresh").collect()}
    assert counted == []  # bronze and silver were reused
    assert first["fact_sales_daily"] == queries.daily_sales(spark, sf001).count()
    second = {r[0]: r[1] for r in jobs.run_daily_refresh(spark, sf001, root, database="serving_refresh").collect()}
    assert second == first and counted == []


def test_jobs_on_dirty_tables_equal_lazy_results(spark, odd_dir):
    root = work_dir(spark, "test-jobs-odd")
    jobs.run_bronze(spark, odd_dir, f"{root}/bronze")
    ledger = {r["table_name"]: r for r in jobs.run_silver(spark, f"{root}/bronze", f"{root}/silver").collect()}
    lazy = Layers.from_folder(spark, odd_dir)
    for name in RAW_TABLES:
        written = spark.read.parquet(f"{root}/silver/{name}")
        assert same_rows(written, lazy.silver(name).select(*written.columns)), name
        assert ledger[name]["output_rows"] == written.count()
    gold = jobs.run_gold(spark, f"{root}/silver", f"{root}/gold").collect()
    marts = Marts(lazy)
    for r in gold:
        stored = jobs.read_mart(spark, f"{root}/gold", r["mart_name"])
        assert same_rows(stored, marts.get(r["mart_name"]).select(*stored.columns)), r["mart_name"]
    with pytest.raises(ValueError):  # a product id repeats in the dirty tables, so the gate fails
        jobs.run_gold(spark, f"{root}/silver", f"{root}/gold-strict", strict=True)
    report = jobs.run_publish(spark, f"{root}/gold", f"{root}/serving", database="serving_odd").collect()
    assert len(report) == 21
    assert all(r["difference"] == r["target_rows"] - r["source_rows"] for r in report)


def test_no_silver_child_lacks_its_parent(spark, built):
    from emporium.contracts import FOREIGN_KEYS
    from emporium.operators.integrity import find_orphans

    root, _, _, _ = built
    silver = jobs.read_layer(spark, f"{root}/silver")
    for fk in FOREIGN_KEYS:
        assert find_orphans(silver[fk.child], silver[fk.parent], fk.column).count() == 0, fk


def test_bronze_reports_and_optionally_fails_on_a_missing_column(spark, data_root):
    import os

    source = os.path.join(data_root, "sf0.001")
    folder = work_dir(spark, "test-missing-column")
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "sellers":
            df = df.drop("seller_state")
        df.write.parquet(f"{folder}/{name}.parquet")
    report = {r["table_name"]: r for r in jobs.run_bronze(spark, folder, f"{folder}/bronze").collect()}
    assert report["sellers"]["schema_valid"] is False and report["customers"]["schema_valid"] is True
    with pytest.raises(ValueError):
        jobs.run_bronze(spark, folder, f"{folder}/bronze-strict", strict=True)


def test_cleansing_ledger_counts_each_row_once(spark):
    from tests.builders import customer, item, order, product, raw_tables, seller

    # Order o2 lacks its customer, item 2 fails two keys, item 3 lacks its product id and a price.
    rows = {
        "customers": [customer("c1"), customer("")],
        "shop_orders": [order("o1", "c1"), order("o2", "c9"), order(None, "c1")],
        "products": [product("p1")],
        "sellers": [seller("s1")],
        "order_items": [item("o1"), item("o2", 2, sid="s9"), item("o1", 3, pid=None, price=None), item("o1", 4, freight=None)],
    }
    for given, items in ((rows, (4, 2, 2, 1, 2)), ({}, (0, 0, 0, 0, 0))):
        root = work_dir(spark, "test-ledger")
        for name, table in raw_tables(spark, **given).items():
            table.write.parquet(f"{root}/raw/{name}.parquet")
        jobs.run_bronze(spark, f"{root}/raw", f"{root}/bronze")
        ledger = {r[0]: tuple(r[1:]) for r in jobs.run_silver(spark, f"{root}/bronze", f"{root}/silver").collect()}
        assert ledger["order_items"] == items
        assert ledger["customers"] == ((2, 1, 1, 0, 0) if given else (0, 0, 0, 0, 0))
        assert ledger["shop_orders"] == ((3, 1, 2, 1, 0) if given else (0, 0, 0, 0, 0))
