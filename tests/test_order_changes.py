"""Merging order and item changes gives the marts of a full rebuild over the merged rows."""

import os
import tempfile

import pytest

from emporium.contracts import CONTRACTS
from emporium.plans.layers import Layers
from emporium.plans.order_changes import MARTS, TABLES, first_load, merge_changes, order_change_merge_job
from emporium.reference_sql import reference_query
from tests.compare import assert_rows_equal, duck_connection

COLUMNS = ["grain", "period_start", "total_revenue", "total_orders"]


def rebuilt(tables):
    """The four marts by SQL, with the newest change of each key in place of earlier rows."""
    con = duck_connection(tables)
    for table, changes in (("shop_orders", "order_changes"), ("order_items", "item_changes")):
        same = " AND ".join(f"trim(CAST(b.{k} AS VARCHAR), ' ') = trim(CAST(c.{k} AS VARCHAR), ' ')" for k in TABLES[table])
        keys = ", ".join(f"trim(CAST({k} AS VARCHAR), ' ')" for k in TABLES[table])
        columns = ", ".join(f.name for f in CONTRACTS[table].fields)
        con.execute(
            f"CREATE TABLE merged_{table} AS "
            f"SELECT {columns} FROM {table} b WHERE NOT EXISTS (SELECT 1 FROM {changes} c WHERE trim(c.order_id, ' ') <> '' AND {same}) "
            f"UNION ALL SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY change_id DESC) AS place "
            f"FROM {changes} WHERE trim(order_id, ' ') <> '') WHERE place = 1"
        )
    rows = []
    for grain, mart in MARTS.items():
        sql = reference_query(mart).replace("FROM shop_orders", "FROM merged_shop_orders").replace("FROM order_items", "FROM merged_order_items")
        rows += [(grain, *r) for r in con.sql(sql).fetchall()]
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_full_rebuild(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_rows_equal(order_change_merge_job(spark, tables).collect(), rebuilt(tables), COLUMNS)


def test_batches_in_any_order_and_twice(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    layers = Layers.from_folder(spark, odd_dir)
    bronze = {n: layers.bronze(n) for n in ("customers", "shop_orders", "order_items", "products", "sellers", "category_translation")}
    first_load(bronze, root)
    changes = {"shop_orders": "order_changes", "order_items": "item_changes"}
    batch = lambda i: {t: spark.read.parquet(f"{odd_dir}/{c}.parquet").filter(f"change_id % 2 = {i}") for t, c in changes.items()}
    for i in (1, 0, 1):
        merged = merge_changes(bronze, batch(i), root)
    assert_rows_equal(merged.collect(), rebuilt(odd_dir), COLUMNS)
