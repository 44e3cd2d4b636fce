"""Reading a date range from the sales store."""

from datetime import date
from pathlib import Path

from emporium.plans.sales_store import read_sales, store_sales
from emporium.session import work_dir
from tests.builders import ts


def test_range_read_opens_only_its_months(spark):
    root = work_dir(spark, "test-sales-store")
    days = ["2022-01-31", "2022-02-01", "2022-02-14", "2022-02-28", "2022-03-01"]
    rows = [(f"o{d}", ts(f"{d} 23:59:59"), 1.5) for d in days] + [("undated", None, 1.0)]
    store_sales(spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp, revenue double"), root)
    stored = read_sales(spark, root, date(2022, 2, 1), date(2022, 2, 14))
    # Files of other months are spoilt on purpose, so that opening one of them would fail.
    folder = Path(root.removeprefix("file:"))
    for file in folder.rglob("*.parquet"):
        if "sale_month=2022-02-01" not in str(file):
            file.write_bytes(b"made up for the test")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert sorted(r["order_id"] for r in stored.collect()) == ["o2022-02-01", "o2022-02-14"]
