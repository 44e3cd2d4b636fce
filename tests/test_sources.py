"""Raw sources: CSV exports, schema drift, profiles, encoding detection."""

import os
import tempfile

from emporium.contracts import RAW_TABLES
from emporium.operators import bronze, profiling
from emporium.plans.layers import Layers
from emporium.sources.encoding import detect_encoding
from emporium.sources.sinks import write_parquet

HEADERS = {
    "order_reviews": "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp",
}


def _csv_folder(contents: dict[str, str], encoding: str = "utf-8") -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        body = contents.get(name)
        if body is None:
            continue
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding=encoding, newline="") as f:
            f.write(body)
    return folder


def test_multiline_review_is_one_record(spark):
    # made-up review text for the test: a quoted comment with a line break and doubled quotes
    body = HEADERS["order_reviews"] + '\nr1,o1, 5 ,,"muito bom\nchegou ""rápido""",2022-01-01 00:00:00,2022-01-02\n'
    folder = _csv_folder({"order_reviews": body})
    raw = Layers(spark, raw={"order_reviews": spark.read.option("header", True).option("multiLine", True)
                             .option("escape", '"').csv(f"{folder}/order_reviews.csv")})
    rows = raw.cleaned("order_reviews").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["review_score"] == 5
    assert r["review_comment_message"] == 'muito bom chegou "rápido"'
    assert r["review_comment_title"] == ""
    assert r["review_answer_timestamp"].isoformat().startswith("2022-01-02T00:00")


def test_latin1_export_reads_with_its_encoding(spark):
    body = HEADERS["order_reviews"] + "\nr1,o1,4,título,ótimo,2022-01-01,\n"
    folder = _csv_folder({"order_reviews": body}, encoding="latin-1")
    detected = detect_encoding(spark, f"{folder}/order_reviews.csv").first()
    assert detected["encoding"] == "latin-1"
    from emporium.sources.raw import read_raw_table

    df = read_raw_table(spark, folder, "order_reviews", "csv", encoding="ISO-8859-1")
    assert df.first()["review_comment_message"] == "ótimo"


def test_schema_drift_findings(spark):
    df = spark.createDataFrame([("s1", "x", "a", "b")], "seller_id string, seller_zip_code_prefix string, seller_city string, extra string")
    found = {(r["column_name"], r["kind"], r["severity"]) for r in bronze.schema_drift(spark, {"sellers": df}).collect()}
    assert found == {("seller_zip_code_prefix", "type", "warning"), ("seller_state", "missing", "error"), ("extra", "extra", "warning")}
    assert not bronze.schema_is_valid(df, bronze.CONTRACTS["sellers"])


def test_conform_keeps_extra_columns_and_nulls_bad_values(spark):
    df = spark.createDataFrame([("s1", "12", "x"), ("s2", "4.7", "y"), ("s3", "bad", "z")], "seller_id string, seller_zip_code_prefix string, extra string")
    got = [tuple(r) for r in bronze.conform_types(df, bronze.CONTRACTS["sellers"]).orderBy("seller_id").collect()]
    assert got == [("s1", 12, "x"), ("s2", None, "y"), ("s3", None, "z")]


def test_empty_table_profile(spark):
    empty = spark.createDataFrame([], "a string, b int")
    rows = profiling.profile_missing({"t": empty}).collect()
    assert [(r["column_name"], r["missing_count"], r["missing_percentage"]) for r in rows] == [("a", 0, 0.0), ("b", 0, 0.0)]
    assert profiling.profile_tables({"t": empty}).first()["column_names"] == "a, b"


def test_parquet_sink_round_trip_with_partitions(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    back = write_parquet(df, f"{folder}/t", partition_by=["part"])
    assert sorted(tuple(r) for r in back.select("n", "part").collect()) == [(1, "a"), (2, "b")]


def test_csv_exports_give_the_same_marts_as_parquet(spark, data_root):
    from emporium.plans.gold import Marts

    sf = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parquet = Layers.from_folder(spark, sf)
    for name in RAW_TABLES:
        parquet.raw(name).write.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(
            f"{folder}/{name}.csv"
        )
    csv = Layers.from_folder(spark, folder, fmt="csv", encoding="auto")
    for mart in ("daily_sales", "customer_lifetime_value", "payment_method_distribution", "delivery_by_state"):
        a, b = Marts(parquet).get(mart), Marts(csv).get(mart)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, mart


def test_auto_encoding_reads_latin1_and_utf8_exports(spark):
    from emporium.sources.raw import read_raw_table

    body = HEADERS["order_reviews"] + "\nr1,o1,4,título,ótimo,2022-01-01,\n"
    for encoding in ("latin-1", "utf-8"):
        folder = _csv_folder({"order_reviews": body}, encoding=encoding)
        df = read_raw_table(spark, folder, "order_reviews", "csv", encoding="auto")
        assert df.first()["review_comment_message"] == "ótimo"
