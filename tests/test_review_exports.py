"""Review exports of mixed encoding, layout and quality. All files here are made up for the test."""

import csv
import io
import os
import tempfile

from emporium.sources.review_exports import COLUMNS, ingest_exports, landed_reviews_ingest_job, read_records

HEADER = ",".join(COLUMNS)


def test_layouts_encodings_and_broken_records(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = "2023-01-02 03:04:05"
    files = [
        ("a.csv", f'{HEADER}\nr1,o1,5,"a, ""b""","x\r\ny\n",{day},{day}\nr2,o2,4\nr3,o3,,,,,'.encode()),
        ("b.csv", f'extra,order_id,review_id,review_comment_title\r\n1,o4,r4,"é "\r\n'.encode("latin-1")),
        ("c.csv", f'{HEADER}\nr1,o1,5,"a, ""b""","x\r\ny\n",{day},{day}\n'.encode()),
        ("d.csv", b""),
        ("e.csv", HEADER.encode()),
    ]
    df = spark.createDataFrame(files, "file_path string, content binary")
    got = {r["review_id"]: r for r in ingest_exports(df, f"{target}/out").collect()}
    assert sorted(got) == ["r1", "r3", "r4"]
    assert (got["r1"]["review_comment_title"], got["r1"]["review_comment_message"]) == ('a, "b"', "x\r\ny\n")
    assert got["r1"]["review_score"] == 5 and got["r1"]["_source_file"] == "a.csv"
    assert got["r3"]["review_comment_title"] is None
    assert got["r4"]["order_id"] == "o4" and got["r4"]["review_comment_title"] == "é "
    broken = spark.read.parquet(f"{target}/out/quarantine").collect()
    assert [tuple(r) for r in broken] == [("a.csv", "r2,o2,4")]


def test_long_field(spark):
    text = 'x""\n' * 200_000
    df = spark.createDataFrame([("a.csv", f'h\n"{text}"\n'.encode())], "file_path string, content binary")
    assert read_records(df).first()["fields"] == [text.replace('""', '"')]


def test_same_records_as_a_csv_reader(spark, sf001):
    files = spark.read.parquet(os.path.join(sf001, "landed_files.parquet"))
    want = set()
    for row in files.collect():
        data = bytes(row["content"])
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = data.decode("latin-1")
        records = list(csv.reader(io.StringIO(text, newline="")))
        for r in records[1:]:
            if len(r) == len(records[0]):
                named = dict(zip(records[0], r))
                want.add(tuple(named.get(c) or None for c in ("review_id", "order_id", "review_comment_title", "review_comment_message")))
    stored = landed_reviews_ingest_job(spark, sf001)
    got = {(r["review_id"], r["order_id"], r["review_comment_title"], r["review_comment_message"]) for r in stored.collect()}
    assert got == want
