"""Readers: the all-text CSV reader keeps values exactly and restores arrival order."""

import os

from pyspark.sql import functions as F

from feedguard.config import SOURCE_COLUMNS
from feedguard.operators import gate
from feedguard.sources.tables import read_csv_inferred, read_feed_csv

HEADER = ",".join(SOURCE_COLUMNS)


def write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


def test_csv_text_reader_keeps_values_and_order(spark, scratch):
    # made-up delivery files
    write(os.path.join(scratch, "a_001.csv"), [
        't1,ACC000000001,DEPOSIT, online ,100.00,EUR,COMPLETED,2026-01-01T10:00:00',
        't2,,PAYMENT,POS,"1,50",EUR,COMPLETED,2026-01-01T11:00:00',
        't3,ACC000000002,PAYMENT,POS,-5,EUR,"say ""hi""",2026-01-01 12:00:00',
    ])
    write(os.path.join(scratch, "b_002.csv"), [
        't1,ACC000000001,DEPOSIT,ONLINE,100.00,EUR,COMPLETED,2026-01-01T10:00:00',
    ])
    df = read_feed_csv(spark, scratch)
    rows = df.orderBy("ingest_seq").collect()
    assert [r["transaction_id"] for r in rows] == ["t1", "t2", "t3", "t1"]
    assert [r["feed_file"] for r in rows] == ["a_001.csv"] * 3 + ["b_002.csv"]
    assert rows[0]["channel"] == " online " and rows[1]["account_id"] is None
    assert rows[1]["amount"] == "1,50" and rows[2]["status"] == 'say "hi"'
    tagged = gate.tag(df)
    reasons = {r["ingest_seq"]: r["reject_reason"] for r in tagged.select("ingest_seq", "reject_reason").collect()}
    assert sorted(reasons.values()) == sorted(
        ["INVALID_CHANNEL;", "MISSING_ACCOUNT_ID;", "INVALID_STATUS;", "DUPLICATE_TRANSACTION_ID;"])


def test_csv_header_mismatch_raises(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("account_id,transaction_id\nACC1,t1\n")
    try:
        read_feed_csv(spark, path).collect()
    except Exception as e:
        assert "header" in str(e).lower() or "schema" in str(e).lower()
    else:
        raise AssertionError("a header that does not match the schema must raise")


def test_inferring_reader(spark, scratch):
    write(os.path.join(scratch, "x.csv"), ["t1,ACC1,DEPOSIT,ATM,10.50,EUR,COMPLETED,2026-01-01T10:00:00"])
    df = read_csv_inferred(spark, scratch)
    types = dict(df.dtypes)
    assert types["amount"] == "double" and types["transaction_timestamp"].startswith("timestamp")
    assert df.where(F.col("transaction_id") == "t1").count() == 1


def test_csv_lines_are_not_shuffled_for_their_file_numbers(spark, scratch):
    write(os.path.join(scratch, "a.csv"), ["t1,A,DEPOSIT,POS,1,EUR,COMPLETED,2026-01-01T10:00:00"])  # made up
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_feed_csv(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
