"""The streaming gate: restart from the checkpoint, exactly-once outputs, same result as batch."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedguard.operators import gate, reports
from feedguard.streaming import gate_stream
from rows import feed


def land(spark, landing, i, df):
    path = os.path.join(landing, f"delivery_{i:03d}")
    df.coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))


def deliveries(spark):
    # made-up deliveries: a resend across deliveries, a resend inside one, bad rows, a late row
    d1 = feed(spark, {"ingest_seq": 1, "transaction_id": "a"}, {"ingest_seq": 2, "transaction_id": "b", "amount": "20000"},
              {"ingest_seq": 3, "transaction_id": "c", "account_id": ""})
    d2 = feed(spark, {"ingest_seq": 4, "transaction_id": "a", "feed_file": "f2.csv"},
              {"ingest_seq": 5, "transaction_id": "d", "feed_file": "f2.csv", "transaction_timestamp": "2025-12-30T08:00:00"},
              {"ingest_seq": 6, "transaction_id": "d", "feed_file": "f2.csv"})
    d3 = feed(spark, {"ingest_seq": 7, "transaction_id": None, "feed_file": "f3.csv", "landed_at": dt.datetime(2026, 1, 9)},
              {"ingest_seq": 8, "transaction_id": None, "feed_file": "f3.csv", "landed_at": dt.datetime(2026, 1, 9)},
              {"ingest_seq": 9, "transaction_id": "e", "feed_file": "f3.csv", "status": "completed",
               "landed_at": dt.datetime(2026, 1, 9)})
    return [d1, d2, d3]


def test_stream_restart_matches_batch(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    ds = deliveries(spark)
    land(spark, landing, 0, ds[0])
    q = gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    land(spark, landing, 1, ds[1])
    land(spark, landing, 2, ds[2])
    q = gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    # a third start finds nothing new and changes nothing
    q = gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    spark.conf.set("spark.sql.shuffle.partitions", "8")

    whole = ds[0].unionByName(ds[1]).unionByName(ds[2])
    tagged = gate.tag(whole)
    key = repr
    assert sorted(gate_stream.read_clean(spark, out).collect(), key=key) == sorted(
        gate.clean_rows(tagged).collect(), key=key)
    assert sorted(gate_stream.read_rejected(spark, out).collect(), key=key) == sorted(
        gate.rejected_rows(tagged).collect(), key=key)
    assert sorted(gate_stream.read_daily_kpis(spark, out).collect(), key=key) == sorted(
        reports.daily_kpis(gate.clean_rows(tagged)).collect(), key=key)
    alerts = gate_stream.read_alerts(spark, out).collect()
    assert [a["transaction_id"] for a in alerts] == ["b"]
    fq = {r["feed_file"]: r for r in gate_stream.read_file_quality(spark, out).collect()}
    assert fq["f2.csv"]["duplicate_rows"] == 2 and fq["f3.csv"]["clean_rows"] == 1
    ledger = spark.createDataFrame([], gate.clean_rows(tagged).schema).unionByName(
        gate.clean_rows(gate.tag(feed(spark, {"transaction_id": "a", "status": "FAILED"}))))
    merged = gate_stream.read_ledger(spark, out, ledger)
    assert merged.where(F.col("transaction_id") == "a").first()["status"] == "PENDING"
    assert merged.count() == gate.clean_rows(tagged).count()


def test_one_id_with_many_rows(spark, scratch):
    # made-up delivery: one id repeated many times in shuffled arrival order, plus others
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        order = [17, 3, 11, 5, 20, 8, 1, 14, 9, 2, 19, 6]
        rows = [{"ingest_seq": s, "transaction_id": "hot"} for s in order]
        rows += [{"ingest_seq": 30 + i, "transaction_id": f"t{i}"} for i in range(4)]
        landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
        land(spark, landing, 0, feed(spark, *rows))
        land(spark, landing, 1, feed(spark, {"ingest_seq": 50, "transaction_id": "hot"}))
        q = gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt, ("clean", "rejected"),
                                          max_files_per_trigger=1)
        q.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    clean = gate_stream.read_clean(spark, out).collect()
    rejected = gate_stream.read_rejected(spark, out).collect()
    assert sorted(r["transaction_id"] for r in clean) == ["hot", "t0", "t1", "t2", "t3"]
    hot_rejected = sorted(r["ingest_seq"] for r in rejected if r["transaction_id"] == "hot")
    assert hot_rejected == sorted(set(order + [50]) - {1})


def test_outputs_without_rows_can_be_read(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    land(spark, landing, 0, feed(spark, {}))
    gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt).awaitTermination()
    assert gate_stream.read_alerts(spark, out).count() == gate_stream.read_rejected(spark, out).count() == 0
    assert gate_stream.read_clean(spark, out).count() == 1


def test_first_arrivals_are_stored_once(spark, scratch):
    # the made-up deliveries repeat "a" across batches and "d" and null inside one
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    for i, d in enumerate(deliveries(spark)):
        land(spark, landing, i, d)
    gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt, ("file_quality",)).awaitTermination()
    stored = spark.read.parquet(os.path.join(out, "arrivals")).collect()
    assert sorted((r["ingest_seq"], r["transaction_id"]) for r in stored) == [(1, "a"), (2, "b"), (3, "c"), (5, "d"), (7, None), (9, "e")]


def test_a_single_output_is_not_cached(spark, scratch, monkeypatch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    for i, d in enumerate(deliveries(spark)):
        land(spark, landing, i, d)
    cached = []
    persist = type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt, ("file_quality",)).awaitTermination()
    # only ids and arrival keys
    assert cached and all(len(columns) == 2 for columns in cached)
    quality = {r["feed_file"]: r["duplicate_rows"] for r in gate_stream.read_file_quality(spark, out).collect()}
    assert quality["f2.csv"] == 2 and quality["f3.csv"] == 1


def test_ids_of_a_micro_batch_are_kept(spark, scratch, monkeypatch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    land(spark, landing, 0, deliveries(spark)[0])
    cached = []
    persist = type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt, ("alerts",)).awaitTermination()
    assert ["transaction_id", "ingest_seq"] in cached
    assert [a["transaction_id"] for a in gate_stream.read_alerts(spark, out).collect()] == ["b"]


def test_earlier_arrivals_are_compared_without_a_join(spark, scratch, monkeypatch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    for i, d in enumerate(deliveries(spark)):
        land(spark, landing, i, d)
    kinds = []
    join = type(spark.range(1)).join
    monkeypatch.setattr(type(spark.range(1)), "join", lambda df, other, on=None, how=None: kinds.append(how) or join(df, other, on, how))
    gate_stream.start_gate_stream(spark, landing + "/*", out, ckpt, ("ledger",)).awaitTermination()
    # the rows and the stored arrivals are joined with the few repeated ids, nothing else is
    assert kinds == ["left"] * 6
    deltas = spark.read.parquet(os.path.join(out, "ledger_deltas")).collect()
    assert sorted(r["transaction_id"] or "" for r in deltas) == ["", "a", "b", "d"]
