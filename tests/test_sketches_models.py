"""Sketch reports against exact answers; models and the generator against brute force."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedguard import jobs
from feedguard.operators import gate, sketches, synthetic


def clean(spark, data_root):
    return jobs.quarantine_clean(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_accounts_within_bound(spark, data_root):
    c = clean(spark, data_root)
    exact = {r[0]: r[1] for r in c.groupBy("transaction_date").agg(F.count_distinct("account_id")).collect()}
    for r in sketches.approx_distinct_accounts_daily(c).collect():
        assert abs(r["approx_accounts"] - exact[r["transaction_date"]]) <= 0.03 * exact[r["transaction_date"]]
        assert r["approx_accounts"] <= r["transaction_count"]


def test_quantiles_within_rank_bound(spark, data_root):
    c = clean(spark, data_root).where(F.col("amount").isNotNull())
    got = {r["channel"]: r for r in sketches.approx_amount_quantiles_by_channel(c).collect()}
    for ch, r in got.items():
        amounts = sorted(x[0] for x in c.where(F.col("channel") == ch).select("amount").collect())
        n = len(amounts)
        assert r["amounts"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for a in amounts if a < v) + 1
            hi = sum(1 for a in amounts if a <= v)
            target = q * n
            assert lo - 0.005 * n - 1 <= target <= hi + 0.005 * n + 1


def test_top_accounts_by_count_exact(spark, data_root):
    c = clean(spark, data_root)
    got = [(r[0], r[1]) for r in sketches.top_accounts_by_count(c).collect()]
    w = Window.orderBy(F.desc("n"), "account_id")
    exact = (c.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).withColumn("r", F.row_number().over(w))
             .where("r <= 10").orderBy("r").collect())
    assert got == [(r["account_id"], r["n"]) for r in exact]


def test_generator_independent_of_partitioning(spark):
    a = synthetic.inject_defects(synthetic.generate_feed(spark, 5000, seed=3))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = synthetic.inject_defects(synthetic.generate_feed(spark, 5000, seed=3).repartition(7))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def test_generator_plants_each_defect(spark):
    f = synthetic.inject_defects(synthetic.generate_feed(spark, 20000, seed=1))
    n_copies = f.where("is_copy").count()
    assert 100 < n_copies < 300 and f.count() == 20000 + n_copies
    tagged = gate.tag(f.withColumn("feed_file", F.lit("synthetic")).withColumn("landed_at", F.current_timestamp()))
    r = gate.quality_report(tagged).first()
    assert r["missing_account_id"] > 0 and r["missing_timestamp"] > 0 and r["invalid_status"] > 0
    assert r["duplicate_transaction_id"] == n_copies and r["negative_deposit_amount"] > 0
    assert r["invalid_channel"] == 0
    assert f.select("ingest_seq").distinct().count() == f.count()


def test_generator_distributions(spark):
    g = synthetic.generate_feed(spark, 20000, seed=5, anchor="2026-03-31 00:00:00", days=30)
    r = g.agg(
        F.min(F.col("amount").cast("decimal(12,2)")).alias("lo"), F.max(F.col("amount").cast("decimal(12,2)")).alias("hi"),
        F.count_distinct("transaction_type").alias("types"), F.count_distinct("channel").alias("channels"),
        F.min("transaction_timestamp").alias("first"), F.max("transaction_timestamp").alias("last"),
        F.count_distinct("transaction_id").alias("ids"), F.count_if(F.col("currency") != "EUR").alias("not_eur"),
    ).first()
    assert -5000 <= r["lo"] < -4000 and 49000 < r["hi"] <= 50000
    assert r["types"] == 4 and r["channels"] == 5 and r["ids"] == 20000 and r["not_eur"] == 0
    assert "2026-03-01T00:00:00" <= r["first"] and r["last"] <= "2026-03-31T00:00:00"
    shares = [x[1] / 20000 for x in g.groupBy("channel").count().collect()]
    assert all(0.18 < s < 0.22 for s in shares)
