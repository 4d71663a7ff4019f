"""Derived reporting fields (the transform called directly, without the gate)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedguard.functions.derive import transform_transactions
from feedguard.functions.money import growth_pct, mean_to_cents, percentage, rounded_quotient
from feedguard.functions.parse import timestamp_value


def frame(spark, rows):
    cols = ["transaction_id", "account_id", "transaction_type", "channel", "amount", "currency", "status",
            "transaction_timestamp"]
    return spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))


def row(ts="2026-02-17T16:42:05", amount="-73.15", channel="BRANCH", status="PENDING"):
    return ("t", "ACC000730915", "TRANSFER", channel, amount, "EUR", status, ts)


@pytest.mark.parametrize("ts, day, weekend", [
    ("2025-12-31T23:59:59", "Wednesday", False), ("2026-02-20T18:00:00", "Friday", False),
    ("2026-02-21T00:00:00", "Saturday", True), ("2026-02-22 23:59:59.999999", "Sunday", True), ("2026-02-23T00:00:01", "Monday", False)])
def test_date_fields(spark, ts, day, weekend):
    r = transform_transactions(frame(spark, [row(ts)])).first()
    assert (str(r.transaction_date), r.transaction_hour, r.day_of_week, r.is_weekend) == (ts[:10], int(ts[11:13]), day, weekend)


def test_only_amounts_beyond_ten_thousand_are_high(spark):
    cases = {"10000.00": False, "-10000.00": False, "10000.02": True, "-73000": True, "9999.99": False, None: False}
    rows = transform_transactions(frame(spark, [row(amount=a) for a in cases])).collect()
    assert [r.is_high_value for r in rows] == list(cases.values())


def test_categories_are_trimmed_and_upper_case(spark):
    r = transform_transactions(frame(spark, [row(channel="\u00a0Pos\t", status="reversed ")])).first()
    assert (r.channel, r.status) == ("POS", "REVERSED")


def test_exact_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("2.00")), (Decimal("0.01"), Decimal("0.02"))], "a decimal(22,2), b decimal(22,2)"
    )
    r = df.agg(F.sum("a").alias("s"), F.count("a").alias("n")).select(mean_to_cents(F.col("s"), F.col("n"))).first()
    assert r[0] == Decimal("0.51")  # 1.01 / 2 = 0.505 rounds away from zero
    q = spark.range(1).select(
        rounded_quotient(F.lit(-1), F.lit(200), 2).alias("neg"),
        percentage(F.lit(2), F.lit(3)).alias("pct"),
        growth_pct(F.lit(Decimal("50.00")), F.lit(Decimal("-50.00"))).alias("g"),
        percentage(F.lit(1), F.lit(0)).alias("zero"),
    ).first()
    assert q["neg"] == Decimal("-0.01") and q["pct"] == 66.67 and q["g"] == -200.0 and q["zero"] is None


def test_growth_fixture(spark):
    from feedguard.operators.reports import mom_growth_by_channel

    monthly = spark.createDataFrame(
        [("ATM", dt.date(2026, 1, 1), Decimal("100")), ("ATM", dt.date(2026, 3, 1), Decimal("0")),
         ("ATM", dt.date(2026, 4, 1), Decimal("-50")), ("ATM", dt.date(2026, 5, 1), Decimal("50"))],
        "channel string, month date, monthly_total decimal(22,2)",
    )
    got = [r["mom_growth_pct"] for r in mom_growth_by_channel(monthly).collect()]
    assert got == [None, -100.0, None, -200.0]


def test_strict_transform_raises_on_bad_text(spark):
    with pytest.raises(Exception):
        transform_transactions(frame(spark, [row(amount="12 EUR")])).collect()
    with pytest.raises(Exception):
        transform_transactions(frame(spark, [row(ts="17.02.2026")])).collect()


def test_fields_do_not_depend_on_session_zone(spark):
    from feedguard.operators.deliveries import lateness_days

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = transform_transactions(frame(spark, [row(ts="2026-03-08T02:30:00")])).select(
            "transaction_hour", "day_of_week", "is_weekend",
            lateness_days(F.col("transaction_timestamp"), F.lit(dt.datetime(2026, 3, 9, 2, 29, 59)).cast(
                "timestamp_ntz")).alias("late"),
        ).first()
        assert (r["transaction_hour"], r["day_of_week"], r["is_weekend"], r["late"]) == (2, "Sunday", True, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_timestamps_are_read_without_rewriting_the_text(spark, capsys):
    texts = ["2026-02-17T16:42:05", "2026-02-17 16:42:05.25", "2026-02-30T00:00:00", "2026-02-17t16:42:05", "2026-02-17T24:00:00", None]
    values = spark.createDataFrame([(t,) for t in texts], "t string").select(timestamp_value("t").alias("value"))
    assert [r["value"] for r in values.collect()] == [
        dt.datetime(2026, 2, 17, 16, 42, 5), dt.datetime(2026, 2, 17, 16, 42, 5, 250000), None, None, None, None]
    values.explain()
    assert "regexp_replace" not in capsys.readouterr().out
