"""Clean transactions converted to euros with the latest rate known on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedguard.functions.derive import is_high_value
from feedguard.functions.text import duckdb_unicode_trim, normalize_category
from feedguard.operators.gate import GATED_FEED_SQL


def daily_rates(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rates spread over the days until the next one, and each currency's last rate, which
    holds from its day on. Both have a row per currency and day at most."""
    listed = rates.groupBy(F.col("currency").alias("code"), "rate_date").agg(F.max("eur_rate").alias("rate"))
    until = F.lead("rate_date").over(Window.partitionBy("code").orderBy("rate_date"))
    spans = listed.withColumn("until", until)
    days = spans.where("until is not null").select(
        "code", "rate", F.explode(F.sequence("rate_date", F.date_sub("until", 1))).alias("day"))
    return days, spans.where("until is null").select("code", F.col("rate_date").alias("last_day"), F.col("rate").alias("last_rate"))


def in_eur(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Every clean row with its rate, its amount in euros and the high-value flag in euros.

    The rate is the latest one on or before the transaction's date, never a later one. Rows
    whose currency is missing or has no such rate keep a null rate and amount, so they can't
    count as euros. Amounts are rounded half away from zero to cents.
    """
    days, last = daily_rates(rates)
    coded = clean.withColumn("_code", normalize_category("currency"))
    priced = coded.join(days, (F.col("_code") == days["code"]) & (F.col("transaction_date") == F.col("day")), "left").drop("code").join(
        last, F.col("_code") == last["code"], "left")
    rate = F.when(F.col("_code") == "EUR", F.lit(1)).otherwise(
        F.coalesce("rate", F.when(F.col("transaction_date") >= F.col("last_day"), F.col("last_rate")))).cast("decimal(12,6)")
    amount = F.round(F.col("amount") * F.col("eur_rate"), 2).cast("decimal(18,2)")
    return priced.withColumn("eur_rate", rate).withColumn("eur_amount", amount).select(
        "transaction_id", "account_id", "transaction_date", "currency", "amount", "eur_rate", "eur_amount",
        is_high_value("eur_amount").alias("is_high_value"))


CLEAN_IN_EUR_SQL = GATED_FEED_SQL + f""", coded AS (SELECT *, upper({duckdb_unicode_trim("currency")}) AS code FROM clean
), priced AS (
  SELECT coded.*, CAST(CASE WHEN code = 'EUR' THEN 1 ELSE r.eur_rate END AS DECIMAL(12,6)) AS eur_rate
  FROM coded ASOF LEFT JOIN fx_rates r ON coded.code = r.currency AND coded.transaction_date >= r.rate_date
), converted AS (SELECT *, CAST(round(amount * eur_rate, 2) AS DECIMAL(18,2)) AS eur_amount FROM priced)
SELECT transaction_id, account_id, transaction_date, currency, amount, eur_rate, eur_amount,
  coalesce(abs(eur_amount) > 10000, false) AS is_high_value
FROM converted"""
