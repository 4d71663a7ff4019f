"""Explain why the three profiles keep different rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedguard.functions.parse import timestamp_value
from feedguard.functions.text import blank_to_null
from feedguard.operators import gate
from feedguard.operators.dedup import dedup_order, winners
from feedguard.operators.gate import AMOUNT_VALUE, REASON, TIMESTAMP_VALUE


def repeated_id_winners(feed: DataFrame, ts: Column | None = None) -> DataFrame:
    """Winners of the mart and lean dedup for ids with more than one row.

    Ids with one row are their own winner in both profiles, so only repeated ids are
    kept; the table is small and adaptive execution can broadcast it.
    """
    ts = timestamp_value("transaction_timestamp") if ts is None else ts
    narrow = feed.select("transaction_id", "ingest_seq", ts.alias("_ts"))
    return winners(narrow, "_ts").where(F.col("copies") > 1).drop("copies")


def dedup_winner_diff(feed: DataFrame) -> DataFrame:
    """Ids for which the mart (undated last) and lean (undated first) dedup keep different rows."""
    return repeated_id_winners(feed).where(F.col("mart_ingest_seq") != F.col("lean_ingest_seq"))


def _not_negative_deposit(amount: Column) -> Column:
    return F.coalesce(~((F.col("transaction_type") == "DEPOSIT") & (amount < 0)), F.lit(False))


def profile_comparison(feed: DataFrame) -> DataFrame:
    """Per feed row: kept by the quarantine gate, by the mart fact, by the lean profile.

    One narrow aggregate per repeated id gives the first arrival (the gate's duplicate
    rule) and both dedup winners; one join brings them to the rows. A row is in the mart
    (lean) result when it wins its id's mart (lean) dedup and passes that profile's row
    filter, evaluated on the row's own values.
    """
    ts = timestamp_value("transaction_timestamp")
    seq = F.col("ingest_seq")
    narrow = feed.select("transaction_id", "ingest_seq", ts.alias("_ts"))
    w = (
        narrow.groupBy(F.col("transaction_id").alias("_wid"))
        .agg(
            F.min("ingest_seq").alias("_first"),
            F.min_by(seq, dedup_order(F.col("_ts"), seq, nulls_first=False)).alias("mart_ingest_seq"),
            F.min_by(seq, dedup_order(F.col("_ts"), seq, nulls_first=True)).alias("lean_ingest_seq"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 1)
        .withColumn("_repeated", F.lit(True))
    )
    j = feed.join(w, feed["transaction_id"].eqNullSafe(F.col("_wid")), "left").withColumn(
        "_dup", F.coalesce(seq > F.col("_first"), F.lit(False)))
    tagged = gate.tag(j, duplicate_col="_dup")
    single = F.col("_repeated").isNull()
    mart_winner = single | (seq == F.col("mart_ingest_seq"))
    lean_winner = single | (seq == F.col("lean_ingest_seq"))
    ts_ok = F.col(TIMESTAMP_VALUE).isNotNull()
    amount = F.col(AMOUNT_VALUE)
    mart_ok = blank_to_null("account_id").isNotNull() & ts_ok & _not_negative_deposit(amount)
    lean_ok = (
        F.coalesce(F.col("account_id") != "", F.lit(False)) & ts_ok & _not_negative_deposit(amount)
    )
    return tagged.select(
        "ingest_seq",
        "transaction_id",
        (F.col(REASON) == "").alias("in_quarantine"),
        (mart_winner & mart_ok).alias("in_mart"),
        (lean_winner & lean_ok).alias("in_lean"),
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------------

def _comparison_sql():
    from feedguard.operators.gate import GATED_FEED_SQL as G
    from feedguard.functions.text import duckdb_unicode_trim as tr

    w = """, w AS (
  SELECT ingest_seq, transaction_id,
    row_number() OVER (PARTITION BY transaction_id ORDER BY timestamp_value ASC NULLS LAST, ingest_seq) AS mart_rn,
    row_number() OVER (PARTITION BY transaction_id ORDER BY timestamp_value ASC NULLS FIRST, ingest_seq) AS lean_rn
  FROM tagged
)"""
    diff = G + w + """, m AS (SELECT transaction_id, ingest_seq AS mart_ingest_seq FROM w WHERE mart_rn = 1),
l AS (SELECT transaction_id, ingest_seq AS lean_ingest_seq FROM w WHERE lean_rn = 1)
SELECT m.transaction_id, mart_ingest_seq, lean_ingest_seq FROM m JOIN l
  ON m.transaction_id IS NOT DISTINCT FROM l.transaction_id WHERE mart_ingest_seq <> lean_ingest_seq"""
    not_neg = "coalesce(NOT (t.transaction_type = 'DEPOSIT' AND t.amount_value < 0), false)"
    comp = G + w + f"""
SELECT t.ingest_seq, t.transaction_id, t.reject_reason = '' AS in_quarantine,
  (w.mart_rn = 1 AND nullif({tr("t.account_id")}, '') IS NOT NULL AND t.timestamp_value IS NOT NULL AND {not_neg})
    AS in_mart,
  (w.lean_rn = 1 AND coalesce(t.account_id <> '', false) AND t.timestamp_value IS NOT NULL AND {not_neg}) AS in_lean
FROM tagged t JOIN w ON t.ingest_seq = w.ingest_seq"""
    return diff, comp


DEDUP_WINNER_DIFF_SQL, PROFILE_COMPARISON_SQL = _comparison_sql()
