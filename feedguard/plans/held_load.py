"""Full-refresh run that keeps broken deliveries out of the published tables.

A delivery that fails the gate too often is more likely broken as a whole than made of bad
rows. Its rows are held back as received, for the sender to explain, and reported. All
others then pass the gate as if held deliveries had never landed, so a transaction whose
first copy is held can still enter by a later one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard.functions.money import percentage
from feedguard.operators import gate
from feedguard.plans.quarantine import EtlRun, run_quarantine_etl
from feedguard.sources import sinks

# Share of failing rows, in percent, above which a delivery is held.
MOST_FAILURES_PCT = 7
HELD_DELIVERIES, HELD_ROWS = "held_deliveries", "held_rows"
DELIVERY = ["feed_file", "landed_at"]


def failing_deliveries(tagged: DataFrame, most_failures_pct: int = MOST_FAILURES_PCT) -> DataFrame:
    """Deliveries of which more than the given percentage of rows fails, with their failure rate."""
    counts = tagged.groupBy(*DELIVERY).agg(F.count("*").alias("raw_rows"), F.count_if(~gate.is_clean()).alias("failed_rows"))
    return counts.where(F.col("failed_rows") * 100 > F.col("raw_rows") * most_failures_pct).withColumn(
        "failure_rate_pct", percentage(F.col("failed_rows"), F.col("raw_rows")))


def run_held_load(feed: DataFrame, out_dir: str, most_failures_pct: int = MOST_FAILURES_PCT) -> EtlRun:
    """Hold failing deliveries back and publish all others, replacing every table below ``out_dir``.

    Writes ``held_deliveries`` (one alert each), ``held_rows`` (as received), and the tables of
    the full-refresh run. Held, clean and rejected rows together are the feed's rows.
    """
    path = posixpath.join(out_dir, HELD_DELIVERIES)
    sinks.write_parquet(failing_deliveries(gate.tag(feed), most_failures_pct), path)
    held = feed.sparkSession.read.parquet(path).select(*DELIVERY)
    sinks.write_parquet(feed.join(held, DELIVERY, "left_semi"), posixpath.join(out_dir, HELD_ROWS))
    return run_quarantine_etl(feed.join(held, DELIVERY, "left_anti"), out_dir)


def _held_load_sql() -> str:
    # The gate's SQL with held deliveries taken out of the table it reads.
    counts = gate.GATED_FEED_SQL + ("SELECT feed_file, landed_at FROM tagged GROUP BY ALL "
                                    f"HAVING count(*) FILTER (WHERE reject_reason <> '') * 100 > count(*) * {MOST_FAILURES_PCT}")
    rest = gate.CLEAN_ROWS_SQL.replace("WITH typed", "typed", 1).replace("FROM txn_feed", "FROM others", 1)
    return (f"WITH held AS ({counts}), others AS (SELECT f.* FROM txn_feed f ANTI JOIN held USING (feed_file, landed_at)), {rest.lstrip()}")


HELD_LOAD_SQL = _held_load_sql()
