"""Named jobs: each takes a SparkSession and the folder holding the input tables.

These are the entry points a scheduler or a notebook calls. Each reads the tables it
needs from ``base_dir`` (``txn_feed``, ``txn_ledger``, ``feed_manifest``,
``code_lists``), composes the operators and returns the result as a DataFrame without
collecting it. Jobs that publish tables write below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedguard.operators import assertions, comparison, deliveries, gate, ledger, profiles, profiling, ranking, reports
from feedguard.sources.tables import read_code_lists, read_feed, read_ledger, read_manifest, read_rates


# ---- the primary (quarantine) profile -------------------------------------------------

def tagged_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row judged by the gate (see ``operators.gate``)."""
    return gate.tag(read_feed(spark, base_dir))


def quarantine_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean transactions of the primary profile, with the five reporting columns."""
    return gate.clean_rows(tagged_feed(spark, base_dir))


def quarantine_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row failing at least one rule, with all failed codes."""
    return gate.rejected_rows(tagged_feed(spark, base_dir))


def tag_reject_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row with its reject reason (empty when clean) and number of failed rules."""
    return gate.reason_tags(tagged_feed(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality report of a gate run over the whole feed."""
    return gate.quality_report(tagged_feed(spark, base_dir))


def configurable_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality report with accepted statuses and channels read from the code lists."""
    codes = read_code_lists(spark, base_dir).where(F.col("used_by") == "gate")
    tagged = gate.tag(
        read_feed(spark, base_dir),
        status_codes=codes.where(F.col("list_name") == "status"),
        channel_codes=codes.where(F.col("list_name") == "channel"),
    )
    return gate.quality_report(tagged)


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean versus rejected counts of a gate run and the pass rate, for a health panel."""
    return reports.run_health(tagged_feed(spark, base_dir))


def file_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery: raw, clean, rejected and duplicate rows and pass rate, to find bad deliveries."""
    return deliveries.file_health(tagged_feed(spark, base_dir))


def profile_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed row, whether the quarantine, mart and lean profiles keep it, to explain their different counts."""
    return comparison.profile_comparison(read_feed(spark, base_dir))


# ---- reports over the clean and rejected tables ---------------------------------------

def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily transaction count, exact total and mean over the clean transactions."""
    return reports.daily_kpis(quarantine_clean(spark, base_dir))


def monthly_channel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total value per channel and calendar month over the clean transactions."""
    return reports.monthly_channel_totals(quarantine_clean(spark, base_dir))


def mom_growth_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month growth per channel against the channel's previous month that has rows."""
    return reports.mom_growth_by_channel(reports.monthly_channel_totals(quarantine_clean(spark, base_dir)))


def reject_reason_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per whole reject reason, largest first, for root-cause analysis."""
    return reports.reject_reason_breakdown(quarantine_rejected(spark, base_dir))


def weekend_vs_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and total of clean transactions on weekends against weekdays."""
    return reports.weekend_vs_weekday(quarantine_clean(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean transaction count and total per hour of day, for staffing and monitoring."""
    return reports.hourly_profile(quarantine_clean(spark, base_dir))


def day_of_week_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean transaction count and mean amount per weekday name."""
    return reports.day_of_week_profile(quarantine_clean(spark, base_dir))


def high_value_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean transaction above the high-value threshold, largest signed amount first."""
    return reports.high_value_transactions(quarantine_clean(spark, base_dir))


def high_value_account_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and month, count, total and largest amount of high-value clean transactions."""
    return reports.high_value_account_months(quarantine_clean(spark, base_dir))


def rejects_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows, distinct reasons and duplicates per account, to find the accounts that produce bad rows."""
    return reports.rejects_by_account(quarantine_rejected(spark, base_dir))


def top_accounts_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten accounts with the highest exact clean total and their rank among all accounts."""
    return ranking.top_accounts_limit(quarantine_clean(spark, base_dir))


# ---- the mart profile -----------------------------------------------------------------

def mart_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw feed as the named table ``raw_transactions`` and publish the staging
    model as the view ``stg_transactions``; returns the view."""
    read_feed(spark, base_dir).createOrReplaceTempView("raw_transactions")
    profiles.mart_staging(spark.table("raw_transactions")).createOrReplaceTempView("stg_transactions")
    return spark.table("stg_transactions")


def mart_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart fact table computed from the staging model (no publishing)."""
    return profiles.mart_fact(mart_staging(spark, base_dir))


def assert_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the declared columns of the staging and fact models."""
    staging = mart_staging(spark, base_dir)
    fact = profiles.mart_fact(staging)
    return assertions.null_counts(staging, "stg_transactions", ["transaction_id"]).unionByName(
        assertions.null_counts(fact, "fct_transactions", ["transaction_id", "account_id", "amount"])
    )


def assert_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged statuses and channels outside their accepted lists, with counts; nulls pass."""
    return assertions.assert_accepted_values(mart_staging(spark, base_dir), assertions.STAGING_ACCEPTED)


def assert_no_negative_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows that are deposits with a negative amount; empty means pass."""
    return assertions.assert_no_negative_deposits(mart_fact(spark, base_dir))


def assertion_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine mart assertions with their failure counts and pass flags, from a mart build:
    it keeps the staging model while the assertions read it."""
    from feedguard.plans.profiles import build_mart, read_assertions
    from feedguard.session import run_dir

    out = run_dir(spark, "assertion_suite")
    build_mart(spark, read_feed(spark, base_dir), out, fail_on_assertion=False)
    return read_assertions(spark, out)


def assert_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids occurring more than once in the raw feed; empty means pass."""
    return assertions.assert_unique(read_feed(spark, base_dir), "transaction_id")


# ---- the lean profile -----------------------------------------------------------------

def lean_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lean profile's clean rows (no publishing)."""
    return profiles.lean_clean(read_feed(spark, base_dir))


def channel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, exact total and mean per channel value as sent, over the lean profile's clean rows."""
    return reports.channel_summary(lean_clean(spark, base_dir))


def account_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total per account over the lean profile's clean rows."""
    return reports.account_totals(lean_clean(spark, base_dir))


def top_accounts_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts ranked within the top ten by lean total, keeping every tie at the boundary."""
    return ranking.top_accounts_with_ties(account_totals(spark, base_dir))


def stage_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts after each stage of the lean profile and its pass rate."""
    return profiles.stage_funnel(read_feed(spark, base_dir))


def dedup_winner_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids for which the mart and lean dedup keep different copies."""
    return comparison.dedup_winner_diff(read_feed(spark, base_dir))


# ---- feed and delivery monitoring -----------------------------------------------------

def manifest_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announced deliveries reconciled with landed rows: missing, unannounced, re-landed, miscounted."""
    return deliveries.manifest_reconciliation(read_manifest(spark, base_dir), read_feed(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and deliveries per whole day of lateness between transaction time and landing."""
    return deliveries.late_arrivals(read_feed(spark, base_dir))


def duplicate_id_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction id sent more than once: copies, deliveries, distinct versions, landing span."""
    return deliveries.duplicate_id_groups(read_feed(spark, base_dir))


def amount_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows whose amount text is present but not a numeral (lenient parsing makes it null)."""
    return profiling.amount_parse_audit(read_feed(spark, base_dir))


def strict_cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed values on which a strict amount or timestamp cast would abort a run."""
    return profiling.strict_cast_failures(read_feed(spark, base_dir))


def category_normalization_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw channel and status values against their trimmed, upper-cased forms, with validity and counts."""
    return profiling.category_normalization_profile(read_feed(spark, base_dir))


# ---- the ledger -----------------------------------------------------------------------

def clean_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded ledger checked against the clean table's key and not-null constraints."""
    return ledger.clean_schema_check(read_ledger(spark, base_dir))


def derived_field_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows whose stored derived columns disagree with their own timestamp and amount."""
    return ledger.derived_field_check(read_ledger(spark, base_dir))


def ledger_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change set of merging the clean feed into the ledger: inserts, updates (with changed columns), unchanged."""
    return ledger.ledger_changes(quarantine_clean(spark, base_dir), read_ledger(spark, base_dir))


# ---- runs that publish tables ----------------------------------------------------------
# Each run writes below a new folder in the session's shared folder and returns what it
# published, read back from storage.

def quarantine_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-refresh primary run: quality report, quarantine CSV, rejected and clean tables."""
    from feedguard.plans.quarantine import read_clean, run_quarantine_etl
    from feedguard.session import run_dir
    from feedguard.sources.schemas import FEED_SCHEMA
    from feedguard.sources.tables import table_path

    feed = spark.read.schema(FEED_SCHEMA).parquet(table_path(base_dir, "txn_feed"))
    out = run_dir(spark, "quarantine_etl")
    run_quarantine_etl(feed, out)
    return read_clean(spark, out)


def quarantine_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected rows as headed CSV (replacing any earlier file) and read it back as text."""
    import posixpath

    from feedguard.session import run_dir
    from feedguard.sources import sinks
    from feedguard.sources.schemas import REJECTED_SCHEMA

    path = posixpath.join(run_dir(spark, "quarantine_csv_export"), "quarantine.csv")
    sinks.write_text_csv(quarantine_rejected(spark, base_dir), path)
    return sinks.read_text_csv(spark, path, REJECTED_SCHEMA.fieldNames())


def partitioned_clean_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the clean table with one folder per transaction date, replacing the previous export."""
    import posixpath

    from feedguard.session import run_dir
    from feedguard.sources import sinks
    from feedguard.sources.schemas import CLEAN_SCHEMA

    path = posixpath.join(run_dir(spark, "partitioned_clean_export"), "transactions_clean")
    sinks.export_partitioned(quarantine_clean(spark, base_dir), path, "transaction_date", "transaction_id")
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_SCHEMA.fieldNames())


def staged_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The primary run as four re-runnable steps with typed hand-offs; returns the published clean table."""
    from feedguard.plans.staged import read_published_clean, run_staged_etl
    from feedguard.session import run_dir
    from feedguard.sources.tables import table_path

    work = run_dir(spark, "staged_etl")
    run_staged_etl(spark, table_path(base_dir, "txn_feed"), work)
    return read_published_clean(spark, work)


def resumable_delivery_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load deliveries one by one in landing order with a load log; returns the clean table."""
    from feedguard.plans.resumable import read_loaded_clean, run_resumable_load
    from feedguard.session import run_dir

    work = run_dir(spark, "resumable_delivery_load")
    run_resumable_load(spark, read_feed(spark, base_dir), read_manifest(spark, base_dir), work)
    return read_loaded_clean(spark, work)


def incremental_feed_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the feed's clean rows into a copy of the ledger; returns the merged ledger."""
    from feedguard.plans import ledger_merge
    from feedguard.session import run_dir

    work = run_dir(spark, "incremental_feed_merge")
    ledger_merge.run_incremental_merge(spark, read_feed(spark, base_dir), read_ledger(spark, base_dir), work)
    import posixpath

    return ledger_merge.read_current(spark, posixpath.join(work, "ledger"))


def merged_ledger_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily KPIs over the ledger with the feed merged in."""
    merged = ledger.merge_clean_into_ledger(read_ledger(spark, base_dir), quarantine_clean(spark, base_dir))
    return reports.daily_kpis(merged)


def lean_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lean run: publish clean rows and the channel summary, count stages, rank accounts."""
    from feedguard.plans.profiles import read_lean_clean, run_lean
    from feedguard.session import run_dir

    out = run_dir(spark, "lean_run")
    run_lean(spark, read_feed(spark, base_dir), out)
    return read_lean_clean(spark, out)


def mart_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart build: staging view, fact table, nine assertions stored with the build.

    Failing assertions are recorded, not raised, so the fact is always returned; use
    ``plans.profiles.build_mart`` directly to fail a build on them.
    """
    from feedguard.plans.profiles import build_mart, read_fact
    from feedguard.session import run_dir

    out = run_dir(spark, "mart_build")
    build_mart(spark, read_feed(spark, base_dir), out, fail_on_assertion=False)
    return read_fact(spark, out)


# ---- sketches, models and synthetic data ----------------------------------------------

def approx_top_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest accounts by clean row count, from map-side combined counts and a per-partition top-k."""
    from feedguard.operators.sketches import top_accounts_by_count

    return top_accounts_by_count(quarantine_clean(spark, base_dir))


def approx_distinct_accounts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active accounts per day estimated from mergeable HLL sketches."""
    from feedguard.operators.sketches import approx_distinct_accounts_daily as daily

    return daily(quarantine_clean(spark, base_dir))


def approx_amount_quantiles_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean amounts per channel."""
    from feedguard.operators.sketches import approx_amount_quantiles_by_channel as q

    return q(quarantine_clean(spark, base_dir))


def account_behaviour_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts grouped into behaviour profiles by k-means over their clean transactions."""
    from feedguard.operators.models import account_behaviour_clusters as clusters

    return clusters(quarantine_clean(spark, base_dir))


def unusual_amount_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the feed's clean transactions against each account's usual amounts in the ledger."""
    from feedguard.operators.models import score_unusual_amounts

    return score_unusual_amounts(read_ledger(spark, base_dir), quarantine_clean(spark, base_dir))


def synthetic_dirty_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A dirty feed planted from the loaded ledger: its rows rendered as feed text, then defects."""
    from feedguard.operators.synthetic import inject_defects, render_as_feed

    return inject_defects(render_as_feed(read_ledger(spark, base_dir)))


def currency_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows and exact totals per currency code as sent (amounts are never converted)."""
    return reports.currency_exposure(quarantine_clean(spark, base_dir))


def account_id_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows whose account id is blank, padded or malformed (the gate lets these through)."""
    return profiling.account_id_format_audit(read_feed(spark, base_dir))


def sender_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sending system: files announced and landed, raw, clean and rejected rows and pass rate."""
    return deliveries.sender_quality(tagged_feed(spark, base_dir), read_manifest(spark, base_dir))


def ledger_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes the merge would apply to the ledger, counted per (old, new) status."""
    return ledger.ledger_status_transitions(quarantine_clean(spark, base_dir), read_ledger(spark, base_dir))


def late_row_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose daily figures a later delivery changes, with the figures before and after it."""
    return deliveries.late_row_restatements(tagged_feed(spark, base_dir))


# ---- corrections and further views of the feed -----------------------------------------

def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows recovered by repairing channel and status, or lost to a bad first copy;
    publishes the clean table with them and the rejected table without them."""
    import posixpath

    from feedguard.plans.corrections import replay_quarantine
    from feedguard.plans.quarantine import run_quarantine_etl
    from feedguard.session import run_dir

    work = run_dir(spark, "quarantine_replay")
    first = posixpath.join(work, "run")
    run_quarantine_etl(read_feed(spark, base_dir), first)
    return replay_quarantine(spark, first, posixpath.join(work, "replayed"))


def clean_in_eur(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean transactions in euros at the latest rate of their day, with daily and account totals."""
    from feedguard.plans.corrections import publish_in_eur
    from feedguard.session import run_dir

    return publish_in_eur(quarantine_clean(spark, base_dir), read_rates(spark, base_dir), run_dir(spark, "clean_in_eur"))


def strict_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every typable feed row, rejected ones too, with normalised text and reporting columns."""
    from feedguard.plans.corrections import run_strict_transform
    from feedguard.session import run_dir

    return run_strict_transform(read_feed(spark, base_dir), run_dir(spark, "strict_transform"))


def transaction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each transaction from the ledger and the feed, with its validity period."""
    import posixpath

    from feedguard.operators.history import transaction_history as history
    from feedguard.session import run_dir
    from feedguard.sources import sinks

    path = posixpath.join(run_dir(spark, "transaction_history"), "history")
    sinks.write_parquet(history(read_ledger(spark, base_dir), read_feed(spark, base_dir)), path)
    return spark.read.parquet(path)


def assertion_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's assertion results after each landed delivery, published as one table that a
    repeated run replaces."""
    import posixpath

    from feedguard.operators.assertion_history import assertion_history as history
    from feedguard.session import run_dir
    from feedguard.sources import sinks

    path = posixpath.join(run_dir(spark, "assertion_history"), "assertion_history")
    sinks.write_parquet(history(read_feed(spark, base_dir)), path)
    return spark.read.parquet(path)


def held_delivery_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-refresh run without deliveries that fail too often: these are held back and reported.
    Returns the clean table."""
    from feedguard.plans.held_load import run_held_load
    from feedguard.plans.quarantine import read_clean
    from feedguard.session import run_dir

    out = run_dir(spark, "held_delivery_load")
    run_held_load(read_feed(spark, base_dir), out)
    return read_clean(spark, out)


def ledger_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger with derived columns computed anew and without rows that lack a required value."""
    from feedguard.plans.corrections import repair_ledger
    from feedguard.session import run_dir

    return repair_ledger(read_ledger(spark, base_dir), run_dir(spark, "ledger_repair"))


# ---- patterns behind single rows ------------------------------------------------------

def reject_root_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries, types, channels, currencies and statuses in which each gate rule fails most."""
    from feedguard.operators.root_causes import reject_root_causes as causes

    return causes(tagged_feed(spark, base_dir))


def split_high_value_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that move more than the high-value threshold within a day in smaller transactions."""
    from feedguard.operators.movements import split_high_value

    return split_high_value(quarantine_clean(spark, base_dir))


def suspected_double_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments posted again under another id within a day, over the ledger with the feed merged in."""
    from feedguard.operators.movements import double_postings

    return double_postings(ledger.merge_clean_into_ledger(read_ledger(spark, base_dir), quarantine_clean(spark, base_dir)))
