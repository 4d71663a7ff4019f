"""Runs that publish tables: round trips, reruns and resumption."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import compare
from feedguard.operators import gate, ledger
from feedguard.plans import ledger_merge, resumable, staged
from feedguard.plans.quarantine import read_clean, read_quarantine_csv, read_rejected, run_quarantine_etl
from feedguard.sources import sinks
from feedguard.sources.schemas import CLEAN_SCHEMA, FEED_SCHEMA
from feedguard.sources.tables import read_feed, read_ledger, read_manifest, table_path
from rows import feed


def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quarantine_run_publishes_consistent_tables(spark, data_root, scratch):
    f = spark.read.schema(FEED_SCHEMA).parquet(table_path(base(data_root), "txn_feed"))
    run = run_quarantine_etl(f, scratch)
    n_clean = read_clean(spark, scratch).count()
    n_rejected = read_rejected(spark, scratch).count()
    assert n_clean + n_rejected == f.count()
    assert run.report["passed_records"] == n_clean
    assert f"{n_clean} of {n_clean + n_rejected} feed rows" in run.report_text
    assert read_quarantine_csv(spark, scratch).count() == n_rejected
    # a second run replaces both tables with the same content
    run_quarantine_etl(f, scratch)
    assert read_clean(spark, scratch).count() == n_clean


def test_quarantine_csv_keeps_every_character(spark, scratch):
    # made-up rows with awkward text
    f = feed(spark, {"channel": " online ", "account_id": ""}, {"transaction_id": "b", "status": 'say "hi", ok', "account_id": "\\N"},
             {"transaction_id": "c", "channel": " POS", "currency": None, "amount": "-50"},
             {"transaction_id": "d", "transaction_type": "DEPOSIT", "amount": "-50", "memo": "x"})
    rejected = gate.rejected_rows(gate.tag(f))
    path = os.path.join(scratch, "q.csv")
    sinks.write_text_csv(rejected, path)
    back = sinks.read_text_csv(spark, path, rejected.columns).orderBy(F.col("ingest_seq").cast("long")).collect()
    assert [r["channel"] for r in back] == [" online ", "BRANCH", " POS", "BRANCH"]
    assert back[0]["account_id"] == "" and back[2]["currency"] is None
    assert back[1]["status"] == 'say "hi", ok' and back[1]["account_id"] == "\\N"
    assert back[3]["amount"] == "-50.00"
    sinks.write_text_csv(rejected.limit(0), path)
    assert sinks.read_text_csv(spark, path, rejected.columns).count() == 0


def test_partitioned_export_round_trip(spark, scratch):
    f = feed(spark, {"transaction_timestamp": "2026-01-01T10:00:00"}, {"transaction_id": "b", "transaction_timestamp": "2026-01-02T00:00:00"},
             {"transaction_id": "c", "transaction_timestamp": "2026-01-02T23:00:00"})
    clean = gate.clean_rows(gate.tag(f))
    path = os.path.join(scratch, "export")
    for _ in range(2):
        sinks.export_partitioned(clean, path, "transaction_date", "transaction_id", partitions=2)
    back = spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_SCHEMA.fieldNames())
    assert sorted(back.collect(), key=repr) == sorted(clean.collect(), key=repr)
    assert sorted(d for d in os.listdir(path) if d.startswith("transaction_date=")) == [
        "transaction_date=2026-01-01", "transaction_date=2026-01-02"]


def test_staged_etl_resumes_after_any_step(spark, data_root, scratch):
    feed_path = table_path(base(data_root), "txn_feed")
    assert staged.run_staged_etl(spark, feed_path, scratch, stop_after="validate") == ["extract", "validate"]
    assert staged.run_staged_etl(spark, feed_path, scratch) == ["transform", "load"]
    assert staged.run_staged_etl(spark, feed_path, scratch) == []
    out = staged.read_published_clean(spark, scratch)
    assert compare(out, base(data_root), gate.CLEAN_ROWS_SQL) == []
    n = out.count()
    staged.load(spark, scratch)
    assert staged.read_published_clean(spark, scratch).count() == n


def test_resumable_load_equals_full_run(spark, data_root, scratch):
    b = base(data_root)
    f, m = read_feed(spark, b), read_manifest(spark, b)
    first = resumable.run_resumable_load(spark, f, m, scratch, max_deliveries=3)
    assert len(first) == 3
    rest = resumable.run_resumable_load(spark, f, m, scratch)
    assert set(first).isdisjoint(rest)
    assert resumable.run_resumable_load(spark, f, m, scratch) == []
    assert compare(resumable.read_loaded_clean(spark, scratch), b, gate.CLEAN_ROWS_SQL) == []
    other = os.path.join(scratch, "in_steps")
    resumable.run_resumable_load(spark, f, m, other, deliveries_per_step=4)
    assert compare(resumable.read_loaded_clean(spark, other), b, gate.CLEAN_ROWS_SQL) == []
    never = {r["feed_file"] for r in resumable.read_never_landed(spark, scratch).collect()}
    landed = {r["feed_file"] for r in f.select("feed_file").distinct().collect()}
    assert never.isdisjoint(landed)


def test_ledger_merge_is_idempotent(spark, data_root, scratch):
    b = base(data_root)
    f, snapshot = read_feed(spark, b), read_ledger(spark, b)
    v1 = ledger_merge.run_incremental_merge(spark, f, snapshot, scratch)
    root = os.path.join(scratch, "ledger")
    first = ledger_merge.read_current(spark, root)
    assert compare(first, b, ledger.MERGED_LEDGER_SQL) == []
    assert first.groupBy("transaction_id").count().where("count > 1").count() == 0
    rows = sorted(first.collect(), key=repr)
    v2 = ledger_merge.run_incremental_merge(spark, f, snapshot, scratch)
    assert v2 == v1 + 1
    assert sorted(ledger_merge.read_current(spark, root).collect(), key=repr) == rows


@pytest.mark.parametrize("step", ["extract", "validate", "transform", "load"])
@pytest.mark.parametrize("writes", [0, 1, 2])
def test_staged_run_survives_a_stop_in_any_step(spark, scratch, monkeypatch, step, writes):
    # The step is stopped before its first, second or third write: first while it runs for
    # the first time, then while it is repeated.
    path = os.path.join(scratch, "feed")
    feed(spark, {}, {"transaction_id": "b", "account_id": ""}).write.parquet(path)
    work, real, left = os.path.join(scratch, "work"), sinks.write_parquet, []

    def stopping(df, target, *rest):
        if not left:
            raise InterruptedError
        left.pop()
        real(df, target, *rest)

    def run_stopped(action):
        left[:] = [None] * writes
        with monkeypatch.context() as m:
            m.setattr(sinks, "write_parquet", stopping)
            try:
                action()
            except InterruptedError:
                pass

    before = staged.STEPS[:staged.STEPS.index(step)]
    if before:
        staged.run_staged_etl(spark, path, work, stop_after=before[-1])
    again = {"extract": lambda: staged.extract(spark, path, work)}.get(step, lambda: getattr(staged, step)(spark, work))
    for _ in range(2):
        run_stopped(again)
        staged.run_staged_etl(spark, path, work)
        assert [r.transaction_id for r in staged.read_published_clean(spark, work).collect()] == ["7c1e-41"]
        report = staged.read_quality_report(spark, work).first()
        assert (report.total_records, report.missing_account_id) == (2, 1)


def test_deliveries_load_when_the_first_has_no_rejected_row(spark, scratch):
    rows = feed(spark, {}, {"feed_file": "later.csv", "transaction_id": "b"}, {"feed_file": "later.csv"})
    resumable.run_resumable_load(spark, rows, None, scratch)
    assert sorted(r.transaction_id for r in resumable.read_loaded_clean(spark, scratch).collect()) == ["7c1e-41", "b"]


def test_long_backlog_loads_in_few_steps(spark, scratch, monkeypatch):
    # Made-up deliveries of one new row each; all but the first repeat the first one's id too.
    def landed(i):
        at = {"feed_file": f"f{i:02d}.csv", "landed_at": dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)}
        return [{**at, "ingest_seq": 2 * i, "transaction_id": f"t{i}"}, *([{**at, "ingest_seq": 2 * i + 1, "transaction_id": "t0"}] if i else [])]

    rows = feed(spark, *[r for i in range(24) for r in landed(i)])
    steps, real = [], resumable.load_deliveries

    def stopping(spark, staged, work_dir, step):
        if len(steps) == 2:
            raise InterruptedError
        steps.append(step)
        real(spark, staged, work_dir, step)

    assert resumable.run_resumable_load(spark, rows, None, scratch, max_deliveries=1) == ["f00.csv|2026-01-01 00:00:00"]
    with monkeypatch.context() as m:
        m.setattr(resumable, "load_deliveries", stopping)
        with pytest.raises(InterruptedError):
            resumable.run_resumable_load(spark, rows, None, scratch)
        assert len(resumable.loaded_keys(spark, scratch)) == 1 + sum(map(len, steps)) < 24
        m.setattr(resumable, "load_deliveries", lambda *a: (steps.append(a[-1]), real(*a)))
        resumable.run_resumable_load(spark, rows, None, scratch)
    assert len(steps) <= 2 + resumable.MOST_STEPS and sum(map(len, steps)) == 23
    assert sorted(r.transaction_id for r in resumable.read_loaded_clean(spark, scratch).collect()) == sorted(f"t{i}" for i in range(24))
    assert len(os.listdir(os.path.join(scratch, "clean"))) >= 24  # each delivery has its own partition
