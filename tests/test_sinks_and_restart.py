"""Ledger writes, reruns, restarts of the backfill and of the streaming jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink import schemas as S
from ledgerlink.plans import backfill
from ledgerlink.sources import ledger as L
from ledgerlink.sources import tables as T
from ledgerlink.streaming import dedup
from ledgerlink.streaming.reconcile import StreamReconciler
from oracle import canon_rows, spark_rows


def same(a, b):
    return spark_rows(a) == spark_rows(b)


def test_reconcile_round_trip_and_rerun_replaces_partition(spark, sf001, tmp_path):
    ledger_path, audit_path = str(tmp_path / "ledger"), str(tmp_path / "audit")
    backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, audit_path)
    backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, audit_path)
    stored = L.read_ledger(spark, ledger_path)
    assert stored.schema == S.LEDGER_SCHEMA or [f.dataType for f in stored.schema] == [
        f.dataType for f in S.LEDGER_SCHEMA]
    assert same(stored, jobs.reconcile(spark, sf001))
    audit = {r["outcome"]: r["n_rows"] for r in L.read_audit(spark, audit_path).collect()}
    assert audit == {r["outcome"]: r["n_rows"] for r in jobs.outcome_audit(spark, sf001).collect()}


def test_passthrough_stage_rerun_does_not_duplicate(spark, sf001, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    backfill.write_passthrough(spark, sf001, "2021-10-31", ledger_path)
    backfill.write_passthrough(spark, sf001, "2021-10-31", ledger_path)
    assert same(L.read_ledger(spark, ledger_path), jobs.passthrough_ledger(spark, sf001))
    backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, str(tmp_path / "audit"))
    assert same(L.read_ledger(spark, ledger_path), jobs.reconcile(spark, sf001))


def _without_types(sf001, folder):
    """The same tables with a type dictionary that knows no code, so that nothing reaches the ledger."""
    folder.mkdir()
    for name in ("acct_postings", "card_trx", "product_hierarchy"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def test_rerun_without_ledger_rows_leaves_none(spark, sf001, tmp_path):
    ledger_path, audit_path = str(tmp_path / "ledger"), str(tmp_path / "audit")
    backfill.run_backfill(spark, sf001, ledger_path, audit_path, "2021-10-30", "2021-10-31")
    unknown = _without_types(sf001, tmp_path / "tables")
    spark.read.parquet(os.path.join(sf001, "trx_type_dict.parquet")).limit(0).write.parquet(os.path.join(unknown, "trx_type_dict.parquet"))
    backfill.run_reconcile(spark, unknown, "2021-10-31", ledger_path, audit_path)
    assert same(L.read_ledger(spark, ledger_path), jobs.reconcile(spark, sf001, "2021-10-30"))
    audit = {r.outcome: r.n_rows for r in L.read_audit(spark, audit_path).where("due_dt = DATE '2021-10-31'").collect()}
    assert set(audit) == set(S.OUTCOMES) and {o for o, n in audit.items() if n} == {"unclassified"}


def _tables_of_empty_first_date(spark, sf001, folder):
    """Tables whose type dictionary starts on 2021-10-31, so that the day before gives no ledger rows."""
    tables = _without_types(sf001, folder)
    types = spark.read.parquet(os.path.join(sf001, "trx_type_dict.parquet"))
    types.withColumn("start_dt", F.greatest("start_dt", F.lit("2021-10-31").cast("date"))).write.parquet(os.path.join(tables, "trx_type_dict.parquet"))
    return tables


@pytest.mark.parametrize("place", ["folder", "table"])
def test_first_date_without_ledger_rows_is_closed(spark, sf001, tmp_path, place):
    tables = _tables_of_empty_first_date(spark, sf001, tmp_path / "tables")
    if place == "folder":
        ledger, audit = L.Sink(path=str(tmp_path / "ledger")), L.Sink(path=str(tmp_path / "audit"))
    else:
        ledger, audit = (L.Sink(table=f"{t}_of_empty_date", options={"path": str(tmp_path / t)}) for t in ("ledger", "audit"))
    first, second = dt.date(2021, 10, 30), dt.date(2021, 10, 31)
    try:
        backfill.run_reconcile(spark, tables, first, ledger, audit)
        assert L.read_ledger(spark, ledger).count() == 0
        assert L.committed_dates(spark, audit) == {first}
        counts = {r.outcome: r.n_rows for r in L.read_audit(spark, audit).collect()}
        assert set(counts) == set(S.OUTCOMES) and {o for o, n in counts.items() if n} == {"unclassified"}
        assert backfill.run_backfill(spark, tables, ledger, audit, first, second) == [second]
        assert spark_rows(L.read_ledger(spark, ledger)) == spark_rows(jobs.reconcile(spark, tables, second))
    finally:
        if place == "table":
            for sink in (ledger, audit):
                spark.sql(f"DROP TABLE IF EXISTS {sink.table}")


def test_backfill_that_starts_with_an_empty_date(spark, sf001, tmp_path):
    tables = _tables_of_empty_first_date(spark, sf001, tmp_path / "tables")
    ledger, audit = str(tmp_path / "ledger"), str(tmp_path / "audit")
    first, second = dt.date(2021, 10, 30), dt.date(2021, 10, 31)
    assert backfill.run_backfill(spark, tables, ledger, audit, first, second) == [first, second]
    assert spark_rows(L.read_ledger(spark, ledger)) == spark_rows(jobs.reconcile(spark, tables, second))


def test_stop_between_the_writes_of_a_rerun_reopens_the_date(spark, sf001, tmp_path, monkeypatch):
    ledger_path, audit_path = str(tmp_path / "ledger"), str(tmp_path / "audit")
    backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, audit_path)
    replace = L.Sink.replace

    def stopped(self, rows):
        if self.path == ledger_path:
            replace(self, rows.limit(3))
            raise RuntimeError("stopped")
        replace(self, rows)

    monkeypatch.setattr(L.Sink, "replace", stopped)
    with pytest.raises(RuntimeError):
        backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, audit_path)
    monkeypatch.undo()
    assert L.committed_dates(spark, audit_path) == set()
    assert backfill.run_backfill(spark, sf001, ledger_path, audit_path, "2021-10-31", "2021-10-31") == [dt.date(2021, 10, 31)]
    assert same(L.read_ledger(spark, ledger_path), jobs.reconcile(spark, sf001))


def test_backfill_redoes_a_date_after_a_passthrough_write(spark, sf001, tmp_path):
    ledger_path, audit_path = str(tmp_path / "ledger"), str(tmp_path / "audit")
    backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, audit_path)
    backfill.write_passthrough(spark, sf001, "2021-10-31", ledger_path, audit_path)
    assert same(L.read_ledger(spark, ledger_path), jobs.passthrough_ledger(spark, sf001))
    assert backfill.run_backfill(spark, sf001, ledger_path, audit_path, "2021-10-31", "2021-10-31") == [dt.date(2021, 10, 31)]
    assert same(L.read_ledger(spark, ledger_path), jobs.reconcile(spark, sf001))


def test_catalog_tables_and_sources_without_a_path(spark, sf001, tmp_path):
    for name in T.DEFAULT_TABLE_NAMES.values():
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).createOrReplaceTempView(f"feed_{name}")
    views = T.TableLayout(fmt="table", names={k: f"feed_{v}" for k, v in T.DEFAULT_TABLE_NAMES.items()})
    by_option = T.TableLayout(own_options={k: {"path": os.path.join(sf001, f"{v}.parquet")} for k, v in T.DEFAULT_TABLE_NAMES.items()})
    ledger = L.Sink(table="ledger_of_test", options={"path": str(tmp_path / "ledger"), "compression": "gzip"})
    audit = L.Sink(table="audit_of_test", options={"path": str(tmp_path / "audit")})
    span = ("2021-10-29", "2021-10-31")
    try:
        assert len(backfill.run_backfill(spark, views, ledger, audit, *span, dates_per_job=3)) == 3
        expected = spark_rows(jobs.reconcile_backfill(spark, sf001, *span))
        assert spark_rows(L.read_ledger(spark, ledger)) == expected
        assert any(f.endswith(".gz.parquet") for _, _, files in os.walk(tmp_path / "ledger") for f in files)
        backfill.run_backfill(spark, by_option, ledger, audit, "2021-10-30", "2021-10-30", rerun=True)
        assert spark_rows(L.read_ledger(spark, ledger)) == expected
        ledger.empty(spark, [dt.date(2021, 10, 30)])
        assert {r.due_dt.day for r in L.read_ledger(spark, ledger).select("due_dt").distinct().collect()} == {29, 31}
    finally:
        for table in ("ledger_of_test", "audit_of_test"):
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_policy_runs_replace_the_partition(spark, sf001, tmp_path):
    from ledgerlink.plans.reconcile import Policy
    ledger_path, audit_path = str(tmp_path / "ledger"), str(tmp_path / "audit")
    backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, audit_path)
    backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, audit_path, Policy(use_pass3=False))
    assert same(L.read_ledger(spark, ledger_path), jobs.reconcile_without_pass3(spark, sf001))
    backfill.run_reconcile(spark, sf001, "2021-10-31", ledger_path, audit_path, Policy(text_mode="like"))
    assert same(L.read_ledger(spark, ledger_path), jobs.reconcile_like_mode(spark, sf001))


def test_rerun_of_one_date_leaves_other_dates(spark, sf001, tmp_path):
    ledger_path, audit_path = str(tmp_path / "ledger"), str(tmp_path / "audit")
    backfill.run_backfill(spark, sf001, ledger_path, audit_path, "2021-10-29", "2021-10-31", dates_per_job=3)
    before = spark_rows(L.read_ledger(spark, ledger_path))
    backfill.run_reconcile(spark, sf001, "2021-10-30", ledger_path, audit_path)
    assert spark_rows(L.read_ledger(spark, ledger_path)) == before


def test_backfill_resumes_after_a_stop(spark, sf001, tmp_path):
    ledger_path, audit_path = str(tmp_path / "ledger"), str(tmp_path / "audit")
    first = backfill.run_backfill(spark, sf001, ledger_path, audit_path, "2021-10-20", "2021-10-21")
    assert first == [dt.date(2021, 10, 20), dt.date(2021, 10, 21)]
    rest = backfill.run_backfill(spark, sf001, ledger_path, audit_path, "2021-10-20", "2021-10-25",
                                 dates_per_job=2)
    assert rest == [dt.date(2021, 10, d) for d in range(22, 26)]
    assert backfill.run_backfill(spark, sf001, ledger_path, audit_path, "2021-10-20", "2021-10-25") == []
    assert same(L.read_ledger(spark, ledger_path), jobs.reconcile_backfill(spark, sf001, "2021-10-20", "2021-10-25"))


def test_backfill_equals_single_date_runs(spark, sf001):
    whole = jobs.reconcile_backfill(spark, sf001, "2021-10-29", "2021-10-31")
    parts = [jobs.reconcile(spark, sf001, d) for d in ("2021-10-29", "2021-10-30", "2021-10-31")]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert same(whole, union)


def _split_feed(spark, tables, logical, schema, cut, folder):
    """Write a feed as one file per load date, early dates and late dates apart."""
    rows = T.conform(T.as_layout(tables).read(spark, logical), list(zip(schema.names, [f.dataType for f in schema])),
                     logical)
    early, late = os.path.join(folder, "early"), os.path.join(folder, "late")
    rows.where(F.col("due_dt") <= F.lit(cut)).repartition("due_dt").write.parquet(early)
    rows.where(F.col("due_dt") > F.lit(cut)).repartition("due_dt").write.parquet(late)
    return early, late


@pytest.fixture(scope="module")
def split_feeds(spark, sf001, tmp_path_factory):
    """Each fact feed written as one file per load date, up to 2021-10-15 and after it."""
    base = tmp_path_factory.mktemp("split")
    cut = dt.date(2021, 10, 15)
    feeds = {}
    for logical, schema, name in (("postings", S.POSTING_SCHEMA, "acct_postings"),
                                  ("cards", S.CARD_SCHEMA, "card_trx")):
        feeds[name] = _split_feed(spark, sf001, logical, schema, cut, str(base / name))
    return feeds


def _arriving_tables(sf001, split_feeds, folder):
    """A tables folder holding the early files; the returned function adds the late ones."""
    for name in ("product_hierarchy", "trx_type_dict"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), folder / name)

    def add(which):
        for name, (early, late) in split_feeds.items():
            (folder / name).mkdir(exist_ok=True)
            src = early if which == "early" else late
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.symlink(os.path.join(src, f), folder / name / f"{which}-{f}")
    add("early")
    return T.TableLayout(str(folder), suffix=""), lambda: add("late")


def test_stream_dedup_restarts_without_losing_or_repeating_keys(spark, sf001, split_feeds, tmp_path):
    (tmp_path / "in").mkdir()
    layout, arrive = _arriving_tables(sf001, split_feeds, tmp_path / "in")
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    names = S.POSTING_NAMES
    dedup.run_dedup_stream(spark, layout, "postings", S.POSTING_SCHEMA, "crnt_acct_trx_key", out, ckpt,
                           max_files_per_trigger=3).awaitTermination()
    arrive()
    dedup.run_dedup_stream(spark, layout, "postings", S.POSTING_SCHEMA, "crnt_acct_trx_key", out, ckpt,
                           max_files_per_trigger=3).awaitTermination()
    result = dedup.current_rows(spark, out, "crnt_acct_trx_key", names)
    expected = jobs.posting_dedup_latest(spark, sf001)
    assert result.count() == result.select("crnt_acct_trx_key").distinct().count()
    assert canon_rows(result.select("crnt_acct_trx_key", "tech_insert_ts", "tech_insert_id").collect()) == \
        canon_rows(expected.select("crnt_acct_trx_key", "tech_insert_ts", "tech_insert_id").collect())


def test_stream_reconcile_restarts_and_equals_backfill(spark, sf001, split_feeds, tmp_path):
    (tmp_path / "in").mkdir()
    layout, arrive = _arriving_tables(sf001, split_feeds, tmp_path / "in")
    work = str(tmp_path / "work")
    first = StreamReconciler(spark, layout, work)
    first.start(max_files_per_trigger=4).awaitTermination()
    closed_early = L.committed_dates(spark, first.audit_path)
    assert closed_early and max(closed_early) < dt.date(2021, 10, 15)
    arrive()
    rec = StreamReconciler(spark, layout, work)
    rec.start(max_files_per_trigger=4).awaitTermination()
    rec.close(input_ended=True)
    assert same(L.read_ledger(spark, rec.ledger_path), jobs.reconcile_backfill(spark, sf001))
    audit = L.read_audit(spark, rec.audit_path)
    assert same(audit, jobs.outcome_counts_by_date(spark, sf001))


def test_stream_closes_dates_without_ledger_rows(spark, sf001, split_feeds, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    layout, _ = _arriving_tables(sf001, split_feeds, folder)
    os.unlink(folder / "trx_type_dict")
    spark.read.parquet(os.path.join(sf001, "trx_type_dict.parquet")).limit(0).write.parquet(str(folder / "trx_type_dict"))
    rec = StreamReconciler(spark, layout, str(tmp_path / "work"))
    rec.run_to_end()
    assert L.read_ledger(spark, rec.ledger_path).count() == 0
    assert max(L.committed_dates(spark, rec.audit_path)) == dt.date(2021, 10, 15)


def test_stream_keeps_rows_that_arrive_after_their_date_was_closed(spark, sf001, tmp_path):
    """Three files per feed in no date order, one per trigger, with a stop in between."""
    folder = tmp_path / "in"
    folder.mkdir()
    for name in ("product_hierarchy", "trx_type_dict"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), folder / name)
    parts = {}
    for name in ("acct_postings", "card_trx"):
        (folder / name).mkdir()
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / name))
        parts[name] = sorted(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        for f in parts[name][:2]:
            os.symlink(tmp_path / name / f, folder / name / f)
    layout, work = T.TableLayout(str(folder), suffix=""), str(tmp_path / "work")
    StreamReconciler(spark, layout, work).start(max_files_per_trigger=1).awaitTermination()
    for name, files in parts.items():
        os.symlink(tmp_path / name / files[2], folder / name / files[2])
    rec = StreamReconciler(spark, layout, work)
    rec.start(max_files_per_trigger=1).awaitTermination()
    rec.close(input_ended=True)
    assert same(L.read_ledger(spark, rec.ledger_path), jobs.reconcile_backfill(spark, sf001))
    assert same(L.read_audit(spark, rec.audit_path), jobs.outcome_counts_by_date(spark, sf001))
    assert rec.close(input_ended=True) == []


def test_streamed_batches_are_not_cached(spark, sf001, tmp_path, monkeypatch):
    """A cached part of a batch would hold all that one task read, decoded."""
    cached = []
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda self, *_: cached.append(self) or self)
    rec = StreamReconciler(spark, sf001, str(tmp_path / "work"))
    rec.run_to_end()
    assert not cached
    assert set(rec.deliveries()["cards"]) == {r.due_dt for r in spark.read.parquet(f"{sf001}/card_trx.parquet").select("due_dt").distinct().collect()}
