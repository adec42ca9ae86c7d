"""The physical plan of the reconciliation: pushed-down slices, pruned scans,
broadcast dictionaries, no Cartesian products and no Python evaluation."""

import io
import re
from contextlib import redirect_stdout

import pytest

from ledgerlink import jobs


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def plan_text(spark, sf001):
    return formatted_plan(jobs.reconcile(spark, sf001))


def test_no_cartesian_or_nested_loop_join(plan_text):
    assert "CartesianProduct" not in plan_text
    assert "BroadcastNestedLoopJoin" not in plan_text


def test_no_python_evaluation(plan_text):
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan_text


def test_load_date_is_pushed_into_the_scans(plan_text):
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan_text)
    assert any("EqualTo(due_dt,2021-10-31)" in p for p in pushed)


def test_card_scan_reads_only_needed_columns(plan_text):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    card_reads = [s for s in schemas if "trx_stlmt_amt_pln" in s]
    assert card_reads
    for s in card_reads:
        assert "acc_method_cd" not in s and "ext_acct_id" not in s


def test_dictionaries_are_broadcast(plan_text):
    assert plan_text.count("BroadcastHashJoin LeftOuter BuildRight") >= 2


def test_backfill_keys_every_join_by_load_date(spark, sf001):
    text = formatted_plan(jobs.reconcile_backfill(spark, sf001))
    joins = re.findall(r"Left keys \[\d+\]: \[(.*)\]", text)
    card_side = [j for j in joins if "acct_key" in j]
    assert card_side and all("due_dt" in j for j in card_side)


def test_card_rows_are_grouped_once(spark, sf001):
    """The executed plan shuffles card rows by the full group key once and scans the feed twice."""
    ledger = jobs.reconcile(spark, sf001)
    ledger.collect()
    text = ledger._jdf.queryExecution().executedPlan().toString()
    final = text[text.index("Final Plan"):text.index("Initial Plan")]
    shuffles = [line for line in final.splitlines() if re.search(r"\+- Exchange hashpartitioning\(due_dt.*dbc_id.*match_amount", line)]
    assert len(shuffles) == 1
    assert len(re.findall("FileScan parquet.*card_trx", final)) <= 2
