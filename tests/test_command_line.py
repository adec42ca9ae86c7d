"""The command line runs the write jobs on the session it is given."""

import pytest

from ledgerlink import jobs
from ledgerlink.__main__ import main
from ledgerlink.operators.quality import QualityGateFailed
from ledgerlink.sources import ledger as L
from oracle import spark_rows


def test_reconcile_then_backfill_from_the_command_line(spark, sf001, tmp_path):
    ledger, audit = str(tmp_path / "ledger"), str(tmp_path / "audit")
    assert main(["reconcile", "--tables", sf001, "--date", "2021-10-31", "--ledger", ledger, "--audit", audit]) == 0
    assert spark_rows(L.read_ledger(spark, ledger)) == spark_rows(jobs.reconcile(spark, sf001))
    assert main(["backfill", "--tables", sf001, "--ledger", ledger, "--audit", audit,
                 "--first", "2021-10-30", "--last", "2021-10-31"]) == 0
    assert spark_rows(L.read_ledger(spark, ledger)) == spark_rows(
        jobs.reconcile_backfill(spark, sf001, "2021-10-30", "2021-10-31"))


def test_check_gate_from_the_command_line(sf001):
    with pytest.raises(QualityGateFailed):
        main(["check", "--tables", sf001, "--date", "2021-10-31", "--max", "posting_no_product=0"])
