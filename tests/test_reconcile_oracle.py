from pathlib import Path

import pytest

from ledgerlink import jobs
from oracle import assert_same_rows

SQL = (Path(jobs.__file__).parent / "sql" / "reconcile.sql").read_text()


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_reconcile_matches_row_by_row_statement(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(jobs.reconcile(spark, tables), tables, SQL)
