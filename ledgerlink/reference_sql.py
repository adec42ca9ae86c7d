"""Reference statements, in DuckDB's SQL dialect, stating what several jobs return.

They are independent, row-by-row formulations used to test the Spark plans: the
postings, card transactions and dictionaries are views named ``acct_postings``,
``card_trx``, ``product_hierarchy`` and ``trx_type_dict``, and the run date is
2021-10-31. A ``{{name}}`` marker includes the statement ``name`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + statement(m.group(1)).rstrip().rstrip(";") + ")", text)
