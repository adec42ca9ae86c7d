"""Comparison of Spark results with DuckDB statements over the same Parquet files."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["acct_postings", "card_trx", "product_hierarchy", "trx_type_dict", "reviewed_links"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, (int, float, decimal.Decimal)):
        d = decimal.Decimal(str(value))
        return format(d.normalize() if d == d.to_integral_value() else d.normalize(), "f")
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return str(value)


def canon_rows(rows):
    out = [tuple(canon(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, v or "") for v in r))


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return canon_rows(df.select(*cols).collect())


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    return canon_rows(con.execute(sql).fetchall())


def assert_same_rows(df, tables_dir: str, sql: str):
    got = spark_rows(df)
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark {a}\n   sql {b}"
