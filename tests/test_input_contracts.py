"""Declared input schemas are enforced, and the input checks can stop a run."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink.operators.quality import QualityGateFailed
from ledgerlink.sources.tables import SchemaMismatch


@pytest.fixture()
def tables_copy(sf001, tmp_path):
    for name in ("acct_postings", "card_trx", "product_hierarchy", "trx_type_dict"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return tmp_path


def _rewrite(spark, folder, name, change):
    src = str(folder / f"{name}.parquet")
    staged = str(folder / f"{name}-changed")
    change(spark.read.parquet(src)).write.parquet(staged)
    os.remove(src)
    os.rename(staged, src)


def test_missing_column_fails_the_load(spark, tables_copy):
    _rewrite(spark, tables_copy, "acct_postings", lambda df: df.drop("value_dt"))
    with pytest.raises(SchemaMismatch, match="value_dt is missing"):
        jobs.load_postings(spark, str(tables_copy))


def test_column_of_another_type_fails_the_load(spark, tables_copy):
    _rewrite(spark, tables_copy, "card_trx", lambda df: df.withColumn("dbc_key", F.col("dbc_key").cast("string")))
    with pytest.raises(SchemaMismatch, match="dbc_key is string"):
        jobs.reconcile(spark, str(tables_copy))


def test_extra_columns_are_not_returned(spark, tables_copy):
    _rewrite(spark, tables_copy, "acct_postings", lambda df: df.withColumn("extra", F.lit(1)))
    assert "extra" not in jobs.load_postings(spark, str(tables_copy)).columns


def test_quality_gate_stops_a_run_over_threshold(spark, sf001):
    report = {r["check_name"]: r["n_bad"] for r in jobs.input_quality_report(spark, sf001).collect()}
    assert len(report) == 11
    worst = max(report, key=report.get)
    assert report[worst] > 0
    with pytest.raises(QualityGateFailed, match=worst):
        jobs.input_quality_report(spark, sf001, thresholds={worst: report[worst] - 1})
    jobs.input_quality_report(spark, sf001, thresholds={worst: report[worst]})
