"""Repaired dictionaries against a day-by-day reading of the versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink.operators import versions
from ledgerlink.sources import tables as T
from oracle import spark_rows

FIRST = dt.date(2021, 10, 1)
SCHEMA = "dim string, code string, sys_cd string, value string, start_dt date, end_dt date"


def on(day):
    return FIRST + dt.timedelta(days=day)


def plain_runs(rows, days):
    """Runs of days of one value per key, with the last day of ``days`` standing for an open end."""
    runs = []
    for key in {r[:3] for r in rows}:
        held = []
        for day in map(on, range(days)):
            valid = [r for r in rows if r[:3] == key and r[4] and r[4] <= day <= (r[5] or dt.date(9999, 12, 31))]
            held.append(max(((r[4], -(r[5] or dt.date(9999, 12, 31)).toordinal(), r[3] is not None, r[3] or "") for r in valid), default=None))
        start = 0
        for day in range(1, days + 1):
            if day == days or (held[day] and held[day][2:]) != (held[start] and held[start][2:]):
                if held[start]:
                    runs.append((*key, held[start][3] if held[start][2] else None, on(start), on(day - 1)))
                start = day
    return runs


def test_repair_equals_a_reading_day_by_day(spark):
    rng = random.Random(3)
    rows = [("d", rng.choice(["a", "b", None]), rng.choice(["x", None]), rng.choice(["R", "r", None]), on(rng.randint(0, 25)),
             rng.choice([None, on(rng.randint(0, 28)), on(rng.randint(0, 28))])) for _ in range(40)]
    rows += rows[:5] + [("d", "a", "x", "R", None, on(3))]
    repaired = versions.repair_versions(spark.createDataFrame(rows, SCHEMA))
    clipped = [(*r[:5], min(r[5], on(29))) for r in map(tuple, repaired.collect())]
    assert sorted(clipped, key=str) == sorted(plain_runs(rows, 30), key=str)
    assert spark_rows(versions.repair_versions(repaired)) == spark_rows(repaired)
    assert versions.repair_versions(repaired.limit(0)).count() == 0


def test_reconcile_reads_repaired_dictionaries(spark, sf001, tmp_path):
    paths = jobs.write_repaired_dictionaries(spark, sf001, str(tmp_path))
    repaired = T.TableLayout(sf001, own_options={name: {"path": path} for name, path in paths.items()})
    assert jobs.dimension_version_overlaps(spark, sf001).count() > 0
    assert jobs.dimension_version_overlaps(spark, repaired).count() == 0
    given = jobs.load_postings(spark, sf001).count()
    assert jobs.plan_for(spark, sf001).classified.count() > given
    assert jobs.plan_for(spark, repaired).classified.count() == given
    assert jobs.repaired_dictionaries(spark, repaired).where(F.col("start_dt") > F.col("end_dt")).count() == 0
