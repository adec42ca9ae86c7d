"""Command line for the write jobs, for use with ``spark-submit``.

    spark-submit --py-files ledgerlink.zip ledgerlink/__main__.py COMMAND ...

    reconcile --tables PATH --date 2021-10-31 --ledger PATH --audit PATH
    backfill  --tables PATH --ledger PATH --audit PATH [--first D] [--last D]
    check     --tables PATH --date D [--max CHECK=N ...]
    stream    --tables PATH --work PATH [--once]

The session comes from the launcher (``SparkSession.builder.getOrCreate()``); on a
cluster set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlink import jobs
from ledgerlink.plans import backfill
from ledgerlink.plans.reconcile import Policy
from ledgerlink.session import RECOMMENDED_CONF


def _policy(args) -> Policy:
    return Policy(text_mode="like" if args.like else "contains", use_pass3=not args.without_pass3)


def _thresholds(items: list[str]) -> dict[str, int]:
    out = {}
    for item in items:
        name, _, limit = item.partition("=")
        out[name] = int(limit)
    return out


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerlink", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def common(cmd, dated=True):
        cmd.add_argument("--tables", required=True, help="folder holding the four input datasets")
        if dated:
            cmd.add_argument("--date", required=True, help="load date, YYYY-MM-DD")
        return cmd

    for name in ("reconcile", "backfill"):
        cmd = common(sub.add_parser(name), dated=name == "reconcile")
        cmd.add_argument("--ledger", required=True)
        cmd.add_argument("--audit", required=True)
        cmd.add_argument("--like", action="store_true", help="LIKE location test in pass 1")
        cmd.add_argument("--without-pass3", action="store_true", help="turn the account-only pass off")
    b = sub.choices["backfill"]
    b.add_argument("--first")
    b.add_argument("--last")
    b.add_argument("--dates-per-job", type=int, default=1)
    b.add_argument("--rerun", action="store_true", help="replace dates already committed")
    c = common(sub.add_parser("check"))
    c.add_argument("--max", action="append", default=[], metavar="CHECK=N",
                   help="fail when CHECK counts more than N offending rows")
    s = common(sub.add_parser("stream"), dated=False)
    s.add_argument("--work", required=True, help="shared folder for staging, checkpoint, ledger and audit")
    s.add_argument("--once", action="store_true", help="process what is available, then close all dates")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    builder = (SparkSession.builder.appName(f"ledgerlink-{args.command}")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.command == "reconcile":
        backfill.run_reconcile(spark, args.tables, args.date, args.ledger, args.audit, _policy(args))
    elif args.command == "backfill":
        done = backfill.run_backfill(spark, args.tables, args.ledger, args.audit, args.first, args.last,
                                     _policy(args), args.dates_per_job, args.rerun)
        print(f"committed {len(done)} load dates")
    elif args.command == "check":
        jobs.input_quality_report(spark, args.tables, args.date, _thresholds(args.max)).show(truncate=False)
    elif args.command == "stream":
        from ledgerlink.streaming.reconcile import StreamReconciler
        rec = StreamReconciler(spark, args.tables, args.work)
        if args.once:
            rec.run_to_end()
        else:
            rec.start(available_now=False).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
