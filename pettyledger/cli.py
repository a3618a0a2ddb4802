"""Command-line entry point for the stored-output jobs.

    spark-submit --py-files pettyledger.zip -m pettyledger reconcile --tables /data/pc --out /data/out/recon
    python -m pettyledger overview --tables /data/pc --out /data/out/ov --years 2025 --months March July

Each job reads ``<tables>/<name>.parquet`` and writes under ``--out``, which must not exist.
The session comes from ``spark-submit`` (or a local session when run with plain ``python``).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from pettyledger.session import build_session
    return build_session("local[*]")


def _scope(args):
    from pettyledger.operators.scope import Scope
    return Scope(years=tuple(args.years or ()), months=tuple(args.months or ()), accounts=tuple(args.accounts or ()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pettyledger", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, text in [("reconcile", "reconcile the purchase register against the portal statement"),
                       ("reconcile-total", "reconcile a total-tax register against the portal statement"),
                       ("reconcile-workbooks", "decode a folder of XLSX workbooks and reconcile them"),
                       ("import", "validate upload batches and upsert them into the ledger"),
                       ("append", "append registered vouchers from accepted upload batches"),
                       ("replay-edits", "apply review sessions to the ledger"),
                       ("overview", "per-account and overall balances with statement and summaries"),
                       ("store", "store the cash book partitioned by year"),
                       ("snapshot", "copy the ledger and both masters under a timestamp label")]:
        job = jobs.add_parser(name, help=text)
        job.add_argument("--tables", required=True, help="folder of <table>.parquet (workbooks for reconcile-workbooks)")
        job.add_argument("--out", required=True, help="new output folder")
        if name == "overview":
            job.add_argument("--years", type=int, nargs="*")
            job.add_argument("--months", nargs="*")
            job.add_argument("--accounts", nargs="*")
    args = parser.parse_args(argv)
    spark = _session()

    from pettyledger.plans import edits, imports, ledger, reconciliation, workbooks
    if args.job == "reconcile":
        _, counts = reconciliation.run_reconciliation(spark, args.tables, args.out)
        report = counts.first().asDict()
    elif args.job == "reconcile-total":
        _, counts = reconciliation.run_total_mode(spark, args.tables, args.out)
        report = counts.first().asDict()
    elif args.job == "reconcile-workbooks":
        stored = workbooks.reconcile_workbook_folder(spark, args.tables, args.out)
        report = {r["status"]: r["count"] for r in stored.groupBy("status").count().collect()}
    elif args.job == "import":
        report = {"rows_after": imports.run_import(spark, args.tables, args.out).count()}
    elif args.job == "append":
        report = {"appended": imports.run_append(spark, args.tables, args.out).count()}
    elif args.job == "replay-edits":
        report = {"rows_after": edits.run_replay(spark, args.tables, args.out).count()}
    elif args.job == "overview":
        report = {"accounts": ledger.overview(spark, args.tables, _scope(args), args.out).count() - 1}
    elif args.job == "store":
        report = {"rows": ledger.write_book(spark, args.tables, args.out).count()}
    else:
        report = {r.table_name: r.row_count for r in ledger.snapshot(spark, args.tables, args.out).collect()}
    print(json.dumps({"job": args.job, "out": args.out, **report}, default=str))


if __name__ == "__main__":
    main()
