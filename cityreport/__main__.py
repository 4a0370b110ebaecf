"""Command line: run the city report against a source and write the report table.

    python -m cityreport daily    --source DIR --target DIR [--as-of TIME] [options]
    python -m cityreport replace  --source DIR --target DIR [--as-of TIME] [options]
    python -m cityreport catch-up --source DIR --target DIR [--as-of TIME] [options]
    python -m cityreport history  --source DIR --target DIR [--as-of TIME] [options]

``daily`` appends the run day's rows, ``replace`` rewrites only the run day,
``catch-up`` appends every day after the table's latest day, and ``history``
rewrites every day from the calendar start. TIME is a UTC ISO date-time;
without it the current time is used.
"""

from __future__ import annotations

import argparse
import datetime as dt

from cityreport.config import ReportConfig, RunClock
from cityreport.plans.report import city_daily_report, city_report_history
from cityreport.session import build_session
from cityreport.sources import report_store
from cityreport.sources.tables import Tables


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="cityreport", description=__doc__.split("\n")[0])
    p.add_argument("command", choices=["daily", "replace", "catch-up", "history"])
    p.add_argument("--source", required=True, help="folder of Parquet extracts or catalog:<db>")
    p.add_argument("--target", required=True, help="report table folder (Parquet, by day)")
    p.add_argument("--as-of", help="run time, UTC ISO date-time (default: now)")
    p.add_argument("--master", help="Spark master, when not set by spark-submit")
    p.add_argument("--gps-rule", choices=["as_written", "fresh"], default="as_written")
    p.add_argument("--cumulative", choices=["active_days", "carry_forward"], default="active_days")
    p.add_argument("--unrounded-shares", action="store_true", help="split takings by exact ride shares")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    clock = RunClock.of(as_of)
    config = ReportConfig(
        gps_rule=args.gps_rule,
        cumulative=args.cumulative,
        share_scale=None if args.unrounded_shares else 4,
    )
    spark = build_session(args.master)
    tables = Tables(spark, args.source)
    if args.command == "daily":
        report_store.append_report(city_daily_report(spark, tables, clock, config), args.target)
    elif args.command == "replace":
        report_store.replace_day(city_daily_report(spark, tables, clock, config), args.target)
    elif args.command == "catch-up":
        report_store.catch_up(spark, tables, args.target, clock, config)
    else:
        report_store.replace_day(city_report_history(spark, tables, clock, config), args.target)


if __name__ == "__main__":
    main()
