"""Command line: run the daily refresh or one report over a store.

    python -m wattweek refresh <store> <landing> <out> [--master local[8]]
    python -m wattweek report <name> <store> <out> [--master local[8]]

``refresh`` syncs the landed ``activity_feed`` and ``stream_payloads`` tables
from ``<landing>`` into the store and rebuilds the saved reports under
``<out>``. ``report`` runs one job of :mod:`wattweek.plans.jobs` (for example
``weekly_distributions``) and writes its rows as Parquet to ``<out>``.
"""

from __future__ import annotations

import argparse

from wattweek.plans import jobs, stages, tables
from wattweek.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wattweek")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="sync new activities, then rebuild reports")
    refresh.add_argument("store")
    refresh.add_argument("landing")
    refresh.add_argument("out")
    report = sub.add_parser("report", help="run one report job and save its rows")
    report.add_argument("name")
    report.add_argument("store")
    report.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session("wattweek", master=args.master)
    if args.command == "refresh":
        result = stages.daily_refresh(
            spark,
            args.store,
            tables.feed(spark, args.landing),
            tables.payloads(spark, args.landing),
            args.out,
        )
        result.show(truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        job(spark, args.store).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
