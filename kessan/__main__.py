"""Command line: the risk report, the live screen and the historical study as Parquet tables, and loading.

    python -m kessan risk-report  LANDING OUT [--as-of 2025-12-31] [--days 730]
    python -m kessan live-screen  LANDING OUT [--as-of 2025-09-30] [--top 30]
    python -m kessan backtest     LANDING OUT [--first-year 2016] [--last-year 2024]
    python -m kessan load         DOWNLOADS LANDING

LANDING is the folder of landed tables; OUT a folder that receives one Parquet
table per result; DOWNLOADS a folder of raw files (see kessan.sources.downloads),
of which those not loaded yet are added to the landed tables. The Spark session comes from the environment
(spark-submit or a local default), and stage tables go to its shared
warehouse folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kessan import config
from kessan.operators import portfolio as pf
from kessan.plans.pipeline import Pipeline, history_periods
from kessan.sources.downloads import load_downloads


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m kessan", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("risk-report", help="one governance and accounting risk row per company")
    r.add_argument("--as-of", type=_date, default=dt.date(2025, 12, 31))
    r.add_argument("--days", type=int, default=config.RISK_WINDOW_DAYS)
    live = sub.add_parser("live-screen", help="the top companies of one date from a year of filings and quotes")
    live.add_argument("--as-of", type=_date, default=dt.date(2025, 9, 30))
    live.add_argument("--top", type=int, default=30)
    b = sub.add_parser("backtest", help="yearly rebalanced top-N returns and their statistics")
    b.add_argument("--first-year", type=int, default=config.HISTORY_FIRST_YEAR)
    b.add_argument("--last-year", type=int, default=config.HISTORY_LAST_YEAR)
    load = sub.add_parser("load", help="add raw downloads to the landed tables")
    load.add_argument("downloads", help="folder of raw files")
    load.add_argument("landing", help="folder of landed tables")
    for s in (r, live, b):
        s.add_argument("landing", help="folder of landed tables")
        s.add_argument("out", help="folder that receives the result tables")
    return p


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName("kessan").getOrCreate()
    if args.command == "load":
        load_downloads(spark, args.downloads.rstrip("/"), args.landing.rstrip("/"))
        return
    pipe = Pipeline.of(spark, args.landing)
    out = args.out.rstrip("/")
    if args.command == "risk-report":
        pipe.risk_report(args.as_of, args.days).write.mode("overwrite").parquet(f"{out}/risk_report")
        pipe.news_verdicts(args.as_of).write.mode("overwrite").parquet(f"{out}/news_verdicts")
        pipe.unusable_filings().write.mode("overwrite").parquet(f"{out}/unusable_filings")
    elif args.command == "live-screen":
        pipe.live_screen(args.as_of, args.top).write.mode("overwrite").parquet(f"{out}/live_picks")
    else:
        periods = history_periods(args.first_year, args.last_year)
        yearly = pipe.annual_returns(periods)
        pipe.period_screen(periods).write.mode("overwrite").partitionBy("as_of").parquet(f"{out}/picks")
        yearly.write.mode("overwrite").parquet(f"{out}/yearly_returns")
        pf.performance_stats(yearly).write.mode("overwrite").parquet(f"{out}/performance")
        pf.trailing_cumulative_returns(yearly).write.mode("overwrite").parquet(f"{out}/trailing_returns")


if __name__ == "__main__":
    main()
