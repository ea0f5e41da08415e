"""The command line writes the same tables as the jobs."""

from __future__ import annotations

import os

from kessan import jobs
from kessan.__main__ import main


def test_cli_writes_the_job_results(spark, data_root, scratch):
    landing = os.path.join(data_root, "sf0.01")
    main(["risk-report", landing, scratch])
    main(["backtest", landing, scratch])
    written = spark.read.parquet(f"{scratch}/risk_report")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, jobs.risk_report(spark, landing).collect()))
    stats = spark.read.parquet(f"{scratch}/performance")
    assert sorted(map(tuple, stats.collect())) == sorted(map(tuple, jobs.performance_stats(spark, landing).collect()))
