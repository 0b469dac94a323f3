"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os

from gaugeflow.__main__ import jobs, main


def test_run_writes_the_result(spark, sf001, scratch):
    out = os.path.join(scratch, "monthly")
    assert main(["run", "monthly_levels", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
