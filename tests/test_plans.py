"""Physical plans of expression jobs: no Python in the row path, no fact table gathered into
one partition, and only the needed columns read from Parquet."""

from __future__ import annotations

import pytest

from quarry.plans import  shows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(shows.show_rating_stats(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "scores" in line][0]
    assert "rated_at" not in scan
