"""Physical plans: no Python in batch queries, no cartesian or nested-loop joins, pushed-down scans."""

from __future__ import annotations

import os

import pytest
from test_sql_statements import CASES

from orderlake.plans import feed_jobs, selection_jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]
EXTRA = [feed_jobs.approx_monthly_distinct_orders, selection_jobs.approx_selection_kpis]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [job for job, _ in CASES] + EXTRA, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm_without_pair_joins(spark, data_root, job):
    plan = executed_plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_feed_scan_reads_only_needed_columns(spark, data_root):
    df = feed_jobs.check_dates(spark, os.path.join(data_root, "sf0.001"))
    plan = executed_plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("ingested_at" not in line and "profit" not in line for line in scan)
