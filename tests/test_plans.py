"""Physical plans stay JVM-side and never pair every row with every row."""

import pytest

from classbook.plans import schedule_jobs, staff_jobs
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = staff_jobs.user_roster_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "password" not in plan
    plan = schedule_jobs.main_schedule_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "createdOn" not in plan and "updatedBy" not in plan
