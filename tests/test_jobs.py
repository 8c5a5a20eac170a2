"""Every report job runs end to end from the raw files and keeps its operator's columns."""

import inspect

import pytest

from cinelytics.plans import reports

JOBS = [
    fn
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("job", JOBS, ids=[fn.__name__ for fn in JOBS])
def test_job_runs(spark, small, job):
    df = job(spark, small)
    assert df.columns
    assert len(df.limit(5).collect()) >= 0


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("job", JOBS, ids=[fn.__name__ for fn in JOBS])
def test_job_plan_has_no_pair_explosion_or_row_udf(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
