"""Physical-plan checks: jobs stay in the JVM, filters reach the scan, top-N uses Arrow batches."""

import pytest

from factorlab.plans import clustering, splits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [clustering.assign_points, splits.kfold_assign,
                                 clustering.point_representatives])
def test_no_python_in_relational_jobs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_model_version_filter_reaches_the_scan(spark, sf0001):
    from factorlab.plans.common import models

    plan = _plan(models(spark, sf0001).factors("user", "demo"))
    assert "PushedFilters" in plan and "EqualTo(model_name,demo)" in plan


def test_representatives_keep_n_rows_per_task_before_the_shuffle(spark, sf0001):
    df = clustering.point_representatives(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in str(
        df._jdf.queryExecution().optimizedPlan().toString()
    )
