"""Physical-plan checks: built-in expressions only, pruned scans, few shuffles."""

import pytest

from patrolgrid.plans import enrichment, monitoring, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    enrichment.arrest_rate_by_station_season_daypart, enrichment.nearest_station_lonlat, reports.daily_counts,
    reports.revision_flip_report, monitoring.live_model_metrics, monitoring.roc_auc, monitoring.average_precision,
], ids=lambda j: j.__name__)
def test_no_python_udf(spark, small, job):
    plan = _plan(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_scan_is_pruned_and_join_free(spark, small):
    df = enrichment.arrest_rate_by_station_season_daypart(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("description" not in line and "block" not in line for line in scan)
