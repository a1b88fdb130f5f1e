"""Jobs over the current sell-out reduce it in as many partitions as the session sets."""

from __future__ import annotations

import pytest

from sellwise.plans import accounts, deliveries, reports, weekly


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (accounts, "same_store_growth"),
        (deliveries, "region_weekly_totals"),
        (reports, "sql_sales_report"),
        (weekly, "seasonal_forecast"),
        (weekly, "forecast_error_by_lead"),
        (weekly, "four_week_average"),
    ],
)
def test_partitions_are_not_merged(spark, small, monkeypatch, module, job):
    monkeypatch.setattr(module, "stored", lambda df, label: df, raising=False)
    plan = getattr(module, job)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
