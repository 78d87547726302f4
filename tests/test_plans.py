"""Physical plans: no row-at-a-time Python, filters reach the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from staylens.catalog import REPORTS


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = plan_text(REPORTS["daily_availability"](spark, tiny))
    assert "PushedFilters: [IsNotNull(available), EqualTo(available,t)]" in plan
    assert "ReadSchema: struct<listing_id:bigint,date:date,available:string>" in plan
    plan = plan_text(REPORTS["daily_mean_price"](spark, tiny))
    assert "EqualTo(accommodates,2)" in plan


@pytest.mark.parametrize("name", ["area_monthly_occupancy", "seasonal_price_index", "listing_availability_summary", "calendar_enrich"])
def test_days_are_shuffled_by_listing_before_copies_are_dropped(spark, tiny, name):
    """Else a task holds all distinct days of its piece of the calendar, and a compact file packs millions into one."""
    plan = REPORTS[name](spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(listing_id#\d+L, \d+\), REPARTITION_BY_COL", plan)
