"""Shuffles over cleaned tables have enough parts for a task's share to stay small."""

from __future__ import annotations

from shoplake.jobs import analytics
from shoplake.session import LEAST_SHARES


def test_shuffles_of_cleaned_tables_have_many_parts(spark, sf0001):
    plan = analytics.referrer_device_mix(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and f", {LEAST_SHARES})" in plan
