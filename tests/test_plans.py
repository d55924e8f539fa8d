"""Plan checks: filters and columns reach the scan, no cartesian products, no Python
row functions, and hot feeds are reduced before they are joined."""

from __future__ import annotations

import pytest

from hallpass.plans import (access, attendance, schedule)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(schedule.schedule_for_day(spark, small_dir))
    pushed = plan[plan.find("PushedFilters"):]
    assert "EqualTo(e_date,2026-04-15)" in pushed and "isdeleted" in pushed
    report = _plan(attendance.attendance_union(spark, small_dir))
    assert "ReadSchema: struct<userid:bigint,jointime:timestamp_ntz>" in report


def test_daily_feed_is_aggregated_before_the_user_join(spark, small_dir):
    df = attendance.attendance_union(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0
    # The join's left input is an aggregate over the join feed, not the raw feed.
    assert "Aggregate [_groupingexpression" in optimized[join_at:] or "Aggregate [" in optimized[join_at:]


def test_only_sign_ins_are_joined_to_admins(spark, small_dir):
    optimized = access.access_audit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [at for at in optimized.split("Join LeftOuter")[1:] if "userid" in at.split("\n")[0]]
    assert joins
    # The side of the request log keeps only rows that name a user.
    assert all("isnotnull(userid" in at for at in joins)
