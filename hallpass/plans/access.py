"""Access-audit jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import access
from .common import tables


def access_audit(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return access.access_audit(t.requests, t.admins)


def session_intervals(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return access.session_intervals(t.requests, t.admins)


def hourly_live_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Signed-in sessions per local hour (from the reconstructed login sessions)."""
    t = tables(spark, base)
    return access.hourly_live_sessions(access.session_intervals(t.requests, t.admins))


def route_health(spark: SparkSession, base: str) -> DataFrame:
    """Per day and route: traffic, access outcomes and invalid request bodies."""
    from ..operators.schedule import invalid_changes
    from ..operators.validation import validate_registrations, validate_requests
    t = tables(spark, base)
    reasons = (validate_requests(t.requests).select("seq", "reason")
               .unionByName(validate_registrations(t.requests).select("seq", "reason"))
               .unionByName(invalid_changes(t.requests)))
    return access.route_health(access.label_requests(t.requests, t.admins), reasons)
