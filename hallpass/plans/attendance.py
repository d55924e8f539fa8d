"""Attendance jobs over the domain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import local_timestamp
from ..operators import attendance as att
from ..operators import traffic
from .common import DEFAULT_AS_OF, output_folder, tables, write_and_reload


def _dim(t) -> DataFrame:
    return att.user_attendance_dim(t.users, t.student_researchers, t.company_representatives,
                                   t.advisors)


def _first_groups(t) -> DataFrame:
    return att.first_group_per_user(t.users, t.student_researchers, t.company_representatives,
                                    t.advisors)


def online_attendance(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per room join and student group of its user.

    The table of accounts is written first. A join splits the rows of a very active account over
    tasks only if nothing else in its stage depends on how they are dealt out, as an aggregation
    of the accounts would.
    """
    t = tables(spark, base)
    accounts = write_and_reload(spark, _dim(t), f"{output_folder(spark, 'online_attendance', out_dir)}/accounts")
    return att.online_attendance(t.meethistory, accounts)


def daily_attendees(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return att.daily_attendees(t.meethistory, _first_groups(t))


def in_person_attendance(spark: SparkSession, base: str) -> DataFrame:
    return att.in_person_attendance(tables(spark, base).inperson_users)


def attendance_union(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return att.attendance_union(att.daily_attendees(t.meethistory, _first_groups(t)),
                                att.in_person_attendance(t.inperson_users))


def attendance_stats(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Write the per-day report of the eighteen counters and return it; resStudGRAD uses as_of's year."""
    report = att.attendance_stats(attendance_union(spark, base), local_timestamp(as_of))
    return write_and_reload(spark, report, f"{output_folder(spark, 'attendance_stats', out_dir)}/report")


def compact_meethistory(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated join history partitioned by day and return it."""
    folder = output_folder(spark, "compact_meethistory", out_dir)
    clean = traffic.compact_meethistory(tables(spark, base).meethistory)
    out = write_and_reload(spark, clean, f"{folder}/meethistory", partition_by=["day"])
    return out.select("meethistoryid", "userid", "projectid", "jointime",
                      F.col("day").cast("date").alias("day"))


def approx_daily_unique_attendees(spark: SparkSession, base: str) -> DataFrame:
    return traffic.approx_daily_unique_attendees(tables(spark, base).meethistory)


def approx_top_rooms(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return traffic.approx_top_rooms(tables(spark, base).meethistory, k)


def slot_attendance(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.slot_attendance(t.schedule, t.meethistory)


def daily_room_summary(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.daily_room_summary(t.meethistory, t.schedule)


def hourly_join_load(spark: SparkSession, base: str) -> DataFrame:
    return traffic.hourly_join_load(tables(spark, base).meethistory)


def project_engagement(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.project_engagement(t.projects, t.participates, t.schedule, t.meethistory, t.users)


def attendee_activity(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.attendee_activity(t.meethistory, t.users)


def unique_attendees(spark: SparkSession, base: str) -> DataFrame:
    """Different people per day, recognised by e-mail address online and on site."""
    t = tables(spark, base)
    return att.unique_attendees(t.meethistory, t.users, t.inperson_users)
