"""Attendance counters on small hand-built tables, and the report's laws on real tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hallpass.functions.dates import grad_year
from hallpass.operators import attendance as att
from hallpass.plans import attendance as plan
from hallpass.sources.schemas import SCHEMAS

TS = dt.datetime


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_department_and_major_both_count(spark):
    users = _df(spark, "users", [(1, "Ana", "Ruiz", "a@x.edu", "h", "Student Researcher", "female", True)])
    students = _df(spark, "student_researchers", [(10, 1, "Physics", "2026-05-15", False, None)])
    empty_cr = _df(spark, "company_representatives", [])
    empty_adv = _df(spark, "advisors", [])
    joins = _df(spark, "meethistory", [(100, 1, 5, TS(2026, 4, 15, 9, 0)),
                                       (101, 1, 6, TS(2026, 4, 15, 10, 0))])
    walk_ins = _df(spark, "inperson_users", [
        (1, "Bo", "Li", "", "male", "Student Researcher", "Computer Science", "2027",
         "Computer Science", None, dt.date(2026, 4, 15))])
    first = att.first_group_per_user(users, students, empty_cr, empty_adv)
    union = att.attendance_union(att.daily_attendees(joins, first), att.in_person_attendance(walk_ins))
    row = att.attendance_stats(union, F.lit("2026-04-15 12:00:00").cast("timestamp_ntz")).collect()[0]
    assert row.maxParticipants == 2
    assert row.researchStudParticipants == 2
    assert row.resStudCIIC == 2
    assert row.resStudOther == 0
    assert row.totalMen == 1 and row.totalWomen == 1
    assert row.resStudGRAD == 1


def test_fan_out_weight_and_first_join_of_day(spark):
    users = _df(spark, "users", [(1, "A", "B", "a@x.edu", "h", "Advisor", "male", True)])
    students = _df(spark, "student_researchers", [])
    cr = _df(spark, "company_representatives", [(1, 1, "Acme"), (2, 1, "Acme")])
    adv = _df(spark, "advisors", [(7, 1, None), (8, 1, None)])
    joins = _df(spark, "meethistory", [(5, 1, None, TS(2026, 4, 14, 8, 0)),
                                       (3, 1, 2, TS(2026, 4, 14, 8, 0)),
                                       (3, 1, 2, TS(2026, 4, 14, 8, 0)),
                                       (9, 2, 2, TS(2026, 4, 14, 7, 0))])
    dim = att.user_attendance_dim(users, students, cr, adv)
    daily = att.daily_attendees(joins, att.first_group_per_user(users, students, cr, adv)).collect()
    assert len(daily) == 1
    assert daily[0].meethistoryid == 3 and daily[0].n == 4
    online = att.online_attendance(joins, dim).collect()
    assert sorted(r.meethistoryid for r in online) == [3, 5]


def test_grad_year_formats(spark):
    rows = [("2026-05-15", 2026), ("05-15-26", 2026), ("05/15/2027", 2027), ("2028", 2028),
            ("TBD", None), ("", None), (None, None), ("n/a", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "g string")
    got = [r[0] for r in df.select(grad_year(F.col("g"))).collect()]
    assert got == [r[1] for r in rows]


def test_role_counters_sum_to_total(spark, mid_dir):
    report = plan.attendance_stats(spark, mid_dir)
    bad = report.filter(F.col("researchStudParticipants") + F.col("professorParticipants")
                        + F.col("companyRepParticipants") + F.col("generalParticipants")
                        != F.col("maxParticipants"))
    assert report.count() > 0
    assert bad.count() == 0


def test_walk_in_groups_sum_to_rows(spark, mid_dir):
    groups = plan.in_person_attendance(spark, mid_dir)
    total = groups.agg(F.sum("n")).collect()[0][0]
    assert total == spark.read.parquet(f"{mid_dir}/inperson_users.parquet").count()


def test_compaction_is_idempotent(spark, small_dir, tmp_path):
    from hallpass.operators.traffic import compact_meethistory
    once = plan.compact_meethistory(spark, small_dir, out_dir=str(tmp_path / "a"))
    twice = compact_meethistory(once.drop("day"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    raw = spark.read.parquet(f"{small_dir}/meethistory.parquet")
    assert once.count() == raw.select("meethistoryid").distinct().count()


def test_distinct_counts_meet_their_bounds(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/meethistory.parquet")
    exact = (raw.groupBy(F.to_date("jointime").alias("day"), "projectid")
             .agg(F.countDistinct("userid").alias("exact")))
    approx = plan.approx_daily_unique_attendees(spark, mid_dir)
    joined = approx.join(exact, approx["day"].eqNullSafe(exact["day"])
                         & approx["projectid"].eqNullSafe(exact["projectid"]))
    assert joined.count() == exact.count() == approx.count()
    assert joined.filter(F.abs(F.col("approx_users") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    top = plan.approx_top_rooms(spark, mid_dir).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    rooms = (raw.filter("projectid is not null").groupBy("projectid")
             .agg(F.countDistinct("userid").alias("v")).orderBy(F.desc("v")).collect())
    v20 = rooms[min(19, len(rooms) - 1)].v
    truth = {r.projectid: r.v for r in rooms}
    for r in top:
        assert abs(r.approx_visitors - truth[r.projectid]) <= 0.02 * truth[r.projectid]
        assert truth[r.projectid] >= 0.96 * v20
