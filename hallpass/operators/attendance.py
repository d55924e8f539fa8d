"""Attendance: online room joins and walk-in check-ins, per local day.

Plan shape of the daily report: the join feed is first reduced to one row per
(day, user) by a partial (map-side) aggregate, so the shared front-desk account and
the hot rooms never reach a later join with more than one row per day; only then is
it joined to the per-user dimension (role, gender, student group, fan-out weight),
unioned with the grouped walk-ins and summed per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import grad_year
from ..functions.text import person

STUDENT = "Student Researcher"
ADVISOR = "Advisor"
COMPANY = "Company Representative"

# Department counters of the report and the department each one tests for.
DEPARTMENT_COUNTERS = (
    ("resStudICOM", "Computer Engineering"),
    ("resStudINSO", "Software Engineering"),
    ("resStudCIIC", "Computer Science"),
    ("resStudINEL", "Electrical Engineering"),
    ("resStudINME", "Mechanical Engineering"),
    ("resStudOther", "Other"),
)

# Output order of the eighteen counters.
COUNTER_COLUMNS = (
    "maxParticipants", "researchStudParticipants", "professorParticipants",
    "companyRepParticipants", "generalParticipants", "totalMen", "totalWomen",
    "totalNotDisclosed", "resStudICOM", "resStudINEL", "resStudINSO", "resStudINME",
    "resStudCIIC", "resStudOther", "totalResStudMen", "totalResStudWomen",
    "totalResStudNotDisclosed", "resStudGRAD",
)

ONLINE_COLUMNS = ("meethistoryid", "userid", "jointime", "user_role", "gender", "department",
                  "grad_date", "n")


def _role_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("userid").agg(F.count(F.lit(1)).alias(name))


def student_groups(student_researchers: DataFrame) -> DataFrame:
    """One row per (userid, department, grad_date) with its row count; NULLs group together."""
    return (student_researchers.groupBy("userid", "department", "grad_date")
            .agg(F.count(F.lit(1)).alias("group_rows")))


def user_attendance_dim(users: DataFrame, student_researchers: DataFrame,
                        company_representatives: DataFrame, advisors: DataFrame) -> DataFrame:
    """Per user and student group: role, gender, department, grad_date and weight n.

    n = rows in the student group (1 if none) x company rows (at least 1) x advisor
    rows (at least 1). Every role table is aggregated to one row per user (or per
    group) before it is joined, so the joins are one-to-one or one-to-few.
    """
    base = users.select("userid", "user_role", "gender")
    dim = (base.join(student_groups(student_researchers), "userid", "left")
           .join(_role_counts(company_representatives, "company_rows"), "userid", "left")
           .join(_role_counts(advisors, "advisor_rows"), "userid", "left"))
    n = (F.coalesce(F.col("group_rows"), F.lit(1))
         * F.greatest(F.coalesce(F.col("company_rows"), F.lit(0)), F.lit(1))
         * F.greatest(F.coalesce(F.col("advisor_rows"), F.lit(0)), F.lit(1)))
    return dim.select("userid", "user_role", "gender", "department", "grad_date",
                      n.cast("bigint").alias("n"))


def _nulls_last_key(*cols: str) -> Column:
    """A struct that orders ascending with NULLs last, column by column."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def first_group_per_user(users: DataFrame, student_researchers: DataFrame,
                         company_representatives: DataFrame, advisors: DataFrame) -> DataFrame:
    """Per user, the dimension row that sorts first by department, then grad_date
    (ascending, NULLs last), with that row's weight.

    The pick runs over the student groups only (one small group list per student);
    every other user has exactly one dimension row.
    """
    groups = student_groups(student_researchers)
    first = (groups.groupBy("userid")
             .agg(F.min(F.struct(_nulls_last_key("department", "grad_date").alias("k"),
                                 "department", "grad_date", "group_rows")).alias("g"))
             .select("userid", "g.department", "g.grad_date", "g.group_rows"))
    dim = (users.select("userid", "user_role", "gender")
           .join(first, "userid", "left")
           .join(_role_counts(company_representatives, "company_rows"), "userid", "left")
           .join(_role_counts(advisors, "advisor_rows"), "userid", "left"))
    n = (F.coalesce(F.col("group_rows"), F.lit(1))
         * F.greatest(F.coalesce(F.col("company_rows"), F.lit(0)), F.lit(1))
         * F.greatest(F.coalesce(F.col("advisor_rows"), F.lit(0)), F.lit(1)))
    return dim.select("userid", "user_role", "gender", "department", "grad_date",
                      n.cast("bigint").alias("n"))


def online_attendance(meethistory: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per distinct join of a known user and per student group of that user.

    ``dim`` should be a stored table: adaptive execution then splits the rows of a very active
    account in the join.
    """
    joins = meethistory.select("meethistoryid", "userid", "jointime").dropDuplicates(["meethistoryid"])
    return joins.join(dim, "userid").select(*ONLINE_COLUMNS)


def first_join_per_day(meethistory: DataFrame) -> DataFrame:
    """Each user's first join of each local day, by jointime then meethistoryid.

    A plain aggregate: partial aggregation collapses a heavy user's joins before
    the shuffle, and delivered-twice rows are identical so they cannot change it.
    """
    first = (meethistory
             .groupBy(F.to_date("jointime").alias("day"), "userid")
             .agg(F.min(F.struct("jointime", "meethistoryid")).alias("f")))
    return first.select("day", "userid", "f.meethistoryid", "f.jointime")


def daily_attendees(meethistory: DataFrame, first_groups: DataFrame) -> DataFrame:
    """One online attendance row per (day, user): the first by jointime, meethistoryid,
    department, grad_date (ascending, NULLs last), with its weight.

    ``first_groups`` is ``first_group_per_user`` of the user and role tables.
    """
    return (first_join_per_day(meethistory)
            .join(first_groups, "userid")
            .select("day", "userid", "meethistoryid", "jointime", "user_role", "gender",
                    "department", "grad_date", "n"))


def in_person_attendance(inperson_users: DataFrame) -> DataFrame:
    """Check-in counts per exact (role, major, department, gender, grad_date, live_date)."""
    keys = ["user_role", "major", "department", "gender", "grad_date", "live_date"]
    return inperson_users.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


UNION_COLUMNS = ("channel", "day", "userid", "user_role", "gender", "department", "major",
                 "grad_date", "n")


def attendance_union(daily: DataFrame, in_person: DataFrame) -> DataFrame:
    """Weighted bag union of the online attendees and the walk-in groups."""
    online = daily.select(F.lit("online").alias("channel"), "day", "userid", "user_role",
                          "gender", "department", F.lit(None).cast("string").alias("major"),
                          "grad_date", "n")
    walk_in = in_person.select(F.lit("in_person").alias("channel"),
                               F.col("live_date").alias("day"),
                               F.lit(None).cast("bigint").alias("userid"), "user_role", "gender",
                               "department", "major", "grad_date", "n")
    return online.unionByName(walk_in)


def counter_columns(as_of_year: Column) -> list[Column]:
    """The eighteen weighted counters as aggregate expressions over union rows."""
    n = F.col("n")
    role, gender = F.col("user_role"), F.col("gender")
    student = F.coalesce(role == STUDENT, F.lit(False))

    def total(cond: Column | None, weight: Column = n) -> Column:
        value = weight if cond is None else F.when(F.coalesce(cond, F.lit(False)), weight).otherwise(0)
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    out = {
        "maxParticipants": total(None),
        "researchStudParticipants": total(student),
        "professorParticipants": total(role == ADVISOR),
        "companyRepParticipants": total(role == COMPANY),
        "generalParticipants": total(~F.coalesce(role.isin(STUDENT, ADVISOR, COMPANY), F.lit(False))),
        "totalMen": total(gender == "male"),
        "totalWomen": total(gender == "female"),
        "totalNotDisclosed": total(gender == "other"),
        "totalResStudMen": total(student & (gender == "male")),
        "totalResStudWomen": total(student & (gender == "female")),
        "totalResStudNotDisclosed": total(student & (gender == "other")),
        "resStudGRAD": total(student & (grad_year(F.col("grad_date")) == as_of_year)),
    }
    for name, department in DEPARTMENT_COUNTERS:
        hits = (F.when(F.coalesce(F.col("department") == department, F.lit(False)), n).otherwise(0)
                + F.when(F.coalesce(F.col("major") == department, F.lit(False)), n).otherwise(0))
        out[name] = F.coalesce(F.sum(F.when(student, hits).otherwise(0)), F.lit(0)).cast("bigint")
    return [out[name].alias(name) for name in COUNTER_COLUMNS]


def attendance_stats(union: DataFrame, as_of: Column) -> DataFrame:
    """One row per day with a union row: the eighteen weighted counters."""
    return union.groupBy("day").agg(*counter_columns(F.year(as_of)))


def unique_attendees(meethistory: DataFrame, users: DataFrame, inperson_users: DataFrame) -> DataFrame:
    """Per day, people who attended online, on site or both; an e-mail address names a person.

    Online users without an address count by their userid. Check-ins without one are only counted.
    """
    joins = (meethistory.select(F.to_date("jointime").alias("day"), "userid").distinct()
             .join(users.select("userid", person(F.col("email")).alias("person")), "userid", "left"))
    online = joins.select("day", "person", F.when(F.col("person").isNull(), F.col("userid")).alias("own"),
                          F.lit(True).alias("online"), F.lit(False).alias("on_site"), F.lit(0).alias("blank"))
    named = F.col("person").isNotNull()
    on_site = inperson_users.select(F.col("live_date").alias("day"), person(F.col("email")).alias("person")).select(
        "day", "person", F.lit(None).cast("bigint").alias("own"), F.lit(False).alias("online"), named.alias("on_site"),
        (~named).cast("int").alias("blank"))
    people = (online.unionByName(on_site).filter(F.col("day").isNotNull()).groupBy("day", "person", "own")
              .agg(F.bool_or("online").alias("online"), F.bool_or("on_site").alias("on_site"), F.sum("blank").alias("blank")))
    online, on_site = F.col("online"), F.col("on_site")
    return people.groupBy("day").agg(
        F.count_if(online | on_site).alias("people"), F.count_if(online & ~on_site).alias("online_only"),
        F.count_if(on_site & ~online).alias("on_site_only"), F.count_if(online & on_site).alias("both_channels"),
        F.sum("blank").alias("unidentified"))
