"""Accounts and rosters: directory, profiles, project lists, sign-in data, team rosters.

Every per-user detail table (student rows, company rows, admin rows, memberships) is
aggregated to one row per user before it meets ``users``, so the joins are one-to-one
and no user's rows fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.text import full_name

DIRECTORY_COLUMNS = ("userid", "first_name", "last_name", "email", "user_role", "gender",
                     "verifiedemail")
FORGOT_PASSWORD_ROUTE = "/api/auth/forgot-pass"


def user_directory(users: DataFrame) -> DataFrame:
    """All accounts; the password column never leaves this job."""
    return users.select(*DIRECTORY_COLUMNS)


def project_lists(participates: DataFrame) -> DataFrame:
    """Ascending distinct project ids per user."""
    return (participates.filter(F.col("projectid").isNotNull())
            .groupBy("userid").agg(F.sort_array(F.collect_set("projectid")).alias("project_ids")))


def user_profiles(users: DataFrame, student_researchers: DataFrame,
                  company_representatives: DataFrame, admins: DataFrame,
                  participates: DataFrame) -> DataFrame:
    student = (student_researchers.groupBy("userid")
               .agg(F.min_by(F.struct("department", "grad_date", "ispm"), "studentid").alias("s")))
    company = (company_representatives.groupBy("userid")
               .agg(F.min_by("company_name", "representativeid").alias("company_name")))
    admin = admins.groupBy("userid").agg(F.min("adminid").alias("adminid"))
    return (users.join(student, "userid", "left").join(company, "userid", "left")
            .join(admin, "userid", "left").join(project_lists(participates), "userid", "left")
            .select("userid", "first_name", "last_name", "email", "user_role", "gender",
                    "verifiedemail", F.col("s.department").alias("department"),
                    F.col("s.grad_date").alias("grad_date"), F.col("s.ispm").alias("ispm"),
                    "company_name", "adminid", "project_ids"))


def user_projects(users: DataFrame, participates: DataFrame) -> DataFrame:
    return (users.join(project_lists(participates), "userid", "left")
            .select("userid", "user_role", "first_name", "last_name", "project_ids"))


def account_privileges(users: DataFrame, student_researchers: DataFrame,
                       admins: DataFrame) -> DataFrame:
    """Per account with an e-mail: role, project-manager flag and smallest admin id."""
    pm = student_researchers.groupBy("userid").agg(F.bool_or("ispm").alias("ispm"))
    admin = admins.groupBy("userid").agg(F.min("adminid").alias("adminid"))
    return (users.filter(F.col("email").isNotNull())
            .join(pm, "userid", "left").join(admin, "userid", "left")
            .select("email", "userid", "user_role", "ispm", "adminid"))


def lookup_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve password-reset requests: the named account and whether the e-mail is its own."""
    v = F.col("v")
    asks = (requests.filter(F.col("route") == FORGOT_PASSWORD_ROUTE).dropDuplicates(["seq"])
            .withColumn("v", B.parse("body")).filter(B.is_object(v))
            .select("seq", B.json_whole_number(v, "user_id").alias("user_id"),
                    B.string(v, "email").alias("email")))
    by_id = users.select(F.col("userid").alias("user_id"),
                         full_name(F.col("first_name"), F.col("last_name")).alias("name"),
                         F.col("email").alias("user_email"))
    by_email = (users.filter(F.col("email").isNotNull()).groupBy("email")
                .agg(F.min("userid").alias("id_by_email")))
    return (asks.join(by_id, "user_id", "left").join(by_email, "email", "left")
            .select("seq", "user_id", "email", "name", "user_email",
                    F.coalesce(F.col("user_email") == F.col("email"), F.lit(False)).alias("email_matches"),
                    "id_by_email"))


def member_roster(participates: DataFrame, users: DataFrame, projects: DataFrame,
                  student_researchers: DataFrame, advisors: DataFrame) -> DataFrame:
    """Distinct (member, project, name, role, title, student flag, advisor flag)."""
    student_flags = student_researchers.select("userid", F.col("validatedmember").alias("student_validated")).distinct()
    advisor_flags = advisors.select("userid", F.col("validatedmember").alias("advisor_validated")).distinct()
    return (participates.join(users, "userid").join(projects, "projectid")
            .join(student_flags, "userid", "left").join(advisor_flags, "userid", "left")
            .select("userid", "projectid", "first_name", "last_name", "user_role", "project_title",
                    "student_validated", "advisor_validated")
            .distinct())


def project_team_local(projects: DataFrame, participates: DataFrame, users: DataFrame,
                       student_researchers: DataFrame) -> DataFrame:
    students = student_researchers.select("userid", "ispm", "grad_date")
    return (projects.join(participates, "projectid").join(users, "userid")
            .join(students, "userid", "left")
            .select("projectid", "project_title", "project_abstract", "userid", "first_name",
                    "last_name", "user_role", "ispm", "grad_date"))


def export_json(profiles: DataFrame) -> DataFrame:
    """Each profile as a JSON object of its non-NULL columns, in column order."""
    cols = [c for c in profiles.columns]
    return profiles.select("userid", F.to_json(F.struct(*cols), {"ignoreNullFields": "true"}).alias("json"))
