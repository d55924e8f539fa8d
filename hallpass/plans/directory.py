"""Account and roster jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import directory as d
from .common import output_folder, tables


def user_directory(spark: SparkSession, base: str) -> DataFrame:
    return d.user_directory(tables(spark, base).users)


def _profiles(t) -> DataFrame:
    return d.user_profiles(t.users, t.student_researchers, t.company_representatives, t.admins,
                           t.participates)


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return _profiles(tables(spark, base))


def user_projects(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return d.user_projects(t.users, t.participates)


def account_privileges(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return d.account_privileges(t.users, t.student_researchers, t.admins)


def lookup_users(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return d.lookup_users(t.requests, t.users)


def member_roster(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return d.member_roster(t.participates, t.users, t.projects, t.student_researchers, t.advisors)


def project_team_local(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return d.project_team_local(t.projects, t.participates, t.users, t.student_researchers)


def export_json(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the profiles as a JSON-lines folder (one document per line) and return them."""
    docs = d.export_json(_profiles(tables(spark, base)))
    folder = output_folder(spark, "export_json", out_dir)
    docs.select("json").write.mode("errorifexists").text(f"{folder}/profiles")
    return docs
