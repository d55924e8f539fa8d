"""Jobs over the upstream registry: editions, sponsors, accounts, teams and the catalog built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry
from .common import output_folder, tables, write_and_reload


def list_sessions(spark: SparkSession, base: str) -> DataFrame:
    """All editions; of several entries for one, the newest counts."""
    newest = F.max_by(F.struct("start_date", "end_date"), "entry_id").alias("newest")
    sessions = registry.of_kind(tables(spark, base).up_entries, "session")
    return sessions.groupBy("session_id").agg(newest).select("session_id", "newest.*")


def latest_session(spark: SparkSession, base: str) -> DataFrame:
    """The editions with the greatest start date; ties are all kept."""
    sessions = list_sessions(spark, base)
    return sessions.where(F.col("start_date") == sessions.agg(F.max("start_date")).scalar())


def current_sponsors(spark: SparkSession, base: str) -> DataFrame:
    """Sponsors of the latest edition with the link of their logo, if it was uploaded."""
    entries = tables(spark, base).up_entries
    uploads = registry.of_kind(entries, "upload").select(F.col("entry_id").alias("upload_id"), F.col("link").alias("company_url"))
    sponsors = registry.of_kind(entries, "sponsor").where(F.col("session_id") == registry.latest_edition(entries))
    return (sponsors.join(uploads, F.col("logo_id") == F.col("upload_id"), "left")
            .select(F.col("entry_id").alias("sponsor_id"), F.col("title").alias("company_name"), "company_url"))


def projects_for_email(spark: SparkSession, base: str) -> DataFrame:
    """Per e-mail address, the projects of the latest edition that its accounts belong to."""
    t = tables(spark, base)
    return registry.projects_for_email(t.up_users, t.up_entries)


def clean_members(spark: SparkSession, base: str) -> DataFrame:
    """All upstream accounts with readable names and the conference's role names."""
    return registry.clean_members(tables(spark, base).up_users)


def project_team(spark: SparkSession, base: str) -> DataFrame:
    """Members of each local project in the latest edition."""
    t = tables(spark, base)
    return registry.project_team(t.projects, t.up_users, t.up_entries)


def sync_projects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the project catalog brought up to the latest edition."""
    t = tables(spark, base)
    folder = output_folder(spark, "sync_projects", out_dir)
    return write_and_reload(spark, registry.sync_projects(t.projects, t.up_entries), f"{folder}/projects")


def verify_project_claims(spark: SparkSession, base: str) -> DataFrame:
    """Whether each logged claim names only rooms of the claimant's projects."""
    t = tables(spark, base)
    return registry.verify_project_claims(t.requests, t.projects, t.up_users, t.up_entries)


def membership_audit(spark: SparkSession, base: str) -> DataFrame:
    """Memberships that only the registration or only the registry knows, and those in both."""
    t = tables(spark, base)
    return registry.membership_audit(t.participates, t.users, t.projects, t.up_users, t.up_entries)


def company_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Visits of each company's representatives to project rooms."""
    t = tables(spark, base)
    return registry.company_engagement(t.company_representatives, t.meethistory, t.up_entries)
