"""Ingest jobs: they write the next tables (and rejects) to a new run folder and
return the job's result table read back from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ing
from ..operators.access import label_requests
from ..sources.changes import ChangedTable
from ..sources.tables import load_tables as _load_tables
from .common import output_folder, tables, write_and_reload, write_parquet


def load_tables(spark: SparkSession, base: str) -> DataFrame:
    """Row counts, schema check and NULL keys of every domain table."""
    return _load_tables(spark, base)


def _added(t) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Next users table, rejects, added accounts, and the cached registrations to release."""
    regs = ing.registrations(t.requests).persist()
    return (*ing.register_users(t.users, regs), regs)


def register_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, base)
    nxt, rejects, _, regs = _added(t)
    folder = output_folder(spark, "register_users", out_dir)
    out = write_and_reload(spark, nxt, f"{folder}/users")
    write_parquet(rejects, f"{folder}/rejects")
    regs.unpersist()
    return out


def register_role_details(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, base)
    _, _, added, regs = _added(t)
    folder = output_folder(spark, "register_role_details", out_dir)
    details = write_and_reload(spark, ing.register_role_details(
        added, t.student_researchers, t.advisors, t.company_representatives),
        f"{folder}/new_role_rows")
    regs.unpersist()
    for _, table, _ in ing.ROLE_TABLES:
        write_parquet(ing.role_table_rows(details, table, t[table]), f"{folder}/{table}")
    return details


def link_projects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, base)
    _, _, added, regs = _added(t)
    nxt, rejects = ing.link_projects(added, t.projects, t.participates)
    folder = output_folder(spark, "link_projects", out_dir)
    out = write_and_reload(spark, nxt, f"{folder}/participates")
    write_parquet(rejects, f"{folder}/rejects")
    regs.unpersist()
    return out


def record_check_ins(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, base)
    nxt = ing.record_check_ins(t.requests, t.inperson_users)
    folder = output_folder(spark, "record_check_ins", out_dir)
    out = write_and_reload(spark, nxt, f"{folder}/inperson_users", partition_by=["live_date"])
    return out.withColumn("live_date", F.col("live_date").cast("date")).select(*nxt.columns)


def approve_members(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the outcome of each approval, and the approved rows as changes of the two role tables."""
    t = tables(spark, base)
    labelled = label_requests(t.requests, t.admins, keep=F.col("route") == ing.APPROVAL_ROUTE)
    folder = output_folder(spark, "approve_members", out_dir)
    outcomes = write_and_reload(spark, ing.approvals(labelled, t.student_researchers, t.advisors),
                                f"{folder}/approvals")
    for table, role in (("student_researchers", ing.STUDENT), ("advisors", ing.ADVISOR)):
        ChangedTable(t[table], "userid", f"{folder}/{table}_changes").change(ing.approve(t[table], outcomes, role))
    return outcomes
