"""Project catalog: the held edition, the public project list and the id crosswalk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def catalog_session(projects: DataFrame) -> DataFrame:
    """Exactly one row: greatest edition among islatest rows (1 if none) and their count."""
    latest = projects.filter(F.col("islatest") == F.lit(True))
    return latest.agg(
        F.coalesce(F.max("up_sessionid"), F.lit(1)).cast("bigint").alias("session_id"),
        F.count(F.lit(1)).cast("bigint").alias("projects"))


def current_projects(projects: DataFrame, session_id: Column) -> DataFrame:
    """Current catalog rows of one edition."""
    return (projects.filter((F.col("islatest") == F.lit(True)) & (F.col("up_sessionid") == session_id))
            .select(F.col("projectid").alias("project_id"), F.col("project_title").alias("title"),
                    F.col("project_abstract").alias("abstract")))


def held_session(projects: DataFrame) -> Column:
    """catalog_session's edition as a scalar subquery column."""
    return catalog_session(projects).select("session_id").scalar()


def map_project_ids(projects: DataFrame) -> DataFrame:
    """Per local row, the one local id chosen for its upstream project: islatest rows
    first, then the greatest projectid."""
    pick = F.max(F.struct(F.coalesce(F.col("islatest"), F.lit(False)).alias("latest"),
                          F.col("projectid").alias("id"))).over(Window.partitionBy("up_projectid"))
    return projects.select("projectid", "up_projectid", pick.getField("id").alias("canonical_projectid"))
