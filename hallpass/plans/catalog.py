"""Project catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as c
from .common import tables


def catalog_session(spark: SparkSession, base: str) -> DataFrame:
    return c.catalog_session(tables(spark, base).projects)


def current_projects(spark: SparkSession, base: str, session_id: int | None = None) -> DataFrame:
    projects = tables(spark, base).projects
    edition = c.held_session(projects) if session_id is None else F.lit(session_id).cast("bigint")
    return c.current_projects(projects, edition)


def map_project_ids(spark: SparkSession, base: str) -> DataFrame:
    return c.map_project_ids(tables(spark, base).projects)
