"""Shared pieces of the table jobs: table access, default parameters, output writing."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources.tables import Tables

# Default report parameters: mid-conference (the conference runs 2026-04-13 to 04-17).
DEFAULT_AS_OF = "2026-04-15 12:00:00"
DEFAULT_DAY = "2026-04-15"

# Video-server link parameters used when none are given.
DEFAULT_PREFIX = "https://video.example.org/api"
DEFAULT_SECRET = "k3y"
DEFAULT_MODERATOR_PW = "modpw"
DEFAULT_ATTENDEE_PW = "attpw"

SQL_DIR = Path(__file__).parent / "sql"


def tables(spark: SparkSession, base: str) -> Tables:
    """The domain tables of ``base``.

    Times are local wall-clock ``timestamp_ntz``; the jobs' epoch conversions and time
    buckets assume the UTC session zone, so it is set here for every job.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base)


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what a job returns, for tests."""
    return (SQL_DIR / f"{name}.sql").read_text()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write a table to a new location and return it read back (lineage cut there)."""
    write_parquet(df, path, partition_by)
    out = spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
    return out.select(*df.columns)


def output_folder(spark: SparkSession, label: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, label)
