"""Streaming reads of the domain tables and run folders for stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files from ``path`` in arrival (file) order.

    ``file_glob`` names the table when several tables share a folder; it may be one file or a
    folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        # As a pattern, the path may name a single file, which a stream refuses otherwise.
        path = f"{path}/{file_glob[:-1]}[{file_glob[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def event_time(col: str) -> F.Column:
    """Watermarks need TIMESTAMP; local wall-clock NTZ times map one-to-one in UTC."""
    return F.col(col).cast("timestamp")


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Read the highest ``v=<batch>`` version of a table written once per micro-batch."""
    versions = spark.read.parquet(folder)
    top = versions.agg(F.max("v")).scalar()
    return versions.filter(F.col("v") == top).drop("v")
