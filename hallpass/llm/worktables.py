"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs only the tasks it was running, and it
    fixes values that a second evaluation could change. The folder is left to the retention
    rule of the shared folder, because the returned frame is read later.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"llm-{label}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
