"""Reading domain tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import DOMAIN_TABLES, SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table does not have its documented columns and types."""

    def __init__(self, table: str, stored: str, expected: str):
        super().__init__(f"table {table}: stored schema {stored} differs from {expected}")
        self.table = table


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def stored_schema_ok(spark: SparkSession, base: str, name: str) -> bool:
    """Compare the Parquet footer's column names, order and types with the documented ones."""
    stored = spark.read.parquet(table_path(base, name)).schema
    return _shape(stored) == _shape(SCHEMAS[name])


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read one domain table with its explicit schema; optionally verify the stored one first."""
    path = table_path(base, name)
    if check:
        stored = spark.read.parquet(path).schema
        if _shape(stored) != _shape(SCHEMAS[name]):
            raise SchemaMismatchError(name, stored.simpleString(), SCHEMAS[name].simpleString())
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the domain tables of one folder: ``t.users``, ``t["schedule"]``."""

    def __init__(self, spark: SparkSession, base: str, check: bool = True):
        self.spark, self.base, self.check = spark, base, check
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.check)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def load_tables(spark: SparkSession, base: str, tables: tuple[str, ...] = DOMAIN_TABLES,
                strict: bool = True) -> DataFrame:
    """Report per table: row count (copies included), schema check, rows with a NULL key.

    With ``strict`` a table whose stored schema differs stops the job with an error
    naming it; otherwise the report says ``schema_ok = false``.
    """
    parts = []
    for name in tables:
        ok = stored_schema_ok(spark, base, name)
        if strict and not ok:
            stored = spark.read.parquet(table_path(base, name)).schema
            raise SchemaMismatchError(name, stored.simpleString(), SCHEMAS[name].simpleString())
        df = read_table(spark, base, name, check=False)
        key = SCHEMAS[name].fields[0].name
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col(key).isNull()).alias("null_keys"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(ok).alias("schema_ok"), "null_keys"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
