"""Tables that change by small files: a base, and the rows of changed keys merged in when read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ChangedTable:
    """``base`` with the changes stored in ``folder``, one subfolder ``v=<number>`` for each.

    A change holds every row that its keys have afterwards, so repeated keys keep all their rows; null is
    a key like others. The newest change of a key replaces its rows in the base and in older changes.
    Readers pass over a change whose writing was interrupted. Two writers at once can't both succeed.
    """

    def __init__(self, base: DataFrame, key: str, folder: str):
        self.base, self.key, self.folder = base, key, folder.rstrip("/")
        self.spark = base.sparkSession

    def _changes(self) -> dict[int, bool]:
        """The number of each stored change, and whether it is complete."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        root = path(self.folder)
        store = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(root):
            return {}
        found = [entry.getPath() for entry in store.listStatus(root)]
        return {int(p.getName()[2:]): store.exists(path(p, "_SUCCESS")) for p in found if p.getName().startswith("v=")}

    def change(self, rows: DataFrame) -> None:
        """Store the rows that the changed keys have from now on; few rows make one file."""
        number = max(self._changes(), default=0) + 1
        rows.select(*self.base.columns).repartition(self.key).write.parquet(f"{self.folder}/v={number}")

    def read(self) -> DataFrame:
        """The table as it is after all changes."""
        complete = [f"{self.folder}/v={number}" for number, done in self._changes().items() if done]
        if not complete:
            return self.base
        schema = T.StructType([*self.base.schema.fields, T.StructField("v", T.LongType())])
        changes = self.spark.read.schema(schema).option("basePath", self.folder).parquet(*complete)
        newest = changes.groupBy(F.col(self.key).alias("_key")).agg(F.max("v").alias("_newest"))
        same_key = F.col(self.key).eqNullSafe(F.col("_key"))
        current = changes.join(newest, same_key & (F.col("v") == F.col("_newest")), "left_semi").drop("v")
        return self.base.join(newest, same_key, "left_anti").unionByName(current)

    def compact(self, path: str) -> DataFrame:
        """Write the table with all changes to ``path``, as the base of later ones, and read it from there."""
        self.read().write.parquet(path)
        return self.spark.read.schema(self.base.schema).parquet(path)
