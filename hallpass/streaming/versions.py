"""Tables that a stream keeps between micro-batches, without leaving every version behind."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder in whatever store its path names. Only for folders the caller made itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class Versions:
    """A table written anew by each micro-batch, as ``v=<batch>`` in ``folder``.

    A retried batch writes its own version again. Of the versions that this object wrote, the
    newest ``kept`` stay, so that a reader of an older one can finish.
    """

    def __init__(self, spark: SparkSession, folder: str, kept: int = 3):
        self.spark, self.folder, self.kept = spark, folder, kept
        self.written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.folder}/v={batch_id}"
        df.write.mode("overwrite").parquet(path)
        self.written = [v for v in self.written if v != batch_id] + [batch_id]
        while len(self.written) > self.kept:
            remove_folder(self.spark, f"{self.folder}/v={self.written.pop(0)}")
        return self.spark.read.schema(df.schema).parquet(path)

    def before(self, batch_id: int, schema: T.StructType) -> DataFrame | None:
        """The newest version with rows that a batch before ``batch_id`` wrote, also in an earlier run."""
        try:
            versions = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("v", T.LongType())])).parquet(self.folder)
        except AnalysisException:
            return None
        newest = versions.filter(F.col("v") < batch_id).agg(F.max("v")).first()[0]
        return None if newest is None else versions.filter(F.col("v") == newest).drop("v")


class RowLog:
    """Rows that micro-batches add, read back by later ones, for a limited time.

    Each batch writes only its own rows, as ``base=<b>/v=<batch>`` in ``folder``. After ``merge_after``
    batches all rows that are still needed are written together as a new base, and the old one is
    removed once the batch that replaced it has been committed, if this object made it.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, merge_after: int = 20):
        self.spark, self.folder, self.schema, self.merge_after = spark, folder, schema, merge_after
        self.base: int | None = None
        self.made: set[int] = set()

    def before(self, batch_id: int) -> DataFrame:
        """All rows of batches before ``batch_id``; the start of a batch, so earlier ones are committed."""
        numbers = [T.StructField("base", T.LongType()), T.StructField("v", T.LongType())]
        try:
            rows = self.spark.read.schema(T.StructType([*self.schema.fields, *numbers])).parquet(self.folder).filter(F.col("v") < batch_id)
            self.base = rows.agg(F.max("base")).first()[0]
        except AnalysisException:
            self.base = None
        if self.base is None:
            return self.spark.createDataFrame([], self.schema)
        for old in [b for b in self.made if b < self.base]:
            remove_folder(self.spark, f"{self.folder}/base={old}")
            self.made.remove(old)
        return rows.filter(F.col("base") == self.base).select(*self.schema.names)

    def add(self, earlier: DataFrame, added: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch; ``earlier`` are those of ``before`` that are still needed."""
        base = self.base
        if base is None or batch_id - base >= self.merge_after:
            base, added = batch_id, earlier.unionByName(added).coalesce(8)
            self.made.add(base)
        added.write.mode("overwrite").parquet(f"{self.folder}/base={base}/v={batch_id}")
