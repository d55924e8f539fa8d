"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Between stages the documents are written and read
again, so that a stage can be repeated without its predecessors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallpass.llm.decontamination import benchmark_leaks
from hallpass.llm.jobs import vocabulary_path
from hallpass.llm.language import fit_trigrams, identify_languages
from hallpass.llm.near_duplicates import near_duplicates
from hallpass.llm.packing import pack_pieces, token_pieces
from hallpass.llm.repeated_lines import drop_repeated_lines
from hallpass.llm.worktables import saved


def without(docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` but for the rows that ``found`` returns.

    Ids may repeat, so a decision about one row must not touch another that shares its id.
    ``found`` therefore sees a number of the row's own as ``doc_id``, and names it in its result.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    gone = found(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(gone, "_row", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` becomes the language found."""
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_id"), "text",
                       F.col("lang").alias("declared"), F.lit("").alias("suffix"), F.col("source").alias("host"))
    found = identify_languages(rows, fit_trigrams(docs)).where("accepted")
    found = found.groupBy("row_id").agg(F.max("language").alias("language")).select("row_id.*", "language")
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    kept = whole.join(found, whole.id.eqNullSafe(found.doc_id) & (whole.hash == found.text_hash))
    return kept.select(*(F.col("language").alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that several documents share in the first of them only."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without(docs, lambda rows: near_duplicates(rows).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, lambda rows: benchmark_leaks(rows, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, and their places in training sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, vocabulary_path()))


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
