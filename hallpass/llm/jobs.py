"""Jobs over a folder of corpus tables; each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import benchmark_leaks
from .embedding_duplicates import near_duplicate_embeddings
from .hard_negatives import hard_negatives
from .language import fit_trigrams, identify_languages
from .licenses import license_statements
from .manifest import fold, merkle_manifest, row_digest, siblings_digest
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .packing import pack_pieces, token_pieces
from .personal_data import STRICT, personal_data
from .quality import fit_quality, score_quality
from .repeated_lines import drop_repeated_lines
from .sharding import shard_documents

SHARDS = 24


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets overlap by 80 percent or more."""
    return near_duplicates(_table(spark, base, "documents"), width=4, percent=80)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    placed = shard_documents(_table(spark, base, "documents"), SHARDS)
    return placed.select("doc_id", F.col("n_bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens, with a checksum
    of the ids. ``ranks_path`` is the vocabulary, by default that of TOKENIZER_DIR."""
    pieces = token_pieces(_table(spark, base, "documents"), ranks_path or vocabulary_path())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What each document keeps when lines that several documents share stay only in the first."""
    kept = drop_repeated_lines(_table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, whatever their labels."""
    return near_duplicate_embeddings(_table(spark, base, "embeddings"), 0.95)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, _table(spark, base, "labels"), ~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold items of the benchmark, copied or paraphrased."""
    return benchmark_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def text_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every web page and every document.

    Pages declare a language in their markup and lie under an address. Documents declare theirs in
    ``lang``, and their source stands for the host.
    """
    docs, pages = _table(spark, base, "documents"), _table(spark, base, "pages")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&[a-z#0-9]+;", " ")
    rows = docs.select(F.struct("doc_id", F.lit(None).cast("bigint").alias("page_id")).alias("row_id"), "text",
                       F.col("lang").alias("declared"), F.lit("").alias("suffix"), F.col("source").alias("host")).union(
        pages.select(F.struct(F.lit(None).cast("bigint"), "page_id"), text,
                     F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1),
                     F.regexp_extract(host, r"\.([a-z]+)$", 1), host))
    found = identify_languages(rows, fit_trigrams(docs))
    return found.select("row_id.doc_id", "row_id.page_id", "language", "confidence", "accepted")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_statements(_table(spark, base, "documents"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Places of personal data in every document, with counts of the strict kinds."""
    none = F.array().cast("array<struct<order:int,start:bigint,end:bigint,kind:string,strict:boolean,probability:double>>")
    found = personal_data(_table(spark, base, "documents")).withColumn("spans", F.coalesce("spans", none))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, STRICT),
        F.sha2(joined(F.filter("spans", lambda x: x.strict)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def hard_negative_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for one embedding in fifty. One label in seven is moved on to the next class,
    so that wrong labels are among the data."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, base, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of all sources, weighted 5, 2, 1 and so on, takes of every document."""
    return mix_sources(_table(spark, base, "documents"), [5, 2, 1]).drop("source")


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Merkle proofs of all documents, tried on a copy in which half the documents lost their line breaks."""
    named = ["doc_id", "source", "lang", "n_chars"]
    docs = _table(spark, base, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaf = row_digest(*map(F.col, named), F.col("text"))
    other = row_digest(*map(F.col, named), F.translate("text", "\n", ""))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(damaged, other).otherwise(leaf).alias("found"))
    proved = merkle_manifest(leaves, "source", ["doc_id"]).withColumn("folded_root", fold(F.col("found"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
