"""Identify the language of texts from the text itself, what it is declared as, and where it lies.

The text's likelihood comes from byte trigrams. Bayes' rule joins it with three further pieces of
evidence: the declared markup language, the address suffix, and the language mix of the host. How
far a declaration can be trusted and what a host publishes is learned by grouped counts over all
rows; a host with few rows leans on its suffix, and a suffix on the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .wordhash import slices, text_buffers
from .worktables import saved

SAMPLE = 400  # labelled documents of each language that the text model is fitted to
BINS = 1 << 16
TRUSTED_TRIGRAMS = 60  # neighbouring trigrams repeat each other, so a long text counts as this many
NO_LANGUAGE = -10.6  # log likelihood of a trigram in text of no known language
SMOOTHING = 20.0


def _trigrams(text: np.ndarray) -> np.ndarray:
    low = np.where((text >= 65) & (text < 91), text + 32, text).astype(np.uint32)
    low[(low < 65)] = 32  # digits, signs and white space say nothing
    return ((low[:-2] * 961 + low[1:-1] * 31 + low[2:]) * 40503 >> 4) % BINS


def _tag(column: Column) -> Column:
    """The language of a tag such as en-US, in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(column, F.lit("")), "^[A-Za-z]+", 0))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trigram stands in the texts of a language in a batch."""
    for batch in batches:
        for language in batch.column("language").unique():
            counts = np.zeros(BINS, np.int64)
            for text in batch.column("text").filter(pc.equal(batch.column("language"), language)):
                np.add.at(counts, _trigrams(np.frombuffer(text.as_py().encode(), np.uint8)), 1)
            bins = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([language.as_py()] * len(bins), pa.string()), pa.array(bins, pa.int32()), pa.array(counts[bins])],
                                  names=["language", "bin", "n"])


def fit_trigrams(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log likelihoods, from at most ``sample`` texts of each language in ``lang``."""
    known = docs.select("doc_id", F.col("text").cast("string").alias("text"), _tag(F.col("lang")).alias("language")).where("language <> '' and text <> ''")
    sizes = known.groupBy("language").agg(F.count("*").alias("size"))
    # Thinned to about twice the sample first, so that a frequent language is not sorted as a whole.
    place = F.xxhash64("doc_id", "text")
    thin = known.join(F.broadcast(sizes), "language").withColumn("place", place).where(
        F.pmod("place", F.lit(1 << 30)) * F.col("size") < F.lit((2 * sample + 100) << 30))
    order = Window.partitionBy("language").orderBy("place", "doc_id")
    chosen = thin.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).select("language", "text")
    counts = chosen.mapInArrow(_count_trigrams, "language string, bin int, n bigint").groupBy("language", "bin").agg(F.sum("n").alias("n")).toArrow()
    names, places = np.unique(counts.column("language").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    table = np.zeros((len(names), BINS), np.float32)
    table[places, counts.column("bin").to_numpy()] = counts.column("n").to_numpy()
    table += np.float32(0.05)
    table = np.log(table / table.sum(axis=1, keepdims=True, dtype=np.float64)).astype(np.float32)
    return names.tolist(), table


def _likelihoods(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            result = np.zeros((len(bounds) - 1, len(table) + 1))
            for first, last in slices(bounds):
                text, at = np.append(data[bounds[first]:bounds[last]], np.uint8([32, 32])), bounds[first:last + 1] - bounds[first]
                grams = _trigrams(text)
                said = (text[:-2] >= 65) | (text[1:-1] >= 65) | (text[2:] >= 65)
                begins = np.minimum(at[:-1], len(grams))
                ends = np.maximum(np.minimum(at[1:] - 2, len(grams)), begins)  # no trigram crosses rows

                def by_row(values: np.ndarray) -> np.ndarray:
                    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
                    return total[ends] - total[begins]

                number = by_row(said)
                trusted = np.minimum(number, TRUSTED_TRIGRAMS) / np.maximum(number, 1)
                for i, language in enumerate(table):
                    result[first:last, i] = by_row(np.where(said, language[grams], np.float32(0))) * trusted
                letters = np.diff(np.concatenate([[0], np.cumsum(text >= 65)])[at]) > 0
                # A text too short for a trigram leaves it to the other evidence.
                result[first:last, -1] = NO_LANGUAGE * number * trusted - 1e-6 * letters
            flat = pa.array(result.reshape(-1))
            lists = pa.ListArray.from_arrays(np.arange(0, result.size + 1, result.shape[1], dtype=np.int32), flat)
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.record_batch([*(batch.column(c) for c in kept), lists], names=[*kept, "likelihood"])
    return run


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def identify_languages(rows: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``row_id``, ``language``, ``confidence`` and ``accepted`` for each of ``rows``.

    Reads ``row_id``, ``text``, ``declared`` (a language tag), ``suffix`` and ``host``, each of which
    may be null. A row is rejected, and has no language, if its text has no letters or resembles
    none of the languages; otherwise the likeliest language stands, whatever the text declares.
    Repeated rows are all returned, and an empty table gives an empty result.
    """
    languages, table = model
    slim = rows.select("row_id", F.col("text").cast("string").alias("text"), _tag(F.col("declared")).alias("declared"),
                       F.coalesce("suffix", F.lit("")).alias("suffix"), F.coalesce("host", F.lit("")).alias("host"))
    kind = slim.select("row_id").schema[0].dataType.simpleString()
    scored = saved(slim.mapInArrow(_likelihoods(table), f"row_id {kind}, declared string, suffix string, host string, likelihood array<double>")
                   .withColumn("first", _best(F.col("likelihood"))), "likelihoods")
    if not languages:
        return scored.select("row_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))

    known = scored.where(F.col("first") < len(languages))
    each = lambda: [F.count_if(F.col("first") == i).cast("double").alias(f"n{i}") for i in range(len(languages))]
    counts = lambda: F.array(*(F.col(f"n{i}") for i in range(len(languages))))
    total = known.agg(*each()).select(counts()).first()[0]
    base = [(n + 1) / (sum(total) + len(total)) for n in total]

    def mix(name: str, prior: Column) -> Column:
        """Shares of the languages, drawn towards ``prior`` where there are few rows."""
        size = F.aggregate(name, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(name, prior, lambda n, p: (n + SMOOTHING * p) / (size + SMOOTHING))

    by_suffix = known.groupBy("suffix").agg(*each()).select("suffix", counts().alias("of_suffix"))
    by_host = known.groupBy("host", "suffix").agg(*each()).select("host", "suffix", counts().alias("of_host"))
    # Written first, since a join splits the rows of a hot host only beside a finished table.
    hosts = saved(by_host.join(by_suffix, "suffix").withColumn("of_suffix", mix("of_suffix", F.array(*map(F.lit, base))))
             .select("host", "suffix", mix("of_host", F.col("of_suffix")).alias("prior")), "hosts")
    # P(declared | language): the share of a language's rows that declare it so.
    declared = (known.groupBy("declared").agg(*each())
                .select("declared", F.array(*((F.col(f"n{i}") + 0.5) / (total[i] + 10.0) for i in range(len(languages)))).alias("declares")))
    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    joined = scored.join(hosts, ["host", "suffix"], "left").join(declared, "declared", "left")
    evidence = F.zip_with(F.coalesce("prior", even), F.coalesce("declares", even), lambda p, q: F.log(p) + F.log(q))
    fused = F.zip_with(F.slice("likelihood", 1, len(languages)), evidence, lambda a, b: a + b)
    result = joined.select("row_id", "first", "likelihood", fused.alias("fused"))
    accepted = (F.col("first") < len(languages)) & (F.element_at("likelihood", -1) < 0)
    highest = F.array_max("fused")
    confidence = 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - highest))
    return result.select("row_id", F.when(accepted, F.element_at(F.array(*map(F.lit, languages)), _best(F.col("fused")) + 1)).alias("language"),
                         F.when(accepted, confidence).otherwise(0.0).alias("confidence"), accepted.alias("accepted"))
