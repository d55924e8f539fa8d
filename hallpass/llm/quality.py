"""Quality scores from how well good and bad text help to compress a document.

Two compression dictionaries hold labelled good and bad text. A document is compressed with each,
in chunks, so that the dictionary helps throughout a long text. The difference of the two sizes,
divided by their sum, is turned into a probability by a logistic curve fitted to other labelled
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 1200  # labelled documents of each class that the model is fitted to
DICTIONARY_BYTES = 256 << 10
CHUNK = 2048
LEVEL = 3


def size_difference(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """(size with bad - size with good) / (sum of both) for each text; 0 for empty ones."""
    coders = [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False, dict_data=d)
              for d in (zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for x in (good, bad))]
    sizes = np.array([[sum(len(coder.compress(text[i:i + CHUNK])) for i in range(0, len(text), CHUNK)) for coder in coders]
                      for text in texts], float).reshape(-1, 2)
    return (sizes[:, 1] - sizes[:, 0]) / np.maximum(sizes.sum(axis=1), 1)


def _calibrate(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve with a light penalty, by Newton's method."""
    scale = x.std() or 1.0
    features, weights = np.column_stack([x / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - 0.01 * weights
        curve = features.T @ (features * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        weights = weights + np.linalg.solve(curve, slope)
    return weights[0] / scale, weights[1]


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> tuple[bytes, bytes, float, float]:
    """Dictionaries and curve from at most ``sample`` documents of each class where ``usable`` holds.

    Half of them fill the dictionaries, a share of each text by its part of the whole; the other
    half fit the curve, weighted by how frequent their class is among all usable labels.
    """
    known = labels.where(usable & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    frequent = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    chosen = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text <> ''")
            .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").select("quality", "text").collect())
    texts = {q: [t.encode() for quality, t in rows if quality == q] for q in (0, 1)}
    if not texts[0] or not texts[1]:  # nothing to tell apart: the share of good labels is all that is known
        share = (frequent.get(1, 0) + 1) / (sum(frequent.values()) + 2)
        return b"", b"", 0.0, float(np.log(share / (1 - share)))
    halves = {q: (x[::2], x[1::2] or x) for q, x in texts.items()}
    dictionaries = []
    for q in (1, 0):
        each = max(200, DICTIONARY_BYTES // len(halves[q][0]))
        dictionaries.append(b"".join(t[len(t) // 3:len(t) // 3 + each] for t in halves[q][0])[-DICTIONARY_BYTES:])
    x = {q: size_difference(halves[q][1], *dictionaries) for q in (0, 1)}
    count = {q: len(x[q]) for q in x}
    slope, offset = _calibrate(np.concatenate([x[0], x[1]]), np.repeat([0.0, 1.0], [count[0], count[1]]))
    return *dictionaries, slope, offset + float(np.log(frequent[1] * count[0] / (frequent[0] * count[1])) / 2)


def score_quality(docs: DataFrame, model: tuple[bytes, bytes, float, float]) -> DataFrame:
    """``doc_id`` and a ``score`` from 0 to 1 (higher: better text) for every whole text.

    Null and empty texts get the score of a text that neither dictionary helps with. Repeated rows
    are all scored; an empty table gives an empty result.
    """
    good, bad, slope, offset = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = size_difference([(t or "").encode() for t in texts], good, bad) if good else np.zeros(len(texts))
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))))

    return docs.select("doc_id", score(F.col("text").cast("string")).alias("score"))
