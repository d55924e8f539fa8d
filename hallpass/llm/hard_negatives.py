"""Mine hard negatives with Fagin's threshold algorithm.

Every block of candidates is sorted once in each dimension. For an anchor, the lists are read from the
end that its component favours: the largest values first where it is positive, the smallest where it
is negative. Each row seen on the way is scored in full. The anchor's product with the last values read
bounds the score of all rows not yet seen, so the search ends once this threshold falls strictly below
the k-th score of every window of scores asked for, or below the window itself.

The best of each block are merged. A first search finds the positives of each anchor, and their scores
set the windows in which a second search finds the negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .worktables import saved

CANDIDATES, ANCHORS = 8192, 1024  # rows of a block
FIRST_STEP = 32  # depth of the first reading of the lists
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
_FOUND = pa.schema([("anchor_id", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size)


def best_in_windows(rows: np.ndarray, lists: np.ndarray, fits: np.ndarray, ids: np.ndarray, anchor: np.ndarray,
                    windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
    """For each window (low, high), the places of the first ``k`` of the ``rows`` that fit and score in it.

    ``lists`` has the places of the rows for each dimension by rising value. Higher scores come
    first, equal ones by ``ids``.
    """
    n, dimension = len(rows), np.arange(len(anchor))
    favours_high = anchor >= 0
    new = np.ones(n, bool)
    places, scores = np.zeros(0, np.int64), np.zeros(0, rows.dtype)
    depth, step = 0, FIRST_STEP
    while True:
        until = min(n, depth + step)
        read = np.concatenate([lists[favours_high, n - until:n - depth].ravel(), lists[~favours_high, depth:until].ravel()])
        seen = np.zeros(n, bool)
        seen[read] = True
        fresh = np.flatnonzero(seen & new)
        new[fresh] = False
        fresh = fresh[fits[fresh]]
        places, scores = np.concatenate([places, fresh]), np.concatenate([scores, rows[fresh] @ anchor])
        last = rows[lists[dimension, np.where(favours_high, n - until, until - 1)], dimension]
        threshold = last @ anchor
        best, done = [], True
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((ids[places[inside]], -scores[inside]))[:k]]
            best.append(first)
            done &= threshold < low or len(first) == k and threshold < scores[first[-1]]
        if done or until == n:
            return [(places[first], scores[first]) for first in best]
        depth, step = until, 2 * step


def _searched(k: int, same_label: bool):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """The best candidates of one block for each anchor of another and each of its windows."""
        found: dict[str, list] = {name: [] for name in _FOUND.names}
        if not len(anchors) or not len(candidates):
            return _FOUND.empty_table()
        size = anchors.column("size")[0].as_py()
        rows, asked = (_matrix(column, size) for column in (candidates.column("vector"), anchors.column("anchor")))
        # Products are exact as doubles, and faster, unless they are very large.
        bound = float(np.abs(rows).max(initial=0)) * float(np.abs(asked).max(initial=0)) * size
        rows, asked = (x.astype(np.float64 if bound < 1 << 53 else np.int64) for x in (rows, asked))
        lists = np.argsort(rows, axis=0, kind="stable").T.copy()
        ids, labels = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
        for vector, anchor_id, label, windows in zip(asked, *(anchors.column(c).to_pylist() for c in ("anchor_id", "anchor_label", "windows"))):
            fits = (labels == label) & (ids != anchor_id) if same_label else labels != label
            ranges = [(w["low"], w["high"]) for w in windows]
            for (low, high), (places, scores) in zip(ranges, best_in_windows(rows, lists, fits, ids, vector, ranges, k)):
                for name, values in zip(_FOUND.names, ([anchor_id] * len(places), [low] * len(places), [high] * len(places), ids[places], scores)):
                    found[name].extend(values)
        return pa.table([pa.array(np.array(found[f.name], np.int64)) for f in _FOUND], schema=_FOUND)
    return run


def _search(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows for each anchor and window, numbered by ``rank`` from 1."""
    def blocks(n: int, size: int) -> int:
        return -(-n // size) or 1

    ask, answer = blocks(n_anchors, ANCHORS), blocks(n_rows, CANDIDATES)
    cell = ["size", "ask", "answer"]

    def dealt(table: DataFrame, name: str, own: str, number: int, other: str, copies: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64(name), F.lit(number)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))}).groupBy(*cell)

    found = (dealt(anchors, "anchor_id", "ask", ask, "answer", answer)
             .cogroup(dealt(rows, "vec_id", "answer", answer, "ask", ask))
             .applyInArrow(_searched(k, same_label), "anchor_id bigint, low bigint, high bigint, vec_id bigint, score bigint"))
    first = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score a little less.

    Reads ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. A component
    x counts as floor(``scale`` * x), and a score is the whole-number product with the anchor. Higher
    scores come first, equal ones by ``vec_id``. The positives are an anchor's first ``positives`` other
    rows of its label. The negatives of each are the first ``negatives`` rows of another label with a
    score from ``least_percent`` to ``most_percent`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id, label or vector, or with a null or non-finite component take
    no part; nor do empty vectors. Vectors of different lengths are not compared. Of rows that repeat an
    id, the one with the smallest label and vector counts. Scores must fit into 64 bits.
    """
    value = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(value, lambda x: F.floor(x * scale).cast("bigint"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)) & (F.size("embedding") > 0))
    rows = saved(usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector")).alias("row"))
                 .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("size")), "whole-vectors")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                           F.col("vector").alias("anchor"), F.size("vector").alias("size"))
    n_rows, n_anchors = rows.count(), anchors.count()

    every = F.array(F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    near = saved(_search(anchors.withColumn("windows", every), rows, n_anchors, n_rows, positives, True)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    # The whole numbers n with least_percent * score <= 100 * n <= most_percent * score.
    near = near.withColumns({"low": -F.floor(-score * least_percent / F.lit(100).cast("decimal(3,0)")), "high": F.floor(score * most_percent / F.lit(100).cast("decimal(3,0)"))})
    near = near.withColumns({c: F.col(c).cast("bigint") for c in ("low", "high")}).where("low <= high")
    asked = near.groupBy("anchor_id").agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    found = _search(anchors.join(asked, "anchor_id"), rows, n_anchors, n_rows, negatives, False)
    return near.join(found, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
