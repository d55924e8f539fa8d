"""Near-duplicate embeddings found with spherical-cap filters.

The filter directions form a product code: each is a unit vector of a random code for the first
half of the dimensions joined to one for the second half. A vector goes to every filter whose
direction it exceeds by a threshold. These are listed without trying all filters, by going only
through first halves that some second half can still lift over the threshold. Vectors that share
a filter are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .worktables import saved

LEAST_CODE = 256  # directions for half of the dimensions; their products are the filters
USUAL_FILTERS = 24  # of a vector, with the smallest code
LEAST_FILTERS = 16
LEAST_CELLS = 1024
BLOCK = 2048


def code_size(n_vectors: int) -> int:
    """Directions of each half. The filters grow with the table, so that about a block of vectors
    shares one; over two billion vectors they have no further numbers, and hold more."""
    return min(max(LEAST_CODE, ceil(sqrt(n_vectors * USUAL_FILTERS / BLOCK))), 46340)


@lru_cache(maxsize=4)
def _code(half: int, size: int) -> np.ndarray:
    code = np.random.default_rng(size).standard_normal((half, size))
    return code / np.linalg.norm(code, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _threshold(half: int, size: int) -> float:
    """The score that a random vector exceeds for the usual number of filters.

    Narrower caps separate near vectors more often, so that number grows with the root of the code.
    """
    cosine = np.linspace(0, 1, 200_001)
    density = (1 - cosine ** 2) ** (max(size - 3, 0) / 2)
    tail = np.cumsum(density[::-1])[::-1] / density.sum() / 2
    wanted = USUAL_FILTERS * sqrt(half / LEAST_CODE) / half ** 2
    return sqrt(2) * cosine[np.searchsorted(-tail, -wanted)]


def cap_filters(vectors: np.ndarray, half: int = LEAST_CODE) -> list[np.ndarray]:
    """The filters of each unit vector: all over the threshold, and its best few in any case."""
    size = vectors.shape[1]
    one = vectors[:, :size // 2] @ _code(half, size // 2).T if size > 1 else np.zeros((len(vectors), half))
    other = vectors[:, size // 2:] @ _code(half, size - size // 2).T
    least = _threshold(half, size)
    row, left = np.nonzero(one >= least - other.max(axis=1, keepdims=True))
    at, right = np.nonzero(other[row] >= least - one[row, left][:, None])
    found = np.split(left[at] * half + right, np.searchsorted(row[at], np.arange(1, len(vectors))))
    for i, own in enumerate(found):
        if len(own) < LEAST_FILTERS:
            # The best products are made of the best of either half.
            first, second = (np.argpartition(-scores[i], LEAST_FILTERS)[:LEAST_FILTERS] for scores in (one, other))
            best = np.argpartition(-(one[i][first][:, None] + other[i][second]).reshape(-1), LEAST_FILTERS)[:LEAST_FILTERS]
            found[i] = np.sort(first[best // LEAST_FILTERS] * half + second[best % LEAST_FILTERS])
    return found


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _filtered(half: int):
    step = max(1, (1 << 18) // half)  # vectors at once, so that their scores take the same room for any code

    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for first in range(0, len(part), step):
                    rows = part.slice(first, step)
                    found = cap_filters(_matrix(rows.column("embedding"), int(size)), half)
                    ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32()))
                    yield pa.record_batch([*rows.columns, lists], names=[*rows.schema.names, "filters"])
    return run


def _shared_before(filters: list[np.ndarray], own: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of a left and a right vector, whether they share a filter below ``own``."""
    places = np.concatenate([left, right])
    lower = [filters[i][:np.searchsorted(filters[i], own)] for i in places]
    row = np.repeat(np.arange(len(places)), [len(x) for x in lower])
    values, column = np.unique(np.concatenate(lower), return_inverse=True)
    shared = np.zeros((len(left), len(right)), bool)
    for first in range(0, len(values), 4096):
        member = np.zeros((len(places), min(4096, len(values) - first)), np.float32)
        part = (column >= first) & (column < first + 4096)
        member[row[part], column[part] - first] = 1
        shared |= member[:len(left)] @ member[len(left):].T > 0
    return shared


def _groups(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest left row that each left row and each right column reaches by links."""
    rows = np.arange(len(near))
    while True:
        columns = np.where(near, rows[:, None], len(near)).min(axis=0)
        lower = np.minimum(rows, np.where(near, columns, len(near)).min(axis=1))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def _compared(least: float, n_cells: int):
    """Exact comparison inside one cell of filters, between two blocks of its vectors."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        size, cell = (block.column(c)[0].as_py() for c in ("size", "cell"))
        ids, copies, mine, first, second = (block.column(c).to_numpy() for c in ("vec_id", "copies", "block", "low", "high"))
        vectors = _matrix(block.column("embedding").combine_chunks(), size)
        lists = block.column("filters").combine_chunks()
        filters = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        row, every = np.repeat(np.arange(len(ids)), [len(x) for x in filters]), np.concatenate(filters)
        row, every = row[every % n_cells == cell], every[every % n_cells == cell]
        order = np.argsort(every, kind="stable")
        values, starts = np.unique(every[order], return_index=True)
        n_links, root = np.zeros(len(ids), np.int64), list(range(len(ids)))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for own, here in zip(values.tolist(), np.split(row[order], starts[1:])):
            same = first[0] == second[0]
            left, right = (here, here) if same else (here[mine[here] == first[0]], here[mine[here] == second[0]])
            near = vectors[left] @ vectors[right].T >= least
            if same:
                np.fill_diagonal(near, False)
            left, right, near = left[near.any(axis=1)], right[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
            if not near.size:
                continue
            for x, y in zip(_groups(near), (left, right)):  # only a spanning forest of the links leaves the block
                for i, j in zip(y.tolist(), left[x].tolist()):
                    i, j = top(i), top(j)
                    root[max(i, j)] = min(i, j)
            # A pair counts only in the first filter that it shares.
            new = near & ~_shared_before(filters, own, left, right)
            n_links[left] += new @ copies[right]
            if not same:
                n_links[right] += new.T @ copies[left]
        linked = np.array([top(i) for i in range(len(ids))], np.int64)
        some = (linked != np.arange(len(ids))) | (n_links > 0)
        return pa.table([ids[some], n_links[some], ids[linked[some]]], names=["vec_id", "n_links", "linked"])
    return run


def near_duplicate_embeddings(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more and group them by their links.

    Reads ``vec_id`` and ``embedding``. Returns a row for each vector: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (true for that smallest vector). Null or zero vectors, and those with a null or
    non-finite component, have no links; neither have vectors of different lengths. Equal vectors
    are compared as one and counted as many. Rows without an id are kept, without links.
    """
    value = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & F.exists(value, lambda x: x != 0)
    rows = saved(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), value.alias("embedding"),
                                F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(1), value).alias("h2"),
                                (F.coalesce(fine, F.lit(False)) & F.col("vec_id").isNotNull()).alias("fine")), "vectors")
    classes = saved(rows.where("fine").groupBy("h1", "h2").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")
    firsts = (rows.where("fine").join(classes, [rows.h1 == classes.h1, rows.h2 == classes.h2, rows.vec_id == classes.class_id])
              .select("vec_id", "copies", "embedding", F.size("embedding").alias("size")).dropDuplicates(["vec_id"]))
    # Cells of filters grow with the table too, so that a vector is copied only for its own filters.
    number = classes.count()
    n_cells = max(LEAST_CELLS, 2 * number * USUAL_FILTERS // BLOCK)
    listed = saved(firsts.mapInArrow(_filtered(code_size(number)), "vec_id bigint, copies bigint, embedding array<double>, size int, filters array<int>"), "filters")

    cells = listed.select("vec_id", "size", F.explode(F.array_distinct(F.transform("filters", lambda x: x % n_cells))).alias("cell"))
    blocks = cells.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (cells.join(blocks, ["size", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = saved(dealt.join(listed, "vec_id").groupBy("size", "cell", "low", "high")
                  .applyInArrow(_compared(least, n_cells), "vec_id bigint, n_links bigint, linked bigint"), "vector-links")
    counts = found.groupBy(F.col("vec_id").alias("class_id")).agg(F.sum("n_links").alias("n"))
    parts = components(found.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")), "vectors")
    placed = (classes.join(counts, "class_id", "left").join(parts, classes.class_id == parts.node, "left")
              .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "class_id").alias("component_id"), F.lit(True).alias("fine")))
    return (rows.drop("embedding").join(placed, ["h1", "h2", "fine"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
