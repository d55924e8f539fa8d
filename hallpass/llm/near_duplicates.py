"""Near-duplicate documents: similarity sketches, banding and exact verification.

A sketch is filled in rounds. In each round every shingle falls into one hashed bin with a
value that grows with the round, and a bin keeps its smallest value. After ``bins`` rounds the
shingles visit one fixed bin per round, so each bin is certain to be filled. Two documents
agree in a bin with the probability of their Jaccard similarity.

Documents that agree in all bins of a band become candidates, and a candidate counts as a link
only when the full shingle sets meet the threshold. With 40 bands of 6 bins, a pair at
similarity 0.8 is missed with a probability of 5 in a million, a pair at 0.9 practically never.

A group of n near copies needs no n * n pairs. First the members of each band bucket are compared
with one of them, its lead, which joins most groups into one component. In a bucket that then
still holds several components, the documents outside its largest one are compared with all its
documents, a block of either side at a time, through an index of the block's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .wordhash import hash_shingles, hash_words, mix, slices, text_buffers
from .worktables import saved

BANDS, BAND_BINS = 40, 6
BLOCK = 1024
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each set; ``values`` holds the sets end to end."""
    result = np.full((len(counts), bins), _EMPTY)
    flat = result.reshape(-1)
    owner = np.repeat(np.arange(len(counts)), counts)
    open_sets = counts > 0
    for turn in range(2 * bins):
        if not len(values):
            break
        hashed = mix(values + np.uint64((turn * 0xD1342543DE82EF95 + 1) % (1 << 64)))
        spot = ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(flat, owner * bins + spot, np.uint64(turn << 32) | (hashed & np.uint64(0xFFFFFFFF)))
        rows = np.flatnonzero(open_sets)
        full = rows[(result[rows] != _EMPTY).all(axis=1)]
        if len(full):
            open_sets[full] = False
            stay = open_sets[owner]
            values, owner = values[stay], owner[stay]
    return result


def _signatures(width: int, bands: int, band_bins: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.int64()),
                        ("content_2", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            for first, last in slices(bounds):
                values, counts = hash_shingles(*hash_words(data, bounds[first:last + 1]), width)
                coordinates = sketch(values, counts, bands * band_bins).reshape(-1, bands, band_bins)
                keys = np.full(coordinates.shape[:2], 1, np.uint64) * np.arange(1, bands + 1, dtype=np.uint64)
                for i in range(band_bins):
                    keys = mix(keys * np.uint64(31) + coordinates[:, :, i])
                ends = np.concatenate([[0], np.cumsum(counts)])
                sets = [np.unique(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                sums = [np.fromiter((f(s).sum(dtype=np.uint64) for s in sets), np.uint64, len(sets))
                        for f in (mix, lambda s: mix(s ^ np.uint64(0x5851F42D4C957F2D)))]
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, bands, dtype=np.int32), pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first), pa.array(sizes),
                                       *(pa.array(s.view(np.int64)) for s in sums), lists], schema=schema)
    return run


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted shingle set of each text."""
    data, bounds = text_buffers(column)
    for first, last in slices(bounds):
        values, counts = hash_shingles(*hash_words(data, bounds[first:last + 1]), width)
        ends = np.concatenate([[0], np.cumsum(counts)])
        yield from (np.unique(values[i:j]) for i, j in zip(ends[:-1], ends[1:]))


def _linked_across(width: int, percent: int):
    """For one block: links from the documents asked about to those of other components."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asks, ids, parts = (block.column(c).to_numpy() for c in ("asks", "doc_id", "part"))
        sets = list(_sets(block.column("text").combine_chunks(), width))
        own = np.flatnonzero(~asks)
        sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in own)])
        owner = np.repeat(np.arange(len(own)), sizes[own])
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        links = []
        for i in np.flatnonzero(asks):
            low, high = (np.searchsorted(shingles, sets[i], side) for side in ("left", "right"))
            times = high - low
            hits = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            both = np.bincount(owner[hits], minlength=len(own))
            near = (100 * both >= percent * (sizes[i] + sizes[own] - both)) & (parts[own] != parts[i]) & (both > 0)
            _, first = np.unique(parts[own][near], return_index=True)  # one link to each component is enough
            links += [(ids[i], ids[j]) for j in own[near][first]]
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return run


def _verified(width: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(_sets(batch.column("text_a"), width), _sets(batch.column("text_b"), width)):
                both = 0
                if 100 * min(len(one), len(other)) >= percent * max(len(one), len(other)):
                    spots = np.minimum(np.searchsorted(one, other), max(len(one) - 1, 0))
                    both = int((one[spots] == other).sum()) if len(one) else 0
                linked.append(both > 0 and 100 * both >= percent * (len(one) + len(other) - both))
            yield pa.record_batch([batch.column("a"), batch.column("b")], schema=schema).filter(pa.array(linked, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    bands: int = BANDS, band_bins: int = BAND_BINS) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Reads ``doc_id`` and ``text``; further columns play no part. Words are split at ASCII white
    space and compare without regard to the case of A-Z. Returns one row for each row of
    ``docs``: ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest id
    reachable by links) and ``kept`` (true for that smallest document).

    A null, empty or blank text has an empty set and no links. A text with fewer than ``width``
    words has its whole sequence as its one shingle. Rows that repeat an id are all returned,
    and a link of one of them counts for that id. Rows without an id are kept, without links.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(texts.mapInArrow(
        _signatures(width, bands, band_bins),
        "doc_id bigint, n_shingles bigint, content bigint, content_2 bigint, bands array<bigint>"), "signatures")

    # Equal sets are one class, named by its smallest document; only that one goes on.
    content = ["content", "content_2", "n_shingles"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    # Written first, since a join splits the rows of a hot key only beside a finished table.
    classes = saved(usable.groupBy(*content).agg(F.min("doc_id").alias("class_id")), "class-names")
    members = usable.drop("bands").join(classes, content).select("doc_id", "n_shingles", "class_id").distinct()
    members = saved(members, "classes")
    firsts = members.where("doc_id = class_id").select("doc_id").distinct()
    rows = usable.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = rows.groupBy("band").count().where("count > 1").select("band")
    buckets = saved(rows.join(shared, "band"), "buckets")

    candidates = saved(texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")

    def joined(parts: DataFrame, found: DataFrame, label: str) -> DataFrame:
        for c in "ab":
            found = found.join(parts.select(F.col("doc_id").alias(c), F.col("part").alias(f"part_{c}")), c)
        merged = components(found.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")), label)
        return saved(parts.join(merged, parts.part == merged.node, "left")
                     .select("doc_id", F.coalesce("component", "part").alias("part")), f"{label}-parts")

    leads = buckets.groupBy("band").agg(F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("lead"))
    pairs = (buckets.join(leads, "band").where("doc_id <> lead")
             .select(F.least("lead", "doc_id").alias("a"), F.greatest("lead", "doc_id").alias("b")).distinct())
    side = [candidates.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    first = saved(pairs.join(side[1], "b").join(side[0], "a").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_verified(width, percent), "a bigint, b bigint"), "first-links")
    parts = joined(buckets.select("doc_id", F.col("doc_id").alias("part")).distinct(), first, "first")

    placed = buckets.join(parts, "doc_id")
    main = (placed.groupBy("band", "part").agg(F.count("*").alias("n"))
            .groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("n")).where("n > 1"))
    mixed = saved(placed.join(main.select("band", "main"), "band").select("main", "doc_id", "part").distinct(), "mixed")
    blocks = mixed.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("answering"),
                                       F.ceil(F.count_if(F.col("part") != F.col("main")) / BLOCK).cast("int").alias("asking"))
    sided = mixed.join(blocks, "main").withColumn("at", F.xxhash64("doc_id"))
    def dealt(asks: bool, own: str, other: str) -> DataFrame:
        return (sided.select("main", "doc_id", "part", F.lit(asks).alias("asks"), F.pmod("at", own).cast("int").alias(own),
                             F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
                .select("main", "asking", "answering", "asks", "doc_id", "part"))
    rows = dealt(True, "asking", "answering").where("part <> main").union(dealt(False, "answering", "asking"))
    across = (rows.join(candidates, "doc_id").groupBy("main", "asking", "answering")
              .applyInArrow(_linked_across(width, percent), "a bigint, b bigint"))
    parts = joined(parts, saved(across, "second-links"), "second")

    final = firsts.join(parts, "doc_id", "left").select(
        F.col("doc_id").alias("class_id"), F.coalesce("part", "doc_id").alias("component_id"))
    grouped = members.join(final, "class_id").groupBy("doc_id", "n_shingles").agg(F.min("component_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles").join(grouped, ["doc_id", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
