"""Pack tokenized documents into as few training sequences of a fixed length as possible.

Pieces of equal length are interchangeable, so the packing is planned over the number of pieces
of each length, which has no more entries than a sequence has tokens. A sequence is filled
greedily from the longest piece that fits. Then its shortest piece is taken out if two other
pieces fill the widened gap more tightly. The resulting pattern is repeated as long as pieces
of its lengths are left. Each piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .wordhash import hash_spans, slices, text_buffers
from .worktables import saved

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_SPANS = 100_000
BUCKET_PIECES = 100_000

_encoders: dict = {}


def _encoder(path: str):
    """The vocabulary of a rank file and the cache of encoded spans, one for each worker process."""
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), {}
    return _encoders[path]


def _span_starts(text: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where spans begin that encode alike alone and in the text: at the start of each row, and
    at single spaces between characters that are certainly no white space (ASCII, or two bytes
    from U+00C0)."""
    white = (text <= 32) | (text == 127)
    lead = (text >= 0xC3) & (text <= 0xDF)
    after = (text < 128) & ~white | lead
    before = (text < 128) & ~white
    before[1:] |= lead[:-1]
    starts = np.zeros(len(text), bool)
    starts[1:-1] = (text[1:-1] == 32) & before[:-2] & after[2:]
    starts[rows[rows < len(text)]] = True
    return np.flatnonzero(starts)


def encode(data: np.ndarray, bounds: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows end to end, and the number of each row's tokens."""
    encoding, cache = _encoder(path)
    text = data[bounds[0]:bounds[-1]]
    if not len(text):
        return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
    rows = bounds - bounds[0]
    starts = _span_starts(text, rows)
    ends = np.append(starts[1:], len(text))
    _, first, which = np.unique(keys := hash_spans(text, starts, ends), return_index=True, return_inverse=True)
    raw, found = text.tobytes(), []
    if len(cache) > CACHED_SPANS:
        cache.clear()
    for key, at, to in zip(keys[first].tolist(), starts[first].tolist(), ends[first].tolist()):
        if (ids := cache.get(key)) is None:
            ids = cache[key] = np.array(encoding.encode_ordinary(raw[at:to].decode()), np.uint32).tobytes()
        found.append(ids)
    flat = np.frombuffer(b"".join(found), np.uint32)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    begins = np.cumsum(sizes) - sizes
    counts = sizes[which]
    total = np.concatenate([[0], np.cumsum(counts)])
    ids = flat[np.arange(total[-1]) + np.repeat(begins[which] - total[:-1], counts)]
    return ids, np.diff(total[np.searchsorted(starts, rows)])


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit). Only the first piece of a cut document may be
    shorter than ``capacity``. A null or empty text is its end token alone.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            names = batch.column("doc_id").to_pylist()
            for first, last in slices(bounds):
                ids, counts = encode(data, bounds[first:last + 1], ranks_path)
                rows, at = [], 0
                for name, count in zip(names[first:last], counts.tolist()):
                    own = np.append(ids[at:at + count], np.uint32(end_id)).astype("<u4").tobytes()
                    at, size = at + count, count + 1
                    cuts = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
                    rows += [(name, i, a, b - a, own[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def plan_sequences(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """Patterns (pieces by length) and how often each is used; ``counts[n]`` pieces have length n."""
    capacity, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []
    lengths = np.arange(capacity + 1)

    def longest(free: np.ndarray) -> np.ndarray:
        """For each gap, the longest piece left that fits into it, or 0."""
        return np.maximum.accumulate(np.where(free > 0, lengths, 0))

    while left.any():
        free, pattern, gap = left.copy(), Counter(), capacity
        fits = longest(free)
        while gap and (size := int(fits[gap])):
            times = min(int(free[size]), gap // size)
            pattern[size] += times
            free[size] -= times
            gap -= times * size
            if not free[size]:
                fits = longest(free)
        if gap:
            smallest = min(pattern)
            room = gap + smallest
            free[smallest] += 1
            fits = longest(free)
            one = np.flatnonzero(free[:room] > 0)
            free_twice = np.where(free > 1, lengths, 0)
            other = fits[room - one]
            # A length left only once can't serve twice; take the next shorter one then.
            same = (other == one) & (free_twice[one] == 0)
            other = np.where(same, fits[np.maximum(one - 1, 0)], other)
            sums = np.where(other > 0, one + other, 0)
            if len(sums) and sums.max() > smallest:
                best = int(sums.argmax())
                pattern[smallest] -= 1
                pattern[int(one[best])] += 1
                pattern[int(other[best])] += 1
                pattern = +pattern
        times = min(int(left[size]) // n for size, n in pattern.items())
        for size, n in pattern.items():
            left[size] -= n * times
        plan.append((pattern, times))
    return plan


def _places(plan: list[tuple[Counter, int]]) -> tuple[np.ndarray, ...]:
    """By length and rank of its first piece: pieces a sequence, first sequence, offset."""
    rows, used, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for size, n in sorted(pattern.items(), reverse=True):
            rows.append(((size << 48) + used[size], n, sequence, offset))
            used[size] += n * times
            offset += n * size
        sequence += times
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows)))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens without gaps. Further
    columns pass through. Repeated pieces are all packed; an empty table gives an empty result.
    """
    pieces = saved(pieces, "pieces")
    buckets = max(64, pieces.count() // BUCKET_PIECES)
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    by_bucket = saved(pieces.groupBy("length", "_bucket").count(), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_bucket.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    places = _places(plan_sequences(counts)) if counts.any() else ()

    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_bucket.select("length", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    ranked = (pieces.withColumn("_number", number).join(offsets, ["length", "_bucket"])
              .withColumn("_rank", F.col("_before") + F.col("_number") - 1))
    columns = [c for c in pieces.columns if c not in ("_bucket", "sequence_id", "offset")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            firsts, uses, sequences, offsets = places
            row = np.searchsorted(firsts, (size << 48) + rank, "right") - 1
            turn, step = np.divmod(rank - (firsts[row] - (size << 48)), uses[row])
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(sequences[row] + turn),
                                   pa.array(offsets[row] + step * size)], names=[*columns, "sequence_id", "offset"])

    ranked = ranked.select(*columns, "_rank")
    return ranked.mapInArrow(run, StructType([*(ranked.schema[c] for c in columns),
                                              StructField("sequence_id", LongType()), StructField("offset", LongType())]))
