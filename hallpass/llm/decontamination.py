"""Find documents that contain benchmark items, copied or paraphrased.

Documents are read in overlapping passages, about as long as the items. Passages and items are TF-IDF
vectors over the words of the items, with document frequencies of the whole corpus, and are compared by
cosine in the latent space of a randomised singular value decomposition of the items. The corpus is
read once to count words and once to compare, however many items there are. Candidates are confirmed by their
longest common subsequence of words: a long one is a copy, a shorter one is a paraphrase if the
answer's words are there as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import hash_words, slices, text_buffers
from .worktables import saved

PASSAGE = 64  # words, at least
RANK = 128
SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())


def _words(texts: list[str]) -> list[np.ndarray]:
    words, counts = hash_words(*text_buffers(pa.array(texts, pa.string())), SEPARATORS)
    return np.split(words, np.cumsum(counts)[:-1]) if texts else []


def common_subsequence(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``one``."""
    places: dict[int, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(one)) - 1
    row = full
    for word in other:
        if (match := row & places.get(word, 0)):
            row = (row + match | row - match) & full
    return len(one) - row.bit_count()


def _frequencies(vocabulary: np.ndarray):
    """In how many documents of a task each word of the vocabulary stands; at -1 the number of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size, rows = np.zeros(len(vocabulary), np.int64), len(vocabulary), 0
        for batch in batches:
            rows += len(batch)
            data, bounds = text_buffers(batch.column("text"))
            for first, last in slices(bounds):
                words, counts = hash_words(data, bounds[first:last + 1], SEPARATORS)
                at = np.minimum(np.searchsorted(vocabulary, words), size - 1)
                seen = np.zeros((last - first) * size if (last - first) * size < 1 << 26 else 0, bool)
                spots = (np.repeat(np.arange(last - first), counts) * size + at)[vocabulary[at] == words]
                if len(seen):
                    seen[spots] = True
                    total += seen.reshape(-1, size).sum(axis=0)
                else:
                    total += np.bincount(np.unique(spots) % size, minlength=size)
        places = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(places, -1), pa.int32()), pa.array(np.append(total[places], rows))], names=["place", "n"])
    return run


def _latent_space(items: DataFrame, vocabulary: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Right singular vectors of the items' TF-IDF matrix by randomised subspace iteration.

    Tasks multiply their own rows; only products as wide as the rank come to the driver.
    """
    def times(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            product = np.zeros_like(basis)
            for batch in batches:
                for words in _words(batch.column("text").to_pylist()):
                    at = np.searchsorted(vocabulary, words)
                    row = idf[at] / (np.linalg.norm(idf[at]) or 1)
                    np.add.at(product, at, row[:, None] * (row @ basis[at]))
            yield pa.record_batch([pa.array([product.tobytes()], pa.binary())], names=["product"])
        return sum(np.frombuffer(r[0], np.float32).reshape(basis.shape) for r in items.mapInArrow(run, "product binary").collect())

    rank = min(RANK, len(vocabulary))
    basis = np.random.default_rng(3).standard_normal((len(vocabulary), rank)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(times(basis))[0].astype(np.float32)
    return basis


class _Items:
    """Items of similar length, ready to be compared with passages of about that length."""

    def __init__(self, items: list[tuple], vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray, copied: float, paraphrased: float):
        self.names, self.sequences = [x[0] for x in items], [x[1] for x in items]
        self.answers = [set(x[2]) for x in items]
        self.passage = max(PASSAGE, *map(len, self.sequences))
        places = [np.searchsorted(vocabulary, np.array(s, np.uint64)) for s in self.sequences]
        queries = np.stack([idf[at] @ basis[at] for at in places])
        self.queries = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)

        def least(words: list[int], at: np.ndarray, answer: set[int]) -> float:
            """Rarity that any passage has that holds enough of an item."""
            rarity = idf.astype(np.float64) ** 3
            lightest = np.cumsum(np.sort(rarity[at]))
            known = np.array([w for w in answer if w in words], np.uint64)
            share = lambda part: lightest[int(np.ceil(part * len(words))) - 1]
            return min(share(copied), max(share(paraphrased), rarity[np.searchsorted(vocabulary, known)].sum()))

        self.least_rarity = 0.999 * min(map(least, self.sequences, places, self.answers))


def _leaks(vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray, levels: list[_Items], cosine: float,
           copied: float, paraphrased: float):
    rarity = idf.astype(np.float64) ** 3

    def compared(items: _Items, words: np.ndarray, counts: np.ndarray, at: np.ndarray, weight: np.ndarray,
                 total: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(row, item, share) of all leaks in some rows, whose words lie end to end."""
        passage, step, ends = items.passage, items.passage // 2, np.cumsum(counts)
        number = np.maximum(-(-(counts - passage) // step), 0) + (counts > 0)
        row = np.repeat(np.arange(len(counts)), number)
        start = (ends - counts)[row] + step * (np.arange(len(row)) - (np.cumsum(number) - number)[row])
        stop = np.minimum(start + passage, ends[row])
        # Near a passage without enough rare words, no item can stand. Items may cross its ends.
        near_by = total[np.minimum(stop + step, ends[row])] - total[np.maximum(start - step, (ends - counts)[row])]
        some = np.flatnonzero(near_by >= items.least_rarity)
        for k in range(0, len(some), 512):
            part = some[k:k + 512]
            latent = np.stack([weight[a:b] @ basis[at[a:b]] for a, b in zip(start[part], stop[part])])
            latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
            for i, j in zip(*(x.tolist() for x in np.nonzero(latent @ items.queries.T >= cosine))):
                r, sequence = row[part[i]], items.sequences[j]
                a, b = max(start[part[i]] - step, ends[r] - counts[r]), min(stop[part[i]] + step, ends[r])
                near = words[a:b].tolist()
                share = common_subsequence(sequence, near) / len(sequence)
                if share >= copied or share >= paraphrased and items.answers[j] <= set(near):
                    yield int(r), items.names[j], share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            found: dict[tuple[int, int], float] = {}
            for first, last in slices(bounds):
                words, counts = hash_words(data, bounds[first:last + 1], SEPARATORS)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                weight = np.where(vocabulary[at] == words, idf[at], np.float32(0))
                total = np.concatenate([[0], np.cumsum(np.where(weight > 0, rarity[at], 0))])
                for items in levels:
                    for r, name, share in compared(items, words, counts, at, weight, total):
                        found[first + r, name] = max(found.get((first + r, name), 0), share)
            yield pa.record_batch([batch.column("doc_id").take(pa.array([r for r, _ in found], pa.int64())),
                                   pa.array([name for _, name in found], pa.int64()),
                                   pa.array(list(found.values()), pa.float64())], names=["doc_id", "item_id", "share"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.45, copied: float = 0.75,
                    paraphrased: float = 0.5) -> DataFrame:
    """(doc_id, item_id, share) for every document that holds a benchmark item.

    ``share`` is the part of the item's words that stand in the document in the same order. A
    leak has at least ``copied`` of them, or at least ``paraphrased`` with all words of the answer:
    the ``answer`` column where the benchmark has one, else the rarest quarter of the item's words.
    Each task holds all items in memory, about a kilobyte for each. Null or empty texts and items match nothing. Repeated rows give one
    result. Rows without an id are passed over, since a leak can't name them.
    """
    texts = docs.where("doc_id is not null and text <> ''").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    known = benchmark.where("item_id is not null and text <> ''").select(
        F.col("item_id").cast("bigint").alias("item_id"), "text", answer.cast("string").alias("answer"))
    asked_for = sorted(known.distinct().collect(), key=lambda r: (r.item_id, r.text, r.answer or ""))
    rows = [(r, w) for r, w in zip(asked_for, _words([r.text for r in asked_for])) if len(w)]
    if not rows:
        return texts.select("doc_id", F.lit(0).cast("bigint").alias("item_id"), F.lit(0.0).alias("share")).limit(0)

    vocabulary = np.unique(np.concatenate([w for _, w in rows]))
    frequency = dict(texts.mapInArrow(_frequencies(vocabulary), "place int, n bigint").groupBy("place").agg(F.sum("n")).collect())
    counted = np.array([frequency.get(i, 0) for i in range(len(vocabulary))])
    idf = np.log((frequency.get(-1, 0) + 1) / (counted + 1)).astype(np.float32) + np.float32(0.01)

    # Passages of the corpus are left out: its common subjects would take the place of what tells items apart.
    basis = _latent_space(saved(known.select("text"), "items"), vocabulary, idf)

    levels: dict[int, list[tuple]] = {}
    for r, own in rows:
        rarest = own[np.argsort(-idf[np.searchsorted(vocabulary, own)], kind="stable")[:-(-len(own) // 4)]]
        levels.setdefault(max(0, (len(own) - 1) // PASSAGE).bit_length(), []).append(
            (r.item_id, own.tolist(), (_words([r.answer])[0] if r.answer else rarest).tolist()))
    levels = [_Items(items, vocabulary, idf, basis, copied, paraphrased) for _, items in sorted(levels.items())]
    return (texts.mapInArrow(_leaks(vocabulary, idf, basis, levels, cosine, copied, paraphrased), "doc_id bigint, item_id bigint, share double")
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))
