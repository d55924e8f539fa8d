"""Hard negatives, source mixing and the Merkle manifest against plain versions. All rows are made up."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hallpass.llm.hard_negatives import best_in_windows, hard_negatives
from hallpass.llm.manifest import fold, merkle_manifest, row_digest, siblings_digest
from hallpass.llm.mixing import apportion, mix_sources, reshared_targets
from hallpass.llm.ranking import ranked

VECTORS = "vec_id bigint, label int, embedding array<double>, anchor_id string, rank string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- hard negatives

def plain_negatives(rows, anchors):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    found = set()
    for i in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fit = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found |= {(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fit[:3])}
    return found


def test_hard_negatives_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    # Few values, so that many scores are equal.
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in rng.integers(-1, 3, 4) / 2]) for i in range(300)]
    odd = [(None, 1, [1.0] * 4), (900, None, [1.0] * 4), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0]), (903, 1, [1.0, float("nan"), 1.0, 1.0]),
           (904, 1, []), (905, 1, [9.0] * 5), rows[7]]
    frame = spark.createDataFrame([(*r, "x", "y") for r in [*rows, *odd]], VECTORS)
    found = {tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()}
    assert found == plain_negatives(rows, range(0, 300, 20)) and len(found) > 50
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 20 == 0).collect() == []


@given(st.integers(0, 10 ** 6), st.integers(1, 6))
@settings(deadline=None)
def test_threshold_search_ends_with_the_best(seed, k):
    rng = np.random.default_rng(seed)
    rows, anchor = rng.integers(-4, 5, (200, 3)), rng.integers(-4, 5, 3)
    ids, fits = rng.permutation(200), rng.random(200) < 0.5
    windows = [(-1000, 1000), (3, 12), (500, 600), (-9, 0)]
    scores = rows @ anchor
    order = np.lexsort((ids, -scores))
    found = best_in_windows(rows, np.argsort(rows, axis=0).T, fits, ids, anchor, windows, k)
    for (low, high), (places, _) in zip(windows, found):
        assert places.tolist() == [i for i in order if fits[i] and low <= scores[i] <= high][:k]


# ---------------------------------------------------------------- mixing

def highest_quotients(votes, seats):
    won = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


def test_seats_go_to_the_highest_quotients(spark):
    rng = np.random.default_rng(5)
    groups = {"even": ([100] * 7, 10), "small": ([5, 1, 0, 3], 2), "one": ([9], 4), None: ([int(x) for x in rng.integers(0, 9999, 40)], 333),
              "tilted": ([10 ** 6, *[900] * 30], 1000), "none": ([0, 0], 0)}
    rows = [(group, i, v, seats) for group, (votes, seats) in groups.items() for i, v in enumerate(votes)]
    found = defaultdict(dict)
    for r in apportion(spark.createDataFrame(rows, "g string, i int, v long, seats long"), "g", "v", "seats", ["i"], "test").collect():
        found[r.g][r.i] = r.won
    for group, (votes, seats) in groups.items():
        assert [found[group][i] for i in range(len(votes))] == highest_quotients(votes, seats), group


def test_excess_over_the_cap_goes_to_the_others(spark):
    # All together 315. The cap of a leaves 295 for b and c, and that of b leaves 135 for c.
    rows = spark.createDataFrame([("a", 10, 5.0), ("b", 80, 2.0), ("c", 120, 1.0), ("d", 0, 5.0)], "s string, source_size long, weight double")
    assert {r.s: r.target for r in reshared_targets(rows, 1.5, 2.0).collect()} == {"a": 20.0, "b": 160.0, "c": 135.0, "d": 0.0}


def test_mix_meets_its_targets(spark):
    texts = [("news", 300), ("web", 900), (None, 400), ("é", 60), ("zz", 1)]
    rows = [(i, " \n".join(["word"] * (i % 90)), s, "x", 7) for i, s in enumerate(s for s, n in texts for _ in range(n))]
    rows += [(1, None, "web", "x", 7), (2, "", "web", "x", 7), rows[50], (None, "one two", "web", "x", 7), (5000, "long " * 200000, "long", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string, place int")
    mixed = mix_sources(docs, [5, 2, 1]).collect()
    assert len(mixed) == len(rows) and sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(5), [5, 2, 1]).collect()))
    by_source = defaultdict(list)
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source].append(r)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 10
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert mix_sources(docs.limit(0), [5, 2, 1]).collect() == []


# ---------------------------------------------------------------- manifest

def plain_tree(nodes):
    """The root over ``nodes``, and for each of them the digests before and after it, level by level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for j in run:
                for leaf in under[j]:
                    paths[leaf].append(("".join(nodes[i] for i in run if i < j), "".join(nodes[i] for i in run if i > j)))
        under = [[leaf for j in run for leaf in under[j]] for run in runs]
        nodes = [digest(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], paths


def test_manifest_against_a_plain_tree(spark):
    # One group needs two levels of pages, others a single leaf or an incomplete run.
    sizes = {None: 4, "": 1, "a": 1500, "b": 729, "ß": 2}
    rows = [(i, source, f"text {i}", "x", 3) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows.append((None, "b", None, "x", 3))
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string, place int")
    leaves = docs.select("*", row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"))
    found = merkle_manifest(leaves, "source", ["doc_id"]).select("*", fold(F.col("leaf"), F.col("proof")).alias("folded"), siblings_digest(F.col("proof")).alias("sum"))

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups[r[1]].append(digest(*map(value, r[:3])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree(groups[s]) for s in names]
    root, above = plain_tree([t[0] for t in trees])
    expected = sorted((leaf, subroot, root, root, digest(*(x for step in [*path, *rest] for x in step)))
                      for s, (subroot, paths), rest in zip(names, trees, above) for leaf, path in zip(groups[s], paths))
    assert sorted((r.leaf, r.subroot, r.root, r.folded, r["sum"]) for r in found.collect()) == expected
    assert merkle_manifest(leaves.limit(0), "source", ["doc_id"]).collect() == []


def test_places_in_groups_and_repeated_rows(spark):
    rows = [(g, x) for g in (None, "a", "b") for x in (3, 1, 2, 2)]
    found = ranked(spark.createDataFrame(rows, "g string, x int").repartition(3), "g", [F.desc("x")], "test").collect()
    assert sorted((r.g or "", r.place, r.x, r.number) for r in found) == [(g, i, x, 4) for g in ("", "a", "b") for i, x in enumerate((3, 2, 2, 1))]
