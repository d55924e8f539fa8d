"""Corpus operators against plain versions, and on odd rows. All texts are made up."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hallpass.llm.decontamination import benchmark_leaks, common_subsequence
from hallpass.llm.embedding_duplicates import cap_filters, code_size, near_duplicate_embeddings
from hallpass.llm.language import fit_trigrams, identify_languages
from hallpass.llm.licenses import license_statements
from hallpass.llm.near_duplicates import near_duplicates
from hallpass.llm.packing import pack_pieces, plan_sequences, token_pieces
from hallpass.llm.personal_data import personal_data
from hallpass.llm.quality import fit_quality, score_quality
from hallpass.llm.repeated_lines import drop_repeated_lines
from hallpass.llm.sharding import best_fit, even_bins, shard_documents

LONG = " ".join(f"word{i * i % 997}" for i in range(3000))
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id bigint, text string, lang string, shard int, n_lines string, component_id string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", 9, "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, repeated and accented texts, with clashing column names."""
    return frame(spark, [(1, None), (2, ""), (3, " \n\t"), (4, LONG), (5, LONG + " end"), (6, "é ü\nÉ"), (6, "é ü\nÉ"), (7, "a")])


def operators():
    model = (["en"], np.zeros((1, 1 << 16), np.float32) - 5)
    return {
        "near": near_duplicates,
        "shards": lambda d: shard_documents(d, 3),
        "packed": lambda d: pack_pieces(token_pieces(d, RANKS, 1 << 15), 1 << 15),
        "lines": drop_repeated_lines,
        "licences": license_statements,
        "personal": personal_data,
        "quality": lambda d: score_quality(d, (b"", b"", 0.0, 0.0)),
        "languages": lambda d: identify_languages(d.select(
            F.col("doc_id").alias("row_id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
            F.lit(None).cast("string").alias("host")), model),
    }


@pytest.mark.parametrize("name", list(operators()))
def test_odd_rows_and_empty_tables(odd, name):
    operator = operators()[name]
    assert len(operator(odd).collect()) == 8
    assert operator(odd.limit(0)).collect() == []


def test_near_duplicates_link_by_whole_sets(spark):
    base = LONG.split()[:60]
    texts = {1: base, 2: [*base[:58], "other", "end"], 3: ["x", *base[30:]], 4: base, 5: ["one", "two"], 6: ["one", "two"], 7: []}
    rows = {r.doc_id: r for r in near_duplicates(frame(spark, [(i, " ".join(t)) for i, t in texts.items()])).collect()}
    assert {i: r.component_id for i, r in rows.items()} == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 5, 7: 7}
    assert rows[1].n_shingles == 56 and rows[5].n_shingles == 1 and rows[7].n_shingles == 0
    assert sorted(i for i, r in rows.items() if not r.kept) == [2, 4, 6]


def test_lines_stay_in_their_first_document(spark):
    docs = frame(spark, [(1, "Shared sentence.\nown"), (2, " shared SENTENCE. \nmine\nshort"), (3, "short\nshared sentence.")])
    rows = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert rows == {1: ("Shared sentence.\nown", 2, 0), 2: ("mine\nshort", 3, 1), 3: ("short", 2, 1)}


def test_tokens_survive_packing(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "It's  a test ,  with\n\n spaces 　 and 12 34 é ñandú", 2: LONG, 3: "", 4: " lead", 5: "日本 語 text  "}
    rows = pack_pieces(token_pieces(frame(spark, texts.items()), RANKS, 64), 64).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in pieces[1:])
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


@given(st.lists(st.integers(1, 40), max_size=60))
def test_plans_place_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=41)
    used = Counter()
    for pattern, times in plan_sequences(counts):
        assert times > 0 and sum(size * n for size, n in pattern.items()) <= 40
        used.update({size: n * times for size, n in pattern.items()})
    assert used == Counter(lengths)


@given(st.lists(st.integers(1, 50), min_size=1, max_size=80), st.integers(1, 6))
def test_even_bins_are_the_smallest_that_work(sizes, bins):
    sizes.sort(reverse=True)
    load = Counter()
    for size, number in zip(sizes, even_bins(sizes, bins)):
        load[number] += size
    assert len(load) <= bins and max(load.values()) <= sum(sizes) / bins + max(sizes)
    assert len(best_fit(sizes, 50)) == len(sizes)


@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_common_subsequence(one, other):
    row = [0] * (len(other) + 1)
    for x in one:
        row = _next_row(row, x, other)
    assert common_subsequence(one, other) == row[-1]


def _next_row(row, x, other):
    new = [0]
    for j, y in enumerate(other):
        new.append(row[j] + 1 if x == y else max(new[-1], row[j + 1]))
    return new


def test_embeddings_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base, base[:10] + 0.1 * rng.standard_normal((10, 16)), base[:3]])
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0, None])]
    found = {r.vec_id: r.n_links for r in near_duplicate_embeddings(spark.createDataFrame(data, "vec_id bigint, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert found == {**dict(enumerate(links.tolist())), 100: 0, 101: 0, 102: 0, 103: 0}


def test_leaks_are_found_in_copies_and_not_elsewhere(spark):
    item = "the narrow bridge over the silent river was built by seven careful masons in spring"
    words = LONG.split()
    changed = item.replace("narrow", "small").replace("silent", "calm")
    docs = frame(spark, [(1, " ".join([*words[:90], item, *words[90:200]])), (2, changed), (3, LONG), (4, None), (5, "the river")])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert benchmark_leaks(docs, benchmark.limit(0)).collect() == []


def test_licences_and_personal_data(spark):
    docs = frame(spark, [(1, "Text.\nReleased under the MIT License."), (2, "CC-by, cc by"), (3, "mail a.b@mail.example.com or +1 (212) 555-0100, 10.0.0.300")])
    rows = {r.doc_id: (r.labels, r.n_base, r.first_word, r.last_word) for r in license_statements(docs).collect()}
    assert rows == {1: ("mit", 0, None, None), 2: ("cc-by", 2, 0, 2), 3: ("", 0, None, None)}
    found = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in found[3]] == [("email", 5, 25), ("phone", 29, 46)] and not found[1]


def test_long_benchmark_items_are_found(spark):
    words = [f"term{i * i % 1009}x{i}" for i in range(1500)]
    items = [(1, " ".join(words[:300])), (2, " ".join(words[300:900])), (3, " ".join(words[900:930]))]
    docs = frame(spark, [(i, f"{LONG[:3000 + 70 * i]} {text} {LONG[:2000]}") for i, text in items] + [(4, LONG)])
    found = benchmark_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_local_phone_numbers_in_running_text(spark):
    # Made-up numbers.
    texts = ["call 212-555-0100", "please call (212) 555-0101 today", "212-555-0102", "call +1 212-555-0103", "call +1 (212) 555-0104", "part 9-212-555-0105"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans or []] for r in personal_data(frame(spark, enumerate(texts))).collect()}
    assert found == {0: [("local_phone", 5, 17)], 1: [("local_phone", 12, 26)], 2: [("local_phone", 0, 12)],
                     3: [("phone", 5, 20)], 4: [("phone", 5, 22)], 5: []}


def test_long_secrets_are_covered_to_their_end(spark):
    # A made-up token.
    text = "token: " + "a1B2" * 2000
    found = personal_data(frame(spark, [(1, text + " end")])).first().spans
    assert [(s.kind, s.start, s.end) for s in found] == [("secret", 0, len(text))]


def test_every_language_is_learned(spark):
    # Made-up languages, each with its own three letters; the first has three spellings of its tag.
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [letters[i // 26] + letters[i % 26] for i in range(70)]
    text = lambda i: " ".join(letters[(i * k + i // 26) % 26] + letters[(i + k) % 26] + letters[i // 3 % 26] for k in range(1, 40))
    rows = [(i, text(i), name) for i, name in enumerate(names)] + [(100, text(0), "AA"), (101, text(0), "aa-US"), (102, text(0), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_trigrams(docs)
    assert model[0] == names and model[1].shape[0] == 70
    none = F.lit(None).cast("string")
    found = identify_languages(docs.select(F.col("doc_id").alias("row_id"), "text", none.alias("declared"), none.alias("suffix"), none.alias("host")), model)
    assert {r.row_id: r.language for r in found.collect()} == {**dict(enumerate(names)), 100: "aa", 101: "aa", 102: "aa"}


def test_notices_are_found_across_lines_and_not_in_scattered_words(spark):
    texts = ["Some code.\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
             "All of the visitors said that their rights to a seat were reserved by the host",
             "released under the terms of the\nMIT license", "All rights\nare reserved", LONG + "\nReleased\nunder the MIT\n\nLicense " + LONG,
             "released under the\n" + LONG + "\nmit license"]
    found = {r.doc_id: (r.labels, r.score) for r in license_statements(frame(spark, enumerate(texts))).collect()}
    assert found == {0: ("bsd", 1.0), 1: ("", 0.0), 2: ("mit", 1.0), 3: ("reserved", 1.0), 4: ("mit", 1.0), 5: ("", 0.0)}


def test_similar_licences_are_told_apart(spark):
    texts = {"Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc", "licensed under a Creative Commons Attribution-ShareAlike license": "cc-by-sa",
             "licensed under a Creative Commons Attribution license": "", "Licensed under the Mozilla License, version 2.0": "",
             "Licensed under CC BY 4.0\nImages: licensed under CC BY-NC 4.0": "cc-by,cc-by-nc"}
    found = {r.doc_id: r.labels for r in license_statements(frame(spark, enumerate(texts))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_quality_and_language_on_held_out_rows(spark):
    # The smaller tables have too few low-quality labels to learn from.
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_quality(docs, labels, labels.doc_id % 3 != 1)
    rows = score_quality(docs, model).join(labels, "doc_id").where("doc_id % 3 = 1").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.85
    found = identify_languages(docs.select(F.struct("doc_id", "lang").alias("row_id"), "text", *(F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host"))), fit_trigrams(docs, 50))
    assert np.mean([r.language == r.row_id.lang for r in found.collect()]) > 0.97


def test_vectors_keep_few_filters_when_the_code_grows():
    rng = np.random.default_rng(2)
    one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 400, 64)))
    other = other - (one * other).sum(axis=1, keepdims=True) * one
    near = 0.951 * one + np.sqrt(1 - 0.951 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    assert code_size(100_000) == code_size(1_000_000) == 256 and code_size(100_000_000) > 1000
    for half, most in ((256, 32), (code_size(60_000_000), 60)):
        first, second = cap_filters(one, half), cap_filters(near, half)
        assert np.mean([len(x) for x in first]) < most
        assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(first, second)]) > 0.98
