"""The pipeline over a small folder of made-up documents."""

import corpus_pipeline

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(seed, words=60):
    """Made-up words; the same seed gives the same text."""
    return " ".join(LETTERS[(seed * k) % 26] + LETTERS[(seed + k * k) % 26] + LETTERS[(seed * seed + k) % 26] + "o" for k in range(1, words + 1))


def test_rows_that_share_an_id_are_judged_alone(spark, tmp_path):
    item = "the narrow bridge over the silent river was built by seven careful masons in spring"
    rows = [(1, prose(3)), (1, prose(3)),  # repeated: one stays
            (2, prose(5)), (2, prose(3)),  # one id, of which one text is a copy of document 1
            (3, f"{prose(7)} {item} {prose(9)}"), (3, prose(11)),  # one id, of which one text holds a benchmark item
            (None, prose(15)), (4, prose(17)), (5, ""), (6, "12 34 56")]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in kept.collect()]
    assert len([t for _, t in texts if t == prose(3)]) == 1 and (2, prose(5)) in texts and len(texts) == 8
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and len(clean.collect()) == len(rows) - 1 and (3, prose(11)) in [(r.doc_id, r.text) for r in clean.collect()]

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The copy under id 2 lost its only line to document 1, and is packed as an empty text.
    assert sorted((r.doc_id or 0, r.length > 1) for r in packed) == [(0, True), (1, True), (2, False), (2, True), (3, True), (4, True)]
    assert {r.sequence_id for r in packed} == {0}
