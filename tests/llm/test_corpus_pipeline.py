"""Pipeline stages on small made-up documents with missing values."""

from __future__ import annotations

import random

import corpus_pipeline
from sentinela.llm.mixing import plan_mix

KIND = "doc_id long, text string, source string, n_chars long, component_id long"  # the last clashes with a working column


def test_stages_keep_clean_documents_and_their_columns(spark):
    rng = random.Random(8)
    prose = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(80))
    copy, alone, nameless = prose(), prose(), prose()
    rows = [(1, copy), (2, copy), (3, copy + " more"), (4, alone), (None, nameless), (5, None), (6, ""), (7, None)]
    docs = spark.createDataFrame([(i, t, None, None, 9) for i, t in rows], KIND)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = {(1, copy), (4, alone), (None, nameless), (5, None), (6, ""), (7, None)}
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == want
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert cut.columns == docs.columns and {(r["doc_id"], r["text"]) for r in cut.collect()} == want
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_texts_without_copies_or_repeats_are_not_joined(spark):
    rng = random.Random(10)
    copy, *others = (" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(9))
    docs = spark.createDataFrame([(1, copy), (2, copy), *enumerate(others, 3), (None, copy)], "doc_id long, text string")
    for stage, left in ((corpus_pipeline.drop_near_duplicates, {(1, copy)}), (corpus_pipeline.cut_repeated_passages, {(1, copy), (2, "")})):
        kept = stage(spark, docs, "")
        plan = kept._jdf.queryExecution().optimizedPlan()
        while plan.nodeName() == "Project":
            plan = plan.children().apply(0)
        assert plan.nodeName() == "Union" and "Join" not in plan.children().apply(1).toString()
        assert {(r.doc_id, r.text) for r in kept.collect()} == {*enumerate(others, 3), (None, copy), *left}


def test_a_copy_with_text_added_is_a_near_duplicate(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(5000)}" for _ in range(95)]
    rows = [(1, " ".join(words[:80])), (2, " ".join(words)), (3, " ".join(words[40:] + words[:20]))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


def test_the_mix_holds_what_the_plan_says_for_repeated_and_missing_ids(spark):
    rows = [(1, "a b c", "x"), (1, "a b", "x"), (1, "a b c", "x"), (None, "d e f g", "y"), (None, "d e f g", "y"), (None, "h", "y"), (None, None, "y"), (2, "i j", None)]
    docs = spark.createDataFrame([(*r, 0, "s") for r in rows], "doc_id long, text string, source string, place long, mix string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert set(mixed.columns) == {*docs.columns, "shard"}
    taken = {}
    for r in mixed.collect():
        taken[r.doc_id, r.text] = taken.get((r.doc_id, r.text), 0) + 1
    planned = {}
    texts = {}
    for doc_id, text, _ in rows:
        texts.setdefault((doc_id, len((text or "").split())), text)
    for r in plan_mix(docs).collect():
        if r.shards:
            key = (r.doc_id, texts[r.doc_id, r.size])
            planned[key] = planned.get(key, 0) + len(r.shards)
    assert taken == planned and sum(taken.values()) > 0
