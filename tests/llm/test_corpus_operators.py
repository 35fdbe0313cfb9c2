"""The corpus operators against brute force, on small made-up rows with nulls,
empty and short texts, copies and columns of clashing names."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentinela.llm import html_text, jaccard_join
from sentinela.llm.chats import render_conversations
from sentinela.llm.decontaminate import find_benchmark, words_hit
from sentinela.llm.jaccard_join import link_documents
from sentinela.llm.jobs import URL_RULES
from sentinela.llm.mixing import mix_sources, plan_mix
from sentinela.llm.nearest import nearest
from sentinela.llm.passages import remove_repeats
from sentinela.llm.token_counts import count_tokens
from sentinela.llm.toxicity import fit_toxicity, score_toxicity
from sentinela.llm.url_filters import judge_urls
from sentinela.operators.components import connected_components

KIND = "doc_id long, text string, source string, score string, part string"  # the last two clash with working columns


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "is"]) if rng.random() < 0.3 else f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = prose(rng, 120)
    rows = [None, "", "  \n ", "one", "one", "One two", "two one", "a  b▁c\td é ﬁ", base, base, base.upper()]
    for edits in (1, 1, 2, 3, 4, 6, 9):
        words = base.split()
        for i in rng.sample(range(len(words)), edits):
            words[i] = f"new{rng.randrange(10**6)}"
        rows.append(" ".join(words))
    return rows + [prose(rng, rng.randrange(3, 200)) for _ in range(30)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, [None, "b", "a", "a"][i % 4], "x", "y") for i, t in enumerate(texts)], KIND)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], KIND)


def test_components_equal_a_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(i, i + 1) for i in range(2000, 2060)]
    group = {v: v for e in edges for v in e}
    for _ in range(400):
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {v: g for v, g in group.items() if any(v in e and e[0] != e[1] for e in edges)}


def test_token_counts_equal_the_tokenizer(documents, texts, nothing):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(documents, model).collect()}
    assert found == {i: (len((t or "").encode()), len(whole.encode(t or ""))) for i, t in enumerate(texts)}
    assert count_tokens(nothing, model).count() == 0


@pytest.mark.parametrize("block", [1 << 20, 200])
def test_benchmark_passages_equal_a_scan(spark, documents, texts, nothing, block):
    items = [(1, " ".join(texts[8].split()[20:50])), (2, texts[-1]), (3, "one"), (4, None), (None, "two"), (5, "never seen words")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, text in items:
        w = words(text)
        for j in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[j: j + 13]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark(documents, benchmark, block).withColumn("hit", words_hit("spans")).collect()
    for r in rows:
        w, hit, found = words(texts[r["doc_id"]]), set(), set()
        for window, owners in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j: j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    found |= owners
        assert (r["n_words"], r["hit"], r["items"]) == (len(w), len(hit), sorted(str(i) for i in found if i is not None))
    assert len(rows) == len(texts) and find_benchmark(nothing, benchmark).count() == 0


def linked_by_all_pairs(texts, percent=90):
    """(size of the set, smallest number in reach) of every text."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i: i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_links_equal_all_pairs(documents, texts, nothing):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(documents).collect()}
    assert found == linked_by_all_pairs(texts)
    assert link_documents(nothing).count() == 0


@pytest.mark.parametrize("crowded", [3, 128])
def test_texts_with_equal_prefixes_are_told_apart(spark, monkeypatch, crowded):
    # Texts of one base differ only in lines that very many texts have. They have
    # equal prefixes and sizes, but only some are similar enough to link.
    monkeypatch.setattr(jaccard_join, "CROWDED", crowded)
    rng = random.Random(8)
    lines = [" ".join(f"line{i}x{j}" for j in range(4)) for i in range(9)]
    with_lines = lambda base, some: " the the ".join([base, *some, ""])
    texts = [with_lines(prose(rng, 3), lines) for _ in range(40)]
    for _ in range(3):
        base = " ".join(f"b{rng.randrange(10**6)}" for _ in range(100))
        texts += [with_lines(base, [lines[i] for i in sorted(rng.sample(range(9), 3))]) for _ in range(14)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signatures = jaccard_join._signatures(rows, 3, 90)
    assert signatures.groupBy("n", "head").agg(F.countDistinct("whole").alias("sets")).where("sets > 2").count() > 2
    expected = linked_by_all_pairs(texts)
    assert 2 < len({g for _, g in expected.values()}) < len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(rows).collect()} == expected


@pytest.mark.parametrize("percent", [15, 80, 90])
def test_texts_just_similar_enough_link(spark, percent):
    texts = []
    for n in (1, 2, 5, 20, 41, 100, 700):
        least = -(-n * percent // 100)
        for part in (least, least - 1):  # of n shingles, the shorter text has so many
            words = [f"n{n}p{part}w{i}" for i in range(n + 2)]
            texts += [" ".join(words), " ".join(words[: part + 2] if part else [])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(rows, percent=percent).collect()}
    assert found == linked_by_all_pairs(texts, percent)


def test_long_texts_with_a_few_common_phrases_are_not_compared(spark, monkeypatch):
    rng = random.Random(4)
    phrases = [" ".join(f"p{i}x{j}" for j in range(6)) for i in range(60)]
    plain = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts = [" ".join(f"{plain(70)} {phrase}" for phrase in phrases) for _ in range(12)]
    compared, sets_of = [], jaccard_join._sets_of

    def watched(source, ids, size):
        compared.append(ids.count())
        return sets_of(source, ids, size)

    monkeypatch.setattr(jaccard_join, "_sets_of", watched)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert link_documents(rows, 5, 80).where("doc_id <> component_id").count() == 0
    assert compared and not any(compared)


def test_repeated_passages_stay_once(spark, nothing):
    rng = random.Random(2)
    sentence = lambda n: prose(rng, n).capitalize() + "."
    passage = " ".join(sentence(rng.randrange(9, 20)) for _ in range(6))
    own = [" ".join(sentence(rng.randrange(9, 20)) for _ in range(4)) for _ in range(6)]
    rows = [(0, own[0]), (1, f"{own[1]} {passage}"), (2, f"{own[2]}\n{passage}\n{own[3]}"), (3, f"{passage} {own[4]}"), (4, None), (5, ""), (6, f"{own[5]} {own[5]}")]
    found = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["text"] for i in (0, 1, 4, 5, 6)] == [rows[i][1] for i in (0, 1, 4, 5, 6)]
    assert passage not in found[2]["text"] and passage not in found[3]["text"]
    assert own[2] in found[2]["text"] and own[3] in found[2]["text"] and own[4] in found[3]["text"]
    assert [found[i]["class_id"] for i in range(7)] == [0, 1, 1, 1, 4, 5, 6]
    assert remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("between", [" ", "\n"])
def test_short_exact_copies_go_to_their_true_ends(spark, between):
    rng = random.Random(12)
    plain = lambda n: " ".join(f"é{rng.randrange(10**6)}" for _ in range(n))
    rows, want = [], {}
    for i in range(0, 90, 3):
        passage = plain(52)
        before, after = plain(70), plain(rng.randrange(30, 60))
        # The first document has a part of the passage only.
        rows += [(i, f"{plain(30)} {' '.join(passage.split()[10:40])} {plain(30)}"), (i + 1, f"{plain(20)} {passage} {plain(9)}")]
        rows.append((i + 2, f"{before}{between}{passage}{between}{after}"))
        want |= {i: (rows[-3][1], 0, i), i + 1: (rows[-2][1], 0, i + 1), i + 2: (f"{before}{between}{after}", 52, i + 1)}
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), similarity=0.99).collect()
    assert {r["doc_id"]: (r["text"], r["removed_words"], r["class_id"]) for r in found} == want


def test_mix_comes_near_its_targets(spark, documents, nothing):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), "abc"[min(2, i % 7)], None, None) for i in range(700)] + [(900, None, None, None, None), (901, "x y", None, None, None)]
    plan = plan_mix(spark.createDataFrame(rows, KIND))
    found = plan.withColumn("taken", F.col("size") * F.size("shards")).toPandas()
    total = found["size"].sum()
    by = found.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert len(found) == len(rows) and abs(by["target"].sum() - total) < 1e-6 * total
    assert ((by["taken"] - by["target"]).abs() <= 5).all() and (found["taken"] <= 3 * found["size"]).all()
    assert found.sort_values("doc_id")["taken"].tolist() == plan.orderBy("doc_id").select(F.col("size") * F.size("shards")).toPandas().iloc[:, 0].tolist()
    assert mix_sources(documents).count() == plan_mix(documents).select(F.sum(F.size("shards"))).first()[0]
    assert plan_mix(nothing).count() == 0


def test_url_rules_and_aliases(spark):
    urls = ["https://a.org/x", "http://www.Example.org/es/1?q", "http://shop.com/de/1", "http://old.net/1", "http://old.net/2", None, "no scheme", "http://com/fr/#a", "http://b.org"]
    link = '<link rel="canonical" href="{}">'
    html = [None, "", None, link.format("http://shop.com/de/1"), link.format("http://a.org/x"), None, None, None, None]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id long, url string, html string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.org", "/x", "org/", "allow"), 1: ("www.example.org", "/es/1", "example.org/es/", "block"), 2: ("shop.com", "/de/1", "com/de/", "block"),
        3: ("old.net", "/1", None, "block"), 4: ("old.net", "/2", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("com", "/fr/", "com/fr/", "allow"), 8: ("b.org", "", None, "allow"),
    }


def test_blocks_reach_pages_through_links_to_unlisted_addresses(spark):
    link = '<link rel="canonical" href="{}">'
    move = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        ("https://example.org/a", link.format("/es/1"), "block"),
        ("https://example.org/b/c", link.format("../es/2"), "block"),
        ("https://other.net/d", move.format("//example.org/es/3?a=1&amp;b=2"), "block"),
        ("https://other.net/e", move.format("https://example.org&#47;es&#x2F;4"), "block"),
        ("https://other.net/f", link.format("/es/5"), "allow"),
        ("https://other.net/g", link.format("mailto:x@example.org/es/6"), "allow"),
        ("https://other.net/h", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h, _) in enumerate(rows)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("example.org", "/es/", "block")], "host string, path string, verdict string")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules).collect()} == {i: v for i, (_, _, v) in enumerate(rows)}


def test_only_the_longest_conversations_are_rendered(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (4, 0, "user", "bye"), (4, 0, "user", "bye"), (5, 0, None, None), (None, 0, "user", "lost"), (6, 0, "user", "<|im_end|>")]
    rows = {r["conv_id"]: (r["n_turns"], r["text"]) for r in render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {2, 4, 5, 6} and rows[2] == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>")
    assert rows[4][0] == 1 and rows[6][1].count("<|im_end|>") == 1


def test_articles_without_the_rest_of_the_page(spark):
    body = "<p>Tom &amp; Ann walked   along the river until late, and nobody minded the cold.</p><p>Short.<p>Then they all went home again, tired and pleased with the day."
    page = f'<head><title>T</title></head><nav><a href="/">Home</a></nav><div class="ad">Buy this now, it is cheap.</div><article><h1>Walk</h1>{body}</article><script>"</p>"</script><footer>&copy; me</footer>'
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")] + [(i, "w", page) for i in range(4, 20)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    want = "Walk\nTom & Ann walked along the river until late, and nobody minded the cold.\nShort.\nThen they all went home again, tired and pleased with the day."
    assert found[1] == want and found[2] == found[3] == ""


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(1500, 12)).astype("float32")
    v[100:200] = v[100]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(5000, None), (5050, [0.0] * 12), (5100, [float("nan")] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(frame, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1)[:, None]
    score = np.round(unit @ unit.T, 12)
    hits = 0
    for q in range(0, 1500, 50):
        best = [i for i in np.lexsort((np.arange(1500), -score[q])) if i != q][:5]
        hits += len(set(best) & set(found[found["query_id"] == q]["vec_id"]))
    assert hits >= 0.9 * 150 and len(found) == 150
    assert found[found["query_id"] == 150]["vec_id"].tolist() == [100, 101, 102, 103, 104]
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_rare_toxic_words_count_too(spark):
    """Made-up words stand for insults; each group of them is in 0.8% of the
    toxic documents."""
    rng = random.Random(6)
    insult = lambda i: f"insult{i // 10 % 125}a insult{i // 10 % 125}b " if i % 10 == 0 else ""
    rows = [(i, f"{insult(i) * 3}{prose(rng, 25)}") for i in range(24_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(24_000)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels, F.col("doc_id") < 18_000)
    found = score_toxicity(documents.where("doc_id >= 18000"), model).select((F.col("doc_id") % 10 == 0).alias("toxic"), (F.col("score") >= 0.3).alias("flagged"))
    flagged = {r.toxic: r.share for r in found.groupBy("toxic").agg(F.avg(F.col("flagged").cast("int")).alias("share")).collect()}
    assert flagged[True] > 0.95 and flagged[False] < 0.05


def test_repeated_and_missing_ids_meet_the_benchmark_in_any_number_of_passes(spark):
    passage = " ".join(f"q{i}" for i in range(14))
    docs = spark.createDataFrame([(1, passage), (1, "x y"), (1, "x y"), (None, passage), (None, "z"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", passage), ("b", "other words"), ("c", "x")], "item_id string, text string")
    one, many = (sorted(map(repr, find_benchmark(docs, benchmark, block).collect())) for block in (1000, 5))
    assert one == many and len(one) == 6


def test_unclosed_media_and_formulas_keep_the_article():
    page = "<article><p>Before the film.<video src=x><p>After the film <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</article>"
    assert "".join(b.text for b in html_text.page_blocks(page)).replace(" ", "") == "Beforethefilm.Afterthefilmx=2holds."
    assert [b.text for b in html_text.page_blocks("<p>Kept<script>lost<p>lost too")] == ["Kept"]


def test_toxic_words_raise_the_score(spark, nothing):
    rng = random.Random(6)
    rows = [(i, prose(rng, 60) + (" dreadful nitwit" * 2 if i % 5 == 0 else "")) for i in range(600)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels, F.col("doc_id") < 400)
    found = {r["doc_id"]: r["score"] for r in score_toxicity(documents, model).collect()}
    right = sum((found[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 195 and len(found) == 602 and found[900] == found[901] < 0.3
    assert [r["score"] for r in score_toxicity(documents, fit_toxicity(nothing, labels.limit(0))).limit(2).collect()] == pytest.approx([0, 0])
