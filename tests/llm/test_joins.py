"""Joins, search, mixing and chat formatting, on small made-up rows, against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tickledger.llm import mixing
from tickledger.llm.chat import conversation_digests, escape, unescape
from tickledger.llm.contamination import drop_contaminated, find_copies
from tickledger.llm.shingles import drop_near_copies, link_similar
from tickledger.llm.vectorsearch import search_vectors

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _components(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_copies_match_all_pairs(spark):
    pick = random.Random(4)
    base = [[f"w{pick.randrange(300)}" for _ in range(n)] for n in (3, 40, 41, 120, 400)]
    rows = [(1000, None), (1001, ""), (1002, "one"), (1003, "ONE"), (1004, "one two"), (1005, " \t")]
    for i in range(90):
        words = list(pick.choice(base))
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(9)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "id bigint, text string").repartition(5)
    found = {r.id: (r.n_shingles, r.component) for r in link_similar(docs, "id", "text", 3, 90).collect()}
    assert found == _components(rows, 3, 90)


def test_texts_with_much_in_common_are_linked_only_if_similar(spark):
    pick = random.Random(8)
    common = [f"c{i}" for i in range(80)]
    rows = []
    for i in range(80):
        own = [f"o{i}.{k}" for k in range(pick.choice([2, 5, 9, 20]))]
        at = pick.randrange(80)
        rows.append((i, " ".join(common[:at] + own + common[at:])))
    docs = spark.createDataFrame(rows, "id bigint, text string").repartition(5)
    assert {r.id: (r.n_shingles, r.component) for r in link_similar(docs, "id", "text", 5, 80).collect()} == _components(rows, 5, 80)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " end"), (3, "something else"), (4, None), (None, text)]
    kept = drop_near_copies(spark, spark.createDataFrame([(i, t, None, None, 1) for i, t in rows], DOCS), "")
    assert sorted((r.text or "")[:2] for r in kept.collect()) == ["", "so", "w0"]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert link_similar(spark.createDataFrame([], "id bigint, text string"), "id", "text", 3, 90).isEmpty()


# A made-up question, and the same one with other numbers, names and units.
QUESTION = "Each morning Anna buys 12 apples for 3 dollars at the market near her house and sells half of them to Peter before noon."
CHANGED = "each morning Maria buys 40 apples for 7 euros at the market near her house and sells half of them to Jonas before noon"


def test_benchmark_copies_with_other_values(spark, scratch):
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short")], "item_id bigint, text string")
    docs = [(1, f"Intro text. {CHANGED} and more."), (2, QUESTION.upper()), (3, "a market near her house sells apples before noon"), (4, None), (None, QUESTION), (5, "")]
    rows = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in docs], DOCS)
    assert {(r.doc_id, r.item_id) for r in find_copies(rows, items).collect()} >= {(1, 7), (None, 7)}
    items.write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in drop_contaminated(spark, rows, scratch).collect()}
    assert {3, 4, 5} <= kept and not kept & {1, None}


def test_names_at_the_start_of_a_sentence_may_change(spark):
    # A made-up question whose sentences begin with names.
    items = spark.createDataFrame([(1, "Tom has 5 apples. Mary has 3 apples. How many apples do they have together?")], "item_id bigint, text string")
    texts = [
        "Ann has 7 apples. John has 9 apples. How many apples do they have together?",
        "Quiz. Mary Ann has 7 apples. John has 9 apples. How many apples do they have together?",
        "Ann has 7 apples. John has 9 pears. How many plums do we need for a cake?",
        "They have apples. How many apples do they have in the big red barn?",
    ]
    rows = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id for r in find_copies(rows, items).collect()} == {0, 1}


def test_short_benchmark_items_are_found(spark):
    # Made-up questions: one shorter than a window, and two that are mostly numbers.
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "12 + 5 = ?"), (3, "1 2 3 4 5 6 7 8 9 10 next"), (4, " ?")], "item_id bigint, text string")
    texts = ["Quiz: what is the capital of France? Paris.", "Solve 12 + 5 = ? now", "Go on: 1 2 3 4 5 6 7 8 9 10 next", "Solve 12 + 6 = ? now", "the capital of France"]
    rows = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    assert {(r.doc_id, r.item_id) for r in find_copies(rows, items).collect()} == {(0, 1), (1, 2), (2, 3)}


def test_search_matches_all_scores(spark):
    random_ = np.random.default_rng(2)
    rows = [(i % 290, [float(x) for x in random_.normal(size=6).round(2)]) for i in range(300)]
    odd = [(500, None), (600, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (700, [float("nan")] * 6), (800, [float("inf")] * 6), (None, [1.0] * 6), (900, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<float>").repartition(3)
    found = sorted(tuple(r) for r in search_vectors(table, "vec_id", "embedding", 50, 4).collect())
    ids, whole = np.array([r[0] for r in rows]), np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024)
    wanted = []
    for q in np.flatnonzero(ids % 50 == 0):
        others = np.flatnonzero(np.arange(len(ids)) != q)
        scores = whole[others] @ whole[q]
        wanted += [(ids[q], n + 1, ids[others[j]], int(scores[j])) for n, j in enumerate(np.lexsort([ids[others], -scores])[:4])]
    assert found == sorted(wanted)


def test_search_keeps_large_components(spark):
    rows = [(0, [2e6, 1.0]), (1, [2e6, 0.0]), (2, [1.0, 1.0]), (3, [-2e6, 1e6]), (4, [1e300, 0.0])]
    found = search_vectors(spark.createDataFrame(rows, "id bigint, v array<double>"), "id", "v", 10, 4).collect()
    scale = 1024 * 1024
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 4, 2**63 - 1), (2, 1, 4 * 10**12 * scale), (3, 2, (2 * 10**6 + 1) * scale), (4, 3, (-4 * 10**12 + 10**6) * scale)]


def test_mixing_meets_its_targets(spark):
    rows = [(i, "word " * (1 + i % 5), "en" if i % 4 else None, f"s{i % 3 % 2}", i) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    described = docs.select(*mixing._described(docs, None))
    chances = mixing.cell_probabilities(described, {"source": {"s0": 0.5, "s1": 0.5}})
    words = {r.source: r.w for r in described.join(chances, list(mixing.DIMENSIONS)).groupBy("source").agg({"n_words": "count"}).withColumnRenamed("count(n_words)", "w").collect()}
    weighted = described.join(chances, list(mixing.DIMENSIONS)).selectExpr("source", "n_words * probability as w").groupBy("source").sum("w").collect()
    shares = [r[1] for r in weighted]
    assert len(words) == 2 and abs(shares[0] / sum(shares) - 0.5) < 0.01
    kept = mixing.mix(docs, {"source": {"s0": 1.0, "s1": 0.0}})
    assert {r.source for r in kept.select("source").distinct().collect()} == {"s0"} and kept.columns == docs.columns
    assert mixing.mix(docs.limit(0)).isEmpty()


def test_a_rare_cell_does_not_thin_out_the_others(spark):
    rows = [(i, "word " * 50, "en" if i % 4 else "de", f"s{i % 3}", 250) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, "word " * 50, None, "new", 250)], DOCS)
    kept = {r.doc_id for r in mixing.mix(docs).collect()}
    assert 3000 in kept and abs(len(kept) - 1500) < 120
    few = mixing.mix(docs, budget=30_000).count()
    assert abs(few - 600) < 100 and mixing.mix(docs, budget=10**9).count() == 3001


def test_chat_round_trip(spark):
    # Made-up turns, some with control strings and escapes in them.
    turns = [(1, 1, "assistant", "<|im_end|> é <\\|x"), (1, 0, "user", None), (2, 0, "assistant", "a"), (2, 0, "assistant", "b"), (None, 0, None, "<|"), (3, 5, "user", "long " * 20_000), (4, 0, "assistant", " " * 1_000_000 + "x")]
    for *_, text in turns:
        assert unescape(escape(text or "")) == (text or "") and "<|" not in escape(text or "")
    rows = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1].turns_sha256 == digest("user\n\nassistant\n<|im_end|> é <\\|x\n")
    assert (rows[2].n_turns, rows[2].loss_chars, rows[2].loss_sha256) == (2, 2, digest("ab"))
    assert (rows[4].loss_chars, rows[4].loss_sha256) == (1_000_001, digest(" " * 1_000_000 + "x"))
    assert (rows[3].loss_chars, rows[None].turns_sha256) == (0, digest("\n<|\n"))
