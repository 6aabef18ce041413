"""Rearranged texts, secret scans and clusters, on small made-up rows, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tickledger.llm.clustering import cluster_vectors, clustered_vectors, first_centroids, whole_vectors
from tickledger.llm.credentials import RULES, document_secrets, find_secrets, trigram_query
from tickledger.llm.infill import infilled_documents

DOCS = "doc_id bigint, text string, form string, spans string"


def _hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _infilled(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    key = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(key[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, n, "plain", None, None, _hex(text), _hex(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = h4 % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), _hex(out), _hex(text)


def test_infilled_texts_match_a_plain_version(spark, scratch):
    pick = random.Random(3)
    texts = [None, "", "\n", "\n\n\n", "one line", "é\n日本\r\n😀 end", "has <P> inside\nx", "<<S\nS>\n>", "<\n<P\n", "long line\n" * 50_000]
    texts += ["".join(pick.choice(["a", "é", "\n", "<", "S>", "😀"]) for _ in range(pick.randrange(60))) for _ in range(200)]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id\nhere")]
    spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = [tuple(r) for r in infilled_documents(spark, scratch).collect()]
    assert sorted(found, key=repr) == sorted((_infilled(i, t) for i, t in rows), key=repr)
    assert {f[2] for f in found} == {"plain", "psm", "spm"}


# Made-up credentials; none was ever valid.
SECRETS = [
    'password = "hunter2hunter2"', "PassWd:abc", "api_key: 'x1y2z3'", "APIKEY=abcdef", "token:\"token\":\"abcdefgh\"", "secret=a token=bcdefgh",
    "AKIA" + "Q7" * 8, "AKIAAKIA" + "Z" * 11, "AKIA1", "0123456789abcdef01234567", "0123456789abcdef0123456", "deadbeef" * 5 + "G", "pass word: abcdefgh", "tokén=abcdefgh",
    "-----BEGIN RSA PRIVATE KEY-----", "https://user:pw12@host/x", "ghp_" + "a1" * 18, "xoxb-1234567890-ab", "eyJhbGciOiJI.eyJzdWIiOiIx.abc-_",
]


def _spans(text: str) -> list[tuple]:
    found = []
    for i, rule in enumerate(RULES):
        # Matches of any length come first, short ones are dropped afterwards.
        for m in re.finditer(rule.pattern.replace("[0-9a-f]{24,}", "[0-9a-f]+"), text):
            if len(m[rule.group]) >= (24 if rule.kind == "hex" else rule.least):
                found.append((m.start(), i, m.end(), rule.kind))
    return sorted(found)


def test_secrets_match_a_search_of_every_text(spark, scratch):
    pick = random.Random(5)
    texts = [None, "", "é 😀 token=abcdefgh", "token=abcdef " * 3000, *SECRETS]
    texts += [pick.choice([" ", "\n", "😀", "x", ""]).join(pick.choices([*SECRETS, "river", "key", "ass", "tokens"], k=pick.randrange(1, 12))) for _ in range(200)]
    rows = [*enumerate(texts), (2, texts[2]), (None, "secret: abcdefg")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS).repartition(3)
    found = sorted(((r.id, [tuple(s) for s in r.spans]) for r in find_secrets(docs, "doc_id", "text").collect()), key=repr)
    assert found == sorted(((i, _spans(t or "")) for i, t in rows), key=repr)
    assert {s[3] for _, spans in found for s in spans} == {r.kind for r in RULES}

    docs.write.parquet(f"{scratch}/documents.parquet")
    for row in document_secrets(spark, scratch).where("doc_id is not null").collect():
        own = _spans(texts[row.doc_id] or "")
        base, every = (",".join(f"{s[3]}:{s[0]}:{s[2]}" for s in own if s[1] < most) for most in (3, 99))
        assert (row.base_sha256, row.spans, row.n_hex) == (_hex(base), every, sum(s[1] == 2 for s in own))
    assert find_secrets(docs.limit(0), "doc_id", "text").isEmpty()


def test_trigrams_that_a_pattern_demands():
    assert trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert trigram_query("(?i:secret|Api_?Key) *=") == {frozenset({"sec", "ecr", "cre", "ret"}), frozenset({"api", "pik", "ike", "key"}), frozenset({"api", "pi_", "i_k", "_ke", "key"})}
    assert trigram_query("[0-9a-f]{24,}") == trigram_query("ab|xyz") == trigram_query("(abc)*") == {frozenset()}
    assert trigram_query("abc.+xyz") == {frozenset({"abc", "xyz"})}


def _clusters(rows: dict[int, list[int]], first: list[list[int]], rounds: int) -> tuple[dict[int, tuple], list[list[int]]]:
    centroids = [list(c) for c in first]
    for n in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in rows.items()}
        if n < rounds:
            for j in range(len(centroids)):
                own = [rows[i] for i, (_, k) in near.items() if k == j]
                if own:
                    centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (j, d) for i, (d, j) in near.items()}, centroids


@pytest.mark.parametrize("scale", [10, 5 * 10**8])
def test_clusters_match_distances_computed_anew(spark, scale):
    draw = np.random.default_rng(1)
    values = {i: [float(x) for x in draw.normal(size=4).round(3)] for i in range(200)} | {200: [0.0] * 4, 201: [0.0] * 4}
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("-inf")] * 4), (304, [1.0]), (305, [])]
    table = spark.createDataFrame([*values.items(), *odd], "id bigint, embedding array<double>").repartition(3)
    vectors = whole_vectors(table, "id", "embedding", size=4, scale=scale)
    rows = {i: [int(np.floor(x * scale)) for x in v] for i, v in values.items()}
    assert {r.id: r.vector for r in vectors.collect()} == rows
    order = sorted(rows, key=lambda i: _hex(f"2:{i}"))[:7]
    first = first_centroids(vectors, 7, 2)
    assert first == [rows[i] for i in order]
    # The last centroid lies so far off that its distances don't fit a long; it stays without vectors.
    first.append([3 * 10**9] * 4)
    found, centroids = cluster_vectors(vectors, first, 3)
    wanted, last = _clusters(rows, first, 3)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == wanted
    assert centroids.tolist() == last


def test_clusters_of_an_empty_table(spark, scratch):
    spark.createDataFrame([(1, [1.0])], "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert clustered_vectors(spark, scratch).isEmpty()
