"""License notices in texts, found by an exact set-similarity join.

Templates are short notices or phrases. A text is cut into overlapping blocks
of words, and a block matches a template if it holds at least a given share of
the template's distinct words. Words are ordered by how often they occur in the
whole corpus, rarest first: a matching block must hold one of the template's
first words (prefix filter), enough words (length filter) and enough words from
that one on (positional filter). Few blocks are left to compare in full, and
none that matches is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm.words import LETTER_OR_DIGIT, hash_words, look_up, split_words, text_slices


class Template(NamedTuple):
    """A notice to look for; a phrase matches only where its words stand consecutively."""

    label: str
    text: str
    phrase: bool = False


#: Phrases that name a license.
PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
#: Opening words of common license notices.
NOTICES = (
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("apache-2.0", "licensed under the apache license version 2.0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4.0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v. 2.0"),
)
THRESHOLD = 0.8
#: A block starts every STRIDE words and has twice as many, so any template lies whole in one.
STRIDE = 64

MATCHES = "struct<n_words:bigint,matches:array<struct<label:string,phrase:boolean,word:bigint,containment:double>>>"


class _Known(NamedTuple):
    label: str
    phrase: bool
    words: np.ndarray
    ranks: np.ndarray
    need: int


def word_frequencies(texts: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each of the given word hashes occurs in all texts (one text column)."""
    known = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                at = look_up(known, split_words(data, bounds, LETTER_OR_DIGIT).hash)
                total += np.bincount(at[at >= 0], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    counted = texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(known[r.word]): r.n for r in counted.collect()}


def find_notices(
    texts: DataFrame, column: str, templates: tuple[Template, ...] = PHRASES + NOTICES, threshold: float = THRESHOLD
) -> Column:
    """Column that holds, for each text, its number of words and every match.

    A phrase gives one match for each place (word: its first word, from 0). Any
    other template gives one for each matching block (word: the block's first
    word). A null or empty text has no words and no matches. Repeated rows get
    the same result each; other columns play no part. Counting how frequent the
    templates' words are takes one pass over all texts when this is called.
    """
    hashes = [hash_words(t.text) for t in templates]
    if any(not 0 < len(h) <= STRIDE for h in hashes):
        raise ValueError(f"a template must have 1 to {STRIDE} words")
    often = word_frequencies(texts.select(F.col(column).cast("string")), np.concatenate(hashes))
    order = sorted({int(x) for h in hashes for x in h}, key=lambda x: (often.get(x, 0), x))
    rank = {x: i for i, x in enumerate(order)}
    known = np.array(sorted(order), np.uint64)
    rank_of = np.array([rank[int(x)] for x in known])
    wanted, first = [], {}
    for t, h in zip(templates, hashes, strict=True):
        ranks = np.array(sorted({rank[int(x)] for x in h}))
        need = len(ranks) if t.phrase else int(np.ceil(threshold * len(ranks) - 1e-9))
        for r in ranks[: len(ranks) - need + 1]:
            first.setdefault(int(r), []).append(len(wanted))
        wanted.append(_Known(t.label, t.phrase, h, ranks, need))
    starts = np.array(sorted(first))

    def search(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[list[dict]]]:
        words = split_words(data, bounds, LETTER_OR_DIGIT)
        at = look_up(known, words.hash)
        place = np.flatnonzero(at >= 0)
        ranks = rank_of[at[place]]
        found: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
        seeds = place[np.isin(ranks, starts)]
        text = np.searchsorted(words.first, seeds, "right") - 1
        block = (seeds - words.first[text]) // STRIDE
        pairs = np.stack([np.concatenate([text, text]), np.concatenate([block, block - 1])], 1)
        for i, k in np.unique(pairs[pairs[:, 1] >= 0], axis=0):
            begin = int(words.first[i] + k * STRIDE)
            a, b = np.searchsorted(place, [begin, min(begin + 2 * STRIDE, words.first[i + 1])])
            own = np.unique(ranks[a:b])
            for t in sorted({t for r in own for t in first.get(int(r), ())}):
                found[i] += _matches(wanted[t], own, words.hash, place[a:b], begin, int(words.first[i]), int(words.first[i + 1]))
        return np.diff(words.first), found

    @F.arrow_udf(MATCHES)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("word", pa.int64()), ("containment", pa.float64())]))
        for array in texts:
            n_words, found = [np.zeros(0, np.int64)], []
            for _, _, data, bounds in text_slices(array):
                n, matches = search(data, bounds)
                n_words.append(n)
                found += matches
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), pa.array(found, kind)], ["n_words", "matches"])

    return scan(F.col(column).cast("string"))


def _matches(t: _Known, own: np.ndarray, hashes: np.ndarray, place: np.ndarray, begin: int, first: int, last: int) -> list[dict]:
    """Matches of one template in the block from word begin on, whose template words have the ranks own."""
    if len(own) < t.need:
        return []
    common = np.flatnonzero(np.isin(t.ranks, own))
    i, j = int(common[0]), int(np.searchsorted(own, t.ranks[common[0]]))
    if 1 + min(len(t.ranks) - i - 1, len(own) - j - 1) < t.need or len(common) < t.need:
        return []
    if not t.phrase:
        return [{"label": t.label, "phrase": False, "word": begin - first, "containment": len(common) / len(t.ranks)}]
    size = len(t.words)
    at = place[(hashes[place] == t.words[0]) & (place < begin + STRIDE) & (place + size <= last)]
    return [
        {"label": t.label, "phrase": True, "word": int(p) - first, "containment": 1.0}
        for p in at
        if np.array_equal(hashes[p : p + size], t.words)
    ]


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in each document: where phrases stand, and labels of all matching notices."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", find_notices(docs, "text").alias("found")).select("doc_id", "found.*")
    phrases = F.filter("matches", lambda m: m["phrase"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")
    places = F.transform(phrases, lambda m: m["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )
