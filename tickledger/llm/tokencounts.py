"""Number of subword tokens of texts under a unigram vocabulary.

A pre-token is a word with a leading blank sign. Its best split into pieces is
found from left to right: the best score of each prefix comes from those of
shorter prefixes. Distinct pre-tokens are sorted, which is the order of a walk
through their trie, so the scores of a prefix that several share are computed
once; the token count at a word's end is kept for all its occurrences, also in
later texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm.words import NOT_SPACE, Words, look_up, split_words, text_slices

BLANK = "▁"
VOCABULARY = "piece_bpe_32k.model"
#: Bytes of text whose distinct words are counted together.
SLICE_BYTES = 4 << 20
#: Distinct words whose counts a Python worker remembers; beyond, it begins anew.
REMEMBERED = 4_000_000


@lru_cache(maxsize=2)
def load_pieces(path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece file.

    Pieces are listed by frequency, so the n-th gets a probability in proportion
    to 1 / n. Control signs and bytes are no pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    use = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    every = log(sum(1 / (n + 1) for n in range(len(use))))
    return {model.id_to_piece(i): -log(n + 1) - every for n, i in enumerate(use)}


class Pieces(NamedTuple):
    """Scores of pieces, the lengths of those that end in two given characters, and a byte's score."""

    scores: dict[str, float]
    sizes: dict[str, list[int]]
    rare: float


def index_pieces(scores: dict[str, float]) -> Pieces:
    """Pieces ready for count_tokens."""
    sizes: dict[str, set[int]] = {}
    for piece in scores:
        if len(piece) > 1:
            sizes.setdefault(piece[-2:], set()).add(len(piece))
    return Pieces(scores, {end: sorted(n) for end, n in sizes.items()}, min(scores.values(), default=0.0) - 1)


def count_tokens(words: list[str], pieces: Pieces) -> list[int]:
    """Tokens in the best split of each word; words are distinct and sorted.

    A character that no piece covers counts as its UTF-8 bytes, each less likely
    than any piece. Of equally good splits the one with fewer tokens counts.
    """
    known, sizes, rare = pieces
    scores, counts, before, out = [0.0], [0], "", []
    for word in words:
        text = BLANK + word
        shared = 0
        for x, y in zip(before, text, strict=False):
            if x != y:
                break
            shared += 1
        del scores[shared + 1 :], counts[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            best, n = known.get(text[end - 1]), 1
            if best is None:
                n = len(text[end - 1].encode())
                best = rare * n
            best, n = best + scores[-1], n + counts[-1]
            for size in sizes.get(text[end - 2 : end], ()):
                if size <= end and (score := known.get(text[end - size : end])) is not None:
                    score += scores[end - size]
                    if score > best or (score == best and counts[end - size] + 1 < n):
                        best, n = score, counts[end - size] + 1
            scores.append(best)
            counts.append(n)
        out.append(counts[-1])
        before = text
    return out


class TokenCounter:
    """Token counts of words by their hash; each distinct word is split once while it is remembered."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, words: Words, data: np.ndarray) -> np.ndarray:
        """Tokens of each word of the texts in data."""
        distinct, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
        place = look_up(self.hashes, distinct)
        new, raw = np.flatnonzero(place < 0), data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.start[at[new]].tolist(), words.end[at[new]].tolist(), strict=True)]
        order = sorted(range(len(texts)), key=texts.__getitem__)
        tokens = np.zeros(len(distinct), np.int64)
        tokens[place >= 0] = self.counts[place[place >= 0]]
        tokens[new[order]] = count_tokens([texts[i] for i in order], self.pieces)
        if len(self.hashes) > REMEMBERED:
            self.hashes, self.counts = distinct, tokens
        else:
            hashes = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(hashes)
            self.hashes, self.counts = hashes[order], np.concatenate([self.counts, tokens[new]])[order]
        return tokens[which]


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(index_pieces(load_pieces(path)))


def token_counts(text: Column, path: str) -> Column:
    """Column of (n_words, n_tokens) for whole texts; both are 0 for a null or empty text.

    path: a SentencePiece file that every executor can read. Repeated rows get
    equal counts, and other columns play no part.
    """

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(path)
        for array in texts:
            parts = [np.zeros((2, 0), np.int64)]
            for _, _, data, bounds in text_slices(array, SLICE_BYTES):
                words = split_words(data, bounds, NOT_SPACE, lower=False)
                sums = np.concatenate([[0], np.cumsum(counter.count(words, data))])
                parts.append(np.stack([np.diff(words.first), sums[words.first[1:]] - sums[words.first[:-1]]]))
            n_words, n_tokens = np.concatenate(parts, 1)
            yield pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_tokens)], ["n_words", "n_tokens"])

    return count(text.cast("string"))


def document_tokens(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary is by default the one in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = token_counts(docs["text"], path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return docs.select("doc_id", counts.alias("found")).select("doc_id", "found.*")
