"""Toxicity of texts by a small convolutional classifier, trained in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first 4,
5 and 6 bytes, so inflected forms of a known stem are recognised. Filters over
one, two and three words slide over the whole text; the largest answer of each
goes into a logistic layer. Each language has a threshold of its own, found on all
labelled texts that the network was not fitted on; scores are shifted so that it lies at 0.7.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm.samples import sample_by_class
from tickledger.llm.words import LETTER_OR_DIGIT, Words, look_up, split_words, text_slices

#: Labelled texts of each class that the classifier is fitted on, at most.
SAMPLE_SIZE = 2000
CUT = 0.7
BUCKET_BITS = 16
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (4, 5, 6)
EPOCHS = 4
BATCH = 32
RATE = 0.05
#: Frequent words of each language by which a text's threshold is chosen.
COMMON_WORDS = 100
#: Weight of all languages' texts in each one's threshold, as a number of texts.
SHARED_TEXTS = 30
#: Steps in which thresholds are set, for each unit of log-odds.
STEPS = 32


class Net(NamedTuple):
    """Weights of the network, and what chooses a threshold."""

    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray
    common: np.ndarray
    shares: np.ndarray
    thresholds: np.ndarray


def _buckets(words: Words) -> np.ndarray:
    shift = np.uint64(64 - BUCKET_BITS)
    return np.stack([(h >> shift).astype(np.int32) for h in (words.hash, *map(words.prefix_hash, PREFIXES))])


def _answers(x: np.ndarray, left: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Answer of each filter at each word; words beyond the text's end count as zeros."""
    out = x @ filters[0]
    for k in range(1, len(filters)):
        out[:-k] += np.where(left[:-k, None] > k, x[k:] @ filters[k], 0)
    return out


def _forward(net: Net, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Pooled answers of all filters for each text; zeros for a text without words."""
    x = sum(net.vectors[b] for b in buckets)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    full = np.diff(first) > 0
    pooled = np.zeros((len(first) - 1, FILTERS * len(WIDTHS)), np.float32)
    if full.any():
        pooled[full] = np.concatenate([np.maximum.reduceat(_answers(x, left, net.filters[w]), first[:-1][full]) for w in WIDTHS], 1)
    return np.maximum(pooled, 0)


def _languages(words: Words, net: Net) -> np.ndarray:
    """For each text the language whose frequent words make up most of it; the last place if it has none."""
    at = look_up(net.common, words.hash)
    hit = at >= 0
    votes = np.zeros((len(words.first) - 1, net.shares.shape[1]))
    np.add.at(votes, words.text_of()[hit], net.shares[at[hit]])
    return np.where(votes.any(1), votes.argmax(1), net.shares.shape[1]) if votes.shape[1] else np.zeros(len(votes), int)


def _step(net: Net, buckets: np.ndarray, first: np.ndarray, y: np.ndarray, seen: np.ndarray) -> None:
    """One step of gradient descent; only the words that gave a filter's largest answer have a gradient."""
    x = sum(net.vectors[b] for b in buckets)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    best, pooled = {}, []
    for w in WIDTHS:
        a = _answers(x, left, net.filters[w])
        best[w] = np.stack([lo + a[lo:hi].argmax(0) for lo, hi in zip(first[:-1], first[1:], strict=True)])
        pooled.append(np.take_along_axis(a, best[w], 0))
    p = np.maximum(np.concatenate(pooled, 1), 0)
    error = (1 / (1 + np.exp(-np.clip(p @ net.out + net.bias[0], -30, 30))) - y) / len(y)
    back = error[:, None] * net.out * (p > 0)
    net.out[:] -= RATE * 4 * (error @ p)
    net.bias[0] -= RATE * 4 * error.sum()
    for n, w in enumerate(WIDTHS):
        g = back[:, n * FILTERS : (n + 1) * FILTERS]
        old = net.filters[w].copy()
        for k in range(w):
            at, inside = best[w] + k, left[best[w]] > k
            at = np.where(inside, at, 0)
            own = g * inside
            net.filters[w][k] -= RATE * 4 * np.einsum("bf,bfd->df", own, x[at])
            change = (own[:, :, None] * old[k].T[None]).reshape(-1, DIMENSIONS)
            for b in buckets:
                rows = b[at].ravel()
                np.add.at(seen, rows, (change**2).sum(1))
                np.add.at(net.vectors, rows, -RATE * change / np.sqrt(seen[rows] + 1e-8)[:, None])


def fit(texts: pa.Array, toxic: np.ndarray, languages: np.ndarray) -> Net:
    """Train on whole texts with labels 0 and 1; thresholds are still to be set, see thresholds_of.

    Texts without words teach nothing. With one class only, or no rows at all,
    every text scores below the cut, or above it if all rows are toxic.
    """
    random = np.random.default_rng(5)
    parts, names = [], sorted({x for x in languages if x is not None})
    frequent: dict[str, dict[int, int]] = {x: {} for x in names}
    for lo, hi, data, bounds in text_slices(texts):
        words = split_words(data, bounds, LETTER_OR_DIGIT)
        buckets = _buckets(words)
        for i in range(hi - lo):
            a, b = words.first[i], words.first[i + 1]
            if b > a:
                parts.append((lo + i, buckets[:, a:b]))
            if b > a and languages[lo + i] is not None:
                for h, n in zip(*np.unique(words.hash[a:b], return_counts=True), strict=True):
                    frequent[languages[lo + i]][int(h)] = frequent[languages[lo + i]].get(int(h), 0) + int(n)
    tops = {x: sorted(c, key=lambda h: (-c[h], h))[:COMMON_WORDS] for x, c in frequent.items()}
    common = np.array(sorted({h for top in tops.values() for h in top}), np.uint64)
    shares = np.array([[frequent[x].get(int(h), 0) / max(1, sum(frequent[x].values())) for x in names] for h in common]).reshape(len(common), len(names))
    train = random.permutation(len(parts))
    y = np.array([toxic[parts[i][0]] for i in range(len(parts))], np.float32)

    vectors = random.normal(0, 0.05, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    often = np.zeros((2, 1 << BUCKET_BITS))
    for i in train:
        often[int(y[i]), np.unique(parts[i][1])] += 1
    n_clean, n_toxic = (y[train] == 0).sum(), (y[train] == 1).sum()
    vectors[:, 0] += (np.log((often[1] + 1) / (n_toxic + 2)) - np.log((often[0] + 1) / (n_clean + 2))) / 4
    filters = {w: random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for f in filters.values():
        f[0, 0, : FILTERS // 2] += 1
    out = random.normal(0.1, 0.05, FILTERS * len(WIDTHS)).astype(np.float32)
    net = Net(vectors, filters, out, np.array([-1.0], np.float32), common, shares, np.zeros(len(names) + 1))
    if not n_clean or not n_toxic:
        net.out[:], net.thresholds[:] = 0, -2 if n_toxic else 2
        return net
    seen = np.zeros(1 << BUCKET_BITS)
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(train), max(1, len(train) // BATCH)):
            first = np.concatenate([[0], np.cumsum([parts[i][1].shape[1] for i in batch])])
            _step(net, np.concatenate([parts[i][1] for i in batch], 1), first, y[batch], seen)

    return net


def thresholds_of(counts: np.ndarray) -> np.ndarray:
    """Threshold of each language, from counts[language, class, step of raw score]; the last row has texts of none.

    It has the fewest errors among the language's own texts and, weighing as much as
    SHARED_TEXTS of them, those of all languages. A clean text rejected counts three
    times. Of equal ones the middle of the longest run is taken. Given as a step.
    """
    every = counts.sum(0)
    weighed = np.concatenate([counts[:-1], np.zeros_like(counts[:1])]) + every * (SHARED_TEXTS / max(1, every.sum()))
    none = np.zeros((len(weighed), 1))
    missed = np.concatenate([none, np.cumsum(weighed[:, 1], 1)], 1)
    rejected = np.concatenate([np.cumsum(weighed[:, 0, ::-1], 1)[:, ::-1], none], 1)
    errors = missed + 3 * rejected
    found = np.zeros(len(weighed))
    for i, row in enumerate(errors):
        least = np.concatenate([[False], row <= row.min() + 1e-6, [False]])
        begin, end = np.flatnonzero(least[1:] & ~least[:-1]), np.flatnonzero(~least[1:] & least[:-1])
        longest = int((end - begin).argmax())
        found[i] = (begin[longest] + end[longest] - 1) / 2
    return found


def _raw_scores(array: pa.Array, net: Net) -> tuple[np.ndarray, np.ndarray]:
    """Language and log-odds of each text, before any threshold."""
    languages, scores = [np.zeros(0, int)], [np.zeros(0)]
    for _, _, data, bounds in text_slices(array):
        words = split_words(data, bounds, LETTER_OR_DIGIT)
        languages.append(_languages(words, net))
        scores.append(_forward(net, _buckets(words), words.first) @ net.out + net.bias[0])
    return np.concatenate(languages), np.concatenate(scores)


def _set_thresholds(docs: DataFrame, judged: DataFrame, net: Net) -> None:
    """Set the thresholds by the raw scores of all docs (doc_id, text) that judged (doc_id, toxic) has labels of.

    Ids and steps are shuffled, no texts; one row for each language, class and step comes to the driver.
    """

    @F.arrow_udf("int")
    def place(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            languages, raw = _raw_scores(array, net)
            yield pa.array((languages * 60 * STEPS + np.clip((raw + 30) * STEPS, 0, 60 * STEPS - 1).astype(int)).astype(np.int32))

    placed = docs.select("doc_id", place("text").alias("place"))
    found = placed.join(judged, "doc_id").groupBy("toxic", "place").count().toArrow()
    counts = np.zeros((2, len(net.thresholds) * 60 * STEPS))
    counts[found["toxic"].to_numpy(), found["place"].to_numpy()] = found["count"].to_numpy()
    if not counts.any():
        return
    # Steps beyond all scores would draw the middle of a run away from them.
    counts = counts.reshape(2, len(net.thresholds), -1).swapaxes(0, 1)
    used = np.flatnonzero(counts.any((0, 1)))
    low, high = max(0, used[0] - STEPS), used[-1] + 1 + STEPS
    net.thresholds[:] = (low + thresholds_of(counts[:, :, low:high])) / STEPS - 30


def score_toxicity(text: Column, net: Net) -> Column:
    """Column of scores from 0 to 1 for whole texts; 0.7 and more is toxic.

    Null and empty texts score as texts without words. A score depends on the
    text alone, so repeated rows agree and other columns play no part.
    """

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shift = np.log(CUT / (1 - CUT))
        for array in texts:
            languages, raw = _raw_scores(array, net)
            yield pa.array(1 / (1 + np.exp(-np.clip(raw - net.thresholds[languages] + shift, -30, 30))))

    return score(text.cast("string"))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Net:
    """Fit on at most sample_size labelled documents of each class, and set thresholds by all others with a label.

    docs: doc_id, text, lang; labels: doc_id, toxic. A fifth of the labels, by hash of the
    id, is never fitted on. Of rows with the same id one is fitted on.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(5)) == 0
    sample = F.broadcast(sample_by_class(known.where(~kept_back), "doc_id", "toxic", sample_size))
    rows = docs.join(sample, "doc_id").groupBy("doc_id", "toxic").agg(F.min(F.struct("text", "lang")).alias("of"))
    rows = rows.select("doc_id", "toxic", "of.*").toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    net = fit(texts, np.array(rows["toxic"].to_pylist()), np.array(rows["lang"].to_pylist(), object))
    if net.out.any():
        _set_thresholds(docs, known.join(sample.select("doc_id"), "doc_id", "left_anti"), net)
    return net


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of documents that are not held out.

    Every third document by checksum of its id is held out of learning.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    net = train_toxicity(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), score_toxicity(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic, with their columns as they were.

    Null and empty texts stay; repeated rows stay or go together.
    """
    net = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score_toxicity(F.col("text"), net) < CUT)
