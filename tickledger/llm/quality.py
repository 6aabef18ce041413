"""Quality of documents by co-training two classifiers that see different things.

One classifier sees the words of a text, the other the page's metadata: language,
source, length and layout (shares of digits, capitals, line ends, table bars and
other signs, and of words that repeat the one before). In each round both score all
unlabelled documents. Of those that either one is sure of, some join the other's training
rows, more of them each time. Both are calibrated on documents kept back, and the sum of their
log-odds and those of the labels' class shares gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickledger.llm.samples import sample_by_class
from tickledger.llm.words import NOT_SPACE, Words, hash_words, split_words, text_slices

#: Labelled documents of each class used in training at most.
SAMPLE_SIZE = 2000
CUT = 0.5
ROUNDS = 2
#: Documents of each class that a classifier labels in the first round at most; twice as many in the second, and so on.
TAUGHT = 150
#: How sure it must be of them.
SURE = 0.98
WORD_BUCKETS = 1 << 16
NAME_BUCKETS = 64
EPOCHS = 6
BATCH = 64
RATE = 0.5

_COLUMNS = ("text", "lang", "source")
_BYTES = np.arange(256)
_LAYOUT = (
    (_BYTES >= 0x30) & (_BYTES <= 0x39),
    (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    (_BYTES == 0x0A),
    (_BYTES == 0x7C),
    (_BYTES > 0x20) & (_BYTES < 0x7F) & ~np.isin(_BYTES, [ord(c) for c in ".,;:'\"-?|"]) & ~np.char.isalnum(np.array([chr(b) for b in _BYTES])),
)
METADATA = 2 * NAME_BUCKETS + 8 * (len(_LAYOUT) + 1) + 24


class Features(NamedTuple):
    """Rows of a sparse 0/1 matrix: row i has the columns at[first[i]:first[i + 1]]."""

    first: np.ndarray
    at: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        """The given rows, in that order."""
        parts = [self.at[self.first[i] : self.first[i + 1]] for i in rows]
        return Features(np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(int), np.concatenate([np.zeros(0, np.int32), *parts]))

    def mean_of(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of each row's columns; 0 for an empty row."""
        sums = np.concatenate([[0], np.cumsum(weights[self.at])])
        return (sums[self.first[1:]] - sums[self.first[:-1]]) / np.maximum(1, np.diff(self.first))


class Model(NamedTuple):
    """Weights of both classifiers, and each one's slope and offset of calibration."""

    words: np.ndarray
    metadata: np.ndarray
    scale: np.ndarray
    prior: float = 0.0


def _bucket(name: str | None) -> int:
    hashes = hash_words(name or "", NOT_SPACE)
    return int(hashes.sum(dtype=np.uint64) % NAME_BUCKETS) if len(hashes) else 0


def _metadata_view(data: np.ndarray, bounds: np.ndarray, words: Words, langs: list, sources: list) -> Features:
    size = np.diff(bounds)
    seen = {x: _bucket(x) for x in {*langs, *sources}}
    columns = [np.array([seen[x] for x in langs]), NAME_BUCKETS + np.array([seen[x] for x in sources])]
    columns.append(2 * NAME_BUCKETS + np.minimum(23, np.log2(size + 1).astype(int)))
    again = np.append(words.hash[1:] == words.hash[:-1], False)
    marks = [*((kind[data], bounds) for kind in _LAYOUT), (again[: len(words.hash)], words.first)]
    for n, (marked, first) in enumerate(marks):
        sums = np.concatenate([[0], np.cumsum(marked)])
        share = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))
        level = np.searchsorted([0.001, 0.005, 0.01, 0.03, 0.06, 0.12, 0.4], share)
        columns.append(2 * NAME_BUCKETS + 24 + 8 * n + level)
    table = np.stack(columns, 1)
    return Features(np.arange(len(table) + 1) * table.shape[1], table.ravel().astype(np.int32))


def _views(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> Iterator[tuple[Features, Features]]:
    for lo, hi, data, bounds in text_slices(texts):
        words = split_words(data, bounds, NOT_SPACE, lower=False)
        own = Features(words.first, (words.hash >> np.uint64(48)).astype(np.int32))
        yield own, _metadata_view(data, bounds, words, langs[lo:hi].to_pylist(), sources[lo:hi].to_pylist())


def _joined(parts: list[Features]) -> Features:
    sizes = [np.diff(p.first) for p in parts]
    return Features(np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, int), *sizes]))]).astype(int), np.concatenate([np.zeros(0, np.int32), *(p.at for p in parts)]))


def _train(x: Features, y: np.ndarray, n_columns: int) -> np.ndarray:
    """Logistic regression on mean weights, begun at the columns' log-odds; classes weigh the same."""
    random = np.random.default_rng(3)
    row = np.repeat(np.arange(len(y)), np.diff(x.first))
    often = [np.bincount(x.at[y[row] == c], minlength=n_columns) + 0.5 for c in (0, 1)]
    weights = np.log(often[1] / often[1].sum()) - np.log(often[0] / often[0].sum())
    seen = np.full(n_columns, 1e-4)
    even = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(y)), max(1, len(y) // BATCH)):
            own = x.take(batch)
            size = np.diff(own.first)
            error = (1 / (1 + np.exp(-np.clip(4 * own.mean_of(weights), -30, 30))) - y[batch]) * even[batch] / len(batch)
            change = np.bincount(own.at, np.repeat(error / np.maximum(1, size), size), n_columns)
            seen += change**2
            weights -= RATE * change / np.sqrt(seen)
    return weights


def _calibrated(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into log-odds of class 1 (logistic regression by Newton's method)."""
    scale = max(float(raw.std()), 1e-6) if len(raw) else 1.0
    x, w = np.stack([raw / scale, np.ones(len(raw))], 1), np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (p - y) + 0.05 * w)
    return float(max(0.0, w[0]) / scale), float(w[1])


class Lesson(NamedTuple):
    """Unlabelled documents in both views, and the class that each classifier gives them (-1: none)."""

    words: Features
    metadata: Features
    given: np.ndarray


def co_train(words: Features, metadata: Features, y: np.ndarray, confident: Callable[[Model, int], Lesson]) -> Model:
    """Fit both classifiers; y is 1 (good) or 0 (bad) for each row.

    confident: gives unlabelled documents that either classifier of a model is sure of,
    up to a number for each class. A fifth of the labelled rows only serves
    calibration. If either class is missing among the labelled rows, every document
    scores 0.5 and none is rejected.
    """
    order = np.random.default_rng(1).permutation(len(y))
    kept, train = order[: len(order) // 5], order[len(order) // 5 :]
    if len(np.unique(y[train])) < 2 or len(np.unique(y[kept])) < 2:
        return Model(np.zeros(WORD_BUCKETS), np.zeros(METADATA), np.zeros((2, 2)))
    lesson = None
    for n in range(ROUNDS + 1):
        weights, scale = [], []
        for own, (view, size) in enumerate(((words, WORD_BUCKETS), (metadata, METADATA))):
            x, classes = view.take(train), y[train]
            if lesson is not None:
                given = lesson.given[:, 1 - own]
                taught = np.flatnonzero(given >= 0)
                x, classes = _joined([x, lesson[own].take(taught)]), np.concatenate([classes, given[taught]])
            weights.append(_train(x, classes, size))
            scale.append(_calibrated(view.take(kept).mean_of(weights[own]), y[kept]))
        model = Model(*weights, np.array(scale))
        if n < ROUNDS:
            lesson = confident(model, TAUGHT * (n + 1))
    return model


def _odds(text: Column, lang: Column, source: Column, model: Model) -> Column:
    """Array of the log-odds that a document is good, by its words and by its metadata."""

    @F.arrow_udf("array<double>")
    def odds(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs, sources in columns:
            both = [np.zeros((0, 2))]
            for words, metadata in _views(texts, langs, sources):
                both.append(np.stack([words.mean_of(model.words), metadata.mean_of(model.metadata)], 1) * model.scale[:, 0] + model.scale[:, 1])
            flat = np.concatenate(both)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * 2, pa.int32()), pa.array(flat.ravel()))

    return odds(text.cast("string"), lang.cast("string"), source.cast("string"))


def score_quality(text: Column, lang: Column, source: Column, model: Model) -> Column:
    """Column of scores from 0 (bad) to 1 (good) for whole texts and their metadata.

    A null or empty text has no words and is judged by its metadata; a null
    language or source is one like any other. Repeated rows get equal scores.
    """

    odds = _odds(text, lang, source, model)
    total = F.aggregate(odds, F.lit(float(model.prior)), lambda a, b: a + b)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))


def _features(rows: pa.Table) -> tuple[Features, Features]:
    parts = list(_views(*(rows[c].combine_chunks() for c in _COLUMNS))) if rows.num_rows else []
    return _joined([p[0] for p in parts]), _joined([p[1] for p in parts])


def _confident(docs: DataFrame, labelled: DataFrame, model: Model, size: int) -> Lesson:
    """Of all documents without a label that either classifier is sure of, up to size for each class.

    They are drawn by hash, as the very surest are much alike. Equal documents count once. Only ids, odds and hashes are shuffled.
    """
    content = F.xxhash64(*_COLUMNS)
    scored = docs.select("doc_id", content.alias("content"), F.posexplode(_odds(*map(F.col, _COLUMNS), model)).alias("teacher", "odds"))
    sure = scored.where(F.abs("odds") >= float(np.log(SURE / (1 - SURE)))).join(labelled, "doc_id", "left_anti")
    once = sure.groupBy("teacher", "content").agg(F.min("odds").alias("odds"), F.min("doc_id").alias("doc_id"))
    place = F.row_number().over(Window.partitionBy("teacher", F.col("odds") > 0).orderBy("content"))
    chosen = once.withColumn("place", place).where(F.col("place") <= size)
    given = [F.coalesce(F.max(F.when(F.col("teacher") == t, (F.col("odds") > 0).cast("int"))), F.lit(-1)).alias(f"by_{t}") for t in (0, 1)]
    chosen = F.broadcast(chosen.groupBy("content", F.col("doc_id").alias("chosen_id")).agg(*given))
    found = docs.withColumn("content", content).join(chosen, "content").where(F.col("doc_id").eqNullSafe(F.col("chosen_id")))
    rows = found.select("content", *_COLUMNS, "by_0", "by_1").dropDuplicates(["content"]).toArrow().sort_by("content")
    return Lesson(*_features(rows), np.stack([rows["by_0"].to_numpy(), rows["by_1"].to_numpy()], 1).reshape(-1, 2))


def train_quality(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Model:
    """Co-train on at most sample_size labelled documents of each class and all unlabelled ones.

    docs: doc_id, text, lang, source; labels: doc_id, quality (1 good, 0 bad; with
    null the document has no label). Of rows with the same id one is used.
    """
    docs = docs.select("doc_id", *[F.col(c).cast("string").alias(c) for c in _COLUMNS])
    known = labels.where("doc_id is not null and quality is not null")
    sample = F.broadcast(sample_by_class(known, "doc_id", "quality", sample_size))
    rows = docs.join(sample, "doc_id").groupBy("doc_id", "quality").agg(F.min(F.struct(*_COLUMNS)).alias("of"))
    rows = rows.select("doc_id", "quality", "of.*").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    labelled = known.select("doc_id")
    model = co_train(*_features(rows), rows["quality"].to_numpy(), lambda model, size: _confident(docs, labelled, model, size))
    good, bad = known.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    return model._replace(prior=float(np.log(good / bad))) if model.scale.any() else model


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", score_quality(F.col("text"), F.col("lang"), F.col("source"), model).alias("score"))
    return scored.withColumn("keep", F.col("score") >= CUT)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, with their columns as they were.

    Null and empty texts are judged by their metadata; repeated rows stay or go together.
    """
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score_quality(F.col("text"), F.col("lang"), F.col("source"), model) >= CUT)
