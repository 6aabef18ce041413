"""Language of texts by rank-order profiles of letter n-grams.

A profile lists a language's most frequent n-grams of one to three letters, most
frequent first. A text's own list is compared with each profile: every n-gram
adds the distance between its two places, or the profile's length if the profile
lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickledger.llm.words import text_slices

PROFILE_SIZE = 300
UNKNOWN = "und"


class Profiles(NamedTuple):
    """Distance table: places[i, j] is n-gram i's place in the profile of language j."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str) -> np.ndarray:
    """All n-grams of one to three characters of the text in lower case, as numbers.

    Runs of other characters than letters count as one blank, also at both ends;
    a blank alone is no n-gram. A text without a letter has none.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64)
    chars = np.zeros(len(points) + 2, np.int64)
    chars[1:-1] = np.where(letter, points, 0)
    chars = chars[np.concatenate([[True], (chars[1:] > 0) | (chars[:-1] > 0)])] + 1
    two = chars[:-1] << 21 | chars[1:]
    return np.concatenate([chars[chars > 1], two, two[:-1] << 21 | chars[2:]])


def _most_frequent(grams: np.ndarray, n: int) -> np.ndarray:
    """The n most frequent numbers, most frequent first, then by value."""
    grams = np.sort(grams)
    new = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    count = np.diff(np.append(new, len(grams)))
    return grams[new[np.argsort(-count, kind="stable")[:n]]]


def learn_profiles(texts: DataFrame, text: str, language: str, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages in the given rows, from every whole text.

    Rows without a language, and null or letterless texts, teach nothing. Only
    the profiles come to the driver: size n-grams for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spoken = np.array(batch.column(1).to_pylist(), object)
            for lo, hi, data, bounds in text_slices(batch.column(0)):
                for name in sorted(set(spoken[lo:hi])):
                    own = np.flatnonzero(spoken[lo:hi] == name)
                    parts = [letter_grams(data[bounds[i] : bounds[i + 1]].tobytes().decode()) for i in own]
                    grams, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(grams), pa.array(n)], ["language", "gram", "n"])

    known = texts.select(F.col(text).cast("string"), F.col(language).cast("string")).where(F.col(language).isNotNull())
    counted = known.mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("place", place).where(F.col("place") <= size).collect()
    languages = sorted({r.language for r in rows})
    grams = np.array(sorted({r.gram for r in rows}), np.int64)
    places = np.full((len(grams), len(languages)), size, np.int64)
    for r in rows:
        places[np.searchsorted(grams, r.gram), languages.index(r.language)] = r.place - 1
    return Profiles(languages, grams, places)


def predict(text: str, profiles: Profiles, size: int = PROFILE_SIZE) -> tuple[str, float]:
    """Nearest language (ties: the first by name) and how clearly it beats the next one, from 0 to 1."""
    grams = letter_grams(text)
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0
    own = _most_frequent(grams, size)
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    distance = np.abs(profiles.places[at[known]] - np.flatnonzero(known)[:, None])
    distance[profiles.places[at[known]] == size] = size
    total = distance.sum(0) + size * int((~known).sum())
    best = int(total.argmin())
    rest = np.delete(total, best)
    return profiles.languages[best], float(1 - total[best] / max(rest.min(), 1)) if len(rest) else 1.0


def identify_language(text: Column, profiles: Profiles, size: int = PROFILE_SIZE) -> Column:
    """Column of (language, score) for each whole text.

    A null, empty or letterless text is und with score 0. Each row is judged by
    its text alone, so repeated rows agree and other columns play no part.
    """

    @F.arrow_udf("struct<language:string,score:double>")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            found = [
                predict(data[bounds[i] : bounds[i + 1]].tobytes().decode(), profiles, size)
                for _, _, data, bounds in text_slices(array)
                for i in range(len(bounds) - 1)
            ]
            names, scores = zip(*found, strict=True) if found else ([], [])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return judge(text.cast("string"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out.

    Every third document by checksum of its id is held out of learning.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out), "text", "lang")
    judged = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), profiles).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.greatest(F.lit(0.0), "found.score").alias("score"))
