"""Benchmark questions that occur in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become placeholders of
their type, other words are taken in lower case. Windows of template words are
hashed and joined with those of the benchmark. Windows that match at the same
distance belong to one copy; it counts if enough of them match and its slots are
consistent, so that each value in the benchmark always stands for the same value
in the document. Texts are read in two ways, since a capital at the start of a sentence may or may not
begin a name: once such words stay as they are, once every capitalised word is part
of a name, and a name of several words is one placeholder. An item without a usable window is one window of its own length;
where placeholders would say too little, its own words must match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm.keyfilter import key_filter, may_hold
from tickledger.llm.words import LETTER_OR_DIGIT, hash_words, mixed, split_words, text_slices

WINDOW = 8
#: Matching windows that make a copy: 13 words in a row give as many.
LEAST_WINDOWS = 6
#: Ordinary words a window must have; placeholders alone say little.
LEAST_WORDS = 4
#: Share of slots that must be consistent.
CONSISTENT = 0.8

#: Units that stand for one another.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degree degrees watt watts volt volts joule joules meter meters metre metres kilometer kilometers"
)

#: Added to a window's kind where every capitalised word counts as a name.
ALL_NAMES = 1 << 8
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
WINDOWS = "kind int, window bigint, place bigint, slots array<struct<at:int,value:bigint>>"


Template = tuple[np.ndarray, np.ndarray, np.ndarray]


def _templates(data: np.ndarray, bounds: np.ndarray, units: np.ndarray) -> tuple[Template, Template]:
    """(first word of each text, each word's own hash, its hash in the template), without and with names at the start of sentences."""
    keep = LETTER_OR_DIGIT[data]
    digit = (data >= 0x30) & (data <= 0x39)
    if len(data) > 2:
        keep[1:-1] |= ((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C)) & digit[:-2] & digit[2:]
    words = split_words(data, bounds, keep)
    template = words.hash.copy()
    capital = (data >= 0x41) & (data <= 0x5A)
    start, after = words.start, np.minimum(words.start + 1, words.end - 1)
    inside = start - 2 >= np.repeat(bounds[:-1], np.diff(words.first))
    before = data[np.maximum(start - 2, 0)]
    name = capital[start] & ~(capital[after] & (after > start))
    named = name & inside & (data[np.maximum(start - 1, 0)] == 0x20) & (LETTER_OR_DIGIT[before] | (before == 0x2C))
    every = template.copy()
    for own, names in ((template, named), (every, name)):
        own[names] = _NAME
        own[np.isin(words.hash, units)] = _UNIT
        own[digit[start]] = _NUMBER
    # Further words of a name follow the one before after a single blank.
    further = np.zeros(len(every), bool)
    further[1:] = (every[1:] == _NAME) & (every[:-1] == _NAME) & (start[1:] == words.end[:-1] + 1) & (data[words.end[:-1].clip(max=len(data) - 1)] == 0x20)
    further[words.first[:-1][words.first[:-1] < len(further)]] = False
    first = np.concatenate([[0], np.cumsum(~further)])[words.first]
    return (words.first, words.hash, template), (first, words.hash[~further], every[~further])


def _size(kind: int) -> int:
    return abs(kind) % ALL_NAMES


def _windows(words: Template, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, hash) of each window with enough ordinary words.

    kind: number of words in a window; below 0, words count as they are, without placeholders.
    """
    (first, own, template), size = words, _size(kind)
    shown = template if kind > 0 else own
    n = max(0, len(own) - size + 1)
    slots = np.concatenate([[0], np.cumsum(shown <= _UNIT)])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    good = (text[:n] == text[size - 1 :][:n]) & (size - (slots[size:] - slots[:-size])[:n] >= min(LEAST_WORDS, size)) if n else np.zeros(0, bool)
    code = np.full(n, kind, np.int64).view(np.uint64)
    for k in range(size):
        code = code * np.uint64(0x9E3779B97F4A7C13) + shown[k : k + n]
    place = np.flatnonzero(good)
    return text[place], place, mixed(code[place])


def _item_windows(words: Template) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(kind, text, first word, hash): the usual windows of each text, or the whole text as one if it has none."""
    of, place, code = _windows(words, WINDOW)
    yield WINDOW, of, place, code
    size = np.diff(words[0])
    left = size > 0
    left[of] = False
    for n in np.unique(size[left]).tolist():
        for kind in (n, -n) if n < WINDOW else (-n,):
            of, place, code = _windows(words, kind)
            whole = left[of] & (size[of] == n)
            yield kind, of[whole], place[whole], code[whole]
            left[of[whole]] = False


def template_windows(rows: DataFrame, text: str, kinds: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """Windows of whole texts: all columns of rows but the text, with kind, window, place and slots.

    kinds: those to cut; without any, each text is cut as a benchmark item.
    known: a key filter; windows that it does not hold are left out. Texts
    without words have none.
    """
    columns = [c for c in rows.columns if c != text]
    units = hash_words(UNITS)
    fields = [f for f in rows.schema.fields if f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), WINDOWS])
    slot_type = pa.list_(pa.struct([("at", pa.int32()), ("value", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, bounds in text_slices(batch.column(len(columns))):
                words, named = _templates(data, bounds, units)
                if kinds is None:
                    windows = [*_item_windows(words), (WINDOW + ALL_NAMES, *_windows(named, WINDOW + ALL_NAMES))]
                else:
                    windows = ((kind, *_windows(named if kind >= ALL_NAMES else words, kind)) for kind in kinds)
                for kind, of, place, code in windows:
                    _, own, template = named if kind >= ALL_NAMES else words
                    if known is not None:
                        hit = may_hold(known, code)
                        of, place, code = of[hit], place[hit], code[hit]
                    if len(of):
                        slots = [[{"at": k, "value": v} for k, v in enumerate(own[p : p + _size(kind)].view(np.int64).tolist()) if kind > 0 and template[p + k] <= _UNIT] for p in place]
                        given = [batch.column(i).take(pa.array(lo + of)) for i in range(len(columns))]
                        found = [pa.array(np.full(len(of), kind, np.int32)), pa.array(code.view(np.int64)), pa.array(place), pa.array(slots, slot_type)]
                        yield pa.RecordBatch.from_arrays([*given, *found], [*columns, "kind", "window", "place", "slots"])

    return rows.select(*columns, F.col(text).cast("string")).mapInArrow(cut, schema)


def find_copies(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Copies of benchmark items in documents: (doc_id, text_hash, item_id, n_windows, share).

    n_windows counts matching windows of the best copy, share is their part of
    the item's windows. An item without words is not looked for; one of a few
    words is found wherever these stand together. Rows with the same id and text give one result; a null id is an
    id like any other. text_hash tells apart texts under one id.
    """
    asked = template_windows(items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")), "text").dropDuplicates(["item_id", "window", "place"])
    sizes = asked.groupBy("item_id", "kind").agg(F.count_distinct("place").alias("n_item"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kinds = [r.kind for r in asked.select("kind").distinct().collect()]
    met = template_windows(rows, "text", kinds, key_filter(asked, "window")).drop("kind")
    asked = asked.select("item_id", "kind", "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    pairs = met.join(asked, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    copy = ["doc_id", "text_hash", "item_id", "kind", "shift"]
    filled = pairs.select(*copy, "item_place", F.explode_outer(F.arrays_zip(F.col("item_slots.value").alias("asked"), F.col("slots.value").alias("met"))).alias("slot"))
    values = filled.groupBy(*copy, "slot.asked").agg(F.min("slot.met").alias("low"), F.max("slot.met").alias("high"))
    steady = values.groupBy(*copy).agg(F.avg(F.when(F.col("asked").isNotNull(), (F.col("low") == F.col("high")).cast("int"))).alias("steady"))
    counted = pairs.groupBy(*copy).agg(F.count_distinct("item_place").alias("n_windows"))
    same = [counted[c].eqNullSafe(steady[c]) for c in copy]
    copies = counted.join(steady, same).select(*(counted[c] for c in copy), "n_windows", "steady").join(sizes, ["item_id", "kind"])
    enough = (F.col("n_windows") >= F.least(F.lit(LEAST_WINDOWS), "n_item")) & (F.coalesce("steady", F.lit(1.0)) >= CONSISTENT)
    best = copies.where(enough).groupBy("doc_id", "text_hash", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max(F.col("n_windows") / F.col("n_item")).alias("share"))
    return best


def benchmark_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_copies(docs, items).groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max("share").alias("share"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item, with their columns as they were."""
    found = find_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left_anti")
