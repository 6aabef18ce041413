"""Near-duplicate texts by an exact join on the Jaccard similarity of their shingles.

A text's set holds its distinct runs of a few words. Sets are sorted by how
frequent a shingle is in the corpus, rarest first, and two sets that are similar
enough must share one of their first shingles. Texts are joined on these only:

1. Equal sets are one text from the start, however many copies there are.
2. Of the texts that share a first shingle, each is compared with the first one, and
   then with the nearest of a few drawn by hash. In a group of copies that links
   nearly all of them, at a cost in proportion to the group.
3. What is then still apart though it shares a first shingle is compared pair by
   pair, so no link between components is missed.

Length, positional and suffix filters drop pairs before the sets are compared,
and each pair is compared once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickledger.llm.components import connected_components
from tickledger.llm.keyfilter import key_filter, may_hold
from tickledger.llm.words import NOT_SPACE, mixed, split_words, text_slices

#: Counters of shingle frequency; a shingle is counted by its hash's last bits.
#: They only set the order of shingles: any order gives the same links.
COUNTER_BITS = 22
_PARTS = 256
_HASH = np.uint64((1 << 58) - 1)
#: Longs of 64 bits in a set's mark, by which the suffix filter bounds how much two sets differ.
MARKS = 4
#: Texts drawn for each shingle, of which others are compared with the nearest.
DRAWN = 4


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(first, codes): the sorted distinct shingles of text i are codes[first[i]:first[i + 1]].

    order: for each counter the power of two of its count, which leads the sort. A
    text with fewer words than a shingle has all of them as its only one.
    """
    words = split_words(data, bounds, NOT_SPACE)
    n = np.diff(words.first)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    place = np.repeat(words.first[:-1] - first[:-1], count) + np.arange(first[-1])
    length = np.repeat(np.minimum(n, size), count)
    codes = length.astype(np.uint64)
    for k in range(size):
        more = k < length
        codes[more] = mixed(codes[more] * np.uint64(0x9E3779B97F4A7C13) + words.hash[place[more] + k])
    codes &= _HASH
    if order is not None:
        codes |= order[codes & np.uint64((1 << COUNTER_BITS) - 1)].astype(np.uint64) << np.uint64(58)
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        codes[lo:hi].sort()
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    new[first[:-1][count > 0]] = True
    return np.concatenate([[0], np.cumsum(new)])[first], codes[new]


def _set_keys(first: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One number for each set, whatever the order of its codes; 0 for an empty set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(codes & _HASH), dtype=np.uint64)])
    return np.where(np.diff(first) > 0, mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)), 0).view(np.int64)


def _marks(first: np.ndarray, codes: np.ndarray, width: np.ndarray) -> np.ndarray:
    """For each set its width in bits, set where an odd number of its codes fall; as bytes, one set after the other."""
    begin = np.cumsum(width) - width
    n = np.diff(first)
    place = np.repeat(begin, n) + ((codes >> np.uint64(COUNTER_BITS)).astype(np.int64) & (np.repeat(width, n) - 1))
    return np.packbits((np.bincount(place, minlength=width.sum()) & 1).astype(np.uint8))


def _count_sets(rows: DataFrame, size: int) -> DataFrame:
    """For (id, value): rows (id, text, n, marks, fine) with each set's key, size and marks of fixed and of its own width, and rows (part, counts) with the counters."""
    names = ["id", "text", "n", "marks", "fine", "part", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                first, codes = shingle_sets(data, bounds, size)
                np.add.at(counters, (codes & np.uint64(len(counters) - 1)).astype(np.int64), 1)
                n = np.diff(first)
                marks = _marks(first, codes, np.full(len(n), 64 * MARKS)).view(np.int64)
                width = 2 << np.ceil(np.log2(np.maximum(n, 32 * MARKS))).astype(np.int64)
                fine, ends = _marks(first, codes, width).tobytes(), np.concatenate([[0], np.cumsum(width // 8)]).astype(np.int32)
                both = [pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * MARKS, pa.int32()), pa.array(marks)), pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(fine)])]
                none = [pa.nulls(hi - lo, pa.int32()), pa.nulls(hi - lo, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], pa.array(_set_keys(first, codes)), pa.array(n), *both, *none], names)
        if counters.any():
            parts = [zlib.compress(np.minimum(p, 2**32 - 1).astype("<u4").tobytes(), 1) for p in np.split(counters, _PARTS)]
            none = [*([pa.nulls(_PARTS, pa.int64())] * 3), pa.nulls(_PARTS, pa.list_(pa.int64())), pa.nulls(_PARTS, pa.binary())]
            yield pa.RecordBatch.from_arrays([*none, pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], names)

    return rows.mapInArrow(count, "id bigint, text bigint, n bigint, marks array<bigint>, fine binary, part int, counts binary")


def _shingle_order(counted: DataFrame) -> np.ndarray:
    """For each counter, the power of two that its sum over all tasks reaches (0 to 31)."""

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << COUNTER_BITS) // _PARTS, np.int64)
        for batch in parts:
            for part in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(part.as_buffer()), "<u4")
        power = np.minimum(31, np.log2(np.maximum(total, 1))).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([power.tobytes()], pa.binary())], ["part", "powers"])

    powers = counted.where(F.col("part").isNotNull()).select("part", "counts").groupBy("part").applyInArrow(add, "part int, powers binary")
    order = np.zeros((_PARTS, (1 << COUNTER_BITS) // _PARTS), np.uint8)
    for r in powers.collect():
        order[r.part] = np.frombuffer(r.powers, np.uint8)
    return order.ravel()


def _first_shingles(texts: DataFrame, size: int, percent: int, order: np.ndarray) -> DataFrame:
    """(shingle, text, n, place): the shingles of which two similar sets must share one; copies in a task count once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                first, codes = shingle_sets(data, bounds, size, order)
                n, keys = np.diff(first), _set_keys(first, codes)
                new = _unseen(keys, n, seen)
                count = np.where(new, n - (percent * n + 99) // 100 + 1, 0)
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                columns = [codes[np.repeat(first[:-1], count) + place].view(np.int64), np.repeat(keys, count), np.repeat(n, count), place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "text", "n", "place"])

    return texts.mapInArrow(cut, "shingle bigint, text bigint, n bigint, place bigint")


def _unseen(keys: np.ndarray, n: np.ndarray, seen: set[int]) -> np.ndarray:
    """Marks the first of each set that is not empty and not yet in seen, and adds it there."""
    new = np.zeros(len(keys), bool)
    for i in np.flatnonzero(n):
        if (key := int(keys[i])) not in seen:
            seen.add(key)
            new[i] = True
    return new


def _sets(texts: DataFrame, size: int, known: np.ndarray) -> DataFrame:
    """(text, codes) of the texts in a key filter; copies in a task count once."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                first, codes = shingle_sets(data, bounds, size)
                keys = _set_keys(first, codes)
                rows = np.flatnonzero(_unseen(keys, np.diff(first) * may_hold(known, keys), seen))
                sets = [codes[first[i] : first[i + 1]].tobytes() for i in rows]
                yield pa.RecordBatch.from_arrays([pa.array(keys[rows]), pa.array(sets, pa.binary())], ["text", "codes"])

    return texts.mapInArrow(take, "text bigint, codes binary")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filters for two rows of _first_shingles that share a shingle.

    They ask whether the sets can be similar if this is the first shingle that they share.
    Two similar sets do share a first one, and are not missed there. In a group of texts
    that have much in common, what each has alone is rarer and comes before it, so most
    pairs that are not similar enough end here.
    """
    n, m, i, j = (F.col(f"{x}.{c}") for c in ("n", "place") for x in (a, b))
    common = F.least(n - i, m - j)
    return (F.least(n, m) * 100 >= percent * F.greatest(n, m)) & (common * (100 + percent) >= percent * (n + m))


def _apart(a: str, b: str) -> Column:
    """Number of codes in which two sets differ at least: the bits in which their marks differ."""
    return sum(F.bit_count(F.col(f"{a}.marks")[k].bitwiseXOR(F.col(f"{b}.marks")[k])) for k in range(MARKS))


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """All filters; the suffix filter bounds how far two similar sets may be apart."""
    return _may_link(a, b, percent) & (_apart(a, b) * (100 + percent) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n")))


def _shared_shingles(first: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """(shingle, of) for the rows of _first_shingles whose text may be similar to another with that shingle.

    of holds text, n, place and marks. A text stays if the next shorter or the next
    longer one is near enough in size, since a similar one is no nearer than that.
    Of the shingles that only two texts share, those are left out whose texts fail the filters.
    """
    alike = Window.partitionBy("shingle")
    several = first.repartition("shingle").withColumn("low", F.min("text").over(alike)).withColumn("high", F.max("text").over(alike)).where("low <> high")
    several = several.select("shingle", "text", "n", "place").distinct()
    by_size = alike.orderBy("n", "text")
    sized = several.withColumn("shorter", F.lag("n").over(by_size)).withColumn("longer", F.lead("n").over(by_size))
    sized = sized.where((F.col("shorter") * 100 >= percent * F.col("n")) | (F.col("n") * 100 >= percent * F.col("longer")))
    rows = sized.join(marks, "text").select("shingle", F.struct("text", "n", "place", "marks").alias("of"))
    rows = rows.withColumn("low", F.min("of").over(alike)).withColumn("high", F.max("of").over(alike)).withColumn("texts", F.count("of").over(alike))
    return rows.where((F.col("texts") > 2) | _may_be_similar("low", "high", percent)).select("shingle", "of")


def _bits_apart(a: pa.Scalar, b: pa.Scalar) -> int:
    """Bits in which two sets' fine marks differ; the wider one is folded, which keeps odd and even."""
    a, b = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _links(pairs: DataFrame, known: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) whose sets are similar enough.

    Fine marks (text, n, fine) sort out most others; only the rest's sets are shuffled.
    """

    @F.arrow_udf("boolean")
    def near(n: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([(100 + percent) * _bits_apart(a, b) <= (100 - percent) * m for m, a, b in zip(n.to_pylist(), left, right, strict=True)], pa.bool_())

    left, right = (known.select(F.col("text").alias(c), F.col("n").alias(f"n_{c}"), F.col("fine").alias(f"fine_{c}")) for c in ("a", "b"))
    pairs = pairs.join(left, "a").join(right, "b").where(near(F.col("n_a") + F.col("n_b"), "fine_a", "fine_b")).select("a", "b").checkpoint()
    sets = _sets(texts, size, key_filter(pairs.select(F.explode(F.array("a", "b")).alias("text")), "text"))

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right, strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    left = sets.select(F.col("text").alias("a"), F.col("codes").alias("left"))
    right = sets.select(F.col("text").alias("b"), F.col("codes").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b").distinct()


def _divided(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows (shingle, root, of) of the shingles whose texts are not all in one component yet."""
    alike = Window.partitionBy("shingle")
    rows = shared.join(roots, F.col("of.text") == F.col("node"), "left").select("shingle", F.coalesce("root", "of.text").alias("root"), "of")
    return rows.withColumn("low", F.min("root").over(alike)).withColumn("high", F.max("root").over(alike)).where("low <> high").select("shingle", "root", "of")


def _drawn(n: int) -> Column:
    """The n-th of several rows drawn by hash from those with the same shingle, as (root, of)."""
    draw = F.struct(F.xxhash64("shingle", "of.text", F.lit(n)).alias("by"), "root", "of")
    return F.min(draw).over(Window.partitionBy("shingle"))


def _nearest_pairs(divided: DataFrame, percent: int) -> DataFrame:
    """For each text the nearest by marks of some drawn ones in other components, as pairs (a, b)."""
    drawn = divided.withColumn("drawn", F.array(*[_drawn(n) for n in range(DRAWN)]))
    met = drawn.select("root", F.col("of").alias("x"), F.explode("drawn").alias("y")).select("root", "x", F.col("y.root").alias("other"), F.col("y.of").alias("y"))
    met = met.where((F.col("root") != F.col("other")) & _may_be_similar("x", "y", percent))
    nearest = met.groupBy(F.col("x.text").alias("x")).agg(F.min(F.struct(_apart("x", "y").alias("apart"), F.col("y.text").alias("y")))["y"].alias("y"))
    return nearest.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _all_pairs(divided: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) that share a first shingle, pass the filters and lie in different components.

    Most texts of a shingle are in one component; pairs within that are never formed.
    """
    rows = divided.withColumn("main", _drawn(0)["root"]).checkpoint()
    x, y = (rows.select("shingle", F.col("root").alias(f"{name}_root"), F.col("main").alias(f"{name}_main"), F.col("of").alias(name)) for name in ("x", "y"))
    pairs = x.where("x_root <> x_main").join(y, "shingle").where("x_root <> y_root and (y_root = y_main or x.text < y.text)")
    pairs = pairs.where(_may_be_similar("x", "y", percent))
    return pairs.select(F.least("x.text", "y.text").alias("a"), F.greatest("x.text", "y.text").alias("b")).distinct()


def link_similar(docs: DataFrame, id_column: str, text_column: str, size: int, percent: int) -> DataFrame:
    """(id, text, n_shingles, component) for each row of docs: its set's key and size, and its component's smallest id.

    Rows link when their sets of size-word shingles have a Jaccard similarity of
    percent / 100 or more. Words are split at ASCII white space, A-Z in lower
    case. A null text, or one without words, has no shingles and is a component
    of its own. Repeated rows are linked like any copies. A null id takes part,
    but is no component's smallest id unless all its ids are null. Ids are bigint.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("value"))
    texts = rows.select("value")
    counted = _count_sets(rows, size).checkpoint()
    own = counted.where(F.col("part").isNull()).select("id", "text", F.col("n").alias("n_shingles"), "marks", "fine")
    known = own.groupBy("text").agg(F.first("n_shingles").alias("n"), F.first("marks").alias("marks"), F.first("fine").alias("fine")).checkpoint()

    first = _first_shingles(texts, size, percent, _shingle_order(counted))
    shared = _shared_shingles(first, known.select("text", "marks"), percent).checkpoint()

    alike = Window.partitionBy("shingle")
    stars = shared.select(F.col("of").alias("x"), F.min("of").over(alike).alias("y")).where(F.col("x.text") != F.col("y.text"))
    stars = stars.where(_may_be_similar("x", "y", percent)).groupBy(F.col("x.text").alias("b")).agg(F.min("y.text").alias("a"))
    compared = stars.select("a", "b").checkpoint()
    links = _links(compared, known, texts, size, percent).checkpoint()
    for pairs in (_nearest_pairs, _all_pairs):
        divided = _divided(shared, connected_components(links))
        new = pairs(divided, percent).join(compared, ["a", "b"], "left_anti").checkpoint()
        links = links.union(_links(new, known, texts, size, percent)).checkpoint()
        compared = compared.union(new)
    roots = connected_components(links)

    lowest = own.where("n_shingles > 0").groupBy("text").agg(F.min("id").alias("id"))
    lowest = lowest.join(roots, F.col("text") == F.col("node"), "left").withColumn("root", F.coalesce("root", "text"))
    smallest = lowest.groupBy("root").agg(F.min("id").alias("component"))
    members = lowest.select("text", "root").join(smallest, "root").select("text", "component")
    linked = own.select("id", "text", "n_shingles").join(members, "text", "left")
    return linked.select("id", "text", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of three-word shingles, and its component of links of similarity 0.9."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    linked = link_similar(docs, "doc_id", "text", size=3, percent=90)
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, with its columns as they were.

    Near copies share 0.8 of their five-word shingles, directly or through
    others. The document with the smallest hash of id and text stays. Those
    without words are no copies; rows with the same id and text are one document.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    linked = link_similar(rows.select("key", "row.text"), "key", "text", size=5, percent=80)
    kept = linked.where("id = component").select(F.col("id").alias("key")).distinct()
    again = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(kept, "key").withColumn("again", again).where("again = 1").select("row.*")
