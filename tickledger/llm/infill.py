"""Texts rearranged for learning to fill in a middle part, by piece tables.

A text is not copied while it is rearranged. It becomes a list of pieces, each a
range of bytes in one of two buffers that never change: the text and the marks.
Cutting splits a piece, a form permutes the pieces and puts marks between them, and
the inverse permutation gives the text back. Hashes read one piece after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT, MARKS = 0, 1


class Piece(NamedTuple):
    """Bytes from start up to stop of a buffer, which is TEXT or MARKS."""

    buffer: int
    start: int
    stop: int


MARK_BYTES = b"<P><M><S>"
#: The marks before prefix, middle and suffix, which are parts 0, 1 and 2.
PART_MARKS = (Piece(MARKS, 0, 3), Piece(MARKS, 3, 6), Piece(MARKS, 6, 9))
#: Order of the parts in each form.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"


def cut(piece: Piece, *at: int) -> list[Piece]:
    """The piece split at ascending offsets of its buffer."""
    bounds = [piece.start, *at, piece.stop]
    return [Piece(piece.buffer, a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each after its mark."""
    return parts if form == PLAIN else [p for i in FORMS[form] for p in (PART_MARKS[i], parts[i])]


def take_back(output: bytes, form: str) -> list[Piece]:
    """Pieces of an arranged text that make up the text it came from, in order."""
    if form == PLAIN:
        return [Piece(TEXT, 0, len(output))]
    marks = [MARK_BYTES[PART_MARKS[i].start : PART_MARKS[i].stop] for i in FORMS[form]]
    starts = [0]
    for mark in marks[1:]:
        starts.append(output.index(mark, starts[-1] + len(mark)))
    parts = [Piece(TEXT, a + len(m), b) for a, b, m in zip(starts, [*starts[1:], len(output)], marks, strict=True)]
    return [parts[FORMS[form].index(i)] for i in range(len(parts))]


def read(pieces: list[Piece], text: bytes) -> Iterator[memoryview]:
    """The bytes of each piece."""
    buffers = (memoryview(text), memoryview(MARK_BYTES))
    return (buffers[p.buffer][p.start : p.stop] for p in pieces)


def sha256(pieces: list[Piece], text: bytes) -> str:
    """Hash of all pieces in order, as lower-case hex."""
    digest = hashlib.sha256()
    for part in read(pieces, text):
        digest.update(part)
    return digest.hexdigest()


class Plan(NamedTuple):
    """How a text is rearranged: its number of lines, form, pieces, and characters in prefix and middle."""

    n_lines: int
    form: str
    pieces: list[Piece]
    prefix_chars: int | None
    middle_chars: int | None


def plan(text: bytes, key: str, seed: int, percent: int, spm_percent: int) -> Plan:
    """Cut a text after two lines drawn by a hash of seed and key, and choose its form by the same hash."""
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 0x0A) + 1
    if len(text) and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    draws = np.frombuffer(hashlib.sha256(f"{seed}:{key}".encode()).digest(), ">u4")[:4].tolist()
    whole = Piece(TEXT, 0, len(text))
    if not text or any(MARK_BYTES[m.start : m.stop] in text for m in PART_MARKS) or draws[2] % 100 >= percent:
        return Plan(len(ends), PLAIN, [whole], None, None)
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    at = [int(ends[k - 1]) if k else 0 for k in sorted(d % (len(ends) + 1) for d in draws[:2])]
    parts = cut(whole, *at)
    # A character has one byte that is not of the form 10xxxxxx.
    prefix, middle = (int(((data[p.start : p.stop] & 0xC0) != 0x80).sum()) for p in parts[:2])
    return Plan(len(ends), form, arrange(parts, form), prefix, middle)


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def infill(text: Column, key: Column, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> Column:
    """Column of (n_lines, form, prefix_chars, middle_chars, output, sha256) for each text.

    percent of the texts are rearranged, spm_percent of these with the suffix first;
    the others, empty texts and those that hold a mark stay plain, with null lengths.
    A null text is empty, a null key the empty key. Equal rows give equal results.
    """

    @F.arrow_udf("struct<n_lines:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string,sha256:string>")
    def rearranged(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in columns:
            own = [t or b"" for t in texts.to_pylist()]
            plans = [plan(t, k or "", seed, percent, spm_percent) for t, k in zip(own, keys.to_pylist(), strict=True)]
            output = [b"".join(read(p.pieces, t)) for p, t in zip(plans, own, strict=True)]
            hashes = [sha256(p.pieces, t) for p, t in zip(plans, own, strict=True)]
            numbers = [pa.array([getattr(p, name) for p in plans], pa.int64()) for name in ("n_lines", "prefix_chars", "middle_chars")]
            forms = pa.array([p.form for p in plans], pa.string())
            yield pa.StructArray.from_arrays(
                [numbers[0], forms, *numbers[1:], _strings(output), pa.array(hashes, pa.string())],
                ["n_lines", "form", "prefix_chars", "middle_chars", "output", "sha256"],
            )

    return rearranged(text.cast("string").cast("binary"), key.cast("string"))


def restore(output: Column, form: Column) -> Column:
    """Column of (text, sha256): the text that infill was given, from its output and form alone."""

    @F.arrow_udf("struct<text:string,sha256:string>")
    def restored(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in columns:
            own = outputs.to_pylist()
            pieces = [take_back(o, f) for o, f in zip(own, forms.to_pylist(), strict=True)]
            texts = [b"".join(read(p, o)) for p, o in zip(pieces, own, strict=True)]
            hashes = [sha256(p, o) for p, o in zip(pieces, own, strict=True)]
            yield pa.StructArray.from_arrays([_strings(texts), pa.array(hashes, pa.string())], ["text", "sha256"])

    return restored(output.cast("binary"), form)


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, cuts and hash of each rearranged document, and the hash of the text restored from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    made = docs.select("doc_id", infill(F.col("text"), F.col("doc_id")).alias("made"))
    back = made.select("doc_id", "made", restore(F.col("made.output"), F.col("made.form")).alias("back"))
    return back.select(
        "doc_id", F.col("made.n_lines").alias("n"), "made.form", "made.prefix_chars", "made.middle_chars",
        F.col("made.sha256").alias("output_sha256"), F.col("back.sha256").alias("restored_sha256"),
    )
