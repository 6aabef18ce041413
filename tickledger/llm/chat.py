"""Conversations as token ids with a loss mask, and back.

A turn is <|im_start|> role <|im_sep|> text <|im_end|>. Role and text are encoded
on their own and the three marks are put between them as reserved ids, so no text
can give a mark's id. A control string in a text is escaped by a backslash after
its <, which reading back removes. The loss mask is the running sum of +1 where an
assistant's text begins and -1 where it ends.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TRAINED_ROLE = "assistant"
PIECE_CHARS = 1 << 14


def escape(text: str) -> str:
    """Text without the two signs that open a control string; unescape gives it back exactly."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that escape was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Tokenizer of a rank file; the marks get the ids after its last one."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(path).read_bytes().splitlines())}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={m: max(ranks.values()) + 1 + i for i, m in enumerate(MARKS)})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of an escaped text. Long ones are encoded in pieces, since a run of a million blanks is too much for the tokenizer at once."""
    return [i for at in range(0, len(text), PIECE_CHARS) for i in encoding.encode_ordinary(text[at : at + PIECE_CHARS])]


def format_turns(role: Column, text: Column, path: str) -> Column:
    """Column of (ids, loss) for each turn; a conversation is its turns' ids one after the other.

    A null role or text is empty. path: a rank file that every executor can read.
    Each turn depends on its role and text alone, so repeated rows agree.
    """

    @F.arrow_udf("struct<ids:array<int>,loss:array<boolean>>")
    def assemble(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoding = load_encoding(path)
        start, sep, end = (encoding.encode_single_token(m) for m in MARKS)
        for roles, texts in columns:
            ids, first, edges = [], [0], []
            for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
                ids += [start, *encode(encoding, escape(role or "")), sep]
                begin = len(ids)
                ids += encode(encoding, escape(text or ""))
                if role == TRAINED_ROLE:
                    edges.append((begin, len(ids)))
                ids.append(end)
                first.append(len(ids))
            steps = np.zeros(len(ids) + 1, np.int64)
            for at, step in zip(np.array(edges, np.int64).reshape(-1, 2).T, (1, -1), strict=True):
                np.add.at(steps, at, step)
            offsets = pa.array(first, pa.int32())
            loss = pa.array(np.cumsum(steps)[: len(ids)] > 0)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.ListArray.from_arrays(offsets, loss)], ["ids", "loss"])

    return assemble(role.cast("string"), text.cast("string"))


def read_turns(ids: Column, loss: Column, path: str) -> Column:
    """Column of (role, text, trained, n_chars) read back from each formatted turn.

    trained is the text under the loss mask, n_chars the length of the turn as
    formatted, marks and escapes included.
    """

    @F.arrow_udf("struct<role:string,text:string,trained:string,n_chars:bigint>")
    def read(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoding = load_encoding(path)
        sep = encoding.encode_single_token(MARKS[1])
        for turns, masks in columns:
            rows = []
            for turn, mask in zip(turns, masks, strict=True):
                tokens, under = turn.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                at = int(np.flatnonzero(tokens == sep)[0])
                role, text, trained = (encoding.decode(t.tolist()) for t in (tokens[1:at], tokens[at + 1 : -1], tokens[under]))
                rows.append({"role": unescape(role), "text": unescape(text), "trained": unescape(trained), "n_chars": len(role) + len(text) + sum(map(len, MARKS))})
            yield pa.array(rows, pa.struct([("role", pa.string()), ("text", pa.string()), ("trained", pa.string()), ("n_chars", pa.int64())]))

    return read(ids, loss)


def conversation_digests(turns: DataFrame, path: str | None = None) -> DataFrame:
    """Format all turns (conv_id, turn, role, text), read them back and sum up each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for
    each turn), loss_chars and loss_sha256 (of the texts under the loss mask), and
    formatted_chars. Turns are taken by number, equal numbers by role and text,
    null first. A conversation is hashed turn by turn and never held whole. The
    vocabulary is by default the one in TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    formatted = turns.select("conv_id", "turn", format_turns(F.col("role"), F.col("text"), path).alias("made"))
    back = formatted.select(F.col("conv_id").cast("bigint"), "turn", read_turns(F.col("made.ids"), F.col("made.loss"), path).alias("back")).select("conv_id", "turn", "back.*")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            whole, trained, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, role, text, under, n_chars in own:
                whole.update(f"{role}\n{text}\n".encode())
                trained.update(under.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(under), chars + n_chars
            row = [conv_id, n, whole.hexdigest(), loss_chars, trained.hexdigest(), chars]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

    ordered = back.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.select("conv_id", "role", "text", "trained", "n_chars").mapInArrow(digest, schema)
