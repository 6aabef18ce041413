"""Which section each token of a line belongs to, for many lines at once.

The section state is carried along the tokens by running maxima over their positions,
so a batch of lines costs a few array operations and no line is sorted or looped over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickledger.functions.vocabulary import Vocabulary

# Kinds of token after the section state machine has seen it.
KINDS = MARKER, EMPTY, TYPE, NO_TYPE, SUBTYPE, PAYLOAD = "marker", "empty", "type", "no_type", "subtype", "payload"

# Stands for all tokens that give no fact of a log: no_type, payloads without subtype or with two colons
# and more, and an empty first token, by which callers pass on lines that they reject as a whole.
REJECTS = "rejects"
# Stands for the payloads that give a fact of a log: those with a subtype and at most one colon.
FACTS = "facts"

# Lines tagged at a time; bounds the rows of one output batch.
LINES_AT_ONCE = 4096


def _carried(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The last code up to each position that is not -1, looking back no further than position first."""
    at = np.maximum.accumulate(np.where(codes >= 0, np.arange(len(codes)), -1))
    return np.where(at >= first, codes[at], -1)


def tagger(vocab: Vocabulary, kinds: list[str] | str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow: one row per token of the last column (a line's tokens, joined by ';').

    The other columns are kept; pos, token, kind, data_type and data_subtype follow. kinds: return only these, or only REJECTS.
    With FACTS, data_type, data_subtype, data_name and value follow instead. These rows come by section for
    each run of lines that agree in the first two columns, so that sorting them for storage takes few comparisons.
    """
    names = sorted({*vocab.subtypes, *vocab.markers, *(s for subs in vocab.subtypes.values() for s in subs), *(n for pair in vocab.markers.values() for n in pair)})
    code = {name: i for i, name in enumerate(names)}
    # The last place of each table stands for any other token, and for no type.
    sets_type, marks, fits = np.full(len(names) + 1, -1), np.full(len(names) + 1, -1), np.zeros((len(names) + 1, len(names) + 1), bool)
    for name, subs in vocab.subtypes.items():
        sets_type[code[name]] = code[name]
        fits[code[name], [code[s] for s in subs]] = True
    for name, (data_type, data_subtype) in vocab.markers.items():
        sets_type[code[name]], marks[code[name]] = code[data_type], code[data_subtype]
    wanted = np.isin(KINDS, KINDS if kinds is None else [EMPTY, NO_TYPE, PAYLOAD] if kinds == REJECTS else [PAYLOAD] if kinds == FACTS else kinds)
    text = lambda values, at: pa.array(values, pa.string()).take(pa.array(at, mask=at < 0))

    def facts(batch: pa.RecordBatch, tokens: pa.Array, line: np.ndarray, in_type: np.ndarray, in_subtype: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.any([np.diff(c.dictionary_encode().indices.to_numpy(), prepend=0) != 0 for c in batch.columns[:2]], axis=0))
        order = np.lexsort((in_subtype, in_type, group[line]))
        parts = pc.split_pattern(tokens.take(pa.array(order)), ":")
        n, part = pc.list_value_length(parts).to_numpy(), parts.flatten()
        start, fits = np.cumsum(n) - n, n <= 2
        order, start, n = order[fits], start[fits], n[fits]
        data_type = text(names, in_type[order])
        return pa.RecordBatch.from_arrays(
            [
                *(c.take(pa.array(line[order])) for c in batch.columns[:-1]),
                data_type,
                text(names, in_subtype[order]),
                pc.if_else(pa.array(n == 1), data_type, part.take(pa.array(start))),
                part.take(pa.array(start + n - 1)),
            ],
            [*batch.schema.names[:-1], "data_type", "data_subtype", "data_name", "value"],
        )

    def tag(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = pc.split_pattern(batch.column(batch.num_columns - 1), ";")
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        tokens, line = lists.flatten(), np.repeat(np.arange(len(sizes)), sizes)
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        word = pc.fill_null(pc.index_in(tokens, value_set=pa.array(names, tokens.type)), -1).to_numpy(zero_copy_only=False)
        in_type = _carried(sets_type[word], first)
        sets_subtype = np.where(marks[word] >= 0, marks[word], np.where((sets_type[word] < 0) & fits[in_type, word], word, -1))
        in_subtype = _carried(sets_subtype, first)
        empty = pc.equal(pc.binary_length(tokens), 0).to_numpy(zero_copy_only=False)
        kind = np.select([marks[word] >= 0, empty, sets_type[word] >= 0, in_type < 0, sets_subtype >= 0], range(5), 5)
        keep = wanted[kind]
        if kinds == REJECTS:
            colons = pc.count_substring(tokens, ":").to_numpy(zero_copy_only=False)
            keep &= np.where(empty, np.arange(len(line)) == first, (kind != KINDS.index(PAYLOAD)) | (in_subtype < 0) | (colons >= 2))
        if kinds == FACTS:
            keep = np.flatnonzero(keep & (in_subtype >= 0))
            return facts(batch, tokens.take(pa.array(keep)), line[keep], in_type[keep], in_subtype[keep])
        keep = np.flatnonzero(keep)
        return pa.RecordBatch.from_arrays(
            [
                *(c.take(pa.array(line[keep])) for c in batch.columns[:-1]),
                pa.array((np.arange(len(line)) - first)[keep], pa.int32()),
                tokens.take(pa.array(keep)),
                text(KINDS, kind[keep]),
                text(names, in_type[keep]),
                text(names, in_subtype[keep]),
            ],
            [*batch.schema.names[:-1], "pos", "token", "kind", "data_type", "data_subtype"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LINES_AT_ONCE):
                yield tag(batch.slice(start, LINES_AT_ONCE))

    return run
