"""What the streams remember of the lines that have arrived, in few and compact pieces.

A state store keeps a piece of memory for each key and touches every one that a batch
has rows of. So there is no key for each line or fact, but one for each stretch of a log.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.streaming.state import GroupState

from tickledger.functions.sections import PAYLOAD, tagger
from tickledger.functions.vocabulary import DEFAULT_VOCABULARY, FLOW_FAMILIES

STATE_SCHEMA = "kept binary"

#: So many low bits of a line number choose its place in a bit map; the others choose the map.
LINE_BITS = 15
LINES_PER_MAP = 1 << LINE_BITS

_LINE = pa.schema({"line_no": pa.int64(), "force": pa.string(), "ig_date": pa.string(), "ig_tick": pa.int64(), "body": pa.string()})
_SAME = ["force", "ig_tick", "family", "data_name"]
_tag = tagger(DEFAULT_VOCABULARY, [PAYLOAD])


def first_deliveries(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines of one stretch of a log that never came before; one bit is kept for each."""
    seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(LINES_PER_MAP // 8, np.uint8)
    for chunk in chunks:
        chunk = chunk.drop_duplicates("line_no")
        place = chunk["line_no"].to_numpy(np.int64) % LINES_PER_MAP
        bit = np.left_shift(1, place % 8).astype(np.uint8)
        new = seen[place // 8] & bit == 0
        np.bitwise_or.at(seen, place[new] // 8, bit[new])
        yield chunk[new].drop(columns="stretch")
    state.update((seen.tobytes(),))


def _flows(lines: pa.Table, subtype: str, value: str) -> pa.Table:
    """The facts of one subtype of the flow families, value named as given."""
    facts = pa.Table.from_batches(_tag(iter(lines.combine_chunks().to_batches())), _tagged_schema())
    colons = pc.count_substring(facts["token"], ":")
    wanted = pc.and_(pc.is_in(facts["data_type"], pa.array(FLOW_FAMILIES)), pc.and_(pc.equal(facts["data_subtype"], subtype), pc.less_equal(colons, 1)))
    facts, colons = facts.filter(wanted), colons.filter(wanted)
    # A bare value is named by its type.
    named = pc.if_else(pc.equal(colons, 0), pc.binary_join_element_wise(facts["data_type"], facts["token"], ":"), facts["token"])
    parts = pc.split_pattern(named, ":")
    columns = {"force": facts["force"], "ig_tick": facts["ig_tick"], "family": facts["data_type"], "data_name": pc.list_element(parts, 0), value: pc.list_element(parts, 1)}
    return pa.table(columns | ({"ig_date": facts["ig_date"]} if value == "input" else {}))


def _tagged_schema() -> pa.Schema:
    added = {"pos": pa.int32(), "token": pa.string(), "kind": pa.string(), "data_type": pa.string(), "data_subtype": pa.string()}
    return pa.schema([*list(_LINE)[:-1], *pa.schema(added)])


def new_pairs(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pairs of input and output that lines of one stretch of a log complete; the lines are kept, compressed."""
    new = pd.concat(list(chunks)).drop_duplicates("line_no")
    old = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else _LINE.empty_table()
    new = pa.Table.from_pandas(new[_LINE.names], _LINE, preserve_index=False)
    new = new.filter(pc.invert(pc.is_in(new["line_no"], old["line_no"])))
    if not new.num_rows:
        return
    every = pa.concat_tables([old, new])
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, _LINE, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(every)
    state.update((out.getvalue().to_pybytes(),))
    sides = [(new, every), (old, new)] if old.num_rows else [(new, new)]
    for inputs, outputs in sides:
        pairs = _flows(inputs, "INPUT", "input").join(_flows(outputs, "OUTPUT", "output"), _SAME, join_type="inner", use_threads=False)
        if pairs.num_rows:
            yield pairs.append_column("file", pa.repeat(key[0], pairs.num_rows)).to_pandas()
