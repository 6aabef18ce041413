"""Tokens get their section without sorting them, and in any batch of lines."""

from __future__ import annotations

import pyarrow as pa

from tickledger.functions.sections import FACTS, tagger
from tickledger.functions.vocabulary import DEFAULT_VOCABULARY
from tickledger.operators import parse, quality

LINES = "file string, line_no bigint, line string"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_tokens_are_not_sorted(spark):
    lines = spark.createDataFrame([("a", 1, "01:00:00.00: ;stats;player;SOLID;INPUT;iron:1")], LINES)
    assert "Window" not in _plan(parse.log_facts(lines))


def test_sessions_are_joined_to_lines_and_not_to_facts(spark):
    lines = spark.createDataFrame([("a", n, f"0{h}:00:00.00: ;stats;player;SOLID;INPUT;iron:{n};copper:{n}") for n, h in ((1, 1), (2, 3), (3, 2))], LINES)
    facts = quality.reload_tagged_facts(lines)
    plan = _plan(facts)
    assert plan.index("MapInArrow") < plan.index("Join")
    assert sorted({(r.line_no, r.session, r.undone) for r in facts.collect()}) == [(1, 0, False), (2, 0, True), (3, 1, False)]


def test_section_ends_with_its_line():
    bodies = ["SOLID;INPUT;a:1", "b:2", None, "", "OUTPUT;FLUID;OUTPUT;;c:3"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(bodies)], ["line_no", "body"])
    (out,) = tagger(DEFAULT_VOCABULARY, ["payload", "no_type"])(iter([batch]))
    assert [tuple(r.values()) for r in out.to_pylist()] == [
        (0, 2, "a:1", "payload", "SOLID", "INPUT"),
        (1, 0, "b:2", "no_type", None, None),
        (4, 0, "OUTPUT", "no_type", None, None),
        (4, 4, "c:3", "payload", "FLUID", "OUTPUT"),
    ]


def test_facts_come_by_section_for_each_load():
    bodies = ["SOLID;OUTPUT;iron:1;INPUT;iron:2;3;a:b:c", "SOLID;INPUT;coal:4", "SOLID;INPUT;wood:5;lost"]
    lines = pa.RecordBatch.from_pydict({"game_name": ["a", "a", "b"], "date": ["1", "1", "1"], "body": bodies})
    facts = [row for batch in tagger(DEFAULT_VOCABULARY, FACTS)(iter([lines])) for row in batch.to_pylist()]
    assert [tuple(f[c] for c in ("game_name", "data_subtype", "data_name", "value")) for f in facts] == [
        ("a", "INPUT", "iron", "2"), ("a", "INPUT", "SOLID", "3"), ("a", "INPUT", "coal", "4"), ("a", "OUTPUT", "iron", "1"),
        ("b", "INPUT", "wood", "5"), ("b", "INPUT", "SOLID", "lost"),
    ]
