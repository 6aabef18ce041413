"""Chains of prerequisites on small graphs with known answers."""

from __future__ import annotations

from tickledger.operators.techgraph import path_lengths


def _lengths(spark, edges: str, longest: bool = False) -> dict[str, int]:
    rows = [("f", *edge) for edge in edges.split()]
    found = path_lengths(spark.createDataFrame(rows, "file string, src string, dst string"), longest)
    pairs = [(r.src + r.dst, r.d) for r in found.collect()]
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_shortest_and_longest_chain(spark):
    edges = "ab bc cd ad ab"
    assert _lengths(spark, edges) == {"ab": 1, "bc": 1, "cd": 1, "ad": 1, "ac": 2, "bd": 2}
    assert _lengths(spark, edges, longest=True) == {"ab": 1, "bc": 1, "cd": 1, "ad": 3, "ac": 2, "bd": 2}


def test_loops_end(spark):
    assert _lengths(spark, "ab ba bc cc") == {"ab": 1, "ba": 1, "bc": 1, "cc": 1, "aa": 2, "bb": 2, "ac": 2}


def test_files_are_apart_and_no_edges_give_no_pairs(spark):
    edges = spark.createDataFrame([("f", "a", "b"), ("g", "b", "c")], "file string, src string, dst string")
    assert path_lengths(edges).count() == 2
    assert path_lengths(edges.limit(0)).count() == 0
