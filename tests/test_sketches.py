"""Approximate summaries checked against exact brute-force answers on the odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from tickledger.plans import jobs
from tickledger.sources.tables import read_table


def _facts(spark, data_root):
    return [tuple(r) for r in read_table(spark, f"{data_root}/odd", "fact_archive").collect()]


def test_distinct_names_within_five_percent(spark, data_root):
    exact = defaultdict(set)
    for r in _facts(spark, data_root):
        exact[(r[1], r[5])].add(r[7])
    got = {(r.game_name, r.data_type): r.distinct_names for r in jobs.approx_distinct_items(spark, f"{data_root}/odd").collect()}
    assert set(got) == set(exact)
    for key, names in exact.items():
        assert abs(got[key] - len(names)) <= 0.05 * len(names), key


def test_quantile_ranks_within_bound(spark, data_root):
    from tickledger.functions.numbers import number
    from pyspark.sql import functions as F

    facts = read_table(spark, f"{data_root}/odd", "fact_archive")
    flows = facts.filter(
        F.col("data_type").isin("SOLID", "FLUID", "KILLS", "BUILD") & F.col("data_subtype").isin("INPUT", "OUTPUT") & F.col("value").isNotNull()
    ).select("data_type", "data_subtype", "data_name", number(F.col("value")).alias("x"))
    groups = defaultdict(list)
    for r in flows.collect():
        groups[(r.data_type, r.data_subtype, r.data_name)].append(r.x)
    got = {(r.data_type, r.data_subtype, r.data_name): r for r in jobs.approx_value_quantiles(spark, f"{data_root}/odd").collect()}
    assert set(got) == set(groups)
    for key, xs in groups.items():
        xs.sort()
        n = len(xs)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (key, q)


def test_frequent_items_bounds(spark, data_root):
    rows = _facts(spark, data_root)
    n = Counter(r[5] for r in rows)
    c = Counter((r[5], r[7]) for r in rows)
    got = {(r.data_type, r.data_name): r.est_count for r in jobs.approx_frequent_items(spark, f"{data_root}/odd").collect()}
    for (t, name), k in c.items():
        if k >= 0.01 * n[t]:
            assert (t, name) in got
        if k < 0.005 * n[t]:
            assert (t, name) not in got
    for (t, name), est in got.items():
        assert abs(est - c[(t, name)]) <= 0.005 * n[t]
