"""Stored tables kept up to date by several writers, on small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.test_golden import LOG, TECH, log_table, request_table, tech_table
from tickledger.__main__ import main
from tickledger.functions.clock import clock_of_parts, clock_parts
from tickledger.operators import quality, research, views
from tickledger.operators.flows import shortage_periods
from tickledger.plans import balances, ingest, pruning
from tickledger.schema import FACT_SCHEMA
from tickledger.sources import store, textfiles

DAY = "2024-01-0{} 00:00:00"


def fact(day, kind="SOLID", sub="INPUT", name="a", value="1", tick=60, force="p", game="g"):
    return (DAY.format(day), game, force, "0:0:1", tick, kind, sub, name, value)


def test_only_one_writer_makes_a_numbered_commit(spark, scratch):
    assert [store.create_once(spark, f"{scratch}/7", t) for t in ("a", "b")] == [True, False]
    assert spark.read.text(f"{scratch}/7").first()[0] == "a"


def test_loaders_at_once_store_each_load_once(spark, scratch):
    logs, techs = log_table(spark, LOG), tech_table(spark, TECH)
    files = ("saves/demo/history.log", "tech/demo.txt")
    reqs = request_table(spark, [(i, "demo", DAY.format(i), *files) for i in (1, 2)] + [(3, "demo", DAY.format(2), *files)])
    table, rejects = f"{scratch}/facts", f"{scratch}/rejects"
    store.append_facts(spark.createDataFrame([fact(1, game="demo")], FACT_SCHEMA), table)
    for _ in range(2):
        ingest.resume_at_once(reqs, logs, techs, table, rejects)
        # The first load was there already; two requests of the same second form the other.
        assert {r.date: r["count"] for r in store.read_facts(spark, table).groupBy("date").count().collect()} == {DAY.format(1): 1, DAY.format(2): 40}
    assert store.read_rejects(spark, rejects, table).count() == 2
    assert store.last_update(spark, table).collect() == [("demo", DAY.format(2))]


def test_command_line_takes_a_vocabulary(spark, scratch):
    for name, lines in (("log", LOG), ("tech", TECH)):
        with open(f"{scratch}/{name}.txt", "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    with open(f"{scratch}/more.json", "w", encoding="utf-8") as f:
        f.write('{"markers": {"ROCKETS": ["ROCKETS", "None"]}}')
    args = [f"{scratch}/log.txt", f"{scratch}/tech.txt", "demo", "--table", f"{scratch}/facts", "--rejects", f"{scratch}/rejects"]
    assert main([*args, "--date", DAY.format(1), "--vocabulary", f"{scratch}/more.json"]) == 0
    facts = store.read_facts(spark, f"{scratch}/facts")
    assert facts.count() == 21
    assert [(r.data_subtype, r.value) for r in facts.where("data_type = 'ROCKETS'").collect()] == [("None", "2")]
    assert main([f"{scratch}/none.txt", *args[1:]]) == 1


def test_text_files_come_back_byte_for_byte(spark, scratch):
    texts = {"a b/é+%20.log": "x\r\ny\r\n", "c/old.txt": "1\r2\r\r3", "c/none.txt": "", "tab.txt": "a\tb c\n\nd"}
    written = textfiles.write_tree(spark.createDataFrame(list(texts.items()), "path string, content string"), f"{scratch}/files")
    assert {r.path: r.n_bytes for r in written.collect()} == {p: len(t.encode()) for p, t in texts.items()}
    for path, text in texts.items():
        with open(f"{scratch}/files/{path}", "rb") as f:
            assert f.read() == text.encode()
    lines = sorted((r.file, r.line_no, r.line) for r in textfiles.read_tree(spark, f"{scratch}/files").collect())
    wanted = {"a b/é+%20.log": ["x", "y"], "c/old.txt": ["1", "2", "", "3"], "tab.txt": ["a\tb c", "", "d"]}
    assert lines == sorted((p, i + 1, t) for p, own in wanted.items() for i, t in enumerate(own))
    asked = spark.createDataFrame([("c/none.txt",), ("c/other.txt",), ("c",)], "file string")
    assert [r.file for r in textfiles.existing_files(asked, f"{scratch}/files").collect()] == ["c/none.txt"]
    for bad in ("../up.txt", "/root.txt", "_hidden/x.txt", "a//b"):
        with pytest.raises(Exception, match="not a path"):
            textfiles.write_tree(spark.createDataFrame([(bad, "x")], "path string, content string"), f"{scratch}/files").collect()


def test_pruning_drops_only_repeated_loads(spark, scratch):
    unlock = {"kind": "UNLOCKED", "sub": "SOLID", "name": "r", "value": "x"}
    rows = [
        fact(1), fact(1, **unlock, tick=60),
        # States the first load's facts, with the unlock stamped anew, and one fact twice.
        fact(2), fact(2, **unlock, tick=120), fact(2, name="b"), fact(2, name="b"),
        # Has that fact only once, so the second load stays.
        fact(3), fact(3, name="b"), fact(3, **unlock), fact(3, name="c", value=None),
        fact(4, name="c", value=None), fact(4), fact(4, name="b"), fact(4, **unlock),
        fact(1, game="other"), fact(2, game="other", name="z"),
    ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA).repartition(3)
    pruning.prune_into(facts, f"{scratch}/facts", f"{scratch}/removed")
    assert sorted((r.game_name, r.date[9]) for r in spark.read.parquet(f"{scratch}/removed").collect()) == [("g", "1"), ("g", "3")]
    kept = store.read_facts(spark, f"{scratch}/facts")
    assert rows_of_spark(kept) == rows_of_spark(facts.where(f"game_name = 'other' or date in ('{DAY.format(2)}', '{DAY.format(4)}')"))
    assert pruning.superseded_loads(kept).isEmpty()


def test_a_load_can_lie_in_one_that_has_no_fact_of_its_own(spark):
    # The first two loads are equal; each of their facts comes again, but never both in one later load.
    rows = [fact(1), fact(1, name="b"), fact(2), fact(2, name="b"), fact(3), fact(3, name="c"), fact(4, name="b"), fact(4, name="d")]
    assert [r.date[9] for r in pruning.superseded_loads(spark.createDataFrame(rows, FACT_SCHEMA)).collect()] == ["1"]


def test_balances_refreshed_in_parts_equal_a_rebuild(spark, scratch):
    rows = [fact(1), fact(1, sub="OUTPUT", value="3"), fact(1, sub="OUTPUT", value="4"), fact(1, value="x"), fact(2), fact(2, sub="OUTPUT"), fact(2, sub="OUTPUT")]
    before = spark.createDataFrame([], FACT_SCHEMA)
    for i, row in enumerate(rows):
        new = spark.createDataFrame([row], FACT_SCHEMA)
        balances.refresh_balances(before, new, f"{scratch}/balances")
        before = spark.createDataFrame(rows[: i + 1], FACT_SCHEMA)
    assert rows_of_spark(balances.read_balances(spark, f"{scratch}/balances").drop("run")) == rows_of_spark(views.all_flow_balances(before))


def test_bucketed_facts_join_without_a_shuffle(spark):
    rows = [fact(1, sub=s, name=n) for s in ("INPUT", "OUTPUT") for n in "abc"]
    store.save_bucketed(spark.createDataFrame(rows, FACT_SCHEMA), "bucketed_facts_of_a_test", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs = views.all_flow_balances(spark.table("bucketed_facts_of_a_test"))
        assert pairs.count() == 3
        assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_snapshot_refresh_tells_what_changed(spark, scratch):
    snap = f"{scratch}/snapshot"
    ingest.refresh_snapshot(spark, spark.createDataFrame([fact(1), fact(2), fact(3, game="same"), fact(5, game="ahead")], FACT_SCHEMA), snap)
    new = spark.createDataFrame([fact(3), fact(4), fact(4), fact(3, game="same", name="late"), fact(4, game="ahead"), fact(1, game="fresh")], FACT_SCHEMA)
    for changes in (("replaced", "new"), ("kept", "kept")):
        got = sorted((r.game_name, r.date[9], r.data_name, r.change) for r in ingest.refresh_and_compare(spark, new, snap).collect())
        assert got == [("ahead", "5", "a", "kept"), ("fresh", "1", "a", changes[1]), *[("g", "4", "a", changes[0])] * 2, ("same", "3", "a", "kept")]


def test_research_plan_follows_loops_and_completed_research(spark):
    needs = {"kind": "RESEARCH", "sub": "PREREQUISITE"}
    edges = [("b", "a"), ("c", "b"), ("x", "y"), ("y", "x"), ("z", "x"), ("c", None), ("self", "self"), ("b", "a")]
    rows = [fact(1, **needs, name=n, value=v) for n, v in edges]
    rows += [fact(1, "RESEARCH", "COMPLETED", "RESEARCH", "b", force="q"), fact(1, "UNLOCKED", "RECIPE", "free", "thing")]
    found = {(r.force, r.research): r.remaining for r in research.research_plan(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    plan = {"a": 0, "b": 1, "c": 2, "x": 2, "y": 2, "z": 2, "self": 1, "free": 0}
    assert found == {("p", r): n for r, n in plan.items()} | {("q", r): n for r, n in (plan | {"c": 0}).items() if r != "b"}


def test_undone_facts_and_sessions(spark):
    ticks = [5, 9, 7, 7, 12, 6, 20]
    logs = log_table(spark, [f"00:00:{t:02d}.00: ;x;p;SOLID;INPUT;a:{i}" for i, t in enumerate(ticks)])
    found = sorted((int(r.value), r.session, r.undone) for r in quality.reload_tagged_facts(logs, width=3).collect())
    assert found == [(0, 0, False), (1, 0, True), (2, 1, True), (3, 1, True), (4, 1, True), (5, 2, False), (6, 2, False)]


def test_shortages_end_only_at_a_row_that_is_not_short(spark):
    nets = {60: -1, 120: -2, 600: 0, 660: -1, 7 * 10**6: -3}
    rows = [fact(1, tick=t, value=str(n)) for t, n in nets.items()]
    found = sorted(tuple(r)[5:] for r in shortage_periods(spark.createDataFrame(rows, FACT_SCHEMA)).collect())
    assert found == [(60, 120, 2, 3.0, False), (660, 7 * 10**6, 2, 4.0, True)]


def test_clocks_of_any_length(spark):
    clocks = {
        "42701000000000:-13000000000:0.0: ": ("42701000000000:-13000000000:0", 42701000000000 * 216000 - 13000000000 * 3600),
        "100000000000000000000:-6000000000000000000000:1.0: ": ("100000000000000000000:-6000000000000000000000:1", 60),
        "99999999999999999999:0:0.0: ": (None, None),
        "-0: +7 :007.9: ": ("0:7:7", 7 * 3600 + 420),
    }
    rows = spark.createDataFrame([(c,) for c in clocks], "c string").select("c", clock_of_parts(clock_parts(F.col("c"))).alias("t"))
    assert {r.c: tuple(r.t) for r in rows.collect()} == clocks
