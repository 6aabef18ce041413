"""A small hand-traced load through every parsing, loading and view job.

The log and tech lines below are made up for the test; the expected rows were
traced by hand from the format rules.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tickledger.operators import parse, views
from tickledger.plans import ingest

LOG = [
    "00:01:00.00: ;stats;player;SOLID;INPUT;iron-plate:100;coal:40;OUTPUT;iron-plate:30;FLUID;INPUT;water:1200.5;OUTPUT;water:200.25;",
    "00:01:00.00: ;stats;enemy;KILLS;INPUT;wall:3;OUTPUT;wall:1;EVOLUTION;0.02;",
    "00:02:05.30: ;event;player;ROCKETS;2;RESEARCHED;automation;",
    "01:00:09.59: ;stats;player;BUILD;INPUT;belt:10;;OUTPUT;belt:12;",
]
TECH = [
    "research-name:automation;unlocked-items;assembler;inserter;",
    "research-name:oil;unlocked-fluids;petroleum;prerequisites-researches;automation;",
    "research-name:military;UNLOCKED;RECIPE;magazine;GIVEN_ITEM;pistol;TURRET_ATTACK;turret:0.1;GUN_SPEED;bullet:0.2;OTHERS;toolbelt;",
]

EXPECTED_FACTS = [
    ("player", "0:1:0", 3600, "SOLID", "INPUT", "iron-plate", "100"),
    ("player", "0:1:0", 3600, "SOLID", "INPUT", "coal", "40"),
    ("player", "0:1:0", 3600, "SOLID", "OUTPUT", "iron-plate", "30"),
    ("player", "0:1:0", 3600, "FLUID", "INPUT", "water", "1200.5"),
    ("player", "0:1:0", 3600, "FLUID", "OUTPUT", "water", "200.25"),
    ("enemy", "0:1:0", 3600, "KILLS", "INPUT", "wall", "3"),
    ("enemy", "0:1:0", 3600, "KILLS", "OUTPUT", "wall", "1"),
    ("enemy", "0:1:0", 3600, "EVOLUTION", "OUTPUT", "EVOLUTION", "0.02"),
    ("player", "0:2:5", 7500, "RESEARCH", "COMPLETED", "RESEARCH", "automation"),
    ("player", "1:0:9", 216540, "BUILD", "INPUT", "belt", "10"),
    ("player", "1:0:9", 216540, "BUILD", "OUTPUT", "belt", "12"),
    ("player", "1:0:9", 216540, "UNLOCKED", "SOLID", "automation", "assembler"),
    ("player", "1:0:9", 216540, "UNLOCKED", "SOLID", "automation", "inserter"),
    ("player", "1:0:9", 216540, "UNLOCKED", "FLUID", "oil", "petroleum"),
    ("player", "1:0:9", 216540, "RESEARCH", "PREREQUISITE", "oil", "automation"),
    ("player", "1:0:9", 216540, "UNLOCKED", "RECIPE", "military", "magazine"),
    ("player", "1:0:9", 216540, "UNLOCKED", "GIVEN_ITEM", "military", "pistol"),
    ("player", "1:0:9", 216540, "UNLOCKED", "TURRET_ATTACK", "military", "turret:0.1"),
    ("player", "1:0:9", 216540, "UNLOCKED", "GUN_SPEED", "military", "bullet:0.2"),
    ("player", "1:0:9", 216540, "UNLOCKED", "OTHERS", "military", "toolbelt"),
]


def log_table(spark, lines, file="saves/demo/history.log"):
    t = datetime.datetime(2024, 1, 1)
    rows = [(file, i + 1, t + datetime.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, received_at timestamp_ntz, line string")


def tech_table(spark, lines, file="tech/demo.txt"):
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")


def request_table(spark, rows):
    return spark.createDataFrame(
        [(r, g, datetime.datetime.fromisoformat(t), lf, tf) for r, g, t, lf, tf in rows],
        "request_id bigint, game_name string, requested_at timestamp_ntz, log_file string, tech_file string",
    )


@pytest.fixture(scope="module")
def golden(spark):
    logs, techs = log_table(spark, LOG), tech_table(spark, TECH)
    reqs = request_table(spark, [(1, "demo", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt")])
    facts = ingest.ingest_requests(reqs, logs, techs).cache()
    return logs, techs, reqs, facts


def test_golden_facts(golden):
    facts = golden[3]
    got = sorted(tuple(r) for r in facts.drop("date", "game_name").collect())
    assert got == sorted(EXPECTED_FACTS)
    assert {tuple(r) for r in facts.select("date", "game_name").distinct().collect()} == {("2024-01-01 00:00:00", "demo")}


def test_golden_balances(golden):
    facts = golden[3]
    solid = views.solid_balance(facts).collect()
    assert [(r.data_name, r.input, r.output, r.stock) for r in solid] == [("iron-plate", "100", "30", 70.0)]
    assert [r.stock for r in views.fluid_balance(facts).collect()] == [1000.25]
    assert [r.stock for r in views.kills_balance(facts).collect()] == [2.0]
    assert [r.stock for r in views.build_balance(facts).collect()] == [-2.0]


def test_golden_views(golden):
    facts = golden[3]
    sizes = {name: view(facts).count() for name, view in views.VIEWS.items()}
    assert sizes["last_update"] == 1 and sizes["last_data"] == 20
    assert sizes["completed_researches"] == 1 and sizes["researches_prerequisites"] == 1
    assert sizes["unlocked_items"] == 2 and sizes["unlocked_all"] == 8
    for one in ["unlocked_fluids", "unlocked_recipes", "unlocked_turret_attack", "unlocked_gun_speed", "unlocked_others", "unlocked_gifts"]:
        assert sizes[one] == 1, one
    got = {(r.force, r.ig_tick) for r in views.forces(facts).collect()}
    assert got == {("enemy", 3600), ("player", 216540)}


def test_golden_rejects(golden):
    logs, techs = golden[0], golden[1]
    got = [tuple(r) for r in parse.rejected_records(logs, techs).collect()]
    assert got == [("log", "saves/demo/history.log", 3, 1, "2", "no_subtype")]


def test_second_load_doubles_balances_not_latest(golden, spark):
    logs, techs = golden[0], golden[1]
    reqs = request_table(
        spark,
        [
            (1, "demo", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt"),
            (2, "demo", "2024-01-02 00:00:00", "saves/demo/history.log", "tech/demo.txt"),
        ],
    )
    facts = ingest.ingest_requests(reqs, logs, techs)
    assert facts.count() == 40
    assert views.last_data(facts).count() == 20
    assert views.solid_balance(facts).count() == 2


def test_same_second_requests_merge_into_one_load(golden, spark):
    logs, techs = golden[0], golden[1]
    reqs = request_table(
        spark,
        [
            (1, "demo", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt"),
            (2, "demo", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt"),
        ],
    )
    facts = ingest.ingest_requests(reqs, logs, techs)
    assert facts.count() == 40
    assert views.last_data(facts).count() == 40
    status = {r.request_id: r.merged for r in ingest.validate_load_requests(reqs, logs, techs).collect()}
    assert status == {1: True, 2: True}


def test_two_games_keep_their_own_latest_load(spark):
    rows = [
        ("d1", "A", "p", "0:0:1", 60, "SOLID", "INPUT", "x", "1"),
        ("d2", "A", "p", "0:0:1", 60, "SOLID", "INPUT", "x", "1"),
        ("d1", "B", "p", "0:0:1", 60, "SOLID", "INPUT", "x", "1"),
    ]
    facts = spark.createDataFrame(rows, "date string, game_name string, force string, ig_date string, ig_tick bigint, data_type string, data_subtype string, data_name string, value string")
    got = sorted((r.game_name, r.date) for r in views.last_data(facts).collect())
    assert got == [("A", "d2"), ("B", "d1")]


def test_gifts_match_both_spellings(spark):
    rows = [
        ("d", "g", "p", "0:0:1", 60, "UNLOCKED", "GIVEN_ITEM", "r", "a"),
        ("d", "g", "p", "0:0:1", 60, "UNLOCKED", "ITEM_GIVEN", "r", "b"),
    ]
    facts = spark.createDataFrame(rows, "date string, game_name string, force string, ig_date string, ig_tick bigint, data_type string, data_subtype string, data_name string, value string")
    assert sorted(r.value for r in views.unlocked_gifts(facts).collect()) == ["a", "b"]


def test_lines_in_one_second_share_a_tick(spark):
    logs = log_table(spark, ["00:00:01.00: ;x;p;SOLID;INPUT;a:5;OUTPUT;a:2;", "00:00:01.30: ;x;p;SOLID;INPUT;a:5;OUTPUT;a:2;"])
    techs = tech_table(spark, ["research-name:r;UNLOCKED;RECIPE;x;"])
    reqs = request_table(spark, [(1, "g", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt")])
    facts = ingest.ingest_requests(reqs, logs, techs)
    solid = views.solid_balance(facts).collect()
    assert len(solid) == 4 and {r.ig_tick for r in solid} == {60}


def test_tech_entries_take_the_last_line_in_file_order(spark):
    logs = log_table(spark, ["00:10:00.00: ;x;player;SOLID;INPUT;a:1;", "00:00:01.00: ;x;enemy;"])
    techs = tech_table(spark, ["research-name:r;UNLOCKED;RECIPE;x;"])
    reqs = request_table(spark, [(1, "g", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt")])
    facts = ingest.ingest_requests(reqs, logs, techs).filter(F.col("data_type") == "UNLOCKED").collect()
    assert [(r.force, r.ig_tick, r.ig_date) for r in facts] == [("enemy", 60, "0:0:1")]


def test_run_without_a_valid_log_line_fails(spark, scratch):
    logs = log_table(spark, ["not a clock;x;p;"])
    techs = tech_table(spark, ["research-name:r;UNLOCKED;RECIPE;x;"])
    reqs = request_table(spark, [(1, "g", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt")])
    with pytest.raises(ingest.IngestError, match="no_valid_log_line"):
        ingest.ingest_run(reqs, logs, techs, 1, f"{scratch}/facts", f"{scratch}/rejects", ingest.SKIP)
    assert not os.path.exists(f"{scratch}/facts")
    assert ingest.ingest_requests(reqs, logs, techs).count() == 0
    failures = ingest.plan_loads(reqs, logs, techs).failures.collect()
    assert [(r.request_id, r.reason, r.line_no, r.skip_reason) for r in failures] == [(1, "bad_clock", 1, "no_valid_log_line")]


def test_missing_files_fail_before_reading(spark, scratch):
    logs, techs = log_table(spark, LOG), tech_table(spark, TECH)
    reqs = request_table(
        spark,
        [
            (1, "g", "2024-01-01 00:00:00", "saves/none.log", "tech/demo.txt"),
            (2, "g", "2024-01-01 00:00:01", "saves/demo/history.log", "tech/none.txt"),
        ],
    )
    for rid in (1, 2):
        with pytest.raises(ingest.IngestError, match="missing"):
            ingest.ingest_run(reqs, logs, techs, rid, f"{scratch}/facts", f"{scratch}/rejects", ingest.SKIP)
    assert not os.path.exists(f"{scratch}/facts")
    status = {r.request_id: r.status for r in ingest.validate_load_requests(reqs, logs, techs).collect()}
    assert status == {1: "missing_log", 2: "missing_tech"}


def test_strict_mode_refuses_rejected_input(spark):
    logs = log_table(spark, LOG + ["00:00:01.00: ;x;player;SOLID;INPUT;a:b:c;"])
    techs = tech_table(spark, TECH)
    reqs = request_table(spark, [(1, "demo", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt")])
    with pytest.raises(ingest.IngestError, match="too_many_colons"):
        ingest.strict_check(ingest.plan_loads(reqs, logs, techs))
    ingest.strict_check(ingest.plan_loads(reqs, log_table(spark, LOG), techs))


def test_shared_latest_table_gives_the_same_views(golden):
    from tests.compare import rows_of_spark

    facts = golden[3]
    shared = views.all_views(facts)
    assert set(shared) == set(views.VIEWS)
    for name, view in views.VIEWS.items():
        assert rows_of_spark(shared[name]) == rows_of_spark(view(facts)), name
