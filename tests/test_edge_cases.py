"""Token, header and value rules on small made-up lines, one rule per case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_golden import log_table, tech_table
from tickledger.functions.numbers import is_clean_number, number
from tickledger.operators import parse

HEADER = "00:00:01.00: ;x;player;"

LOG_CASES = [
    ("SOLID;OUTPUT;FLUID;a:1;", [("FLUID", "OUTPUT", "a", "1")], []),
    ("LAUNCHED;satellite:1;", [], ["no_subtype"]),
    ("UNLOCKED;SOLID;gear;", [], ["no_subtype"]),
    ("UNLOCKED;RECIPE;SOLID;gear;", [("SOLID", "RECIPE", "SOLID", "gear")], []),
    ("SOLID;INPUT;COMPLETED;", [("SOLID", "INPUT", "SOLID", "COMPLETED")], []),
    ("SOLID;INPUT;:5;a:;", [("SOLID", "INPUT", "", "5"), ("SOLID", "INPUT", "a", "")], []),
    ("SOLID;INPUT;a:12", [("SOLID", "INPUT", "a", "12")], []),
    ("SOLID;INPUT;it's:1;", [("SOLID", "INPUT", "it's", "1")], []),
    ("INPUT;", [], ["no_type"]),
    ("SOLID;INPUT;a:b:c;", [], ["too_many_colons"]),
    ("SOLID;a:b:c;", [], ["no_subtype"]),
    ("KILLS;OUTPUT;a:1;EVOLUTION;0.02", [("KILLS", "OUTPUT", "a", "1"), ("EVOLUTION", "OUTPUT", "EVOLUTION", "0.02")], []),
    ("Researched;RESEARCHED;x;", [("RESEARCH", "COMPLETED", "RESEARCH", "x")], ["no_type"]),
    ("solid;SOLID;INPUT ;INPUT;a: 7 ;", [("SOLID", "INPUT", "a", " 7 ")], ["no_type", "no_subtype"]),
]


@pytest.mark.parametrize("tokens,facts,rejects", LOG_CASES)
def test_log_token_rules(spark, tokens, facts, rejects):
    logs = log_table(spark, [HEADER + tokens])
    got = [tuple(r) for r in parse.log_facts(logs).orderBy("pos").select("data_type", "data_subtype", "data_name", "value").collect()]
    assert got == facts
    techs = tech_table(spark, [])
    reasons = [r.reason for r in parse.rejected_records(logs, techs).orderBy("pos").collect()]
    assert reasons == rejects


TECH_CASES = [
    ("research-name:r;UNLOCKED;x;", [("UNLOCKED", "None", "r", "x")], []),
    (
        "research-name:r;unlocked-items;prerequisite_researches;p;",
        [("UNLOCKED", "SOLID", "r", "prerequisite_researches"), ("UNLOCKED", "SOLID", "r", "p")],
        [],
    ),
    ("any:r:extra;unlocked-items;a:b:c;", [("UNLOCKED", "SOLID", "r", "a:b:c")], []),
    ("research-name:r;x;", [], ["no_type"]),
    ("r;unlocked-items;x;", [], ["no_research_name"]),
    ("", [], ["no_research_name"]),
    ("label:;RESEARCH;PREREQUISITE;q", [("RESEARCH", "PREREQUISITE", "", "q")], []),
]


@pytest.mark.parametrize("line,entries,rejects", TECH_CASES)
def test_tech_line_rules(spark, line, entries, rejects):
    techs = tech_table(spark, [line])
    got = [tuple(r) for r in parse.tech_facts(techs).orderBy("pos").select("data_type", "data_subtype", "data_name", "value").collect()]
    assert got == entries
    reasons = [r.reason for r in parse.rejected_records(log_table(spark, []), techs).collect()]
    assert reasons == rejects


CLOCKS = [
    ("100:61:00.00 :", "100:61:0", 21819600),
    ("00:01:00.00: ", "0:1:0", 3600),
    (" 7 :+0:-5.9xy", "7:0:-5", 7 * 216000 - 300),
    ("0000000000000001:0:0.0ab", "1:0:0", 216000),
    ("00:00:01: ", None, None),
    ("1_0:00:00.00: ", None, None),
    ("00:00:01.0.0: ", None, None),
    ("", None, None),
    ("٣:00:00.00: ", None, None),
    ("1234567890123:0:0.0ab", "1234567890123:0:0", 266666664266568000),
        ("00:00:01.123456789012345678901234567890: ", "0:0:1", 60),
        ("99999999999999999:0:0.0ab", None, None),
]


@pytest.mark.parametrize("clock,ig_date,ig_tick", CLOCKS)
def test_game_clock(spark, clock, ig_date, ig_tick):
    got = parse.game_clock(log_table(spark, [clock + ";x;p;"])).collect()[0]
    assert (got.ig_date, got.ig_tick) == (ig_date, ig_tick)


def test_whole_line_rejects(spark):
    logs = log_table(spark, ["00:00:01.00: ;x", "", "00:00:01: ;x;p;SOLID;INPUT;a:1;"])
    got = [(r.line_no, r.pos, r.reason) for r in parse.rejected_records(logs, tech_table(spark, [])).orderBy("line_no").collect()]
    assert got == [(1, None, "no_force"), (2, None, "bad_clock"), (3, None, "bad_clock")]


def test_three_fields_give_no_tokens(spark):
    recs = parse.log_records(log_table(spark, ["00:00:01.00: ;x;player", "00:00:01.00: ;x;player;"])).orderBy("line_no").collect()
    assert [r.tokens for r in recs] == [[], [""]]


def test_redelivered_lines_count_once(spark):
    logs = log_table(spark, [HEADER + "SOLID;INPUT;a:1;"] * 1)
    twice = logs.unionByName(logs)
    assert parse.log_facts(twice).count() == 1


NUMBERS = [
    ("12abc", 12.0, False),
    ("nan", 0.0, False),
    ("", 0.0, False),
    (" 7 ", 7.0, True),
    ("1e3", 1000.0, True),
    ("-3.5", -3.5, True),
    (".5", 0.5, True),
    ("+.5e-1x", 0.05, False),
    ("12.", 12.0, False),
    ("1e", 1.0, False),
    ("٣", 0.0, False),
    (None, None, False),
]


@pytest.mark.parametrize("text,value,clean", NUMBERS)
def test_number_reading(spark, text, value, clean):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(number(F.col("v")).alias("n"), is_clean_number(F.col("v")).alias("c")).collect()[0]
    assert row.n == value and row.c == clean


def test_load_date_ignores_the_session_time_zone(spark):
    from tickledger.plans.ingest import with_load_date

    # Half past two does not exist on this day in New York.
    rows = spark.sql("SELECT 1L request_id, 'g' game_name, timestamp_ntz'2024-03-10 02:30:00' requested_at, 'a' log_file, 'b' tech_file")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert with_load_date(rows).first()["date"] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_gift_under_two_spellings_counts_once(spark):
    from tickledger.operators.research import unlock_counts
    from tickledger.schema import FACT_SCHEMA

    rows = [("2024-01-01 00:00:00", "g", "p", "0:0:1", 60, "UNLOCKED", kind, "armor", "coin") for kind in ("GIVEN_ITEM", "ITEM_GIVEN")]
    counts = unlock_counts(spark.createDataFrame(rows, FACT_SCHEMA)).first()
    assert (counts["gifts"], counts["total"]) == (1, 2)
