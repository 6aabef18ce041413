"""The partitioned fact table and raw text files, written to and read from scratch folders."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.test_golden import LOG, TECH
from tickledger.operators import parse
from tickledger.schema import FACT_SCHEMA
from tickledger.sources import store, textfiles

# Made-up facts: a numeric-looking game name, a name with an accent and a space,
# a force with a trailing space, a duplicate row, a null and an empty value.
ROWS = [
    ("2024-01-01 00:00:00", "007", "player", "0:0:1", 60, "SOLID", "INPUT", "a", "1"),
    ("2024-01-01 00:00:00", "007", "player", "0:0:1", 60, "SOLID", "INPUT", "a", "1"),
    ("2024-01-01 00:00:00", "fábrica depot", "player ", "0:0:1", 60, "SOLID", "OUTPUT", "a", None),
    ("2024-01-02 00:00:00", "007", "player", "0:0:2", 120, "FLUID", "INPUT", "b", ""),
]


def test_append_and_read_back_keeps_text(spark, scratch):
    facts = spark.createDataFrame(ROWS, FACT_SCHEMA)
    table = f"{scratch}/facts"
    store.append_facts(facts, table)
    back = store.read_facts(spark, table)
    assert back.schema == FACT_SCHEMA
    assert rows_of_spark(back) == rows_of_spark(facts)
    store.append_facts(facts.limit(1), table)
    assert store.read_facts(spark, table).count() == len(ROWS) + 1
    only = store.read_facts(spark, table).filter(F.col("game_name") == "007")
    assert re.search(r"PartitionFilters: \[[^\]]*game_name[^\]]*007", only._jdf.queryExecution().executedPlan().toString())


def test_new_loads_are_added_without_touching_others(spark, scratch):
    facts = spark.createDataFrame(ROWS, FACT_SCHEMA)
    table = f"{scratch}/facts"
    store.append_facts(facts.filter(F.col("date") == "2024-01-01 00:00:00"), table)
    store.append_facts(facts.filter(F.col("date") == "2024-01-02 00:00:00"), table)
    assert rows_of_spark(store.read_facts(spark, table)) == rows_of_spark(facts)


def test_snapshot_upsert_touches_only_new_games(spark, scratch):
    facts = spark.createDataFrame(ROWS, FACT_SCHEMA)
    snap = f"{scratch}/snapshot"
    store.append_facts(facts, snap)
    newer = spark.createDataFrame([("2024-02-01 00:00:00", "007", "p", "0:0:3", 180, "SOLID", "INPUT", "c", "3")], FACT_SCHEMA)
    store.append_facts(newer, snap)
    back = store.read_snapshot(spark, snap)
    assert sorted(r.game_name for r in back.collect()) == ["007", "fábrica depot"]


def test_text_files_read_in_file_order_across_splits(spark, scratch):
    path = f"{scratch}/history.log"
    many = [f"00:00:{i % 60:02d}.00: ;x;p;SOLID;INPUT;item-{i}:{i};" for i in range(20000)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(many) + "\n" + LOG[0])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = textfiles.scan_history_log(spark, path)
        got = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, line) for i, line in enumerate(many + [LOG[0]])]


def test_text_files_parse_like_tables(spark, scratch):
    log, tech = f"{scratch}/h.log", f"{scratch}/t.txt"
    with open(log, "w", encoding="utf-8") as f:
        f.write("\n".join(LOG) + "\n")
    with open(tech, "w", encoding="utf-8") as f:
        f.write("\n".join(TECH))
    assert parse.log_facts(textfiles.scan_history_log(spark, log)).count() == 11
    assert parse.tech_facts(textfiles.scan_tech_tree(spark, tech)).count() == 9
    assert os.path.exists(log)


def test_load_and_resume_write_each_load_once(spark, scratch):
    from tests.test_golden import log_table, request_table, tech_table
    from tickledger.plans import ingest

    logs, techs = log_table(spark, LOG), tech_table(spark, TECH)
    reqs = request_table(
        spark,
        [
            (1, "demo", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt"),
            (2, "demo", "2024-01-02 00:00:00", "saves/demo/history.log", "tech/demo.txt"),
        ],
    )
    table, rejects = f"{scratch}/facts", f"{scratch}/rejects"
    ingest.load_into(reqs.filter("request_id = 1"), logs, techs, table, rejects, on_error="skip")
    assert store.read_facts(spark, table).count() == 20
    ingest.resume_into(spark, reqs, logs, techs, table, rejects)
    assert store.read_facts(spark, table).count() == 40
    ingest.resume_into(spark, reqs, logs, techs, table, rejects)
    assert store.read_facts(spark, table).count() == 40
    assert spark.read.parquet(rejects).count() == 2


def test_text_run_like_the_command_line(spark, scratch):
    from tickledger.plans import ingest

    log, tech = f"{scratch}/h.log", f"{scratch}/t.txt"
    with open(log, "w", encoding="utf-8") as f:
        f.write("\n".join(LOG) + "\n")
    with open(tech, "w", encoding="utf-8") as f:
        f.write("\n".join(TECH) + "\n")
    table, rejects = f"{scratch}/facts", f"{scratch}/rejects"
    failed = ingest.load_text_run(spark, log, tech, "demo", table, rejects, date="2024-01-01 00:00:00", on_error="skip")
    assert failed.count() == 0
    facts = store.read_facts(spark, table)
    assert facts.count() == 20
    assert {tuple(r) for r in facts.select("game_name", "date").distinct().collect()} == {("demo", "2024-01-01 00:00:00")}


def test_refresh_snapshot_keeps_older_games(spark, scratch):
    from tickledger.plans import ingest

    snap = f"{scratch}/snap"
    first = spark.createDataFrame(ROWS, FACT_SCHEMA)
    ingest.refresh_snapshot(spark, first, snap)
    assert store.read_snapshot(spark, snap).count() == 2
    older = spark.createDataFrame([("2023-01-01 00:00:00", "007", "p", "0:0:3", 180, "SOLID", "INPUT", "c", "3")], FACT_SCHEMA)
    ingest.refresh_snapshot(spark, older, snap)
    assert rows_of_spark(store.read_snapshot(spark, snap)) == rows_of_spark(ingest.merge_latest_snapshot(first, older))


def test_interrupted_run_is_invisible_and_loaded_again(spark, scratch):
    from tests.test_golden import log_table, request_table, tech_table
    from tickledger.plans import ingest

    logs, techs = log_table(spark, LOG), tech_table(spark, TECH)
    reqs = request_table(spark, [(1, "demo", "2024-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt")])
    table, rejects = f"{scratch}/facts", f"{scratch}/rejects"
    # Files of a run that stopped before its commit.
    spark.createDataFrame(ROWS, FACT_SCHEMA).withColumn("run", F.lit("stopped")).write.partitionBy("run", "game_name", "date").parquet(table)
    assert store.read_facts(spark, table).count() == 0
    ingest.resume_into(spark, reqs, logs, techs, table, rejects)
    assert store.read_facts(spark, table).count() == 20
    assert store.read_rejects(spark, rejects, table).count() == 1


def test_repeated_refresh_and_empty_game_name(spark, scratch):
    from tickledger.plans import ingest

    facts = spark.createDataFrame([*ROWS, ("2024-01-01 00:00:00", "", "p", "0:0:1", 60, "SOLID", "INPUT", "a", "1")], FACT_SCHEMA)
    snap = f"{scratch}/snap"
    ingest.refresh_snapshot(spark, facts, snap)
    before = rows_of_spark(store.read_snapshot(spark, snap))
    ingest.refresh_snapshot(spark, facts, snap)
    assert rows_of_spark(store.read_snapshot(spark, snap)) == before
    assert store.read_facts(spark, snap).where("game_name = ''").count() == 1


def test_strict_load_names_missing_file(spark, scratch):
    from tests.test_golden import log_table, request_table, tech_table
    from tickledger.plans import ingest

    reqs = request_table(spark, [(1, "demo", "2024-01-01 00:00:00", "saves/none.log", "tech/demo.txt")])
    with pytest.raises(ingest.IngestError, match="missing_log"):
        ingest.load_into(reqs, log_table(spark, LOG), tech_table(spark, TECH), f"{scratch}/f", f"{scratch}/r")
