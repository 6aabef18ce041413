"""What jobs keep, sort and shuffle grows no faster than their input."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tickledger.operators import parse
from tickledger.plans import ingest
from tickledger.sources.tables import _repeated
from tickledger.streaming import log_stream
from tests.test_golden import log_table, request_table, tech_table

LINE = ["0:0:1.0: ;stats;player;SOLID;INPUT;iron:1"]


def _landed(spark, folder, n=2000):
    """One log of n lines, each delivered twice, on storage."""
    clock = F.format_string("0:%d:%d.0: ", F.expr("id div 60"), F.expr("id % 60"))
    line = F.concat(clock, F.lit(";stats;player;SOLID;INPUT;iron:2;OUTPUT;iron:1"))
    lines = spark.range(n).select(F.lit("a.log").alias("file"), F.col("id").alias("line_no"), F.lit("2026-01-01").cast("timestamp_ntz").alias("received_at"), line.alias("line"))
    lines.union(lines).coalesce(1).write.parquet(folder)


def _kept(query) -> int:
    query.awaitTermination()
    return max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"])


def test_flow_pairs_keep_stretches_of_lines(spark, scratch):
    _landed(spark, f"{scratch}/in")
    assert _kept(log_stream.start_flow_balance(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state", once=True)) == 1
    pairs = spark.read.parquet(f"{scratch}/out")
    assert pairs.count() == 2000 and pairs.select("stock").distinct().collect() == [(1.0,)]


def test_log_ingest_keeps_bits_of_lines(spark, scratch):
    _landed(spark, f"{scratch}/in")
    assert _kept(log_stream.start_log_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state", once=True)) == 1
    assert log_stream.read_batches(spark, f"{scratch}/out", "facts", log_stream.FACTS_SCHEMA).count() == 4000


def test_repeated_keys_are_found_over_batches():
    batches = [pa.RecordBatch.from_arrays([pa.array(keys, pa.int64())], ["_key"]) for keys in ([3, 1, 2], [2, -5], [2, 1])]
    assert [b.column(0).to_pylist() for b in _repeated(iter(batches))] == [[1, 2]]
    assert list(_repeated(iter([]))) == []


def test_loads_shuffle_lines_and_not_their_facts(spark):
    requests = request_table(spark, [(1, "demo", "2026-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt")])
    plan = ingest.plan_loads(requests, log_table(spark, LINE), tech_table(spark, ["research:optics;UNLOCKED;SOLID;lamp"]))
    tree = plan.facts._jdf.queryExecution().optimizedPlan().toString()
    assert tree.index("MapInArrow") < tree.index("RepartitionByExpression")


def test_first_faults_and_last_records_sort_no_lines(spark):
    rejects = spark.createDataFrame([("log", "a", n, p, "t", "no_type") for n in (3, 2) for p in (5, 4)], "source string, file string, line_no bigint, pos int, token string, reason string")
    faults = ingest.first_faults(rejects)
    assert "LeftSemi" in faults._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r.fault) for r in faults.collect()] == [(2, 4, "t", "no_type")]
    assert "max_by" not in parse.last_valid_records(log_table(spark, LINE))._jdf.queryExecution().optimizedPlan().toString()


def test_loads_read_the_clocks_of_lines_once(spark):
    requests = request_table(spark, [(1, "demo", "2026-01-01 00:00:00", "saves/demo/history.log", "tech/demo.txt")])
    plan = ingest.plan_loads(requests, log_table(spark, LINE), tech_table(spark, ["research:optics;UNLOCKED;SOLID;lamp"]))
    assert "RLIKE" not in plan.facts._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r)[1:] for r in plan.facts.collect()} == {
        ("demo", "player", "0:0:1", 60, "SOLID", "INPUT", "iron", "1"), ("demo", "player", "0:0:1", 60, "SOLID", "None", "optics", "lamp")}
