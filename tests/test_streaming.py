"""Streams over a landing folder filled in arrival order, stopped and restarted part way."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tickledger.functions.numbers import number
from tickledger.operators import parse, quality
from tickledger.sources.tables import read_table
from tickledger.streaming import log_stream

CHUNKS = 6


def _land(spark, data_root, landing):
    """Copies the odd log lines into CHUNKS files in received_at order, and returns them."""
    lines = read_table(spark, f"{data_root}/odd", "log_lines")
    ordered = lines.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("received_at", "file", "line_no")))
    for i in range(1, CHUNKS + 1):
        ordered.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{landing}/part-{i:02d}")
    return lines


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    src = f"{root}/source"
    lines = _land(spark, data_root, src)
    return lines, src, root


def _copy_flat(folder, target):
    """Copies the one Parquet file Spark wrote into folder to target."""
    (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    shutil.copyfile(f"{folder}/{name}", target)


def _run_twice(spark, start, src, out, chk):
    """Runs the stream over half the folder, stops, then resumes over everything."""
    half = f"{out}-landing"
    parts = sorted(os.listdir(src))
    os.makedirs(half)
    for p in parts[: CHUNKS // 2]:
        _copy_flat(f"{src}/{p}", f"{half}/{p}.parquet")
    for q in start(half, out, chk):
        q.awaitTermination()
    for p in parts[CHUNKS // 2:]:
        _copy_flat(f"{src}/{p}", f"{half}/{p}.parquet")
    for q in start(half, out, chk):
        q.awaitTermination()


def _as_list(q):
    return q if isinstance(q, list) else [q]


def test_log_ingest_resumes_without_loss_or_repeats(spark, landed):
    lines, src, root = landed
    out, chk = f"{root}/ingest-out", f"{root}/ingest-chk"
    _run_twice(spark, lambda s, o, c: _as_list(log_stream.start_log_ingest(spark, s, o, c, once=True, max_files_per_trigger=1)), src, out, chk)
    got = rows_of_spark(log_stream.read_batches(spark, out, "facts", log_stream.FACTS_SCHEMA).select(*parse.log_facts(lines).columns))
    want = rows_of_spark(parse.log_facts(lines))
    assert got == want
    rejects = rows_of_spark(log_stream.read_batches(spark, out, "rejects", log_stream.REJECTS_SCHEMA).select(*parse.REJECT_COLUMNS))
    assert rejects == rows_of_spark(parse.rejected_records(lines, lines.limit(0).select("file", "line_no", "line")).filter("source = 'log'"))


def test_reject_counts_and_force_clock(spark, landed):
    lines, src, root = landed
    out, chk = f"{root}/rc-out", f"{root}/rc-chk"
    _run_twice(spark, lambda s, o, c: _as_list(log_stream.start_reject_counts(spark, s, o, c, once=True)), src, out, chk)
    techs = lines.limit(0).select("file", "line_no", "line")
    want = quality.reject_summary(lines, techs).filter("source = 'log'").select("file", "reason", "rejects")
    assert rows_of_spark(log_stream.reject_counts(spark, out)) == rows_of_spark(want)

    out, chk = f"{root}/fc-out", f"{root}/fc-chk"
    _run_twice(spark, lambda s, o, c: _as_list(log_stream.start_force_clock(spark, s, o, c, once=True)), src, out, chk)
    want = parse.log_records(lines).groupBy("file", "force").agg(
        F.max("ig_tick").alias("latest_tick"), F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("last_line_no")
    )
    assert rows_of_spark(log_stream.force_clock(spark, out)) == rows_of_spark(want)


def test_arrival_counts(spark, landed):
    lines, src, root = landed
    out, chk = f"{root}/ac-out", f"{root}/ac-chk"
    _run_twice(spark, lambda s, o, c: log_stream.start_arrival_counts(spark, s, o, c, once=True), src, out, chk)
    w = F.window("received_at", "10 minutes").start.cast("timestamp_ntz")
    want = lines.groupBy("file", w.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_no").alias("lines")
    )
    assert rows_of_spark(log_stream.arrival_counts(spark, out)) == rows_of_spark(want)


def test_flow_pairs_once_both_sides_arrived(spark, landed):
    lines, src, root = landed
    out, chk = f"{root}/fb-out", f"{root}/fb-chk"
    _run_twice(spark, lambda s, o, c: _as_list(log_stream.start_flow_balance(spark, s, o, c, once=True)), src, out, chk)
    got = rows_of_spark(spark.read.parquet(out))
    facts = parse.log_facts(lines).filter(F.col("data_type").isin("SOLID", "FLUID", "KILLS", "BUILD"))
    keys = ["file", "force", "ig_tick", "data_type", "data_name"]
    ins = facts.filter("data_subtype = 'INPUT'").select(*keys, "ig_date", F.col("value").alias("input"))
    outs = facts.filter("data_subtype = 'OUTPUT'").select(*keys, F.col("value").alias("output"))
    want = ins.join(outs, keys).select(
        "file", F.col("data_type").alias("family"), "force", "ig_tick", "ig_date", "data_name", "input", "output",
        (number(F.col("input")) - number(F.col("output"))).alias("stock"),
    )
    assert got == rows_of_spark(want)
    assert sum(got.values()) == sum(Counter(rows_of_spark(want)).values())


def test_replayed_batch_is_written_once_and_partial_attempts_are_ignored(spark, scratch):
    df = spark.createDataFrame([("f", 1)], "file string, line_no bigint")
    folder = f"{scratch}/out/facts/batch_id=0"
    os.makedirs(f"{folder}/attempt=0-partial")
    log_stream._write_batch(spark, df, folder)
    log_stream._write_batch(spark, df, folder)
    assert len([d for d in os.listdir(folder) if d.startswith("attempt=")]) == 2
    back = log_stream.read_batches(spark, f"{scratch}/out", "facts", "file string, line_no bigint")
    assert [tuple(r) for r in back.collect()] == [("f", 1)]
