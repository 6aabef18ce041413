"""Redelivered log lines are collapsed without moving the others."""

from collections import defaultdict

from pyspark.sql import functions as F

from tickledger.operators.parse import log_headers, rejected_records
from tickledger.operators.quality import log_file_stats
from tickledger.sources.tables import lines_once
from tests.compare import rows_of_spark


def _delivered(spark):
    """Four files of 1,000 lines, read by one task each; every hundredth line came three times."""
    lines = spark.range(0, 4000, 1, 4).select(
        F.concat(F.lit("f"), F.expr("id div 1000")).alias("file"), F.col("id").alias("line_no"), F.lit("0:0:1.0: ;stats;player;SOLID;INPUT;a:1").alias("line")
    )
    again = lines.where("line_no % 100 = 0")
    return lines, lines.union(again).union(again)


def test_lines_without_copies_stay_where_they_are_read(spark):
    _, delivered = _delivered(spark)
    places = defaultdict(list)
    for file, place in log_headers(delivered).where("line_no % 100 <> 0").select("file", F.spark_partition_id()).collect():
        places[file].append(place)
    assert [len(p) for p in places.values()] == [990] * 4
    assert len({frozenset(p) for p in places.values()}) == 4 and all(len(set(p)) == 1 for p in places.values())


def test_few_and_many_copies_give_each_line_once(spark):
    lines, delivered = _delivered(spark)
    assert rows_of_spark(lines_once(delivered)) == rows_of_spark(lines_once(delivered, most=0)) == rows_of_spark(lines)


def test_rejects_are_found_where_lines_are_read(spark):
    _, delivered = _delivered(spark)
    unreadable = delivered.withColumn("line", F.lit("no clock"))
    no_dumps = spark.createDataFrame([], "file string, line_no bigint, line string")
    found = rejected_records(unreadable, no_dumps).select("file", "line_no", "reason", F.spark_partition_id()).collect()
    assert sorted(r[1] for r in found) == list(range(4000)) and {r[2] for r in found} == {"bad_clock"}
    assert len({(r[0], r[3]) for r in found if r[1] % 100}) == len({r[3] for r in found if r[1] % 100}) == 4


def test_texts_of_copies_are_not_sorted_where_they_are_read(spark):
    _, delivered = _delivered(spark)
    plan = lines_once(delivered)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    collapsed = next(n for n, step in enumerate(plan) if "Aggregate" in step)
    assert "RepartitionByExpression" in plan[collapsed + 1]


def test_file_counts_keep_no_table_of_lines(spark):
    lines, delivered = _delivered(spark)
    stats = log_file_stats(delivered)
    assert "count(distinct" not in stats._jdf.queryExecution().analyzed().toString()
    assert {tuple(r) for r in stats.collect()} == {(f"f{n}", 1000, 20, 1000, 1000, 0, 0) for n in range(4)}
