"""Reports about loads: sizes, history, differences, collapsed re-appends and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger.session import broadcast_if_small

FACT_TUPLE = ["force", "ig_date", "ig_tick", "data_type", "data_subtype", "data_name", "value"]


def section_rollup(facts: DataFrame) -> DataFrame:
    """Fact counts per game, type and subtype, with subtotals per type, per game and overall."""
    level = (F.grouping("game_name") + F.grouping("data_type") + F.grouping("data_subtype")).cast("int")
    return (
        facts.rollup("game_name", "data_type", "data_subtype")
        .agg(F.count(F.lit(1)).alias("facts"), level.alias("level"))
        .select("level", "game_name", "data_type", "data_subtype", "facts")
    )


def load_sizes(facts: DataFrame) -> DataFrame:
    """One row per load: facts, distinct forces and furthest tick."""
    return facts.groupBy("game_name", "date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("force").alias("forces"),
        F.max("ig_tick").alias("max_tick"),
    )


def load_history(facts: DataFrame) -> DataFrame:
    """Every load with its size and its rank among the game's loads, newest first.

    The rank window runs over one row per load, so even a game with many
    loads is a small partition.
    """
    w = Window.partitionBy("game_name").orderBy(F.col("date").desc())
    return (
        load_sizes(facts)
        .withColumn("load_rank", F.row_number().over(w))
        .select(
            "game_name",
            "date",
            "facts",
            "forces",
            "max_tick",
            (F.col("load_rank") == 1).alias("is_latest"),
            "load_rank",
        )
    )


def two_latest_loads(facts: DataFrame) -> DataFrame:
    """(game_name, date, role) for the latest and previous load of games with at least two loads."""
    dates = facts.select("game_name", "date").distinct()
    w = Window.partitionBy("game_name").orderBy(F.col("date").desc())
    ranked = dates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    games = ranked.filter(F.col("_r") == 2).select("game_name")
    return ranked.join(games, "game_name", "left_semi").select(
        "game_name", "date", F.when(F.col("_r") == 1, F.lit("latest")).otherwise(F.lit("previous")).alias("role")
    )


def load_fact_diff(facts: DataFrame) -> DataFrame:
    """Facts added and removed between each game's two most recent loads, counted as copies."""
    roles = broadcast_if_small(two_latest_loads(facts))
    counted = (
        facts.join(roles, ["game_name", "date"], "inner")
        .groupBy("game_name", *FACT_TUPLE)
        .agg(
            F.count_if(F.col("role") == "latest").alias("_a"),
            F.count_if(F.col("role") == "previous").alias("_b"),
        )
        .filter(F.col("_a") != F.col("_b"))
    )
    return counted.select(
        "game_name",
        F.when(F.col("_a") > F.col("_b"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *FACT_TUPLE,
        F.abs(F.col("_a") - F.col("_b")).alias("copies"),
    )


def distinct_facts_across_loads(facts: DataFrame) -> DataFrame:
    """Each distinct fact once per game, with how many loads hold it and the first and last of them.

    Copies within a load collapse first in a hash aggregation; the second
    aggregation then counts loads directly instead of a distinct count.
    """
    per_load = facts.select("game_name", *FACT_TUPLE, "date").distinct()
    return per_load.groupBy("game_name", *FACT_TUPLE).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def force_activity(facts: DataFrame) -> DataFrame:
    """Per load and force: facts, distinct names, sections touched, first and last tick."""
    return facts.groupBy("game_name", "date", "force").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("data_name").alias("names"),
        F.count_distinct("data_type", "data_subtype").alias("sections"),
        F.min("ig_tick").alias("first_tick"),
        F.max("ig_tick").alias("last_tick"),
    )


# Reference SQL (DuckDB, over a table named fact_archive).

SECTION_ROLLUP_SQL = """
SELECT CAST(grouping(game_name) + grouping(data_type) + grouping(data_subtype) AS INTEGER) AS level,
       game_name, data_type, data_subtype, COUNT(*) AS facts
FROM fact_archive GROUP BY ROLLUP (game_name, data_type, data_subtype)
"""

LOAD_HISTORY_SQL = """
SELECT game_name, date, facts, forces, max_tick, load_rank = 1 AS is_latest, load_rank FROM (
  SELECT game_name, date, COUNT(*) AS facts, COUNT(DISTINCT force) AS forces, MAX(ig_tick) AS max_tick,
         CAST(rank() OVER (PARTITION BY game_name ORDER BY date DESC) AS INTEGER) AS load_rank
  FROM fact_archive GROUP BY game_name, date)
"""

_TUPLE_SQL = "force, ig_date, ig_tick, data_type, data_subtype, data_name, value"

LOAD_FACT_DIFF_SQL = f"""
WITH d AS (SELECT game_name, date, dense_rank() OVER (PARTITION BY game_name ORDER BY date DESC) AS r
           FROM (SELECT DISTINCT game_name, date FROM fact_archive)),
two AS (SELECT game_name FROM d WHERE r = 2),
c AS (
  SELECT f.game_name, {", ".join("f." + c for c in FACT_TUPLE)},
         COUNT(*) FILTER (WHERE d.r = 1) AS a, COUNT(*) FILTER (WHERE d.r = 2) AS b
  FROM fact_archive f JOIN d ON f.game_name = d.game_name AND f.date = d.date
  WHERE d.r <= 2 AND f.game_name IN (SELECT game_name FROM two)
  GROUP BY f.game_name, {", ".join("f." + c for c in FACT_TUPLE)})
SELECT game_name, CASE WHEN a > b THEN 'added' ELSE 'removed' END AS change, {_TUPLE_SQL}, abs(a - b) AS copies
FROM c WHERE a <> b
"""

DISTINCT_FACTS_ACROSS_LOADS_SQL = f"""
SELECT game_name, {_TUPLE_SQL}, COUNT(DISTINCT date) AS loads, MIN(date) AS first_date, MAX(date) AS last_date
FROM fact_archive GROUP BY game_name, {_TUPLE_SQL}
"""

FORCE_ACTIVITY_SQL = """
SELECT game_name, date, force, COUNT(*) AS facts, COUNT(DISTINCT data_name) AS names,
       COUNT(DISTINCT (data_type, data_subtype)) AS sections, MIN(ig_tick) AS first_tick, MAX(ig_tick) AS last_tick
FROM fact_archive GROUP BY game_name, date, force
"""
