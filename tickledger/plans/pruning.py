"""Dropping loads that a later load of the same game repeats in full.

A game's log is loaded again as it grows, so most loads are contained in the last one.
Loads are not all compared with each other. A load that has some fact in more copies
than every later load stays, and only the others are checked: each against those later
loads that hold its rarest fact. If one load contains another it is enough to check
those that stay, since containment carries over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger.session import stored
from tickledger.sources import store

LOAD = store.PARTITION_COLUMNS


def fact_counts(facts: DataFrame) -> DataFrame:
    """(game_name, date, fact, n): copies of each fact in each load.

    Each load stamps its tech rows anew, so their force and clock are no part of the fact.
    """
    tech = (F.col("data_type") == "UNLOCKED") | ((F.col("data_type") == "RESEARCH") & (F.col("data_subtype") == "PREREQUISITE"))
    stamp = [F.when(~F.coalesce(tech, F.lit(False)), F.col(c)).alias(c) for c in ("force", "ig_date", "ig_tick")]
    fact = F.struct(*stamp, "data_type", "data_subtype", "data_name", "value")
    return facts.groupBy(*LOAD, fact.alias("fact")).agg(F.count(F.lit(1)).alias("n"))


def _contained(loads: DataFrame, others: DataFrame, counts: DataFrame) -> DataFrame:
    """Those of the loads (game_name, date, rarest) that one of the later others states in full."""
    holders = counts.join(others, LOAD, "left_semi").select("game_name", F.col("date").alias("later"), F.col("fact").alias("rarest"))
    pairs = stored(loads.join(holders, ["game_name", "rarest"]).where("later > date").select(*LOAD, "later"))
    own = pairs.join(counts, LOAD)
    theirs = counts.select("game_name", F.col("date").alias("later"), "fact", F.col("n").alias("there"))
    met = own.join(theirs, ["game_name", "later", "fact"], "left").groupBy(*LOAD, "later")
    return met.agg(F.bool_and(F.coalesce(F.col("there") >= F.col("n"), F.lit(False))).alias("whole")).where("whole").select(*LOAD).distinct()


def superseded_loads(facts: DataFrame) -> DataFrame:
    """(game_name, date) of the loads whose every fact some single later load of the game states at least as often."""
    counts = stored(fact_counts(facts))
    later = Window.partitionBy("game_name", "fact").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    marked = counts.select(*LOAD, "fact", (F.max("n").over(later) >= F.col("n")).alias("again"), F.count(F.lit(1)).over(later).alias("holders"))
    judged = marked.groupBy(*LOAD).agg(F.bool_and(F.coalesce("again", F.lit(False))).alias("open"), F.min_by("fact", "holders").alias("rarest"))
    judged = stored(judged)
    open_loads = judged.where("open").select(*LOAD, "rarest")
    dropped = stored(_contained(open_loads, judged.where("not open").select(*LOAD), counts))
    # A load may also lie in one that stays without any fact of its own.
    left = stored(open_loads.join(dropped, LOAD, "left_anti"))
    return dropped.union(_contained(left, left.select(*LOAD), counts))


def prune_into(facts: DataFrame, table: str, removed: str) -> None:
    """Write the facts without superseded loads to a new fact table, and the list of loads left out.

    The facts given are only read, so the old table stays whole until the new one takes its place.
    """
    gone = stored(superseded_loads(facts))
    gone.write.parquet(removed)
    store.append_facts(facts.join(gone, LOAD, "left_anti"), table)


# Reference SQL (DuckDB, over a table named fact_archive): every load compared with every later one.
PRUNE_SUPERSEDED_LOADS_SQL = """
WITH k AS (SELECT *, data_type = 'UNLOCKED' OR (data_type = 'RESEARCH' AND data_subtype = 'PREREQUISITE') AS tech FROM fact_archive),
c AS (SELECT game_name, date, to_json([CASE WHEN tech THEN NULL ELSE force END, CASE WHEN tech THEN NULL ELSE ig_date END,
             CASE WHEN tech THEN NULL ELSE CAST(ig_tick AS VARCHAR) END, data_type, data_subtype, data_name, value]) AS fact, COUNT(*) AS n FROM k GROUP BY ALL),
l AS (SELECT game_name, date, COUNT(*) AS facts FROM c GROUP BY ALL),
gone AS (SELECT DISTINCT a.game_name, a.date FROM c a JOIN c b ON a.game_name = b.game_name AND a.fact = b.fact AND b.date > a.date AND b.n >= a.n
         JOIN l ON l.game_name = a.game_name AND l.date = a.date GROUP BY a.game_name, a.date, b.date, l.facts HAVING COUNT(*) = l.facts)
SELECT f.date, f.game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value
FROM fact_archive f LEFT JOIN gone g ON f.game_name = g.game_name AND f.date = g.date WHERE g.date IS NULL
"""
