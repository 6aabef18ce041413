"""Research and unlock reports over each game's latest load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.numbers import number, number_sql
from tickledger.functions.vocabulary import GIFT_SUBTYPES
from tickledger.operators.flows import FLOWS_SQL, TICKS_PER_GAME_HOUR, flow_facts, net_flow_by_tick
from tickledger.operators.ordered import floor_div
from tickledger.operators.techgraph import path_lengths
from tickledger.operators.views import in_latest_load
from tickledger.session import stored

# Unlock subtypes counted in their own column of unlock_counts, in column order.
UNLOCK_KIND_COLUMNS = {
    "recipes": ("RECIPE",),
    "items": ("SOLID",),
    "fluids": ("FLUID",),
    "gifts": GIFT_SUBTYPES,
    "turret_attack": ("TURRET_ATTACK",),
    "gun_speed": ("GUN_SPEED",),
    "others": ("OTHERS",),
}


def _section(facts: DataFrame, data_type: str, subtype: str | None = None) -> DataFrame:
    cond = F.col("data_type") == data_type
    if subtype is not None:
        cond = cond & (F.col("data_subtype") == subtype)
    return in_latest_load(facts.filter(cond), of=facts)


def completions(facts: DataFrame) -> DataFrame:
    """(game_name, force, research, ig_tick) of each completion row in the latest load.

    A bare legacy completion carries the research in its value.
    """
    research = F.when(F.col("data_name") == "RESEARCH", F.col("value")).otherwise(F.col("data_name"))
    return (
        _section(facts, "RESEARCH", "COMPLETED")
        .select("game_name", "force", research.alias("research"), "ig_tick")
        .filter(F.col("research").isNotNull())
    )


def research_timeline(facts: DataFrame) -> DataFrame:
    """Completion order per force, with the game time since the previous distinct completion tick."""
    firsts = (
        completions(facts)
        .groupBy("game_name", "force", "research")
        .agg(F.min("ig_tick").alias("first_tick"), F.count(F.lit(1)).alias("completions"))
    )
    by_tick = Window.partitionBy("game_name", "force").orderBy("first_tick")
    earlier = by_tick.rangeBetween(Window.unboundedPreceding, -1)
    return firsts.select(
        "game_name",
        "force",
        "research",
        "first_tick",
        "completions",
        F.dense_rank().over(by_tick).alias("step"),
        (F.col("first_tick") - F.max("first_tick").over(earlier)).alias("gap_ticks"),
    )


def unlocked_by_completed(facts: DataFrame) -> DataFrame:
    """Grants of the research each force completed, in each game's latest load."""
    done = completions(facts).select("game_name", "force", "research").distinct()
    grants = _section(facts, "UNLOCKED").select(
        "game_name",
        F.col("data_name").alias("research"),
        F.col("data_subtype").alias("unlock_subtype"),
        F.col("value").alias("unlocked"),
    )
    return done.join(grants, ["game_name", "research"], "inner").select(
        "game_name", "force", "research", "unlock_subtype", "unlocked"
    ).distinct()


def _grants(facts: DataFrame) -> DataFrame:
    return _section(facts, "UNLOCKED").filter(F.col("value").isNotNull())


def unlock_sources(facts: DataFrame) -> DataFrame:
    """For every granted thing, the sorted distinct researches that grant it."""
    return (
        _grants(facts)
        .groupBy("game_name", F.col("data_subtype").alias("unlock_subtype"), F.col("value").alias("unlocked"))
        .agg(F.array_sort(F.collect_set("data_name")).alias("researches"))
        .withColumn("n_researches", F.size("researches"))
    )


def _distinct_values(kind: Column) -> Column:
    """Number of distinct things of a kind; one granted under two spellings of the kind counts once."""
    return F.size(F.collect_set(F.when(kind, F.col("value")))).cast("long")


def unlock_counts(facts: DataFrame) -> DataFrame:
    """Per research, distinct things granted of each unlock kind, one column per kind."""
    pairs = _grants(facts).select(
        "game_name", F.col("data_name").alias("research"), "data_subtype", "value"
    ).distinct()
    known = [s for subs in UNLOCK_KIND_COLUMNS.values() for s in subs]
    return pairs.groupBy("game_name", "research").agg(
        *[_distinct_values(F.col("data_subtype").isin(list(subs))).alias(name) for name, subs in UNLOCK_KIND_COLUMNS.items()],
        _distinct_values(~F.col("data_subtype").isin(known)).alias("other_kinds"),
        F.count(F.lit(1)).alias("total"),
    )


def research_roots(facts: DataFrame) -> DataFrame:
    """Researches of the latest load that require nothing."""
    latest = in_latest_load(
        facts.filter(
            (F.col("data_type") == "UNLOCKED")
            | ((F.col("data_type") == "RESEARCH") & (F.col("data_subtype") == "PREREQUISITE"))
        ),
        of=facts,
    )
    names = latest.select("game_name", F.col("data_name").alias("research")).distinct()
    needing = latest.filter(F.col("data_type") == "RESEARCH").select(
        "game_name", F.col("data_name").alias("research")
    )
    return names.join(needing, ["game_name", "research"], "left_anti")


def missing_prerequisites(facts: DataFrame) -> DataFrame:
    """Completed research whose direct prerequisite the same force never completed."""
    done = completions(facts).select("game_name", "force", "research").distinct()
    prereqs = _section(facts, "RESEARCH", "PREREQUISITE").select(
        "game_name", F.col("data_name").alias("research"), F.col("value").alias("prerequisite")
    )
    needed = done.join(prereqs, ["game_name", "research"], "inner")
    done_p = done.select("game_name", "force", F.col("research").alias("prerequisite"))
    return needed.join(done_p, ["game_name", "force", "prerequisite"], "left_anti").select(
        "game_name", "force", "research", "prerequisite"
    ).distinct()


def research_plan(facts: DataFrame) -> DataFrame:
    """What each force has not researched yet, and how many other uncompleted researches stand before it.

    remaining is 0 for what can be researched now. Only chains of uncompleted researches count,
    so the graph differs by force. A research that needs itself through a loop counts itself.
    """
    rows = facts.filter((F.col("data_type") == "UNLOCKED") | ((F.col("data_type") == "RESEARCH") & (F.col("data_subtype") == "PREREQUISITE") & F.col("value").isNotNull()))
    latest = stored(in_latest_load(rows, of=facts).select("game_name", "data_type", "data_name", "value").distinct())
    needs = latest.filter(F.col("data_type") == "RESEARCH").select("game_name", F.col("data_name").alias("research"), F.col("value").alias("needed"))
    names = latest.select("game_name", F.col("data_name").alias("research")).union(needs.select("game_name", "needed")).distinct()
    forces = in_latest_load(facts).select("game_name", "force").distinct()
    to_do = stored(forces.join(names, "game_name").join(completions(facts), ["game_name", "force", "research"], "left_anti"))
    open_needs = to_do.join(needs, ["game_name", "research"]).join(to_do.withColumnRenamed("research", "needed"), ["game_name", "force", "needed"], "left_semi")
    chains = path_lengths(open_needs.select(F.struct("game_name", "force").alias("file"), F.col("research").alias("src"), F.col("needed").alias("dst")))
    counted = chains.groupBy("file.game_name", "file.force", F.col("src").alias("research")).agg(F.count(F.lit(1)).alias("remaining"))
    return to_do.join(counted, ["game_name", "force", "research"], "left").select("game_name", "force", "research", F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"))


def research_impact(facts: DataFrame, span: int = TICKS_PER_GAME_HOUR) -> DataFrame:
    """Flows of every item of a force in the game hour before and after it first completed each research.

    Flows are summed per tick first. Researches meet them by spans of game time: the two hours around a completion
    lie in three spans at most, so no research is compared with all flows of its force.
    """
    firsts = completions(facts).groupBy("game_name", "force", "research").agg(F.min("ig_tick").alias("first_tick"))
    near = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    asked = firsts.select("*", near.alias("_near")).select("game_name", "force", "research", "first_tick", (floor_div("first_tick", span) + F.col("_near")).alias("_span"))
    flows = net_flow_by_tick(in_latest_load(flow_facts(facts), of=facts)).withColumn("_span", floor_div("ig_tick", span))
    met = flows.join(asked, ["game_name", "force", "_span"])
    after = F.col("ig_tick") >= F.col("first_tick")
    met = met.where((F.col("ig_tick") >= F.col("first_tick") - span) & (F.col("ig_tick") < F.col("first_tick") + span))

    def total(side: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(f"{side}_total")).otherwise(0.0))

    return met.groupBy("game_name", "force", "research", "data_type", "data_name").agg(
        *[total(side, when).alias(f"{side}_{name}") for side in ("input", "output") for name, when in (("before", ~after), ("after", after))]
    )


def bonus_values(facts: DataFrame) -> DataFrame:
    """Turret attack and gun speed grants split into target and numeric bonus."""
    rows = in_latest_load(
        facts.filter(
            (F.col("data_type") == "UNLOCKED")
            & F.col("data_subtype").isin("TURRET_ATTACK", "GUN_SPEED")
            & F.col("value").isNotNull()
        ),
        of=facts,
    )
    colon = F.instr(F.col("value"), ":")
    return rows.select(
        "game_name",
        F.col("data_name").alias("research"),
        F.col("data_subtype").alias("kind"),
        F.substring_index("value", ":", 1).alias("target"),
        F.when(colon > 0, number(F.expr("substring(value, instr(value, ':') + 1)"))).alias("bonus"),
    ).distinct()


# Reference SQL (DuckDB, over a table named fact_archive).

_LATEST_SQL = """(SELECT f.* FROM fact_archive f
  JOIN (SELECT game_name, max(date) AS date FROM fact_archive GROUP BY game_name) l
  ON f.game_name = l.game_name AND f.date = l.date)"""

_COMPLETIONS_SQL = f"""(SELECT game_name, force, research, ig_tick FROM (
  SELECT game_name, force, CASE WHEN data_name = 'RESEARCH' THEN value ELSE data_name END AS research, ig_tick
  FROM {_LATEST_SQL} WHERE data_type = 'RESEARCH' AND data_subtype = 'COMPLETED') WHERE research IS NOT NULL)"""

RESEARCH_TIMELINE_SQL = f"""
WITH r AS (SELECT game_name, force, research, MIN(ig_tick) AS first_tick, COUNT(*) AS completions
           FROM {_COMPLETIONS_SQL} GROUP BY game_name, force, research),
t AS (SELECT DISTINCT game_name, force, first_tick FROM r),
g AS (SELECT game_name, force, first_tick,
             CAST(row_number() OVER (PARTITION BY game_name, force ORDER BY first_tick) AS INTEGER) AS step,
             first_tick - lag(first_tick) OVER (PARTITION BY game_name, force ORDER BY first_tick) AS gap_ticks FROM t)
SELECT r.game_name, r.force, r.research, r.first_tick, r.completions, g.step, g.gap_ticks
FROM r JOIN g ON r.game_name = g.game_name AND r.force = g.force AND r.first_tick = g.first_tick
"""

UNLOCKED_BY_COMPLETED_SQL = f"""
SELECT DISTINCT c.game_name, c.force, c.research, u.data_subtype AS unlock_subtype, u.value AS unlocked
FROM {_COMPLETIONS_SQL} c JOIN {_LATEST_SQL} u ON u.game_name = c.game_name AND u.data_name = c.research
WHERE u.data_type = 'UNLOCKED'
"""

UNLOCK_SOURCES_SQL = f"""
SELECT game_name, data_subtype AS unlock_subtype, value AS unlocked,
       list_sort(list(DISTINCT data_name)) AS researches, CAST(COUNT(DISTINCT data_name) AS INTEGER) AS n_researches
FROM {_LATEST_SQL} WHERE data_type = 'UNLOCKED' AND value IS NOT NULL
GROUP BY game_name, data_subtype, value
"""

UNLOCK_COUNTS_SQL = f"""
SELECT game_name, data_name AS research,
       COUNT(DISTINCT value) FILTER (WHERE data_subtype = 'RECIPE') AS recipes,
       COUNT(DISTINCT value) FILTER (WHERE data_subtype = 'SOLID') AS items,
       COUNT(DISTINCT value) FILTER (WHERE data_subtype = 'FLUID') AS fluids,
       COUNT(DISTINCT value) FILTER (WHERE data_subtype IN ('GIVEN_ITEM', 'ITEM_GIVEN')) AS gifts,
       COUNT(DISTINCT value) FILTER (WHERE data_subtype = 'TURRET_ATTACK') AS turret_attack,
       COUNT(DISTINCT value) FILTER (WHERE data_subtype = 'GUN_SPEED') AS gun_speed,
       COUNT(DISTINCT value) FILTER (WHERE data_subtype = 'OTHERS') AS others,
       COUNT(DISTINCT value) FILTER (WHERE data_subtype NOT IN ('RECIPE','SOLID','FLUID','GIVEN_ITEM','ITEM_GIVEN','TURRET_ATTACK','GUN_SPEED','OTHERS')) AS other_kinds,
       COUNT(*) AS total
FROM (SELECT DISTINCT game_name, data_name, data_subtype, value FROM {_LATEST_SQL}
      WHERE data_type = 'UNLOCKED' AND value IS NOT NULL)
GROUP BY game_name, data_name
"""

RESEARCH_ROOTS_SQL = f"""
SELECT DISTINCT game_name, data_name AS research FROM {_LATEST_SQL} a
WHERE (data_type = 'UNLOCKED' OR (data_type = 'RESEARCH' AND data_subtype = 'PREREQUISITE'))
  AND NOT EXISTS (SELECT 1 FROM {_LATEST_SQL} b WHERE b.game_name = a.game_name AND b.data_name = a.data_name
                  AND b.data_type = 'RESEARCH' AND b.data_subtype = 'PREREQUISITE')
"""

MISSING_PREREQUISITES_SQL = f"""
SELECT DISTINCT c.game_name, c.force, c.research, p.value AS prerequisite
FROM {_COMPLETIONS_SQL} c JOIN {_LATEST_SQL} p
  ON p.game_name = c.game_name AND p.data_name = c.research AND p.data_type = 'RESEARCH' AND p.data_subtype = 'PREREQUISITE'
WHERE NOT EXISTS (SELECT 1 FROM {_COMPLETIONS_SQL} d
                  WHERE d.game_name = c.game_name AND d.force = c.force AND d.research = p.value)
"""

BONUS_VALUES_SQL = f"""
SELECT DISTINCT game_name, data_name AS research, data_subtype AS kind,
       CASE WHEN strpos(value, ':') > 0 THEN substr(value, 1, strpos(value, ':') - 1) ELSE value END AS target,
       CASE WHEN strpos(value, ':') > 0 THEN {number_sql("substr(value, strpos(value, ':') + 1)")} END AS bonus
FROM {_LATEST_SQL} WHERE data_type = 'UNLOCKED' AND data_subtype IN ('TURRET_ATTACK', 'GUN_SPEED') AND value IS NOT NULL
"""

RESEARCH_PLAN_SQL = f"""
WITH RECURSIVE l AS (SELECT * FROM {_LATEST_SQL}),
p AS (SELECT DISTINCT game_name, data_name AS research, value AS needed FROM l WHERE data_type = 'RESEARCH' AND data_subtype = 'PREREQUISITE' AND value IS NOT NULL),
names AS (SELECT game_name, research FROM p UNION SELECT game_name, needed FROM p UNION SELECT game_name, data_name FROM l WHERE data_type = 'UNLOCKED'),
t AS (SELECT f.game_name, f.force, n.research FROM (SELECT DISTINCT game_name, force FROM l) f JOIN names n ON n.game_name = f.game_name
      WHERE NOT EXISTS (SELECT 1 FROM {_COMPLETIONS_SQL} c WHERE c.game_name = f.game_name AND c.force = f.force AND c.research = n.research)),
e AS (SELECT a.game_name, a.force, a.research, b.research AS needed FROM t a JOIN p ON p.game_name = a.game_name AND p.research = a.research
      JOIN t b ON b.game_name = a.game_name AND b.force = a.force AND b.research = p.needed),
walk AS (SELECT * FROM e UNION SELECT w.game_name, w.force, w.research, e.needed FROM walk w
         JOIN e ON e.game_name = w.game_name AND e.force = w.force AND e.research = w.needed)
SELECT t.game_name, t.force, t.research, COUNT(w.needed) AS remaining
FROM t LEFT JOIN walk w ON w.game_name = t.game_name AND w.force = t.force AND w.research = t.research GROUP BY ALL
"""

RESEARCH_IMPACT_SQL = f"""
WITH r AS (SELECT game_name, force, research, MIN(ig_tick) AS first FROM {_COMPLETIONS_SQL} GROUP BY ALL),
f AS (SELECT game_name, force, data_type, data_subtype, data_name, ig_tick, COALESCE({number_sql("value")}, 0) AS v FROM {FLOWS_SQL}
      WHERE (game_name, date) IN (SELECT (game_name, max(date)) FROM fact_archive GROUP BY game_name))
SELECT r.game_name, r.force, r.research, data_type, data_name,
       SUM(CASE WHEN data_subtype = 'INPUT' AND ig_tick < first THEN v ELSE 0 END), SUM(CASE WHEN data_subtype = 'INPUT' AND ig_tick >= first THEN v ELSE 0 END),
       SUM(CASE WHEN data_subtype = 'OUTPUT' AND ig_tick < first THEN v ELSE 0 END), SUM(CASE WHEN data_subtype = 'OUTPUT' AND ig_tick >= first THEN v ELSE 0 END)
FROM r JOIN f ON f.game_name = r.game_name AND f.force = r.force AND ig_tick >= first - 216000 AND ig_tick < first + 216000
GROUP BY r.game_name, r.force, r.research, data_type, data_name
"""
