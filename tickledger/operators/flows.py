"""Reports over the flow families (SOLID, FLUID, KILLS, BUILD) of the fact table.

Totals read each value with :func:`tickledger.functions.numbers.number`; a
side with no counted value totals 0. Every report is a grouped aggregation,
which Spark combines map-side before its one shuffle, so a hot game or item
costs no more than its share of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.numbers import clean_number_sql, is_clean_number, number, number_sql
from tickledger.functions.vocabulary import FLOW_FAMILIES, FLOW_SUBTYPES
from tickledger.operators.ordered import TICK_BLOCK, floor_div, running_sum
from tickledger.operators.views import in_latest_load
from tickledger.schema import FACT_COLUMNS

TICKS_PER_GAME_HOUR = 216_000
SHORT_OF = 0.000001


def flow_facts(facts: DataFrame) -> DataFrame:
    """Fact rows of the four flow families with subtype INPUT or OUTPUT."""
    return facts.filter(F.col("data_type").isin(list(FLOW_FAMILIES)) & F.col("data_subtype").isin(list(FLOW_SUBTYPES)))


def _side_total(subtype: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("data_subtype") == subtype, number(F.col("value")))), F.lit(0.0))


def _totals(prefix: str = "") -> list[F.Column]:
    return [_side_total("INPUT").alias(f"input_{prefix}total"), _side_total("OUTPUT").alias(f"output_{prefix}total")]


def net_flow_by_tick(facts: DataFrame) -> DataFrame:
    """Summed inputs minus summed outputs per load, force, family, name and tick; one-sided names kept."""
    keys = ["date", "game_name", "force", "data_type", "data_name", "ig_tick"]
    return (
        flow_facts(facts)
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("data_subtype") == "INPUT").alias("n_input"),
            F.count_if(F.col("data_subtype") == "OUTPUT").alias("n_output"),
            *_totals(),
        )
        .withColumn("net", F.col("input_total") - F.col("output_total"))
    )


def running_net_flow(facts: DataFrame, width: int = TICK_BLOCK) -> DataFrame:
    """Net flow per tick with its running sum over the ticks of the same load, force, family and name."""
    keys = ["date", "game_name", "force", "data_type", "data_name"]
    net = net_flow_by_tick(facts).select(*keys, "ig_tick", "net")
    return running_sum(net, keys, "ig_tick", "net", "running_net", width).select(*keys, "ig_tick", "net", "running_net")


def shortage_periods(facts: DataFrame, width: int = TICK_BLOCK) -> DataFrame:
    """Unbroken runs of ticks at which more of a solid item or fluid went out than came in.

    A run is as long as possible; ticks without a row don't end it. A row's run is known by how
    many rows before it were not short. ongoing marks a run that reaches the end of its series.
    """
    keys = ["date", "game_name", "force", "data_type", "data_name"]
    net = net_flow_by_tick(facts.filter(F.col("data_type").isin("SOLID", "FLUID"))).select(*keys, "ig_tick", "net")
    # Rounding makes no shortage.
    enough = (F.col("net") >= -SHORT_OF).cast("long")
    runs = running_sum(net.withColumn("enough", enough), keys, "ig_tick", "enough", "run", width)
    ends = net.groupBy(*keys).agg(F.max("ig_tick").alias("last_tick"))
    short = runs.where("enough = 0").groupBy(*keys, "run").agg(
        F.min("ig_tick").alias("start_tick"), F.max("ig_tick").alias("end_tick"), F.count(F.lit(1)).alias("ticks"), F.sum(-F.col("net")).alias("deficit")
    )
    return short.join(ends, keys).select(*keys, "start_tick", "end_tick", "ticks", "deficit", (F.col("end_tick") == F.col("last_tick")).alias("ongoing"))


def unmatched_flow_facts(facts: DataFrame) -> DataFrame:
    """Flow rows the balance join drops: no row of the opposite subtype shares their key."""
    keys = ["date", "game_name", "force", "ig_tick", "data_type", "data_name"]
    flows = flow_facts(facts)
    ins = flows.filter(F.col("data_subtype") == "INPUT")
    outs = flows.filter(F.col("data_subtype") == "OUTPUT")
    lone_in = ins.join(outs.select(*keys).distinct(), keys, "left_anti")
    lone_out = outs.join(ins.select(*keys).distinct(), keys, "left_anti")
    return lone_in.unionByName(lone_out).select(*FACT_COLUMNS)


def item_totals_per_load(facts: DataFrame) -> DataFrame:
    """Per load, force and flow item: totals, net and the span of ticks seen."""
    return (
        flow_facts(facts)
        .groupBy("game_name", "date", "force", "data_type", "data_name")
        .agg(
            *_totals(),
            F.count_distinct("ig_tick").alias("ticks"),
            F.min("ig_tick").alias("first_tick"),
            F.max("ig_tick").alias("last_tick"),
        )
        .select(
            "game_name",
            "date",
            "force",
            "data_type",
            "data_name",
            "input_total",
            "output_total",
            (F.col("input_total") - F.col("output_total")).alias("net_total"),
            "ticks",
            "first_tick",
            "last_tick",
        )
    )


def top_output_items(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the largest total output per game and family in the latest load.

    Ties go to the smaller name. Spark plans the rank filter as a
    per-partition group limit ahead of the shuffle, so only k candidates per
    group and partition travel.
    """
    outs = facts.filter(F.col("data_type").isin(list(FLOW_FAMILIES)) & (F.col("data_subtype") == "OUTPUT"))
    totals = (
        in_latest_load(outs, of=facts)
        .groupBy("game_name", "data_type", "data_name")
        .agg(F.coalesce(F.sum(number(F.col("value"))), F.lit(0.0)).alias("output_total"))
    )
    w = Window.partitionBy("game_name", "data_type").orderBy(F.col("output_total").desc(), F.col("data_name").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("game_name", "data_type", "rank", "data_name", "output_total")
    )


def cross_game_item_stats(facts: DataFrame) -> DataFrame:
    """Across all games' latest loads: games using each flow item, and its totals."""
    return (
        in_latest_load(flow_facts(facts), of=facts)
        .groupBy("data_type", "data_name")
        .agg(F.count_distinct("game_name").alias("games"), *_totals())
    )


def non_numeric_flow_values(facts: DataFrame) -> DataFrame:
    """Flow rows whose value is null or not one clean number, with what the totals count for it."""
    return (
        flow_facts(facts)
        .filter(~is_clean_number(F.col("value")))
        .select(*FACT_COLUMNS, number(F.col("value")).alias("counted_as"))
    )


def flow_by_game_hour(facts: DataFrame) -> DataFrame:
    """Hourly totals over game time per load, force, family and name."""
    return (
        flow_facts(facts)
        .withColumn("game_hour", floor_div("ig_tick", TICKS_PER_GAME_HOUR))
        .groupBy("game_name", "date", "force", "data_type", "data_name", "game_hour")
        .agg(*_totals())
        .withColumn("net", F.col("input_total") - F.col("output_total"))
    )


def evolution_by_tick(facts: DataFrame) -> DataFrame:
    """Enemy evolution per load, force and tick: the greatest value logged there."""
    return (
        facts.filter(F.col("data_type") == "EVOLUTION")
        .groupBy("game_name", "date", "force", "ig_tick")
        .agg(F.count(F.lit(1)).alias("samples"), F.max(number(F.col("value"))).alias("evolution"))
    )


def first_seen_items(facts: DataFrame) -> DataFrame:
    """When each flow name first shows up in a game: first load, first tick in it, and loads seen."""
    per_load = (
        flow_facts(facts)
        .groupBy("game_name", "data_type", "data_name", "date")
        .agg(F.min("ig_tick").alias("tick"))
    )
    return (
        per_load.groupBy("game_name", "data_type", "data_name")
        .agg(F.min(F.struct("date", "tick")).alias("first"), F.count(F.lit(1)).alias("loads"))
        .select(
            "game_name",
            "data_type",
            "data_name",
            F.col("first.date").alias("first_date"),
            F.col("first.tick").alias("first_tick"),
            "loads",
        )
    )


# Reference SQL (DuckDB, over a table named fact_archive).

FLOWS_SQL = (
    "(SELECT * FROM fact_archive WHERE data_type IN ('SOLID','FLUID','KILLS','BUILD') "
    "AND data_subtype IN ('INPUT','OUTPUT'))"
)
_N = number_sql("value")
_IN_TOTAL_SQL = f"COALESCE(SUM(CASE WHEN data_subtype = 'INPUT' THEN {_N} END), 0.0)"
_OUT_TOTAL_SQL = f"COALESCE(SUM(CASE WHEN data_subtype = 'OUTPUT' THEN {_N} END), 0.0)"

NET_FLOW_BY_TICK_SQL = f"""
SELECT date, game_name, force, data_type, data_name, ig_tick,
       COUNT(*) FILTER (WHERE data_subtype = 'INPUT') AS n_input,
       COUNT(*) FILTER (WHERE data_subtype = 'OUTPUT') AS n_output,
       {_IN_TOTAL_SQL} AS input_total, {_OUT_TOTAL_SQL} AS output_total,
       {_IN_TOTAL_SQL} - {_OUT_TOTAL_SQL} AS net
FROM {FLOWS_SQL} GROUP BY date, game_name, force, data_type, data_name, ig_tick
"""

RUNNING_NET_FLOW_SQL = f"""
SELECT date, game_name, force, data_type, data_name, ig_tick, net,
       SUM(net) OVER (PARTITION BY date, game_name, force, data_type, data_name ORDER BY ig_tick
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net
FROM ({NET_FLOW_BY_TICK_SQL})
"""

UNMATCHED_FLOW_FACTS_SQL = f"""
SELECT date, game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value
FROM {FLOWS_SQL} a
WHERE NOT EXISTS (
  SELECT 1 FROM {FLOWS_SQL} b
  WHERE b.date = a.date AND b.game_name = a.game_name AND b.force = a.force AND b.ig_tick = a.ig_tick
    AND b.data_type = a.data_type AND b.data_name = a.data_name AND b.data_subtype <> a.data_subtype)
"""

ITEM_TOTALS_PER_LOAD_SQL = f"""
SELECT game_name, date, force, data_type, data_name, {_IN_TOTAL_SQL} AS input_total, {_OUT_TOTAL_SQL} AS output_total,
       {_IN_TOTAL_SQL} - {_OUT_TOTAL_SQL} AS net_total,
       COUNT(DISTINCT ig_tick) AS ticks, MIN(ig_tick) AS first_tick, MAX(ig_tick) AS last_tick
FROM {FLOWS_SQL} GROUP BY game_name, date, force, data_type, data_name
"""

TOP_OUTPUT_ITEMS_SQL = f"""
SELECT game_name, data_type, rank, data_name, output_total FROM (
  SELECT game_name, data_type, data_name, output_total,
         CAST(row_number() OVER (PARTITION BY game_name, data_type ORDER BY output_total DESC, data_name ASC) AS INTEGER) AS rank
  FROM (
    SELECT f.game_name, f.data_type, f.data_name, COALESCE(SUM({number_sql('f.value')}), 0.0) AS output_total
    FROM fact_archive f JOIN (SELECT game_name, max(date) AS date FROM fact_archive GROUP BY game_name) l
      ON f.game_name = l.game_name AND f.date = l.date
    WHERE f.data_type IN ('SOLID','FLUID','KILLS','BUILD') AND f.data_subtype = 'OUTPUT'
    GROUP BY f.game_name, f.data_type, f.data_name))
WHERE rank <= 10
"""

CROSS_GAME_ITEM_STATS_SQL = f"""
SELECT data_type, data_name, COUNT(DISTINCT game_name) AS games, {_IN_TOTAL_SQL} AS input_total, {_OUT_TOTAL_SQL} AS output_total
FROM (SELECT f.* FROM {FLOWS_SQL} f JOIN (SELECT game_name, max(date) AS date FROM fact_archive GROUP BY game_name) l
        ON f.game_name = l.game_name AND f.date = l.date)
GROUP BY data_type, data_name
"""

NON_NUMERIC_FLOW_VALUES_SQL = f"""
SELECT date, game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value, {_N} AS counted_as
FROM {FLOWS_SQL} WHERE NOT {clean_number_sql('value')}
"""

FLOW_BY_GAME_HOUR_SQL = f"""
SELECT game_name, date, force, data_type, data_name, CAST(floor(ig_tick / 216000) AS BIGINT) AS game_hour,
       {_IN_TOTAL_SQL} AS input_total, {_OUT_TOTAL_SQL} AS output_total, {_IN_TOTAL_SQL} - {_OUT_TOTAL_SQL} AS net
FROM {FLOWS_SQL} GROUP BY game_name, date, force, data_type, data_name, CAST(floor(ig_tick / 216000) AS BIGINT)
"""

EVOLUTION_BY_TICK_SQL = f"""
SELECT game_name, date, force, ig_tick, COUNT(*) AS samples, MAX({_N}) AS evolution
FROM fact_archive WHERE data_type = 'EVOLUTION' GROUP BY game_name, date, force, ig_tick
"""

FIRST_SEEN_ITEMS_SQL = f"""
SELECT game_name, data_type, data_name, MIN(date) AS first_date,
       MIN(ig_tick) FILTER (WHERE date = first_load) AS first_tick, COUNT(DISTINCT date) AS loads
FROM (SELECT *, MIN(date) OVER (PARTITION BY game_name, data_type, data_name) AS first_load FROM {FLOWS_SQL})
GROUP BY game_name, data_type, data_name
"""

SHORTAGE_PERIODS_SQL = f"""
WITH n AS (SELECT *, net < -0.000001 AS short FROM ({NET_FLOW_BY_TICK_SQL}) WHERE data_type IN ('SOLID', 'FLUID')),
r AS (SELECT *, row_number() OVER (PARTITION BY date, game_name, force, data_type, data_name ORDER BY ig_tick)
              - row_number() OVER (PARTITION BY date, game_name, force, data_type, data_name, short ORDER BY ig_tick) AS run,
             lead(ig_tick) OVER (PARTITION BY date, game_name, force, data_type, data_name ORDER BY ig_tick) IS NULL AS last FROM n)
SELECT date, game_name, force, data_type, data_name, MIN(ig_tick) AS start_tick, MAX(ig_tick) AS end_tick, COUNT(*) AS ticks,
       SUM(-net) AS deficit, bool_or(last) AS ongoing
FROM r WHERE short GROUP BY date, game_name, force, data_type, data_name, run
"""
