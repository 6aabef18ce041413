"""The seventeen views of the fact table: latest load, forces, research and unlock lists, balances.

The fact table holds many games, so every view is keyed by game: a game's
latest load is its greatest ``date`` (the text form sorts as time), and rows
of another game's load at the same date never qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.functions.numbers import number, number_sql
from tickledger.functions.vocabulary import FLOW_FAMILIES, GIFT_SUBTYPES
from tickledger.schema import FACT_COLUMNS
from tickledger.session import broadcast_if_small

LIST_COLUMNS = ["game_name", "force", "ig_tick", "ig_date", "data_name", "value"]
BALANCE_KEYS = ["date", "game_name", "force", "ig_tick", "data_name"]
BALANCE_COLUMNS = ["date", "game_name", "force", "ig_tick", "ig_date", "data_name", "input", "output", "stock"]


def last_update(facts: DataFrame) -> DataFrame:
    """Latest load time of each game.

    The loads are collapsed first by a hash aggregation on (game_name,
    date), combined map-side, so the text maximum, which Spark computes by
    sorting, only sees one row per load instead of every fact.
    """
    return facts.select("game_name", "date").distinct().groupBy("game_name").agg(F.max("date").alias("date"))


def latest_loads(facts: DataFrame) -> DataFrame:
    """(game_name, date) of each game's latest load, broadcast when its size allows."""
    return broadcast_if_small(last_update(facts))


def in_latest_load(facts: DataFrame, of: DataFrame | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Rows of facts that belong to their game's latest load in ``of`` (default: facts itself).

    A left-semi join on (game_name, date) against one row per game: broadcast
    when the game count is small, else a sort-merge join that AQE splits for a
    hot game. ``latest`` passes a latest-load table computed once for many views.
    """
    if latest is None:
        latest = latest_loads(facts if of is None else of)
    return facts.join(latest, ["game_name", "date"], "left_semi")


def last_data(facts: DataFrame) -> DataFrame:
    """All facts of each game's latest load, columns unchanged."""
    return in_latest_load(facts).select(*FACT_COLUMNS)


def forces(facts: DataFrame) -> DataFrame:
    """Each force of each game's latest load with the furthest clock it reached."""
    top = F.max(F.struct("ig_tick", "ig_date"))
    return (
        in_latest_load(facts.select("game_name", "date", "force", "ig_tick", "ig_date"))
        .groupBy("game_name", "force")
        .agg(top.alias("top"))
        .select("game_name", "force", "top.ig_tick", "top.ig_date")
    )


def section_list(
    facts: DataFrame, data_type: str, subtypes: tuple[str, ...] | None, latest: DataFrame | None = None
) -> DataFrame:
    """Latest-load rows of one section, projected to the list columns."""
    cond = F.col("data_type") == F.lit(data_type)
    if subtypes is not None:
        cond = cond & F.col("data_subtype").isin(list(subtypes))
    return in_latest_load(facts.filter(cond), of=facts, latest=latest).select(*LIST_COLUMNS)


def completed_researches(facts: DataFrame) -> DataFrame:
    return section_list(facts, "RESEARCH", ("COMPLETED",))


def researches_prerequisites(facts: DataFrame) -> DataFrame:
    return section_list(facts, "RESEARCH", ("PREREQUISITE",))


def unlocked_items(facts: DataFrame) -> DataFrame:
    return section_list(facts, "UNLOCKED", ("SOLID",))


def unlocked_fluids(facts: DataFrame) -> DataFrame:
    return section_list(facts, "UNLOCKED", ("FLUID",))


def unlocked_recipes(facts: DataFrame) -> DataFrame:
    return section_list(facts, "UNLOCKED", ("RECIPE",))


def unlocked_gifts(facts: DataFrame) -> DataFrame:
    """Both spellings of the item-given subtype count."""
    return section_list(facts, "UNLOCKED", GIFT_SUBTYPES)


def unlocked_turret_attack(facts: DataFrame) -> DataFrame:
    return section_list(facts, "UNLOCKED", ("TURRET_ATTACK",))


def unlocked_gun_speed(facts: DataFrame) -> DataFrame:
    return section_list(facts, "UNLOCKED", ("GUN_SPEED",))


def unlocked_others(facts: DataFrame) -> DataFrame:
    return section_list(facts, "UNLOCKED", ("OTHERS",))


def unlocked_all(facts: DataFrame) -> DataFrame:
    """Every unlock of any subtype; the subtype is not projected."""
    return section_list(facts, "UNLOCKED", None)


def flow_pairs(facts: DataFrame, families: tuple[str, ...] = FLOW_FAMILIES) -> DataFrame:
    """Every INPUT row paired with every OUTPUT row of the same load, force, tick, family and name.

    All families go through one join keyed by data_type as well, so the
    table is scanned and shuffled once however many families are asked for.
    m inputs and n outputs of a key give m x n rows, as the balance views
    require; AQE's skew-join split keeps a hot key from landing on one task.
    """
    return pair_flows(facts, facts, families)


def pair_flows(inputs: DataFrame, outputs: DataFrame, families: tuple[str, ...] = FLOW_FAMILIES) -> DataFrame:
    """flow_pairs with the INPUT rows of one fact table and the OUTPUT rows of another."""
    keys = BALANCE_KEYS + ["data_type"]
    flows = F.col("data_type").isin(list(families))
    ins = inputs.filter(flows & (F.col("data_subtype") == "INPUT")).select(*keys, "ig_date", F.col("value").alias("input"))
    outs = outputs.filter(flows & (F.col("data_subtype") == "OUTPUT")).select(*keys, F.col("value").alias("output"))
    return ins.join(outs, keys, "inner").select(
        F.col("data_type").alias("family"),
        *BALANCE_COLUMNS[:-1],
        (number(F.col("input")) - number(F.col("output"))).alias("stock"),
    )


def flow_balance(facts: DataFrame, family: str) -> DataFrame:
    """Balance view of one family: input, output and stock per key, over all loads."""
    return flow_pairs(facts, (family,)).select(*BALANCE_COLUMNS)


def solid_balance(facts: DataFrame) -> DataFrame:
    return flow_balance(facts, "SOLID")


def fluid_balance(facts: DataFrame) -> DataFrame:
    return flow_balance(facts, "FLUID")


def kills_balance(facts: DataFrame) -> DataFrame:
    return flow_balance(facts, "KILLS")


def build_balance(facts: DataFrame) -> DataFrame:
    return flow_balance(facts, "BUILD")


def all_flow_balances(facts: DataFrame) -> DataFrame:
    """The four balances in one table, tagged by family."""
    return flow_pairs(facts)


def latest_flow_balances(facts: DataFrame) -> DataFrame:
    """Balances of each game's latest load only; the load filter runs before the pairing join."""
    return flow_pairs(in_latest_load(facts))


# Sections of the list views: (type, subtypes or None for all).
LIST_SECTIONS = {
    "completed_researches": ("RESEARCH", ("COMPLETED",)),
    "researches_prerequisites": ("RESEARCH", ("PREREQUISITE",)),
    "unlocked_items": ("UNLOCKED", ("SOLID",)),
    "unlocked_fluids": ("UNLOCKED", ("FLUID",)),
    "unlocked_recipes": ("UNLOCKED", ("RECIPE",)),
    "unlocked_gifts": ("UNLOCKED", GIFT_SUBTYPES),
    "unlocked_turret_attack": ("UNLOCKED", ("TURRET_ATTACK",)),
    "unlocked_gun_speed": ("UNLOCKED", ("GUN_SPEED",)),
    "unlocked_others": ("UNLOCKED", ("OTHERS",)),
    "unlocked_all": ("UNLOCKED", None),
}


def all_views(facts: DataFrame) -> dict[str, DataFrame]:
    """The seventeen views by name, sharing one latest-load table."""
    latest = latest_loads(facts)
    out = {
        "last_update": latest.select("game_name", "date"),
        "last_data": in_latest_load(facts, latest=latest).select(*FACT_COLUMNS),
    }
    top = F.max(F.struct("ig_tick", "ig_date"))
    out["forces"] = (
        in_latest_load(facts.select("game_name", "date", "force", "ig_tick", "ig_date"), latest=latest)
        .groupBy("game_name", "force")
        .agg(top.alias("top"))
        .select("game_name", "force", "top.ig_tick", "top.ig_date")
    )
    for name, (data_type, subtypes) in LIST_SECTIONS.items():
        out[name] = section_list(facts, data_type, subtypes, latest)
    for family in FLOW_FAMILIES:
        out[family] = flow_balance(facts, family)
    return out


# The views under the names SQL users query them by.
VIEWS = {
    "last_update": last_update,
    "last_data": last_data,
    "forces": forces,
    "completed_researches": completed_researches,
    "researches_prerequisites": researches_prerequisites,
    "unlocked_items": unlocked_items,
    "unlocked_fluids": unlocked_fluids,
    "unlocked_recipes": unlocked_recipes,
    "unlocked_gifts": unlocked_gifts,
    "unlocked_turret_attack": unlocked_turret_attack,
    "unlocked_gun_speed": unlocked_gun_speed,
    "unlocked_others": unlocked_others,
    "unlocked_all": unlocked_all,
    "SOLID": solid_balance,
    "FLUID": fluid_balance,
    "KILLS": kills_balance,
    "BUILD": build_balance,
}


# Reference SQL (DuckDB, over a table named fact_archive).

LATEST_LOADS_SQL = "(SELECT game_name, max(date) AS date FROM fact_archive GROUP BY game_name)"

LAST_UPDATE_SQL = "SELECT game_name, max(date) AS date FROM fact_archive GROUP BY game_name"

LAST_DATA_SQL = f"""
SELECT f.date, f.game_name, f.force, f.ig_date, f.ig_tick, f.data_type, f.data_subtype, f.data_name, f.value
FROM fact_archive f JOIN {LATEST_LOADS_SQL} l ON f.game_name = l.game_name AND f.date = l.date
"""

FORCES_SQL = f"""
SELECT game_name, force, ig_tick, max(ig_date) AS ig_date
FROM (SELECT *, max(ig_tick) OVER (PARTITION BY game_name, force) AS top FROM ({LAST_DATA_SQL}))
WHERE ig_tick = top
GROUP BY game_name, force, ig_tick
"""


def _section_list_sql(cond: str) -> str:
    return f"SELECT game_name, force, ig_tick, ig_date, data_name, value FROM ({LAST_DATA_SQL}) WHERE {cond}"


COMPLETED_RESEARCHES_SQL = _section_list_sql("data_type = 'RESEARCH' AND data_subtype = 'COMPLETED'")
RESEARCHES_PREREQUISITES_SQL = _section_list_sql("data_type = 'RESEARCH' AND data_subtype = 'PREREQUISITE'")
UNLOCKED_ITEMS_SQL = _section_list_sql("data_type = 'UNLOCKED' AND data_subtype = 'SOLID'")
UNLOCKED_FLUIDS_SQL = _section_list_sql("data_type = 'UNLOCKED' AND data_subtype = 'FLUID'")
UNLOCKED_RECIPES_SQL = _section_list_sql("data_type = 'UNLOCKED' AND data_subtype = 'RECIPE'")
UNLOCKED_GIFTS_SQL = _section_list_sql("data_type = 'UNLOCKED' AND data_subtype IN ('GIVEN_ITEM', 'ITEM_GIVEN')")
UNLOCKED_TURRET_ATTACK_SQL = _section_list_sql("data_type = 'UNLOCKED' AND data_subtype = 'TURRET_ATTACK'")
UNLOCKED_GUN_SPEED_SQL = _section_list_sql("data_type = 'UNLOCKED' AND data_subtype = 'GUN_SPEED'")
UNLOCKED_OTHERS_SQL = _section_list_sql("data_type = 'UNLOCKED' AND data_subtype = 'OTHERS'")
UNLOCKED_ALL_SQL = _section_list_sql("data_type = 'UNLOCKED'")


def _balance_sql(family: str, source: str = "fact_archive", tag: bool = False) -> str:
    fam = f"'{family}' AS family, " if tag else ""
    return f"""
SELECT {fam}i.date, i.game_name, i.force, i.ig_tick, i.ig_date, i.data_name, i.value AS input, o.value AS output,
       {number_sql('i.value')} - {number_sql('o.value')} AS stock
FROM {source} i JOIN {source} o
  ON i.date = o.date AND i.game_name = o.game_name AND i.force = o.force AND i.ig_tick = o.ig_tick AND i.data_name = o.data_name
WHERE i.data_type = '{family}' AND i.data_subtype = 'INPUT' AND o.data_type = '{family}' AND o.data_subtype = 'OUTPUT'
"""


SOLID_BALANCE_SQL = _balance_sql("SOLID")
FLUID_BALANCE_SQL = _balance_sql("FLUID")
KILLS_BALANCE_SQL = _balance_sql("KILLS")
BUILD_BALANCE_SQL = _balance_sql("BUILD")
ALL_FLOW_BALANCES_SQL = " UNION ALL ".join(_balance_sql(f, tag=True) for f in FLOW_FAMILIES)
LATEST_FLOW_BALANCES_SQL = " UNION ALL ".join(_balance_sql(f, source=f"({LAST_DATA_SQL})", tag=True) for f in FLOW_FAMILIES)
