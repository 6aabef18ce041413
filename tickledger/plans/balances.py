"""Stored balance views that follow the fact table without being rebuilt.

New facts are joined with each other and with the stored facts of their own loads,
and only the pairs that they add are appended. Rows stored before are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickledger.operators.views import ALL_FLOW_BALANCES_SQL, BALANCE_COLUMNS, pair_flows
from tickledger.plans.ingest import APPEND_FACTS_SQL
from tickledger.session import broadcast_if_small
from tickledger.sources import store

_TYPES = {"ig_tick": T.LongType(), "stock": T.DoubleType()}
STORED_COLUMNS = [T.StructField(name, _TYPES.get(name, T.StringType())) for name in ("family", *BALANCE_COLUMNS)]


def added_pairs(before: DataFrame, new: DataFrame) -> DataFrame:
    """The balance rows that new facts add to those of the facts before: pairs with a new input, output or both."""
    loads = broadcast_if_small(new.select(*store.PARTITION_COLUMNS).distinct())
    same_loads = before.join(loads, store.PARTITION_COLUMNS, "left_semi").select(*new.columns)
    return pair_flows(new, same_loads.unionByName(new)).unionByName(pair_flows(same_loads, new))


def refresh_balances(before: DataFrame, new: DataFrame, table: str) -> None:
    """Append what new facts add to the stored balances of the facts before, all of it or nothing.

    For a first fill, before is empty and new holds every fact.
    """
    run = store.write_rows(added_pairs(before, new), table, ["family"])
    store.commit(new.sparkSession, table, run)


def read_balances(spark: SparkSession, table: str) -> DataFrame:
    """The stored balances, each row with the run that added it."""
    return store.read_runs(spark, table, STORED_COLUMNS).select("family", *BALANCE_COLUMNS, "run")


# Reference SQL (DuckDB): a full rebuild over archived and new facts, less the pairs of two archived ones.
_REBUILT_SQL = ALL_FLOW_BALANCES_SQL.replace("fact_archive", "every_fact")

BALANCE_REFRESH_SQL = f"""
WITH every_fact AS ({APPEND_FACTS_SQL}), rebuilt AS ({_REBUILT_SQL}), kept AS ({ALL_FLOW_BALANCES_SQL})
SELECT *, false AS added FROM kept UNION ALL SELECT *, true AS added FROM (SELECT * FROM rebuilt EXCEPT ALL SELECT * FROM kept)
"""
