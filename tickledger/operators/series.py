"""Time series of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEYS = ["game_name", "date", "force", "data_type", "data_subtype", "data_name"]


def force_time_series(facts: DataFrame) -> DataFrame:
    """Everything a force logged under one name in one load, ready to plot: ticks in order, and the value text at each.

    Repeated rows stay. Values at the same tick are in text order, null first. A
    series is one row of the result, so it must fit in memory, as it must to be plotted.
    """
    entries = F.sort_array(F.collect_list(F.struct("ig_tick", "value")))
    series = facts.groupBy(*SERIES_KEYS).agg(entries.alias("entries"))
    return series.select(*SERIES_KEYS, F.col("entries.ig_tick").alias("ticks"), F.col("entries.value").alias("values"))


# Reference SQL (DuckDB, over a table named fact_archive).

FORCE_TIME_SERIES_SQL = """
SELECT game_name, date, force, data_type, data_subtype, data_name,
       list(ig_tick ORDER BY ig_tick, value NULLS FIRST) AS ticks, list(value ORDER BY ig_tick, value NULLS FIRST) AS "values"
FROM fact_archive GROUP BY game_name, date, force, data_type, data_subtype, data_name
"""
