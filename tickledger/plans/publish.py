"""Publishing the fact table and its seventeen views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickledger.operators import views as views_module
from tickledger.operators.views import VIEWS, all_views

FACT_TABLE_VIEW = "raw_data"

# Example of an ad hoc question over the views: per game's latest load, the
# paired input and output records and summed stock of each solid item.
LATEST_SOLID_STOCK_SQL = """
SELECT s.game_name, s.force, s.data_name, COUNT(*) AS pairs, SUM(s.stock) AS stock
FROM SOLID s
JOIN last_update u ON s.game_name = u.game_name AND s.date = u.date
GROUP BY s.game_name, s.force, s.data_name
"""


def register_views(spark: SparkSession, facts: DataFrame) -> list[str]:
    """Register the fact table as raw_data and every view under its name; returns the names."""
    facts.createOrReplaceTempView(FACT_TABLE_VIEW)
    for name, view in all_views(facts).items():
        view.createOrReplaceTempView(name)
    return [FACT_TABLE_VIEW, *VIEWS]


def sql_over_views(spark: SparkSession, facts: DataFrame, query: str = LATEST_SOLID_STOCK_SQL) -> DataFrame:
    """Run SQL against the fact table and its views, registered under their names."""
    register_views(spark, facts)
    return spark.sql(query)


def publish_views(spark: SparkSession, facts: DataFrame, target_dir: str) -> DataFrame:
    """Write every view as a Parquet table under target_dir, register each as a SQL view, and report sizes.

    target_dir must not hold the views yet: each table is written once, so
    publish a new version into a new folder.
    """
    sizes = []
    for name, view in all_views(facts).items():
        path = f"{target_dir.rstrip('/')}/{name}"
        view.write.mode("errorifexists").parquet(path)
        table = spark.read.parquet(path)
        table.createOrReplaceTempView(name)
        sizes.append((name, table.count()))
    return spark.createDataFrame(sizes, "view_name string, row_count bigint")


def _view_count_sql() -> str:
    v = views_module
    sql = {
        "last_update": v.LAST_UPDATE_SQL,
        "last_data": v.LAST_DATA_SQL,
        "forces": v.FORCES_SQL,
        "completed_researches": v.COMPLETED_RESEARCHES_SQL,
        "researches_prerequisites": v.RESEARCHES_PREREQUISITES_SQL,
        "unlocked_items": v.UNLOCKED_ITEMS_SQL,
        "unlocked_fluids": v.UNLOCKED_FLUIDS_SQL,
        "unlocked_recipes": v.UNLOCKED_RECIPES_SQL,
        "unlocked_gifts": v.UNLOCKED_GIFTS_SQL,
        "unlocked_turret_attack": v.UNLOCKED_TURRET_ATTACK_SQL,
        "unlocked_gun_speed": v.UNLOCKED_GUN_SPEED_SQL,
        "unlocked_others": v.UNLOCKED_OTHERS_SQL,
        "unlocked_all": v.UNLOCKED_ALL_SQL,
        "SOLID": v.SOLID_BALANCE_SQL,
        "FLUID": v.FLUID_BALANCE_SQL,
        "KILLS": v.KILLS_BALANCE_SQL,
        "BUILD": v.BUILD_BALANCE_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM ({q})" for n, q in sql.items())


# Reference SQL (DuckDB, over a table named fact_archive): each view counted on its own.
VIEW_ROW_COUNTS_SQL = _view_count_sql()
