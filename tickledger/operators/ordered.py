"""Order-dependent columns computed without sending a whole group to one task.

A plain ``Window.partitionBy(file).orderBy(line_no)`` puts every line of a
file into one task, and one log file may hold a large share of all lines.
These helpers split the order key into fixed-width blocks instead: the window
runs per ``(group, block)``, whose size is bounded by the block width, and a
small table with one row per block carries counts, totals or boundary values
from earlier (or later) blocks. All of it is joins, aggregations and windows
over bounded partitions.

The order column must be an integer that is unique within its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default block widths: line numbers of a file, and game ticks (one game day).
LINE_BLOCK = 1 << 16
TICK_BLOCK = 24 * 216_000

_BLK = "_blk"


def floor_div(name: str, width: int) -> Column:
    """Exact integer floor division of a bigint column (also for negative values)."""
    return F.expr(f"(`{name}` - pmod(`{name}`, {width})) div {width}")


def _with_block(df: DataFrame, order: str, width: int) -> DataFrame:
    return df if _BLK in df.columns else df.withColumn(_BLK, floor_div(order, width))


def with_block(df: DataFrame, order: str, width: int = LINE_BLOCK) -> DataFrame:
    """Adds the block column the helpers use, so that a caller can partition by (group, block) first.

    A frame that arrives hash-partitioned by (group, block) needs no further
    exchange for the block windows.
    """
    return df.withColumn(_BLK, floor_div(order, width))


BLOCK = _BLK


def position_in_order(df: DataFrame, keys: list[str], order: str, out: str, width: int = LINE_BLOCK) -> DataFrame:
    """Adds ``out``: the 0-based position of each row within ``keys`` ordered by ``order``."""
    d = _with_block(df, order, width)
    local = d.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, _BLK).orderBy(order)) - 1)
    counts = d.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _BLK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, [*keys, _BLK])
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
        .drop(_BLK, "_local", "_off")
    )


def previous_in_order(
    df: DataFrame, keys: list[str], order: str, values: list[str], prefix: str = "previous_", width: int = LINE_BLOCK
) -> DataFrame:
    """Adds ``prefix + v`` for each value column v: its value on the previous row in order (null on the first)."""
    d = _with_block(df, order, width)
    w = Window.partitionBy(*keys, _BLK).orderBy(order)
    local = d.select(
        "*",
        F.lag(F.col(order)).over(w).alias("_prev_order"),
        *[F.lag(F.col(v)).over(w).alias(f"_lp_{v}") for v in values],
    )
    last = d.groupBy(*keys, _BLK).agg(F.max_by(F.struct(*values), F.col(order)).alias("_last"))
    prev_block = last.select(
        *keys, _BLK, F.lag("_last").over(Window.partitionBy(*keys).orderBy(_BLK)).alias("_pb")
    )
    joined = local.join(prev_block, [*keys, _BLK])
    first_in_block = F.col("_prev_order").isNull()
    for v in values:
        joined = joined.withColumn(prefix + v, F.when(first_in_block, F.col("_pb")[v]).otherwise(F.col(f"_lp_{v}")))
    return joined.drop(_BLK, "_prev_order", "_pb", *[f"_lp_{v}" for v in values])


def min_after_in_order(df: DataFrame, keys: list[str], order: str, value: str, out: str, width: int = LINE_BLOCK) -> DataFrame:
    """Adds ``out``: the least ``value`` over rows of the same keys with a greater ``order``.

    Both windows run in descending order with a frame that ends one row
    before the current one, which Spark evaluates incrementally; a frame
    reaching to UNBOUNDED FOLLOWING would be re-aggregated for every row.
    """
    d = _with_block(df, order, width)
    later_rows = Window.partitionBy(*keys, _BLK).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_la", F.min(value).over(later_rows))
    mins = d.groupBy(*keys, _BLK).agg(F.min(value).alias("_bm"))
    later = Window.partitionBy(*keys).orderBy(F.col(_BLK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = mins.select(*keys, _BLK, F.min("_bm").over(later).alias("_lb"))
    return (
        local.join(later_blocks, [*keys, _BLK])
        .withColumn(out, F.least(F.col("_la"), F.col("_lb")))
        .drop(_BLK, "_la", "_lb")
    )


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str, width: int = TICK_BLOCK) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over rows of the same keys with order at most this row's.

    Nulls are skipped as SQL's running sum skips them: the result is null
    only while every value so far is null.
    """
    d = _with_block(df, order, width)
    upto = Window.partitionBy(*keys, _BLK).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_ls", F.sum(value).over(upto))
    totals = d.groupBy(*keys, _BLK).agg(F.sum(value).alias("_bt"))
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _BLK, F.sum("_bt").over(before).alias("_off"))
    return (
        local.join(offsets, [*keys, _BLK])
        .withColumn(
            out,
            F.when(F.col("_ls").isNull() & F.col("_off").isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col("_ls"), F.lit(0)) + F.coalesce(F.col("_off"), F.lit(0))
            ),
        )
        .drop(_BLK, "_ls", "_off")
    )
