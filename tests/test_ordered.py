"""The block-split order helpers against plain whole-group windows, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickledger.operators.ordered import min_after_in_order, position_in_order, previous_in_order, running_sum


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for g in ["hot", "a", "b"]:
        n = 3000 if g == "hot" else 40
        orders = rnd.sample(range(-5000, 50000), n)
        for o in orders:
            data.append((g, o, rnd.choice([None, float(rnd.randint(-50, 50))]), rnd.randint(0, 10**6)))
    return spark.createDataFrame(data, "g string, o bigint, v double, t bigint").repartition(5)


@pytest.mark.parametrize("width", [7, 1000, 1 << 20])
def test_position(rows, width):
    got = position_in_order(rows, ["g"], "o", "idx", width).select("g", "o", "idx")
    want = rows.select("g", "o", (F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1).alias("idx"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [7, 1000])
def test_previous(rows, width):
    got = previous_in_order(rows, ["g"], "o", ["t", "v"], "p_", width).select("g", "o", "p_t", "p_v")
    w = Window.partitionBy("g").orderBy("o")
    want = rows.select("g", "o", F.lag("t").over(w).alias("p_t"), F.lag("v").over(w).alias("p_v"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [7, 1000])
def test_min_after(rows, width):
    got = min_after_in_order(rows, ["g"], "o", "t", "m", width).select("g", "o", "m")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(1, Window.unboundedFollowing)
    want = rows.select("g", "o", F.min("t").over(w).alias("m"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [7, 1000])
def test_running_sum(rows, width):
    got = running_sum(rows, ["g"], "o", "v", "s", width).select("g", "o", "s")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows.select("g", "o", F.sum("v").over(w).alias("s"))
    assert sorted(got.collect()) == sorted(want.collect())
