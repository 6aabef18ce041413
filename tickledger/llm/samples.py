"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_by_class(labels: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """At most size rows (key, label) of each class, the same ones on every run.

    Rows are chosen by a hash of their key. Rows without a key or label are left out.
    """
    known = labels.select(key, F.col(label).cast("int").alias(label)).dropna().dropDuplicates()
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    if not counts:
        return known
    place = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 20))
    # A hash share of a class strays little from its size; the row number holds the bound in any case.
    upto = F.coalesce(*[F.when(F.col(label) == c, F.lit((1 << 20) * 1.2 * size / n)) for c, n in counts.items()])
    first = F.row_number().over(Window.partitionBy(label).orderBy(place, key))
    return known.where(place < upto).withColumn("_place", first).where(F.col("_place") <= size).drop("_place")
