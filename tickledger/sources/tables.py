"""Reading the input tables with explicit schemas (nothing is inferred)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.schema import FACT_COLUMNS, TABLE_SCHEMAS
from tickledger.session import stored

# Up to so many redelivered lines are looked up by key in every task; each takes some 40 bytes there.
MOST_LOOKED_UP = 4_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if name == "fact_archive":
        df = df.select(*FACT_COLUMNS)
    return df


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no): redelivered copies of a line collapse to one.

    Copies of a line share its text, so any copy will do. The aggregation
    combines copies map-side before its one shuffle on (file, line_no), which
    spreads even the largest file over every partition and leaves the lines
    partitioned by line for the per-line work that follows.
    """
    # Copies are rare, so combining them before the shuffle would only add a
    # sort of every line; the lines are shuffled by key first and collapsed
    # once. line_no leads the key so that sorts compare a number before file
    # paths that share long prefixes.
    return (
        lines.select("file", "line_no", "line")
        .repartition("line_no", "file")
        .groupBy("line_no", "file")
        .agg(F.any_value("line").alias("line"))
        .select("file", "line_no", "line")
    )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers that occur more than once in the only column of a partition, at eight bytes each."""
    keys = [b.column(0).to_numpy() for b in batches]
    if keys:
        keys = np.sort(np.concatenate(keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(keys[1:][keys[1:] == keys[:-1]]))], ["_key"])


def lines_once(lines: DataFrame, most: int = MOST_LOOKED_UP) -> DataFrame:
    """The rows of distinct_lines, for large logs of which few lines were delivered again.

    Line keys are compared first, as hashes. A line whose hash occurs once has no copy and
    stays where it is read; only the others are shuffled with their text and collapsed. They
    are not combined before that, which would sort all texts that a task reads.
    With more than ``most`` repeated hashes, all lines are shuffled.
    """
    keyed = lines.select("file", "line_no", "line", F.xxhash64("file", "line_no").alias("_key"))
    # Nearly all hashes differ, so a grouping would keep a table of them all, and spill it.
    repeated = stored(keyed.select("_key").repartition("_key").mapInArrow(_repeated, "_key bigint"))
    if repeated.count() > most:
        return distinct_lines(lines)
    repeated = F.broadcast(repeated)
    copies = distinct_lines(keyed.join(repeated, "_key", "left_semi"))
    return keyed.join(repeated, "_key", "left_anti").select("file", "line_no", "line").unionByName(copies)
