"""Session-level helpers: size-checked broadcast and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    For results that several outputs need. Without a checkpoint folder df is returned as it is.
    """
    return broadcast_if_small(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Spark then knows the table's bytes and broadcasts it only if they are below
    ``spark.sql.autoBroadcastJoinThreshold``; else it plans a sort-merge join,
    which AQE can split when a key is skewed. Without a checkpoint folder df is
    returned as it is and Spark goes by its own estimate.
    """
    if not (spark := df.sparkSession).conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        return df
    path = scratch_dir(spark, "small")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; it must be set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage or keep streaming state need it")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
