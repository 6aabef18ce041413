"""Tables on storage that several writers append to: Parquet partitioned by game and load.

Layout ``<table>/run=<id>/game_name=<g>/date=<d>/*.parquet``. Reads always pass the
declared schema, so a game named ``000012`` stays text and ``date`` keeps its
``YYYY-MM-DD HH:MM:SS`` form instead of being inferred as a number or a
timestamp. A query filtering on game or load reads only those folders.

Each write is a run with an id of its own. Its files stay invisible until the run is
committed, so a run that stops halfway counts for nothing and its loads are written
again. A commit lists the loads of the run in ``_runs`` and then makes the next
numbered file of ``_log``, which only one writer can. Whoever comes second looks again
at what is stored, leaves out the loads that are there by now, and tries the next
number. Writers only ever add files; no function here deletes or replaces what is
already stored.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickledger.schema import FACT_COLUMNS, FACT_SCHEMA

PARTITION_COLUMNS = ["game_name", "date"]
# Log lines of one load that are written by one task; they give some ten times as many facts.
LINES_AT_ONCE = 100_000
RUNS_SCHEMA = "run string, game_name string, date string, n_rows bigint"


def _hadoop_path(spark: SparkSession, path: str):
    """(file system, path) for a path on any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any file system that Spark reads."""
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Make a small file, whole from the start; False if it is there already.

    Of several writers only one gets True, given a storage that refuses to
    rename onto an existing file, as HDFS does.
    """
    fs, own = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    _, target = _hadoop_path(spark, path)
    out = fs.create(own, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(target) and fs.rename(own, target)
        # Renaming replaces files on a local disk; linking does not.
        os.link(own.toUri().getPath(), target.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        if fs.exists(own):
            fs.delete(own, False)


def _commits(spark: SparkSession, table: str) -> list[str]:
    """Ids of all commits so far: one short text for each run."""
    log = f"{table}/_log"
    return [r.value for r in spark.read.option("pathGlobFilter", "*[0-9]").text(log).collect()] if exists(spark, log) else []


def _committed(spark: SparkSession, table: str, commits: list[str]) -> DataFrame:
    if not commits:
        return spark.createDataFrame([], RUNS_SCHEMA)
    runs = spark.read.schema(f"{RUNS_SCHEMA}, commit string").parquet(f"{table}/_runs")
    return runs.where(F.col("commit").isin(commits)).drop("commit")


def committed_runs(spark: SparkSession, table: str) -> DataFrame:
    """(run, game_name, date, n_rows): the loads of every committed run, and how many rows each gave."""
    return _committed(spark, table, _commits(spark, table))


def last_update(spark: SparkSession, table: str) -> DataFrame:
    """(game_name, date) of each game's latest load with rows, from the commits alone; no fact is read."""
    return committed_runs(spark, table).where("n_rows > 0").groupBy("game_name").agg(F.max("date").alias("date"))


def read_runs(spark: SparkSession, table: str, columns: list[T.StructField]) -> DataFrame:
    """Committed rows of a table with the run that wrote them."""
    rows = spark.read.schema(T.StructType([*columns, T.StructField("run", T.StringType())])).parquet(table)
    # A folder name cannot hold an empty game name; it comes back as null, which no game has.
    rows = rows.withColumn("game_name", F.when(F.col("game_name").isNull(), "").otherwise(F.col("game_name")))
    return rows.join(committed_runs(spark, table).select("run", *PARTITION_COLUMNS).distinct(), ["run", *PARTITION_COLUMNS], "left_semi")


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of the fact table at path, columns in storage order."""
    if not exists(spark, f"{path}/_log"):
        return empty_facts(spark)
    return read_runs(spark, path, FACT_SCHEMA.fields).select(*FACT_COLUMNS)


def together(rows: DataFrame) -> DataFrame:
    """Rows of one load brought together, with large loads split."""
    return rows.hint("rebalance", *PARTITION_COLUMNS)


def near_loads(lines: DataFrame, n_lines: int) -> DataFrame:
    """The same for log lines with game_name and date, of which there are about n_lines, before facts are made of them."""
    block = F.floor(F.col("line_no") / F.lit(LINES_AT_ONCE))
    return lines.repartition(n_lines // LINES_AT_ONCE + 1, *PARTITION_COLUMNS, block)


def write_rows(rows: DataFrame, table: str, sort_by: list[str], placed: bool = False) -> str:
    """Write rows with game_name and date as a new run, not yet committed; returns its id.

    Rows of one load come together, large loads are split, and rows are sorted, so that
    Parquet min/max statistics let filters on these columns skip row groups. Each run
    writes a folder of its own: two jobs that write into one folder delete each other's files.
    placed: rows of one load are together already.
    """
    run = uuid.uuid4().hex
    ordered = (rows if placed else together(rows)).sortWithinPartitions(*PARTITION_COLUMNS, *sort_by)
    ordered.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{table}/run={run}")
    return run


def _written_loads(spark: SparkSession, table: str, run: str) -> DataFrame:
    path = f"{table}/run={run}"
    if not exists(spark, path):
        return spark.createDataFrame([], "game_name string, date string, n_rows bigint")
    # Only the folder names and row counts are read.
    loads = spark.read.schema("game_name string, date string").parquet(path).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    return loads.withColumn("game_name", F.coalesce("game_name", F.lit("")))


def commit(spark: SparkSession, table: str, run: str, loads: DataFrame | None = None, once: bool = False) -> None:
    """Make a run visible, whole or not at all.

    loads (game_name, date) are those the run covers besides the ones it has rows of.
    With once, loads that another run has stored by then are left out of this one.
    """
    written = _written_loads(spark, table, run)
    if loads is not None:
        extra = loads.select(*PARTITION_COLUMNS, F.lit(0).cast("bigint").alias("n_rows"))
        written = written.union(extra).groupBy(*PARTITION_COLUMNS).agg(F.max("n_rows").alias("n_rows"))
    while True:
        before = _commits(spark, table)
        mine = written.join(_committed(spark, table, before), PARTITION_COLUMNS, "left_anti") if once else written
        attempt = uuid.uuid4().hex
        mine.select(F.lit(run).alias("run"), *PARTITION_COLUMNS, "n_rows").coalesce(1).write.parquet(f"{table}/_runs/commit={attempt}")
        if create_once(spark, f"{table}/_log/{len(before):012d}", attempt):
            return


def write_run(
    facts: DataFrame, table: str, rejects: DataFrame | None = None, rejects_table: str | None = None, loads: DataFrame | None = None, once: bool = False,
    placed: bool = False,
) -> None:
    """Write facts and rejects as one run and commit it.

    loads (game_name, date) are those the run covers; name them where a load may
    have rejects only. once: see commit. placed: see write_rows.
    """
    run = write_rows(facts.select(*FACT_COLUMNS), table, ["data_type", "data_subtype"], placed)
    if rejects is not None:
        rejects.write.partitionBy("source").parquet(f"{rejects_table}/run={run}")
    commit(facts.sparkSession, table, run, loads, once)


def append_facts(facts: DataFrame, path: str) -> None:
    """Append facts, kept apart by game and load; earlier rows are left as they are."""
    write_run(facts, path)


def write_failures(failures: DataFrame, rejects_table: str) -> DataFrame:
    """Store failed requests with their reasons beside the rejects, in ``_failures``; returns them as stored."""
    path = f"{rejects_table}/_failures/attempt={uuid.uuid4().hex}"
    failures.write.parquet(path)
    return failures.sparkSession.read.schema(failures.schema).parquet(path)


def read_rejects(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rejected input of the loads that committed runs of the fact table have stored."""
    runs = committed_runs(spark, table).select("run", *PARTITION_COLUMNS).distinct()
    return spark.read.parquet(path).join(runs, ["run", *PARTITION_COLUMNS], "left_semi").drop("run")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Per game, the rows of its newest load in the snapshot table."""
    return read_facts(spark, path).join(last_update(spark, path), PARTITION_COLUMNS, "left_semi").select(*FACT_COLUMNS)


def save_bucketed(facts: DataFrame, name: str, buckets: int) -> None:
    """Save facts as a catalog table in which inputs and outputs of an item at a tick share a bucket.

    The balance views then join without a shuffle. Choose buckets so that each fits an
    executor's memory; the name must be new.
    """
    keys = ["date", "game_name", "force", "ig_tick", "data_name", "data_type"]
    facts.select(*FACT_COLUMNS).repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)


def empty_facts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_SCHEMA)
