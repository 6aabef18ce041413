"""Structured Streaming over delivered history-log lines.

The collector lands log lines as Parquet files in a folder; each query tails
that folder. Redelivered copies of a line are dropped by ``(file, line_no)``; what
is remembered of the lines is one bit each, in one bit map for each stretch of a file.
There is no watermark, because a copy may arrive at any later time and late lines are
never dropped.

Exactly-once output:

* facts and rejects are written by ``foreachBatch`` into a new attempt
  folder under their batch id; a batch replayed after a failure writes only
  if no earlier attempt of it committed, and readers take exactly one
  committed attempt per batch, so nothing is ever deleted or doubled;
* running counters are written the same way as per-batch partial
  aggregates and merged when read, which needs no second stateful operator
  and keeps every partial table as small as its keys;
* flow pairs come from lines kept by stretches of game time; their file sink is exactly-once.

Parsing is the batch code, which runs unchanged on a stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tickledger.functions.clock import TICKS_PER_HOUR
from tickledger.functions.numbers import number, number_sql
from tickledger.operators.parse import (
    LOG_FACTS_SQL,
    LOG_RECORDS_SQL,
    REJECTED_RECORDS_SQL,
    log_facts,
    log_headers,
    log_records,
    log_rejects,
)
from tickledger.schema import LOG_LINES_SCHEMA
from tickledger.session import stored
from tickledger.streaming.line_state import LINE_BITS, STATE_SCHEMA, first_deliveries, new_pairs

ARRIVAL_WINDOW = "10 minutes"

#: Game time whose lines are paired together: ten hours, a few thousand lines of a usual log.
PAIRING_TICKS = 10 * TICKS_PER_HOUR
PAIRS_SCHEMA = "file string, family string, force string, ig_tick bigint, ig_date string, data_name string, input string, output string"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def log_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered log lines from a landing folder (files may sit in subfolders) or one Parquet file."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Each (file, line_no) once, however often and however late it is delivered."""
    stretches = lines.withColumn("stretch", F.shiftright("line_no", LINE_BITS)).groupBy("file", "stretch")
    return stretches.applyInPandasWithState(first_deliveries, lines.schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _start(stream: DataFrame, checkpoint: str, once: bool, sink: Callable) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return sink(writer)


FACTS_SCHEMA = (
    "file string, line_no bigint, pos int, force string, ig_date string, ig_tick bigint, "
    "data_type string, data_subtype string, data_name string, value string"
)
REJECTS_SCHEMA = "source string, file string, line_no bigint, pos int, token string, reason string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching pattern + '/attempt=*' that hold a _SUCCESS marker, one (the first) per parent."""
    glob, fs = _fs(spark, f"{pattern}/attempt=*/_SUCCESS")
    found = fs.globStatus(glob) or []
    first: dict[str, str] = {}
    for status in found:
        attempt = status.getPath().getParent()
        batch = attempt.getParent().toString()
        path = attempt.toString()
        if batch not in first or path < first[batch]:
            first[batch] = path
    return sorted(first.values())


def _write_batch(spark: SparkSession, df: DataFrame, folder: str) -> None:
    if not _committed_attempts(spark, folder):
        df.write.parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def _per_batch(out: str, build: Callable[[DataFrame], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            for name, df in build(batch).items():
                _write_batch(spark, df, f"{out}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_log_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = False, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Tail the log landing folder; write facts and rejected lines and tokens per micro-batch."""
    lines = distinct_line_stream(log_line_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the new lines, which are far smaller than their facts.
        new = stored(batch)
        _write_batch(batch.sparkSession, log_facts(new, distinct=False), f"{out}/facts/batch_id={batch_id}")
        _write_batch(batch.sparkSession, log_rejects(new, distinct=False), f"{out}/rejects/batch_id={batch_id}")

    return _start(lines, checkpoint, once, lambda w: w.foreachBatch(write).start())


def read_batches(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """Everything a per-batch writer committed under ``out/name``: one attempt per batch."""
    paths = _committed_attempts(spark, f"{out}/{name}/batch_id=*")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def start_partial_counts(
    spark: SparkSession,
    lines: DataFrame,
    rows_of_batch: Callable[[DataFrame], DataFrame],
    keys: list[str],
    partials: list[Column],
    out: str,
    checkpoint: str,
    once: bool,
) -> StreamingQuery:
    """Per micro-batch, aggregate the batch's rows by keys and write the partial result."""

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        return {"partials": rows_of_batch(batch).groupBy(*keys).agg(*partials)}

    return _start(lines, checkpoint, once, lambda w: w.foreachBatch(_per_batch(out, build)).start())


def start_reject_counts(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Running count of rejected log input per file and reason."""
    lines = distinct_line_stream(log_line_stream(spark, source))
    return start_partial_counts(
        spark, lines, lambda b: log_rejects(b, distinct=False), ["file", "reason"],
        [F.count(F.lit(1)).alias("rejects")], out, checkpoint, once,
    )


def reject_counts(spark: SparkSession, out: str) -> DataFrame:
    partials = read_batches(spark, out, "partials", "file string, reason string, rejects bigint")
    return partials.groupBy("file", "reason").agg(F.sum("rejects").alias("rejects"))


def start_force_clock(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Running furthest tick, line count and last line per file and force."""
    lines = distinct_line_stream(log_line_stream(spark, source))
    return start_partial_counts(
        spark, lines, lambda b: log_records(b, distinct=False), ["file", "force"],
        [F.max("ig_tick").alias("latest_tick"), F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("last_line_no")],
        out, checkpoint, once,
    )


def force_clock(spark: SparkSession, out: str) -> DataFrame:
    partials = read_batches(
        spark, out, "partials", "file string, force string, latest_tick bigint, lines bigint, last_line_no bigint"
    )
    return partials.groupBy("file", "force").agg(
        F.max("latest_tick").alias("latest_tick"), F.sum("lines").alias("lines"), F.max("last_line_no").alias("last_line_no")
    )


def _arrival_window(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", F.window("received_at", ARRIVAL_WINDOW).start.cast("timestamp_ntz"))


def start_arrival_counts(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = False) -> list[StreamingQuery]:
    """Delivered rows and distinct lines per file and ten-minute arrival window.

    Two queries on the same landing folder: one counts every delivered row,
    the other counts each (file, window, line_no) once after a streaming
    de-duplication. Their partial counts add up across micro-batches.
    """
    keys = ["file", "window_start"]
    rows = start_partial_counts(
        spark, _arrival_window(log_line_stream(spark, source)), lambda b: b, keys,
        [F.count(F.lit(1)).alias("rows")], f"{out}/rows", f"{checkpoint}/rows", once,
    )
    firsts = _arrival_window(log_line_stream(spark, source)).dropDuplicates(["file", "window_start", "line_no"])
    lines = start_partial_counts(
        spark, firsts, lambda b: b, keys, [F.count(F.lit(1)).alias("lines")], f"{out}/lines", f"{checkpoint}/lines", once,
    )
    return [rows, lines]


def arrival_counts(spark: SparkSession, out: str) -> DataFrame:
    keys = ["file", "window_start"]
    rows = read_batches(spark, f"{out}/rows", "partials", "file string, window_start timestamp_ntz, rows bigint")
    lines = read_batches(spark, f"{out}/lines", "partials", "file string, window_start timestamp_ntz, lines bigint")
    rows = rows.groupBy(*keys).agg(F.sum("rows").alias("rows"))
    lines = lines.groupBy(*keys).agg(F.sum("lines").alias("lines"))
    return rows.join(lines, keys, "full").select(
        "file", "window_start", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("lines", F.lit(0)).alias("lines")
    )


def flow_pair_stream(lines: DataFrame) -> DataFrame:
    """Every INPUT fact paired with every OUTPUT fact of the same file, force, tick, family and name.

    Each pair is emitted once, in the micro-batch where its later fact arrives. Lines are
    grouped by stretches of game time, within which all their pairs lie; lines delivered
    again belong to the same stretch and are dropped there.
    """
    valid = log_headers(lines, distinct=False).where("line_reject is null").drop("line_reject")
    stretches = valid.withColumn("stretch", F.floor(F.col("ig_tick") / F.lit(PAIRING_TICKS))).groupBy("file", "stretch")
    pairs = stretches.applyInPandasWithState(new_pairs, PAIRS_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return pairs.withColumn("stock", number(F.col("input")) - number(F.col("output")))


def start_flow_balance(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Live flow pairs of the arriving log, appended to a Parquet table."""
    pairs = flow_pair_stream(log_line_stream(spark, source))
    return _start(pairs, checkpoint, once, lambda w: w.format("parquet").option("path", out).outputMode("append").start())


# Reference SQL (DuckDB, over a table named log_lines): the final results the
# streams converge to, stated over the whole table at once.

STREAMING_LOG_INGEST_SQL = LOG_FACTS_SQL

STREAMING_FLOW_BALANCE_SQL = f"""
WITH f AS ({LOG_FACTS_SQL})
SELECT i.file, i.data_type AS family, i.force, i.ig_tick, i.ig_date, i.data_name, i.value AS input, o.value AS output,
       {number_sql('i.value')} - {number_sql('o.value')} AS stock
FROM f i JOIN f o ON i.file = o.file AND i.force = o.force AND i.ig_tick = o.ig_tick
  AND i.data_type = o.data_type AND i.data_name = o.data_name
WHERE i.data_type IN ('SOLID','FLUID','KILLS','BUILD') AND i.data_subtype = 'INPUT' AND o.data_subtype = 'OUTPUT'
"""

STREAMING_REJECT_COUNTS_SQL = f"""
SELECT file, reason, COUNT(*) AS rejects FROM ({REJECTED_RECORDS_SQL}) WHERE source = 'log' GROUP BY file, reason
"""

STREAMING_FORCE_CLOCK_SQL = f"""
SELECT file, force, MAX(ig_tick) AS latest_tick, COUNT(*) AS lines, MAX(line_no) AS last_line_no
FROM ({LOG_RECORDS_SQL}) GROUP BY file, force
"""

STREAMING_ARRIVAL_COUNTS_SQL = """
SELECT file, time_bucket(INTERVAL 10 MINUTES, received_at) AS window_start, COUNT(*) AS rows, COUNT(DISTINCT line_no) AS lines
FROM log_lines GROUP BY file, time_bucket(INTERVAL 10 MINUTES, received_at)
"""
