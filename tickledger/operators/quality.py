"""Data-quality reports on the delivered lines: rejects, redeliveries, late lines and clock jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.operators.ordered import (
    BLOCK,
    LINE_BLOCK,
    min_after_in_order,
    position_in_order,
    previous_in_order,
    running_sum,
    with_block,
)
from tickledger.operators.parse import (
    LOG_FACTS_SQL,
    LOG_RECORDS_SQL,
    NO_TYPE,
    PAYLOAD,
    REJECTED_RECORDS_SQL,
    TECH_FACTS_SQL,
    colon_count,
    heads_of,
    log_facts,
    log_headers,
    log_records,
    rejected_records,
    tagged_tech_tokens,
    tech_headers,
    tagged_log_tokens,
)
from tickledger.sources.tables import lines_once

GAME_HOUR_TICKS = 216_000


def scan_lines(lines: DataFrame, width: int = LINE_BLOCK) -> DataFrame:
    """Distinct lines with their 0-based position in file order (by line_no).

    Lines are shuffled once, by (file, block of line numbers): copies
    collapse there and the position windows run there, with no second
    exchange of the lines.
    """
    blocked = (
        with_block(lines.select("file", "line_no", "line"), "line_no", width)
        .repartition("file", BLOCK)
        .groupBy("file", BLOCK, "line_no")
        .agg(F.any_value("line").alias("line"))
    )
    return position_in_order(blocked, ["file"], "line_no", "line_index", width).select(
        "file", "line_no", "line", "line_index"
    )


def reject_summary(log_lines: DataFrame, tech_lines: DataFrame) -> DataFrame:
    """Rejected lines and tokens counted per source, file and reason."""
    return rejected_records(log_lines, tech_lines).groupBy("source", "file", "reason").agg(
        F.count(F.lit(1)).alias("rejects")
    )


def duplicate_deliveries(log_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once, with the copy count and first and last arrival."""
    return (
        log_lines.groupBy("file", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("copies") > 1)
    )


def late_arrivals(log_lines: DataFrame, width: int = LINE_BLOCK) -> DataFrame:
    """Lines that arrived after some later line of the same file, with the delay in whole seconds."""
    firsts = log_lines.groupBy("file", "line_no").agg(F.min("received_at").alias("received_at"))
    overtaken = min_after_in_order(firsts, ["file"], "line_no", "received_at", "overtaken_at", width)
    return overtaken.filter(F.col("received_at") > F.col("overtaken_at")).select(
        "file",
        "line_no",
        "received_at",
        "overtaken_at",
        F.timestamp_diff("SECOND", F.col("overtaken_at"), F.col("received_at")).alias("delay_seconds"),
    )


def _with_previous_tick(log_lines: DataFrame, width: int) -> DataFrame:
    records = log_records(heads_of(log_lines)).select("file", "line_no", "ig_tick")
    return previous_in_order(records, ["file"], "line_no", ["ig_tick"], "previous_", width).withColumnRenamed(
        "previous_ig_tick", "previous_tick"
    )


def clock_resets(log_lines: DataFrame, width: int = LINE_BLOCK) -> DataFrame:
    """Valid lines whose tick is below the previous valid line's, as after reloading a save."""
    return (
        _with_previous_tick(log_lines, width)
        .filter(F.col("ig_tick") < F.col("previous_tick"))
        .select("file", "line_no", "ig_tick", "previous_tick", (F.col("previous_tick") - F.col("ig_tick")).alias("drop_ticks"))
    )


def clock_gaps(log_lines: DataFrame, gap: int = GAME_HOUR_TICKS, width: int = LINE_BLOCK) -> DataFrame:
    """Valid lines more than ``gap`` ticks after the previous valid line."""
    return (
        _with_previous_tick(log_lines, width)
        .filter(F.col("ig_tick") - F.col("previous_tick") > F.lit(gap))
        .select("file", "line_no", "previous_tick", "ig_tick", (F.col("ig_tick") - F.col("previous_tick")).alias("gap_ticks"))
    )


def reload_tagged_facts(log_lines: DataFrame, width: int = LINE_BLOCK) -> DataFrame:
    """Log facts with the save session they belong to, and whether a reloaded save has undone them.

    session counts the clock resets of the file up to the fact's line. A line is undone if a
    later valid line has an earlier tick: the game then went on from a save made before it.
    Both are worked out on clocks alone and joined to the lines before these are split into facts.
    """
    clocks = _with_previous_tick(log_lines, width).withColumn("reset", (F.coalesce(F.col("ig_tick") < F.col("previous_tick"), F.lit(False))).cast("long"))
    counted = running_sum(clocks, ["file"], "line_no", "reset", "session", width)
    tagged = min_after_in_order(counted, ["file"], "line_no", "ig_tick", "later_tick", width)
    undone = F.coalesce(F.col("later_tick") < F.col("ig_tick"), F.lit(False)).alias("undone")
    return log_facts(log_lines, notes=tagged.select("file", "line_no", "session", undone))


def log_file_stats(log_lines: DataFrame) -> DataFrame:
    """Per log file: distinct lines, redeliveries, valid records, facts, line and token rejects.

    Copies are found once for all counts; counting distinct line numbers would keep a table of every line.
    """
    delivered = log_lines.groupBy("file").agg(F.count(F.lit(1)).alias("_rows"))
    lines = lines_once(log_lines)
    per_line = log_headers(heads_of(lines), distinct=False).groupBy("file").agg(
        F.count("line_no").alias("log_lines"),
        F.count_if(F.col("line_reject").isNull()).alias("valid_records"),
        F.count_if(F.col("line_reject").isNotNull()).alias("line_rejects"),
    )
    tokens = tagged_log_tokens(lines, [NO_TYPE, PAYLOAD], distinct=False)
    is_fact = (F.col("kind") == PAYLOAD) & F.col("data_subtype").isNotNull() & (colon_count(F.col("token")) <= 1)
    per_token = tokens.groupBy("file").agg(
        F.count_if(is_fact).alias("log_facts"), F.count_if(~is_fact).alias("token_rejects")
    )
    return (
        delivered.join(per_line, "file", "left")
        .join(per_token, "file", "left")
        .select(
            "file",
            "log_lines",
            (F.col("_rows") - F.col("log_lines")).alias("redelivered"),
            "valid_records",
            "log_facts",
            "line_rejects",
            "token_rejects",
        )
    )


def tech_file_stats(tech_lines: DataFrame) -> DataFrame:
    """Per tech file: entries and rejects."""
    whole = tech_headers(tech_lines).groupBy("file").agg(
        F.count_if(F.col("line_reject").isNotNull()).alias("_line_rejects")
    )
    tokens = tagged_tech_tokens(tech_lines, [NO_TYPE, PAYLOAD]).groupBy("file").agg(
        F.count_if(F.col("kind") == PAYLOAD).alias("tech_entries"),
        F.count_if(F.col("kind") == NO_TYPE).alias("_token_rejects"),
    )
    return whole.join(tokens, "file", "left").select(
        "file",
        F.coalesce("tech_entries", F.lit(0)).alias("tech_entries"),
        (F.col("_line_rejects") + F.coalesce("_token_rejects", F.lit(0))).alias("tech_rejects"),
    )


def load_quality_report(requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame) -> DataFrame:
    """Per request: what its log and tech files deliver, produce and reject; missing files give zeros."""
    logs = log_file_stats(log_lines).withColumnRenamed("file", "log_file")
    techs = tech_file_stats(tech_lines).withColumnRenamed("file", "tech_file")
    counts = ["log_lines", "redelivered", "valid_records", "log_facts", "line_rejects", "token_rejects"]
    return (
        requests.select("request_id", "log_file", "tech_file")
        .join(logs, "log_file", "left")
        .join(techs, "tech_file", "left")
        .select(
            "request_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
            F.coalesce("tech_entries", F.lit(0)).cast("long").alias("tech_entries"),
            F.coalesce("tech_rejects", F.lit(0)).cast("long").alias("tech_rejects"),
        )
    )


# Reference SQL (DuckDB, over tables named load_requests, log_lines and tech_lines).


def _scan_sql(table: str) -> str:
    return f"""
SELECT file, line_no, line, row_number() OVER (PARTITION BY file ORDER BY line_no) - 1 AS line_index
FROM (SELECT DISTINCT file, line_no, line FROM {table})
"""


SCAN_HISTORY_LOG_SQL = _scan_sql("log_lines")
SCAN_TECH_TREE_SQL = _scan_sql("tech_lines")

REJECT_SUMMARY_SQL = f"""
SELECT source, file, reason, COUNT(*) AS rejects FROM ({REJECTED_RECORDS_SQL}) GROUP BY source, file, reason
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT file, line_no, COUNT(*) AS copies, MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM log_lines GROUP BY file, line_no HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT file, line_no, received_at, overtaken_at, (epoch_us(received_at) - epoch_us(overtaken_at)) // 1000000 AS delay_seconds
FROM (SELECT file, line_no, received_at,
             MIN(received_at) OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at
      FROM (SELECT file, line_no, MIN(received_at) AS received_at FROM log_lines GROUP BY file, line_no))
WHERE received_at > overtaken_at
"""

_PREVIOUS_TICK_SQL = f"""
SELECT file, line_no, ig_tick, lag(ig_tick) OVER (PARTITION BY file ORDER BY line_no) AS previous_tick FROM ({LOG_RECORDS_SQL})
"""

CLOCK_RESETS_SQL = f"""
SELECT file, line_no, ig_tick, previous_tick, previous_tick - ig_tick AS drop_ticks
FROM ({_PREVIOUS_TICK_SQL}) WHERE ig_tick < previous_tick
"""

CLOCK_GAPS_SQL = f"""
SELECT file, line_no, previous_tick, ig_tick, ig_tick - previous_tick AS gap_ticks
FROM ({_PREVIOUS_TICK_SQL}) WHERE ig_tick - previous_tick > 216000
"""

LOAD_QUALITY_REPORT_SQL = f"""
WITH lf AS (SELECT file, COUNT(DISTINCT line_no) AS log_lines, COUNT(*) - COUNT(DISTINCT line_no) AS redelivered
            FROM log_lines GROUP BY file),
vr AS (SELECT file, COUNT(*) AS valid_records FROM ({LOG_RECORDS_SQL}) GROUP BY file),
fa AS (SELECT file, COUNT(*) AS log_facts FROM ({LOG_FACTS_SQL}) GROUP BY file),
rj AS (SELECT source, file, COUNT(*) FILTER (WHERE pos IS NULL) AS line_rejects,
              COUNT(*) FILTER (WHERE pos IS NOT NULL) AS token_rejects, COUNT(*) AS rejects
       FROM ({REJECTED_RECORDS_SQL}) GROUP BY source, file),
te AS (SELECT file, COUNT(*) AS tech_entries FROM ({TECH_FACTS_SQL}) GROUP BY file)
SELECT r.request_id,
       COALESCE(lf.log_lines, 0) AS log_lines, COALESCE(lf.redelivered, 0) AS redelivered,
       COALESCE(vr.valid_records, 0) AS valid_records, COALESCE(fa.log_facts, 0) AS log_facts,
       COALESCE(lr.line_rejects, 0) AS line_rejects, COALESCE(lr.token_rejects, 0) AS token_rejects,
       COALESCE(te.tech_entries, 0) AS tech_entries, COALESCE(tr.rejects, 0) AS tech_rejects
FROM load_requests r
LEFT JOIN lf ON lf.file = r.log_file
LEFT JOIN vr ON vr.file = r.log_file
LEFT JOIN fa ON fa.file = r.log_file
LEFT JOIN rj lr ON lr.file = r.log_file AND lr.source = 'log'
LEFT JOIN te ON te.file = r.tech_file
LEFT JOIN rj tr ON tr.file = r.tech_file AND tr.source = 'tech'
"""

RELOAD_TAGGED_FACTS_SQL = f"""
WITH v AS (SELECT file, line_no, ig_tick FROM ({LOG_RECORDS_SQL})),
r AS (SELECT *, lag(ig_tick) OVER (PARTITION BY file ORDER BY line_no) > ig_tick AS reset,
             min(ig_tick) OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM v),
s AS (SELECT *, COUNT(*) FILTER (WHERE reset) OVER (PARTITION BY file ORDER BY line_no) AS session FROM r)
SELECT f.*, s.session, COALESCE(s.later < s.ig_tick, false) AS undone
FROM ({LOG_FACTS_SQL}) f JOIN s ON f.file = s.file AND f.line_no = s.line_no
"""
