"""Loading requested runs into the fact table.

A request names a game, a start time and two files: a history log and a tech
dump. Its load is ``(game_name, date)`` with ``date`` the start time written
``YYYY-MM-DD HH:MM:SS``, so requests of one game in the same second share a
load. Log facts come from the distinct lines of the log; tech entries take
the force and clock of the log's last valid line.

Every request is loaded by the same plan: the parsed facts of each file are
joined to the requests that name the file. Requests are a small table (about one
and a half per game), broadcast after a size check. Lines are brought together by
load before they are taken apart, since their facts take several times the space,
and a huge log file is split over many tasks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.operators.views import in_latest_load, last_update
from tickledger.operators.parse import (
    LOG_FACTS_SQL,
    LOG_RECORDS_SQL,
    REJECTED_RECORDS_SQL,
    TECH_FACTS_SQL,
    REJECT_COLUMNS,
    facts_of_loads,
    last_valid_headers,
    last_valid_records,
    log_headers,
    rejects_of_headers,
    tech_facts,
    tech_rejects,
)
from tickledger.functions.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from tickledger.schema import FACT_COLUMNS, LOAD_REQUESTS_SCHEMA
from tickledger.session import broadcast_if_small, stored
from tickledger.sources import store, textfiles

STRICT, SKIP = "fail", "skip"


class IngestError(RuntimeError):
    """A run that must not be written."""


def with_load_date(requests: DataFrame) -> DataFrame:
    """Requests with their load date text."""
    return requests.select(
        "request_id",
        "game_name",
        F.left(F.col("requested_at").cast("timestamp_ntz").cast("string"), F.lit(19)).alias("date"),
        "log_file",
        "tech_file",
    )


def requested_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Only the lines of files some request names; nothing else is parsed.

    The file list is one row per requested file and is broadcast after a
    size check, so this is a map-side filter of the line table.
    """
    return lines.join(broadcast_if_small(files.select(F.col(files.columns[0]).alias("file")).distinct()), "file", "left_semi")


def file_summary(
    log_lines: DataFrame, last: DataFrame, tech_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, files: DataFrame | None = None
) -> DataFrame:
    """One row per delivered file: whether it is a log or a dump, whether a dump has entries,
    and the force and clock of a log's last valid line (null without one).

    last: the last valid record of each log, as last_valid_records gives it.
    files (file): those that exist, where files may be empty; by default a file exists if it has lines.
    The summary is small (one row per file) and every load decision reads it, so it
    is checkpointed once instead of being recomputed by each consumer.
    """
    logs = (log_lines if files is None else files).select("file").distinct().select("file", F.lit(True).alias("is_log"))
    stamps = last.select("file", F.struct("force", "ig_date", "ig_tick").alias("last"))
    dumps = (tech_lines if files is None else files).select("file").distinct().select("file", F.lit(True).alias("is_tech"))
    with_entries = tech_facts(tech_lines, vocab).select("file").distinct().select("file", F.lit(True).alias("has_entries"))
    summary = (
        logs.join(stamps, "file", "left")
        .join(dumps, "file", "full")
        .join(with_entries, "file", "left")
        .select(
            "file",
            F.coalesce("is_log", F.lit(False)).alias("is_log"),
            F.coalesce("is_tech", F.lit(False)).alias("is_tech"),
            F.coalesce("has_entries", F.lit(False)).alias("has_entries"),
            "last",
        )
    )
    return summary.checkpoint()


def request_status(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Requests with their load date, status, merge flag and the stamp of their log."""
    reqs = with_load_date(requests)
    log_side = summary.select(F.col("file").alias("log_file"), "is_log", "last")
    tech_side = summary.select(F.col("file").alias("tech_file"), "is_tech", "has_entries")
    merged = reqs.groupBy("game_name", "date").agg((F.count(F.lit(1)) > 1).alias("merged"))
    status = (
        F.when(~F.coalesce("is_log", F.lit(False)), F.lit("missing_log"))
        .when(~F.coalesce("is_tech", F.lit(False)), F.lit("missing_tech"))
        .when(F.col("last").isNull(), F.lit("no_valid_log_line"))
        .otherwise(F.lit("ok"))
    )
    return (
        reqs.join(log_side, "log_file", "left")
        .join(tech_side, "tech_file", "left")
        .join(merged, ["game_name", "date"], "left")
        .select(
            "request_id", "game_name", "date", "log_file", "tech_file", status.alias("status"), "merged",
            F.coalesce("has_entries", F.lit(False)).alias("has_entries"), "last",
        )
    )


def requested_summary(requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame) -> DataFrame:
    """The checkpointed file summary of the files the requests name."""
    logs = requested_lines(log_lines, requests.select("log_file"))
    techs = requested_lines(tech_lines, requests.select("tech_file"))
    return file_summary(logs, last_valid_records(logs), techs)


def validate_load_requests(
    requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Per request: status (missing_log, missing_tech, no_valid_log_line or ok) and whether it merges with another."""
    if summary is None:
        summary = requested_summary(requests, log_lines, tech_lines)
    return request_status(requests, summary).select("request_id", "game_name", "date", "status", "merged")


@dataclass
class LoadPlan:
    """The outputs of loading a set of requests."""

    facts: DataFrame
    rejects: DataFrame
    failures: DataFrame
    loads: DataFrame


def _fails(status: Column) -> Column:
    """A run fails when either file has no lines, or when the dump has entries but the log no valid line."""
    return F.col("status").isin("missing_log", "missing_tech") | (
        (F.col("status") == "no_valid_log_line") & F.col("has_entries")
    )


def first_faults(rejects: DataFrame) -> DataFrame:
    """(source, file, fault): each file's first reject that stops a strict run, by line and position."""
    faults, place = rejects.where("reason <> 'no_subtype'"), ["source", "file", "line_no"]
    # The line is found first: a minimum of whole rejects would sort them all.
    first = broadcast_if_small(faults.groupBy("source", "file").agg(F.min("line_no").alias("line_no")))
    fault = F.min(F.struct("line_no", "pos", "token", "reason"))
    return faults.join(first, place, "left_semi").groupBy("source", "file").agg(fault.alias("fault"))


def failures_of(status: DataFrame, rejects: DataFrame) -> DataFrame:
    """Every request that a strict run would refuse: its first fault, and why it fails even with rejects skipped.

    A missing log comes before a missing dump, and the log's faults before those of the dump.
    skip_reason is null where the request loads once rejects are skipped.
    """
    faults = broadcast_if_small(first_faults(rejects))
    log, tech = (faults.where(F.col("source") == s).select(F.col("file").alias(f"{s}_file"), F.col("fault").alias(f"{s}_fault")) for s in ("log", "tech"))
    s = F.col("status")

    def at(source: str, fault: Column) -> Column:
        return F.struct(fault["reason"].alias("reason"), F.lit(source).alias("source"), F.col(f"{source}_file").alias("file"), fault["line_no"].alias("line_no"), fault["pos"].alias("pos"), fault["token"].alias("token"))

    def missing(source: str) -> Column:
        kinds = {"line_no": "bigint", "pos": "int", "token": "string"}
        return at(source, F.struct(F.concat(F.lit("missing_"), F.lit(source)).alias("reason"), *[F.lit(None).cast(t).alias(c) for c, t in kinds.items()]))

    first = (
        F.when(s == "missing_log", missing("log"))
        .when(s == "missing_tech", missing("tech"))
        .when(F.col("log_fault").isNotNull(), at("log", F.col("log_fault")))
        .when(F.col("tech_fault").isNotNull(), at("tech", F.col("tech_fault")))
    )
    judged = status.join(log, "log_file", "left").join(tech, "tech_file", "left").select("request_id", "game_name", "date", first.alias("first"), F.when(_fails(s), s).alias("skip_reason"))
    return judged.where("first is not null").select("request_id", "game_name", "date", "first.*", "skip_reason")


def plan_loads(
    requests: DataFrame,
    log_lines: DataFrame,
    tech_lines: DataFrame,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
    files: DataFrame | None = None,
) -> LoadPlan:
    """Facts of every loadable request (rejects skipped), their rejects, and the requests with faults.

    The clock and force of each line are read once and stored with its other tokens, since the
    per-file summary, the rejects and the facts need them. Facts are not stored on the way: lines
    are joined to a broadcast of the loadable requests, shuffled once by load, and taken apart
    where the facts are written. files: see file_summary.
    """
    logs = requested_lines(log_lines, requests.select("log_file"))
    techs = requested_lines(tech_lines, requests.select("tech_file"))
    headers = stored(log_headers(logs))
    status = stored(request_status(requests, file_summary(headers, last_valid_headers(headers), techs, vocab, files)))
    ok = broadcast_if_small(status.filter(~_fails(F.col("status"))))

    valid = headers.where("line_reject is null").drop("line_reject")
    of_loads = valid.join(ok.select("game_name", "date", F.col("log_file").alias("file")), "file")
    log_part = facts_of_loads(store.near_loads(of_loads, headers.count()), vocab)

    entries = tech_facts(techs, vocab).withColumnRenamed("file", "tech_file")
    stamped = ok.filter(F.col("last").isNotNull()).select(
        "date", "game_name", "tech_file", "last.force", "last.ig_date", "last.ig_tick"
    )
    tech_part = store.together(stamped.join(entries, "tech_file").select(*FACT_COLUMNS))

    loaded = ok.select("request_id", "game_name", "date", "log_file", "tech_file")
    line_rejects = stored(rejects_of_headers(headers, vocab).select(*REJECT_COLUMNS))
    dump_rejects = stored(tech_rejects(techs, vocab).select(*REJECT_COLUMNS))
    log_rej = line_rejects.join(loaded.withColumnRenamed("log_file", "file").drop("tech_file"), "file")
    tech_rej = dump_rejects.join(loaded.withColumnRenamed("tech_file", "file").drop("log_file"), "file")
    return LoadPlan(
        facts=log_part.unionByName(tech_part),
        rejects=log_rej.unionByName(tech_rej),
        failures=failures_of(status, line_rejects.unionByName(dump_rejects)),
        loads=ok.select("game_name", "date").distinct(),
    )


def rejects_by_load(requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame) -> DataFrame:
    """Rejected lines and tokens of every loadable request, tagged with request, game and load date."""
    return plan_loads(requests, log_lines, tech_lines).rejects.select(
        "request_id", "game_name", "date", "source", "file", "line_no", "pos", "token", "reason"
    )


def load_failures(requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame) -> DataFrame:
    """Every request with a fault: the first one, where it lies, and whether the request loads with rejects skipped."""
    return plan_loads(requests, log_lines, tech_lines).failures


def ingest_requests(requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame) -> DataFrame:
    """Facts of every loadable request, as the command-line loader would write them run by run."""
    return plan_loads(requests, log_lines, tech_lines).facts


def committed_loads(facts: DataFrame) -> DataFrame:
    """Distinct (game_name, date) loads present in a fact table."""
    return facts.select("game_name", "date").distinct()


def pending_requests(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Requests whose load has no row in the fact table yet; one game's same-second requests stay together."""
    done = broadcast_if_small(committed_loads(archive))
    return (
        with_load_date(requests)
        .join(done, ["game_name", "date"], "left_anti")
        .join(requests.select("request_id", "requested_at"), "request_id")
        .select("request_id", "game_name", "requested_at", "log_file", "tech_file")
    )


def resume_ingest(requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Facts of the loads the fact table does not hold yet; empty right after a complete run."""
    return ingest_requests(pending_requests(requests, archive), log_lines, tech_lines)


def merge_latest_snapshot(archive: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Per game, the rows of its latest load among the archived and the new facts."""
    candidates = archive.select(*FACT_COLUMNS).unionByName(new_facts.select(*FACT_COLUMNS))
    return in_latest_load(candidates).select(*FACT_COLUMNS)


def strict_check(plan: LoadPlan) -> None:
    """Raise when a request fails, or any of its input was rejected for a reason other than no_subtype."""
    if (bad := plan.failures.first()) is not None:
        raise IngestError(f"request {bad['request_id']} cannot load: {bad['reason']} in {bad['file']} line {bad['line_no']}")


# Reference SQL (DuckDB, over tables named load_requests, log_lines, tech_lines and fact_archive).

_REQUESTS_SQL = (
    "(SELECT request_id, game_name, strftime(requested_at, '%Y-%m-%d %H:%M:%S') AS date, log_file, tech_file"
    " FROM load_requests)"
)

VALIDATE_LOAD_REQUESTS_SQL = f"""
SELECT r.request_id, r.game_name, r.date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM log_lines l WHERE l.file = r.log_file) THEN 'missing_log'
            WHEN NOT EXISTS (SELECT 1 FROM tech_lines t WHERE t.file = r.tech_file) THEN 'missing_tech'
            WHEN NOT EXISTS (SELECT 1 FROM ({LOG_RECORDS_SQL}) v WHERE v.file = r.log_file) THEN 'no_valid_log_line'
            ELSE 'ok' END AS status,
       COUNT(*) OVER (PARTITION BY r.game_name, r.date) > 1 AS merged
FROM {_REQUESTS_SQL} r
"""

_LAST_RECORD_SQL = f"""(SELECT file, arg_max(force, line_no) AS force, arg_max(ig_date, line_no) AS ig_date,
       arg_max(ig_tick, line_no) AS ig_tick FROM ({LOG_RECORDS_SQL}) GROUP BY file)"""


def _loadable_sql(requests_sql: str) -> str:
    return f"""(SELECT * FROM {requests_sql} r
  WHERE EXISTS (SELECT 1 FROM log_lines l WHERE l.file = r.log_file)
    AND EXISTS (SELECT 1 FROM tech_lines t WHERE t.file = r.tech_file)
    AND (EXISTS (SELECT 1 FROM ({LOG_RECORDS_SQL}) v WHERE v.file = r.log_file)
         OR NOT EXISTS (SELECT 1 FROM ({TECH_FACTS_SQL}) e WHERE e.file = r.tech_file)))"""


def _ingest_sql(requests_sql: str) -> str:
    ok = _loadable_sql(requests_sql)
    return f"""
SELECT ok.date, ok.game_name, f.force, f.ig_date, f.ig_tick, f.data_type, f.data_subtype, f.data_name, f.value
FROM {ok} ok JOIN ({LOG_FACTS_SQL}) f ON f.file = ok.log_file
UNION ALL
SELECT ok.date, ok.game_name, s.force, s.ig_date, s.ig_tick, e.data_type, e.data_subtype, e.data_name, e.value
FROM {ok} ok JOIN {_LAST_RECORD_SQL} s ON s.file = ok.log_file JOIN ({TECH_FACTS_SQL}) e ON e.file = ok.tech_file
"""


INGEST_REQUESTS_SQL = _ingest_sql(_REQUESTS_SQL)

INGEST_RUN_SQL = _ingest_sql(
    f"""(SELECT * FROM {_REQUESTS_SQL} WHERE request_id = (
      SELECT MIN(request_id) FROM ({VALIDATE_LOAD_REQUESTS_SQL}) WHERE status = 'ok'))"""
)

_MORE_TYPES_SQL = "WHEN 'prerequisite_researches' THEN 'RESEARCH' WHEN 'ROCKETS' THEN token WHEN 'LAUNCHED' THEN token WHEN 'EVOLUTION' THEN token END"
_MORE_SUBTYPES_SQL = "WHEN 'prerequisite_researches' THEN 'PREREQUISITE' WHEN 'ROCKETS' THEN 'None' WHEN 'LAUNCHED' THEN 'None' WHEN 'EVOLUTION' THEN 'None' END"

INGEST_WITH_FIGURES_SQL = INGEST_REQUESTS_SQL.replace(
    "WHEN 'prerequisites-researches' THEN 'RESEARCH' END", f"WHEN 'prerequisites-researches' THEN 'RESEARCH' {_MORE_TYPES_SQL}"
).replace("WHEN 'prerequisites-researches' THEN 'PREREQUISITE' END", f"WHEN 'prerequisites-researches' THEN 'PREREQUISITE' {_MORE_SUBTYPES_SQL}")

# Texts cut at line ends; the empty piece after a last line end is a blank line, which gives nothing.
_TEXT_LINES_SQL = r"""SELECT file, unnest(parts) AS line, unnest(generate_series(1, len(parts))) AS line_no
FROM (SELECT path AS file, string_split_regex(content, '\r\n|\r|\n') AS parts FROM text_files)"""

LOAD_TEXT_RUN_SQL = f"""
WITH log_lines AS ({_TEXT_LINES_SQL}), tech_lines AS ({_TEXT_LINES_SQL}),
load_requests AS (SELECT run_id AS request_id, game_name, started_at AS requested_at, log_path AS log_file, tech_path AS tech_file FROM text_runs)
{INGEST_REQUESTS_SQL}
"""

RESUME_INGEST_SQL = _ingest_sql(
    f"""(SELECT * FROM {_REQUESTS_SQL} r WHERE NOT EXISTS (
      SELECT 1 FROM fact_archive a WHERE a.game_name = r.game_name AND a.date = r.date))"""
)

APPEND_FACTS_SQL = f"""
SELECT date, game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value FROM fact_archive
UNION ALL ({INGEST_REQUESTS_SQL})
"""

MERGE_LATEST_SNAPSHOT_SQL = f"""
WITH c AS ({APPEND_FACTS_SQL})
SELECT c.* FROM c JOIN (SELECT game_name, max(date) AS date FROM c GROUP BY game_name) l
  ON c.game_name = l.game_name AND c.date = l.date
"""

SNAPSHOT_REFRESH_SQL = f"""
WITH o AS (SELECT game_name, max(date) AS date FROM fact_archive GROUP BY game_name)
SELECT s.date, s.game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value,
       CASE WHEN o.date IS NULL THEN 'new' WHEN o.date < s.date THEN 'replaced' ELSE 'kept' END AS change
FROM o RIGHT JOIN (
  SELECT f.* FROM fact_archive f JOIN o ON f.game_name = o.game_name AND f.date = o.date
  WHERE NOT EXISTS (SELECT 1 FROM ({INGEST_REQUESTS_SQL}) n WHERE n.game_name = o.game_name AND n.date > o.date)
  UNION ALL
  SELECT n.* FROM ({INGEST_REQUESTS_SQL}) n JOIN (SELECT game_name, max(date) AS date FROM ({INGEST_REQUESTS_SQL}) GROUP BY game_name) m
    ON n.game_name = m.game_name AND n.date = m.date LEFT JOIN o ON o.game_name = n.game_name WHERE o.date IS NULL OR o.date < n.date) s
  ON o.game_name = s.game_name
"""

CONCURRENT_INGEST_SQL = f"""
SELECT date, game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value FROM fact_archive
UNION ALL ({RESUME_INGEST_SQL})
"""

LOAD_FAILURES_SQL = f"""
WITH j AS ({REJECTED_RECORDS_SQL}), q AS (
  SELECT r.*, j.*, row_number() OVER (PARTITION BY request_id ORDER BY j.source, j.line_no, j.pos) AS k,
         EXISTS (SELECT 1 FROM log_lines l WHERE l.file = r.log_file) AS has_log, EXISTS (SELECT 1 FROM tech_lines t WHERE t.file = r.tech_file) AS has_tech,
         EXISTS (SELECT 1 FROM {_LAST_RECORD_SQL} v WHERE v.file = r.log_file) OR NOT EXISTS (SELECT 1 FROM ({TECH_FACTS_SQL}) e WHERE e.file = r.tech_file) AS loads
  FROM {_REQUESTS_SQL} r LEFT JOIN j ON j.reason <> 'no_subtype' AND ((j.source = 'log' AND j.file = r.log_file) OR (j.source = 'tech' AND j.file = r.tech_file)))
SELECT request_id, game_name, date, 'missing_log' AS reason, 'log' AS source, log_file AS file, CAST(NULL AS BIGINT) AS line_no, CAST(NULL AS INTEGER) AS pos,
       CAST(NULL AS VARCHAR) AS token, 'missing_log' AS skip_reason FROM q WHERE k = 1 AND NOT has_log
UNION ALL SELECT request_id, game_name, date, 'missing_tech', 'tech', tech_file, NULL, NULL, NULL, 'missing_tech' FROM q WHERE k = 1 AND has_log AND NOT has_tech
UNION ALL SELECT request_id, game_name, date, reason, source, file, line_no, pos, token, CASE WHEN NOT loads THEN 'no_valid_log_line' END
FROM q WHERE k = 1 AND has_log AND has_tech AND reason IS NOT NULL
"""

REJECTS_BY_LOAD_SQL = f"""
WITH ok AS {_loadable_sql(_REQUESTS_SQL)}, r AS ({REJECTED_RECORDS_SQL})
SELECT ok.request_id, ok.game_name, ok.date, r.source, r.file, r.line_no, r.pos, r.token, r.reason
FROM ok JOIN r ON (r.source = 'log' AND r.file = ok.log_file) OR (r.source = 'tech' AND r.file = ok.tech_file)
"""

STAMP_TECH_FACTS_SQL = f"""
SELECT r.request_id, r.date, r.game_name, s.force, s.ig_date, s.ig_tick, e.data_type, e.data_subtype, e.data_name, e.value
FROM {_REQUESTS_SQL} r JOIN {_LAST_RECORD_SQL} s ON s.file = r.log_file JOIN ({TECH_FACTS_SQL}) e ON e.file = r.tech_file
"""


def load_into(
    requests: DataFrame,
    log_lines: DataFrame,
    tech_lines: DataFrame,
    fact_table: str,
    rejects_table: str,
    on_error: str = STRICT,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
    files: DataFrame | None = None,
    once: bool = False,
) -> DataFrame:
    """Load every request into the fact table and write the rejected input; returns the failed requests.

    With ``on_error='fail'`` any rejected line or token other than a lost
    payload without subtype, or any failed request, raises before anything
    is written. With ``'skip'`` rejected input is left out and reported. Failed requests
    are stored with their reasons in ``_failures`` beside the rejects. once: leave out
    loads that another loader has stored in the meantime. files: see file_summary.
    """
    if on_error not in (STRICT, SKIP):
        raise ValueError(f"on_error must be {STRICT!r} or {SKIP!r}")
    if on_error == STRICT and files is None:
        require_files(requests, log_lines, tech_lines)
    plan = plan_loads(requests, log_lines, tech_lines, vocab, files)
    if on_error == STRICT:
        strict_check(plan)
    failed = plan.failures.where("skip_reason is not null")
    failed = store.write_failures(failed, rejects_table)
    if not plan.loads.isEmpty():
        store.write_run(plan.facts, fact_table, plan.rejects, rejects_table, plan.loads, once, placed=True)
    return failed


def require_files(requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame) -> None:
    """Raise, before any line is parsed, when a request names a file that has no lines."""
    for lines, name, reason in ((log_lines, "log_file", "missing_log"), (tech_lines, "tech_file", "missing_tech")):
        missing = requests.join(lines.select(F.col("file").alias(name)).distinct(), name, "left_anti").first()
        if missing is not None:
            raise IngestError(f"request {missing['request_id']} cannot load: {reason}")


def resume_into(
    spark: SparkSession,
    requests: DataFrame,
    log_lines: DataFrame,
    tech_lines: DataFrame,
    fact_table: str,
    rejects_table: str,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Load the requests whose load no committed run covers, as one run; returns failures.

    archive: facts kept elsewhere whose loads count as done too. Run again after
    a complete run, it writes nothing. Of several that run at once, one stores each load.
    """
    done = store.committed_runs(spark, fact_table).select("game_name", "date")
    if archive is not None:
        done = done.union(archive.select("game_name", "date"))
    pending = pending_requests(requests, done).checkpoint()
    return load_into(pending, log_lines, tech_lines, fact_table, rejects_table, SKIP, once=True)


def resume_at_once(requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame, fact_table: str, rejects_table: str, loaders: int = 2) -> None:
    """Several loaders resume the same requests at the same time; each load is stored once, by whichever ends first."""
    spark = requests.sparkSession
    with ThreadPoolExecutor(loaders) as pool:
        for done in [pool.submit(resume_into, spark, requests, log_lines, tech_lines, fact_table, rejects_table) for _ in range(loaders)]:
            done.result()


def refresh_snapshot(spark: SparkSession, new_facts: DataFrame, snapshot_table: str) -> None:
    """Upsert per game: add a game's newest load among the new facts if it is newer than the stored one.

    Other games stay as they are, and the same facts given again change nothing.
    """
    stored = store.last_update(spark, snapshot_table).withColumnRenamed("date", "stored")
    newest = last_update(new_facts).join(stored, "game_name", "left").where("stored is null or date > stored").select("game_name", "date").checkpoint()
    if not newest.isEmpty():
        store.write_run(new_facts.join(newest, ["game_name", "date"], "left_semi"), snapshot_table)


def refresh_and_compare(spark: SparkSession, new_facts: DataFrame, snapshot_table: str) -> DataFrame:
    """Refresh the snapshot and return all its rows with change: replaced, new or kept, the same for a whole game."""
    before = broadcast_if_small(store.last_update(spark, snapshot_table).withColumnRenamed("date", "before"))
    refresh_snapshot(spark, new_facts, snapshot_table)
    change = F.when(F.col("before").isNull(), "new").when(F.col("before") < F.col("date"), "replaced").otherwise("kept")
    return store.read_snapshot(spark, snapshot_table).join(before, "game_name", "left").select(*FACT_COLUMNS, change.alias("change"))


def ingest_run(
    requests: DataFrame, log_lines: DataFrame, tech_lines: DataFrame, request_id: int, fact_table: str, rejects_table: str,
    on_error: str = STRICT, vocab: Vocabulary = DEFAULT_VOCABULARY,
) -> None:
    """Load one request; raises IngestError, with no fact written, when the run fails."""
    one = requests.filter(F.col("request_id") == F.lit(request_id))
    if one.isEmpty():
        raise IngestError(f"no load request {request_id}")
    require_files(one, log_lines, tech_lines)
    failed = load_into(one, log_lines, tech_lines, fact_table, rejects_table, on_error, vocab).first()
    if failed is not None:
        raise IngestError(f"request {request_id} cannot load: {failed['skip_reason']}")


def load_text_runs(
    runs: DataFrame, root: str, fact_table: str, rejects_table: str, on_error: str = STRICT, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Load runs (as load_requests) from the text files below a folder, named by their paths in it; returns the failed runs.

    All files are read in one scan. An empty file exists, so an empty dump is no failure.
    """
    spark = runs.sparkSession
    lines = stored(textfiles.read_tree(spark, root))
    named = runs.select(F.col("log_file").alias("file")).union(runs.select("tech_file")).distinct()
    files = stored(textfiles.existing_files(named, root))
    return load_into(runs, lines, lines, fact_table, rejects_table, on_error, vocab, files)


def load_text_run(
    spark: SparkSession,
    log_path: str,
    tech_path: str,
    game_name: str,
    fact_table: str,
    rejects_table: str,
    date: str | None = None,
    on_error: str = STRICT,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """One run of the loader from a history log and a tech dump on storage; returns the failed request, if any.

    date defaults to the current UTC time, taken once on the driver, as the
    load time of every fact of the run.
    """
    if missing := [p for p in (log_path, tech_path) if not store.exists(spark, p)]:
        raise IngestError(f"missing input file: {missing[0]}")
    when = date or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    logs = textfiles.scan_history_log(spark, log_path).withColumn("file", F.lit(log_path))
    techs = textfiles.scan_tech_tree(spark, tech_path).withColumn("file", F.lit(tech_path))
    request = spark.createDataFrame(
        [(1, game_name, datetime.strptime(when, "%Y-%m-%d %H:%M:%S"), log_path, tech_path)], LOAD_REQUESTS_SCHEMA
    )
    files = spark.createDataFrame([(log_path,), (tech_path,)], "file string")
    return load_into(request, logs, techs, fact_table, rejects_table, on_error, vocab, files)
