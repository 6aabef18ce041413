"""Parsing jobs: history-log and tech-tree lines into records, sections and facts.

Every job starts from distinct lines (one row per ``(file, line_no)``) and
works line by line where a line was read: only keys are shuffled to find
redelivered copies, and only lines that have copies are brought together.
Tokens get their section ``(type, subtype)`` from Arrow batches of whole
lines, on tables and on streams alike.

Token rules, first match wins, with the state empty at the start of a line:

1. a legacy marker sets type and subtype;
2. an empty token is skipped;
3. a type keyword sets the type and keeps the subtype;
4. anything else while no type is set is a ``no_type`` reject;
5. a subtype keyword of the current type sets the subtype;
6. anything else is a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickledger.functions.clock import clock_of_parts, clock_parts
from tickledger.functions.sections import FACTS, NO_TYPE, PAYLOAD, REJECTS, tagger
from tickledger.functions.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from tickledger.schema import FACT_COLUMNS
from tickledger.session import broadcast_if_small
from tickledger.sources.tables import distinct_lines, lines_once

LOG, TECH = "log", "tech"


def _semicolons(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(";"), F.lit("")))


def _after(line: Column, n_fields: int) -> Column:
    """The text after the first n_fields ';'-separated fields (callers check that they exist)."""
    return F.substr(line, F.length(F.substring_index(line, ";", n_fields)) + F.lit(2))


def _tokens(body: Column) -> Column:
    """The tokens of a line's text after its header; a null text has none."""
    return F.when(body.isNotNull(), F.split(body, ";", -1)).otherwise(F.array().cast("array<string>"))


def log_headers(lines: DataFrame, distinct: bool = True, more: list[str] | None = None) -> DataFrame:
    """Every distinct log line with its clock, force, text of tokens (body) and whole-line reject reason.

    The header fields are cut with ``substring_index``; the clock is read
    in a projection of its own so that later columns reuse it. With
    ``distinct=False`` the lines are taken as already de-duplicated (a stream
    after its own de-duplication, or one micro-batch of it) and may have
    further columns to keep (more).
    """
    more = more or []
    line = F.col("line")
    head = F.substring_index(line, ";", 3)
    has_force = _semicolons(head) >= 2
    staged = (lines_once(lines) if distinct else lines).select(
        "file",
        "line_no",
        *more,
        clock_parts(F.substring_index(line, ";", 1)).alias("_clock"),
        F.when(has_force, F.substring_index(head, ";", -1)).alias("force"),
        F.when(_semicolons(line) >= 3, _after(line, 3)).alias("body"),
    )
    clock = clock_of_parts(F.col("_clock"))
    return staged.select(
        "file",
        "line_no",
        *more,
        "force",
        clock["ig_date"].alias("ig_date"),
        clock["ig_tick"].alias("ig_tick"),
        "body",
        F.when(F.col("_clock").isNull(), F.lit("bad_clock"))
        .when(F.col("force").isNull(), F.lit("no_force"))
        .alias("line_reject"),
    )


def heads_of(lines: DataFrame) -> DataFrame:
    """Log lines cut after their third field: enough for clock and force, and little to shuffle."""
    return lines.select("file", "line_no", F.substring_index("line", ";", 3).alias("line"))


def log_records(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid log lines split into clock, force and their ordered tokens."""
    return (
        log_headers(lines, distinct)
        .filter(F.col("line_reject").isNull())
        .select("file", "line_no", "force", "ig_date", "ig_tick", _tokens(F.col("body")).alias("tokens"))
    )


def game_clock(lines: DataFrame) -> DataFrame:
    """Clock of every distinct log line, null where it cannot be read."""
    clocks = lines.select("file", "line_no", F.substring_index("line", ";", 1).alias("line"))
    staged = distinct_lines(clocks).select("file", "line_no", clock_parts(F.col("line")).alias("_clock"))
    clock = clock_of_parts(F.col("_clock"))
    return staged.select("file", "line_no", clock["ig_date"].alias("ig_date"), clock["ig_tick"].alias("ig_tick"))


def tech_headers(lines: DataFrame) -> DataFrame:
    """Every distinct tech line with its research name (null when missing) and text of tokens (body)."""
    line = F.col("line")
    first = F.substring_index(line, ";", 1)
    has_name = F.instr(first, ":") > 0
    return distinct_lines(lines).select(
        "file",
        "line_no",
        F.when(has_name, F.substring_index(F.substring_index(first, ":", 2), ":", -1)).alias("research"),
        F.when(_semicolons(line) >= 1, _after(line, 1)).alias("body"),
        F.when(~has_name, F.lit("no_research_name")).alias("line_reject"),
    )


def _explode_tagged(df: DataFrame, keep: list[str], kinds: list[str] | None, vocab: Vocabulary) -> DataFrame:
    """One row per token of body with its kind and section, optionally only some kinds."""
    kept = df.select(*keep, "body")
    added = [T.StructField("pos", T.IntegerType()), *(T.StructField(c, T.StringType()) for c in ("token", "kind", "data_type", "data_subtype"))]
    schema = T.StructType(kept.schema.fields[:-1] + added)
    return kept.mapInArrow(tagger(vocab, kinds), schema)


def _valid_bodies(headers: DataFrame) -> DataFrame:
    """Log headers whose rejected lines have no tokens.

    A filter would be moved to where lines are read, and their clocks would be worked out twice.
    """
    return headers.withColumn("body", F.when(F.col("line_reject").isNull(), F.col("body")))


def migrate_legacy_sections(
    log_lines: DataFrame, tech_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Every token of valid log records and named tech lines, with the section its legacy marker maps to."""

    def per_token(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), "file", "line_no", F.posexplode(_tokens(F.col("body"))).alias("pos", "token")
        ).select(
            "source",
            "file",
            "line_no",
            "pos",
            "token",
            vocab.marker_type(F.col("token")).alias("alias_type"),
            vocab.marker_subtype(F.col("token")).alias("alias_subtype"),
        )

    logs = log_headers(log_lines).filter(F.col("line_reject").isNull())
    techs = tech_headers(tech_lines).filter(F.col("line_reject").isNull())
    return per_token(logs, LOG).unionByName(per_token(techs, TECH))


def tagged_log_tokens(
    lines: DataFrame, kinds: list[str] | None = None, vocab: Vocabulary = DEFAULT_VOCABULARY, distinct: bool = True, notes: DataFrame | None = None
) -> DataFrame:
    """Tokens of valid log records with kind and section; optionally only some kinds.

    notes (file, line_no, ...): further columns of lines for their tokens; lines without notes are left out.
    They are joined to whole lines, which are far fewer than tokens.
    """
    valid = _valid_bodies(log_headers(lines, distinct))
    keep = ["file", "line_no", "force", "ig_date", "ig_tick"]
    if notes is not None:
        valid, keep = valid.join(notes, ["file", "line_no"]), keep + notes.columns[2:]
    return _explode_tagged(valid, keep, kinds, vocab)


def tagged_tech_tokens(lines: DataFrame, kinds: list[str] | None = None, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Tokens of named tech lines with kind and section; optionally only some kinds."""
    named = tech_headers(lines).filter(F.col("line_reject").isNull())
    return _explode_tagged(named, ["file", "line_no", "research"], kinds, vocab)


def tag_sections(log_lines: DataFrame, tech_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Every payload token of logs and tech dumps with the section in effect at its position."""
    cols = ["file", "line_no", "pos", "token", "data_type", "data_subtype"]
    logs = tagged_log_tokens(log_lines, [PAYLOAD], vocab).select(F.lit(LOG).alias("source"), *cols)
    techs = tagged_tech_tokens(tech_lines, [PAYLOAD], vocab).select(F.lit(TECH).alias("source"), *cols)
    return logs.unionByName(techs)


def colon_count(token: Column) -> Column:
    return F.length(token) - F.length(F.replace(token, F.lit(":"), F.lit("")))


def _named_values(payloads: DataFrame) -> DataFrame:
    """Log payload rows with a subtype and at most one ':', with their data_name and value."""
    n = colon_count(F.col("token"))
    return payloads.filter(F.col("data_subtype").isNotNull() & (n <= 1)).withColumns({
        "data_name": F.when(n == 0, F.col("data_type")).otherwise(F.substring_index("token", ":", 1)),
        "value": F.when(n == 0, F.col("token")).otherwise(F.substring_index("token", ":", -1)),
    })


def facts_from_log_payloads(payloads: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Log payload rows (with a subtype and at most one ':') turned into name and value."""
    columns = ["file", "line_no", "pos", "force", "ig_date", "ig_tick", "data_type", "data_subtype", "data_name", "value"]
    return _named_values(payloads).select(*columns, *(more or []))


def log_facts(lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, distinct: bool = True, notes: DataFrame | None = None) -> DataFrame:
    """One fact per log payload that has a subtype: ``name:value``, or a bare value named by its type.

    notes: see tagged_log_tokens.
    """
    payloads = tagged_log_tokens(lines, [PAYLOAD], vocab, distinct, notes)
    return facts_from_log_payloads(payloads, None if notes is None else notes.columns[2:])


def facts_of_loads(headers: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The facts of valid log headers that have the game_name and date of their load, as the fact table holds them."""
    by_load = headers.select("game_name", "date", "force", "ig_date", "ig_tick", "body").sortWithinPartitions("game_name", "date")
    added = [T.StructField(c, T.StringType()) for c in ("data_type", "data_subtype", "data_name", "value")]
    return by_load.mapInArrow(tagger(vocab, FACTS), T.StructType(by_load.schema.fields[:-1] + added)).select(*FACT_COLUMNS)


def entries_from_tech_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.select(
        "file",
        "line_no",
        "pos",
        "data_type",
        F.coalesce(F.col("data_subtype"), F.lit("None")).alias("data_subtype"),
        F.col("research").alias("data_name"),
        F.col("token").alias("value"),
    )


def tech_facts(lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One entry per thing a research unlocks or requires; the payload is never split."""
    return entries_from_tech_payloads(tagged_tech_tokens(lines, [PAYLOAD], vocab))


REJECT_COLUMNS = ["source", "file", "line_no", "pos", "token", "reason"]


def log_rejects(lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, distinct: bool = True) -> DataFrame:
    """Whole-line and token rejects of log lines."""
    return rejects_of_headers(log_headers(lines, distinct), vocab)


def rejects_of_headers(headers: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Whole-line and token rejects of log headers, in one pass.

    A rejected line is given one empty token (which no rule acts on), so it flows through
    the same tagging as the others and leaves as one row with its line reason and no position.
    """
    prepared = headers.select(
        "file", "line_no", "line_reject", F.when(F.col("line_reject").isNull(), F.col("body")).otherwise(F.lit("")).alias("body")
    )
    tokens = _explode_tagged(prepared, ["file", "line_no", "line_reject"], REJECTS, vocab)
    whole = F.col("line_reject").isNotNull()
    reason = (
        F.when(whole, F.col("line_reject"))
        .when(F.col("kind") == NO_TYPE, F.lit("no_type"))
        .when((F.col("kind") == PAYLOAD) & F.col("data_subtype").isNull(), F.lit("no_subtype"))
        .when(F.col("kind") == PAYLOAD, F.lit("too_many_colons"))
    )
    return tokens.select(
        F.lit(LOG).alias("source"), "file", "line_no", F.when(~whole, F.col("pos")).alias("pos"), F.when(~whole, F.col("token")).alias("token"), reason.alias("reason")
    ).where("reason is not null")


def tech_rejects(lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    headers = tech_headers(lines)
    whole = headers.filter(F.col("line_reject").isNotNull()).select(
        F.lit(TECH).alias("source"),
        "file",
        "line_no",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("token"),
        F.col("line_reject").alias("reason"),
    )
    named = headers.filter(F.col("line_reject").isNull())
    tokens = _explode_tagged(named, ["file", "line_no"], [NO_TYPE], vocab).select(
        F.lit(TECH).alias("source"), "file", "line_no", "pos", "token", F.lit("no_type").alias("reason")
    )
    return whole.unionByName(tokens)


def rejected_records(log_lines: DataFrame, tech_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Every log or tech line and token that could not be loaded, with the reason."""
    return log_rejects(log_lines, vocab).unionByName(tech_rejects(tech_lines, vocab)).select(*REJECT_COLUMNS)


def last_valid_records(lines: DataFrame) -> DataFrame:
    """Per log file, the force and clock of its valid record with the highest line_no.

    That is the last line in file order, not the highest tick, and it counts
    even when it gave no fact. The highest number is found first, so that only
    one line per file is taken apart and no task sorts its lines; copies of a line agree.
    """
    heads = heads_of(lines)
    valid = log_headers(heads, distinct=False).where("line_reject is null").groupBy("file").agg(F.max("line_no").alias("line_no"))
    last = heads.join(broadcast_if_small(valid), ["file", "line_no"]).groupBy("file", "line_no").agg(F.any_value("line").alias("line"))
    return log_headers(last, distinct=False).select("file", "force", "ig_date", "ig_tick")


def last_valid_headers(headers: DataFrame) -> DataFrame:
    """The rows of last_valid_records from the headers of distinct lines, where these are stored."""
    valid = headers.where("line_reject is null").groupBy("file").agg(F.max("line_no").alias("line_no"))
    return headers.join(broadcast_if_small(valid), ["file", "line_no"]).select("file", "force", "ig_date", "ig_tick")


# Reference SQL (DuckDB, over tables named log_lines and tech_lines) stating
# the same parsing rules the other way round: tokens unnested, then the
# section carried forward by last_value(... IGNORE NULLS) windows.

_WS_SQL = "[\\t\\n\\x0B\\f\\r ]"
_PART_SQL = f"{_WS_SQL}*([+-]?[0-9]+){_WS_SQL}*"
CLOCK_PATTERN_SQL = f"^{_PART_SQL}:{_PART_SQL}:{_PART_SQL}[.]{_PART_SQL}$"

LOG_HEADERS_SQL = f"""
SELECT file, line_no, f, nf,
       CASE WHEN fits THEN h END AS h, CASE WHEN fits THEN m END AS m, CASE WHEN fits THEN s END AS s
FROM (SELECT *, ok AND CAST(h AS HUGEINT) * 216000 + CAST(m AS HUGEINT) * 3600 + CAST(s AS HUGEINT) * 60
             BETWEEN -9223372036854775808 AND 9223372036854775807 AS fits FROM (
  SELECT file, line_no, f, len(f) AS nf,
         regexp_matches(body, '{CLOCK_PATTERN_SQL}') AS ok,
         TRY_CAST(regexp_extract(body, '{CLOCK_PATTERN_SQL}', 1) AS HUGEINT) AS h,
         TRY_CAST(regexp_extract(body, '{CLOCK_PATTERN_SQL}', 2) AS HUGEINT) AS m,
         TRY_CAST(regexp_extract(body, '{CLOCK_PATTERN_SQL}', 3) AS HUGEINT) AS s
  FROM (
    SELECT file, line_no, f,
           CASE WHEN length(f[1]) >= 2 THEN substr(f[1], 1, length(f[1]) - 2) ELSE '' END AS body
    FROM (SELECT file, line_no, string_split(line, ';') AS f FROM (SELECT DISTINCT file, line_no, line FROM log_lines))
  )
))
"""

GAME_CLOCK_SQL = f"""
SELECT file, line_no,
       CASE WHEN h IS NOT NULL AND m IS NOT NULL AND s IS NOT NULL
            THEN CAST(h AS VARCHAR) || ':' || CAST(m AS VARCHAR) || ':' || CAST(s AS VARCHAR) END AS ig_date,
       CAST(h * 216000 + m * 3600 + s * 60 AS BIGINT) AS ig_tick
FROM ({LOG_HEADERS_SQL})
"""

LOG_RECORDS_SQL = f"""
SELECT file, line_no, f[3] AS force,
       CAST(h AS VARCHAR) || ':' || CAST(m AS VARCHAR) || ':' || CAST(s AS VARCHAR) AS ig_date,
       CAST(h * 216000 + m * 3600 + s * 60 AS BIGINT) AS ig_tick,
       f[4:] AS tokens
FROM ({LOG_HEADERS_SQL})
WHERE h IS NOT NULL AND m IS NOT NULL AND s IS NOT NULL AND nf >= 3
"""

TECH_NAMED_SQL = """
SELECT file, line_no, string_split(f[1], ':')[2] AS research, f[2:] AS tokens
FROM (SELECT file, line_no, string_split(line, ';') AS f FROM (SELECT DISTINCT file, line_no, line FROM tech_lines))
WHERE strpos(f[1], ':') > 0
"""

_MARKER_TYPE_SQL = (
    "CASE token WHEN 'RESEARCHED' THEN 'RESEARCH' WHEN 'unlocked-items' THEN 'UNLOCKED' "
    "WHEN 'unlocked-fluids' THEN 'UNLOCKED' WHEN 'prerequisites-researches' THEN 'RESEARCH' END"
)
_MARKER_SUBTYPE_SQL = (
    "CASE token WHEN 'RESEARCHED' THEN 'COMPLETED' WHEN 'unlocked-items' THEN 'SOLID' "
    "WHEN 'unlocked-fluids' THEN 'FLUID' WHEN 'prerequisites-researches' THEN 'PREREQUISITE' END"
)
_TYPES_SQL = "('SOLID','FLUID','KILLS','BUILD','LAUNCHED','ROCKETS','EVOLUTION','RESEARCH','UNLOCKED')"
_IS_SUBTYPE_SQL = (
    "((data_type IN ('SOLID','FLUID','KILLS','BUILD') AND token IN ('INPUT','OUTPUT'))"
    " OR (data_type = 'RESEARCH' AND token IN ('COMPLETED','PREREQUISITE'))"
    " OR (data_type = 'UNLOCKED' AND token IN ('RECIPE','SOLID','FLUID','GIVEN_ITEM','TURRET_ATTACK','GUN_SPEED','OTHERS')))"
)


def _tagged_tokens_sql(lines_sql: str, cols: str) -> str:
    """Every token of the given lines with kind, data_type and data_subtype (DuckDB)."""
    w = "OVER (PARTITION BY file, line_no ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f"""
SELECT {cols}, pos, token, data_type, data_subtype,
       CASE WHEN m_type IS NOT NULL THEN 'marker' WHEN token = '' THEN 'empty' WHEN is_type THEN 'type'
            WHEN data_type IS NULL THEN 'no_type' WHEN sets_sub IS NOT NULL THEN 'subtype' ELSE 'payload' END AS kind
FROM (
  SELECT *, last_value(sets_sub IGNORE NULLS) {w} AS data_subtype
  FROM (
    SELECT *, CASE WHEN m_type IS NOT NULL THEN m_sub
                   WHEN sets_type IS NULL AND token <> '' AND data_type IS NOT NULL AND {_IS_SUBTYPE_SQL} THEN token END AS sets_sub
    FROM (
      SELECT *, last_value(sets_type IGNORE NULLS) {w} AS data_type
      FROM (
        SELECT *, COALESCE(m_type, CASE WHEN is_type THEN token END) AS sets_type
        FROM (
          SELECT {cols}, pos, token, {_MARKER_TYPE_SQL} AS m_type, {_MARKER_SUBTYPE_SQL} AS m_sub, token IN {_TYPES_SQL} AS is_type
          FROM (SELECT {cols}, unnest(tokens) AS token, unnest(generate_series(0, len(tokens) - 1)) AS pos FROM ({lines_sql}))
        )
      )
    )
  )
)
"""


LOG_TOKENS_SQL = _tagged_tokens_sql(LOG_RECORDS_SQL, "file, line_no, force, ig_date, ig_tick")
TECH_TOKENS_SQL = _tagged_tokens_sql(TECH_NAMED_SQL, "file, line_no, research")

MIGRATE_LEGACY_SECTIONS_SQL = f"""
SELECT 'log' AS source, file, line_no, pos, token, {_MARKER_TYPE_SQL} AS alias_type, {_MARKER_SUBTYPE_SQL} AS alias_subtype
FROM (SELECT file, line_no, unnest(tokens) AS token, unnest(generate_series(0, len(tokens) - 1)) AS pos FROM ({LOG_RECORDS_SQL}))
UNION ALL
SELECT 'tech', file, line_no, pos, token, {_MARKER_TYPE_SQL}, {_MARKER_SUBTYPE_SQL}
FROM (SELECT file, line_no, unnest(tokens) AS token, unnest(generate_series(0, len(tokens) - 1)) AS pos FROM ({TECH_NAMED_SQL}))
"""

TAG_SECTIONS_SQL = f"""
SELECT 'log' AS source, file, line_no, pos, token, data_type, data_subtype FROM ({LOG_TOKENS_SQL}) WHERE kind = 'payload'
UNION ALL
SELECT 'tech', file, line_no, pos, token, data_type, data_subtype FROM ({TECH_TOKENS_SQL}) WHERE kind = 'payload'
"""

LOG_FACTS_SQL = f"""
SELECT file, line_no, pos, force, ig_date, ig_tick, data_type, data_subtype,
       CASE WHEN nc = 0 THEN data_type ELSE split_part(token, ':', 1) END AS data_name,
       CASE WHEN nc = 0 THEN token ELSE split_part(token, ':', 2) END AS value
FROM (SELECT *, length(token) - length(replace(token, ':', '')) AS nc FROM ({LOG_TOKENS_SQL})
      WHERE kind = 'payload' AND data_subtype IS NOT NULL)
WHERE nc <= 1
"""

TECH_FACTS_SQL = f"""
SELECT file, line_no, pos, data_type, COALESCE(data_subtype, 'None') AS data_subtype, research AS data_name, token AS value
FROM ({TECH_TOKENS_SQL}) WHERE kind = 'payload'
"""

REJECTED_RECORDS_SQL = f"""
SELECT 'log' AS source, file, line_no, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS token,
       CASE WHEN h IS NULL OR m IS NULL OR s IS NULL THEN 'bad_clock' ELSE 'no_force' END AS reason
FROM ({LOG_HEADERS_SQL}) WHERE h IS NULL OR m IS NULL OR s IS NULL OR nf < 3
UNION ALL
SELECT 'log', file, line_no, pos, token,
       CASE WHEN kind = 'no_type' THEN 'no_type' WHEN data_subtype IS NULL THEN 'no_subtype' ELSE 'too_many_colons' END
FROM ({LOG_TOKENS_SQL})
WHERE kind = 'no_type' OR (kind = 'payload' AND (data_subtype IS NULL OR length(token) - length(replace(token, ':', '')) >= 2))
UNION ALL
SELECT 'tech', file, line_no, NULL, NULL, 'no_research_name'
FROM (SELECT DISTINCT file, line_no, line FROM tech_lines) WHERE strpos(split_part(line, ';', 1), ':') = 0
UNION ALL
SELECT 'tech', file, line_no, pos, token, 'no_type' FROM ({TECH_TOKENS_SQL}) WHERE kind = 'no_type'
"""
