"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. From it follow the trigrams that any match must
hold, as alternatives of which one must be complete. The index lists for each of
these trigrams the texts that hold it; a rule's candidates are the texts that lie in
all lists of an alternative, and only they are searched with the expression. A rule
without mandatory trigrams searches every text. All of it is built-in Spark functions.
"""

from __future__ import annotations

from re import _constants as sre
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.session import broadcast_if_small


class Rule(NamedTuple):
    """A kind of secret: its expression, and how many characters a group of it needs at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Kinds of secret in the order in which spans at the same place are listed. A run of
#: hex digits is matched whole or not at all, so its least length can stand in the pattern.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]+"),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("login_url", r"://[A-Za-z0-9._~%+-]{1,64}:[^\s:/@]{1,64}@"),
)
BASE_KINDS = ("assign", "access", "hex")

#: Texts that a part of an expression may match are listed up to this number.
_MOST_TEXTS = 64
_BLOCK = 256


def _texts(node: tuple) -> set[str] | None:
    """All texts that a node of a parsed expression matches, in lower case; None if they are too many to list."""
    kind, of = node
    if kind is sre.LITERAL:
        return {chr(of).lower()}
    if kind is sre.IN and all(k is sre.LITERAL for k, _ in of):
        return {chr(c).lower() for _, c in of}
    if kind is sre.SUBPATTERN:
        return _joined(of[-1])
    if kind is sre.BRANCH:
        ways = [_joined(way) for way in of[1]]
        return None if None in ways else set().union(*ways)
    if kind is sre.MAX_REPEAT and of[1] <= 8:
        return None if (once := _joined(of[2])) is None else _joined_sets([once] * of[0] + [once | {""}] * (of[1] - of[0]))
    return None


def _joined(nodes: list[tuple]) -> set[str] | None:
    sets = [_texts(n) for n in nodes]
    return None if None in sets else _joined_sets(sets)


def _joined_sets(sets: list[set[str]]) -> set[str] | None:
    whole = {""}
    for texts in sets:
        whole = {a + b for a in whole for b in texts}
        if len(whole) > _MOST_TEXTS:
            return None
    return whole


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams, one of which lies whole in every text that the pattern matches.

    A pattern that demands no trigram gives one empty set.
    """
    query, run = {frozenset()}, {""}
    for node in [*_parser.parse(pattern), (None, None)]:
        texts = _texts(node)
        longer = texts and _joined_sets([run, texts])
        if longer:
            run = longer
            continue
        grams = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in run}
        both = {a | b for a in query for b in grams}
        query = {a for a in both if not any(b < a for b in both)}
        run = texts or {""}
    return query


def trigram_index(texts: DataFrame, grams: list[str]) -> DataFrame:
    """(gram, id, text_key): for each of the trigrams the texts that hold it, from rows (id, text, text_key)."""
    lower = texts.select("id", "text_key", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(g)), F.lit(g)) for g in grams]))
    return lower.select(F.explode(held).alias("gram"), "id", "text_key")


def candidates(index: DataFrame, queries: dict[str, set[frozenset[str]]]) -> DataFrame:
    """(id, text_key, kinds): the texts that lie in all lists of some alternative of a kind's query."""
    wanted = [(g, kind, n, i, len(way)) for kind, query in queries.items() for n, way in enumerate(query) for i, g in enumerate(sorted(way))]
    ways = F.inline(F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(("gram", "kind", "way", "place", "size"), w, strict=True)]) for w in wanted]))
    asked = F.broadcast(index.sparkSession.range(1).select(ways))
    lists = index.join(asked, "gram").groupBy("id", "text_key", "kind", "way", "size")
    common = lists.agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("held")).where("held = shiftleft(1L, size) - 1")
    return common.groupBy("id", "text_key").agg(F.collect_set("kind").alias("kinds"))


def _running_sums(values: Column) -> Column:
    """Running sums of an array of bigints that is not empty, in blocks so that the cost of long ones stays near their length."""

    def sums(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<bigint>"), lambda out, x: F.concat(out, F.array(x + F.coalesce(F.get(out, F.size(out) - 1), F.lit(0)))))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda i: sums(F.slice(values, i, F.lit(_BLOCK))))
    ends = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
    return F.flatten(F.zip_with(blocks, ends, lambda b, end: F.transform(b, lambda x: x + end - F.element_at(b, -1))))


def find_secrets(texts: DataFrame, id_column: str, text_column: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, spans) for each row: spans holds (start, rule, stop, kind) of every secret, by start and then rule.

    Places count characters from 0, stop excluded. Matches of a kind are the leftmost ones that do
    not overlap; those with too short a group are dropped afterwards. A null text is
    empty. Rows equal in id and text give equal results.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    queries = {r.kind: query for r in rules if frozenset() not in (query := trigram_query(r.pattern))}
    if queries:
        grams = sorted({g for query in queries.values() for way in query for g in way})
        found = broadcast_if_small(candidates(trigram_index(rows, grams), queries)).select(F.col("id").alias("of"), F.col("text_key").alias("of_key"), "kinds")
        rows = rows.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")), "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))

    def searched(rule: Rule, value: Column) -> Column:
        asked = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.lit(True)
        return F.when(asked & F.col("text").rlike(rule.pattern), value)

    # A text is its matches and the gaps between them in turn, so their lengths give every place.
    matches = [searched(r, F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(f"found_{i}") for i, r in enumerate(rules)]
    gaps = [searched(r, F.transform(F.split("text", r.pattern, -1), F.char_length)).alias(f"gaps_{i}") for i, r in enumerate(rules)]
    split = rows.select("id", *matches, *gaps)
    steps = [F.zip_with(f"found_{i}", F.slice(f"gaps_{i}", 1, F.size(f"found_{i}")), lambda m, gap: (F.char_length(m) + gap).cast("bigint")).alias(f"steps_{i}") for i in range(len(rules))]
    placed = split.select("id", *[f"found_{i}" for i in range(len(rules))], *steps)

    def spans(i: int, rule: Rule) -> Column:
        both = F.arrays_zip(F.col(f"found_{i}").alias("match"), _running_sums(F.col(f"steps_{i}")).alias("stop"))
        if rule.least:
            both = F.filter(both, lambda s: F.char_length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least)
        whole = F.transform(both, lambda s: F.struct((s["stop"] - F.char_length(s["match"])).alias("start"), F.lit(i).alias("rule"), s["stop"].alias("stop"), F.lit(rule.kind).alias("kind")))
        return F.when(F.col(f"found_{i}").isNotNull(), whole)

    every = F.flatten(F.array_compact(F.array(*[spans(i, r) for i, r in enumerate(rules)])))
    return placed.select("id", F.array_sort(every).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of each document: numbers by kind, all spans, and a hash of those of the three base kinds."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
