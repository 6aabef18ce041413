"""Mix sources, languages and topics to target weights.

Each document counts with its number of words, and the sample has a budget of
words. Iterative proportional fitting sets the probability of each cell of source,
language and topic until the totals of each source, language and topic meet their
part of the budget. No probability passes 1: what is too rare for its target is
kept whole, and the rest makes up for it. Only DataFrame operations are used, and
the fitting works on one row for each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.session import broadcast_if_small

DIMENSIONS = ("source", "lang", "topic")
#: Signs of each topic; a text has the topic whose signs it shows most often.
TOPICS = {
    "legal": r"(?i)\b(?:licen[sc]e|copyright|rights reserved|warranty|liability)",
    "contact": r"(?i)(?:@[a-z0-9-]+\.|\b(?:phone|e-?mail|call us|contact)\b)",
    "numbers": r"[0-9]{3,}",
}
OTHER = "other"
NONE = "(none)"
#: Where no targets are given, each value's share is its share of words to this power, made to sum to 1.
EVENNESS = 0.8
#: Where no budget is given, this share of all words is kept; the more is kept, the less even the shares can be.
KEPT = 0.5
TOLERANCE = 0.001
MOST_ROUNDS = 50


def topic_of(text: Column, topics: dict[str, str] | None = None) -> Column:
    """Topic whose pattern matches most often in the whole text (ties: the first); other if none does."""
    counts = F.array(*[F.struct(F.regexp_count(text, F.lit(p)).alias("n"), F.lit(-i).alias("i"), F.lit(t).alias("t")) for i, (t, p) in enumerate((topics or TOPICS).items())])
    best = F.array_max(counts)
    return F.when(best["n"] > 0, best["t"]).otherwise(OTHER)


def _described(docs: DataFrame, topics: dict[str, str] | None) -> list[Column]:
    """Columns source, lang, topic, n_words and draw (0 to 1, by the id and text alone)."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    names = [F.coalesce(docs[c].cast("string"), F.lit(NONE)).alias(c) for c in ("source", "lang")]
    draw = F.pmod(F.xxhash64(docs["doc_id"], text), F.lit(1 << 52)) / float(1 << 52)
    return [*names, topic_of(text, topics).alias("topic"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_words"), draw.alias("draw")]


def even_shares(cells: DataFrame, dimension: str, evenness: float = EVENNESS) -> DataFrame:
    """(dimension, share): shares that lie between the corpus's own (evenness 1) and equal ones (0)."""
    own = cells.groupBy(dimension).agg(F.pow(F.sum("n_words"), F.lit(evenness)).alias("share"))
    return own.withColumn("share", F.col("share") / F.lit(own.agg(F.sum("share")).first()[0]))


def given_shares(spark: SparkSession, dimension: str, shares: dict[str, float]) -> DataFrame:
    """(dimension, share) from a dictionary."""
    pairs = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    return spark.range(1).select(F.explode(pairs).alias(dimension, "share"))


def wanted_words(cells: DataFrame, dimension: str, share: DataFrame, budget: float) -> DataFrame:
    """(dimension, wanted): words to keep of each value, in proportion to the shares and budget in all.

    A value with fewer words is wanted whole, and the others make up for it. A
    value without a share has its own share of words.
    """
    every = F.lit(cells.agg(F.sum("n_words")).first()[0])
    sizes = cells.groupBy(dimension).agg(F.sum("n_words").alias("size")).join(share, dimension, "left")
    sizes = sizes.withColumn("share", F.coalesce("share", F.col("size") / every)).checkpoint()
    level = 0.0
    for _ in range(MOST_ROUNDS):
        part = F.col("share") * level
        now, free = sizes.agg(F.sum(F.least("size", part)), F.sum(F.when(part < F.col("size"), F.col("share")))).first()
        if not free or budget - now <= TOLERANCE / 10 * budget:
            break
        level += (budget - now) / free
    return sizes.select(dimension, F.least("size", F.col("share") * level).alias("wanted"))


def rake(cells: DataFrame, wanted: dict[str, DataFrame], start: float) -> DataFrame:
    """Add probability to cells (one row for each source, lang and topic, with n_words > 0).

    The expected words of each value are then those wanted, within TOLERANCE.
    Targets that the cells cannot meet together are met as closely as
    MOST_ROUNDS rounds allow. All cells begin with the probability start.
    """
    cells = cells.withColumn("probability", F.lit(start))
    for _ in range(MOST_ROUNDS):
        cells = cells.withColumn("before", F.col("probability"))
        for dimension, words in wanted.items():
            kept, whole = F.col("n_words") * F.col("probability"), F.col("probability") >= 1
            now = cells.groupBy(dimension).agg(F.sum(kept).alias("now"), F.sum(F.when(whole, kept).otherwise(0.0)).alias("whole"), F.sum(F.when(~whole, kept)).alias("free"))
            # Cells kept whole cannot grow, so the others grow for them; all shrink alike.
            step = F.greatest(F.try_divide("wanted", "now"), F.try_divide(F.col("wanted") - F.col("whole"), F.col("free")))
            steps = now.join(words, dimension).select(dimension, step.alias("step"))
            grown = F.least(F.lit(1.0), F.col("probability") * F.col("step")).alias("probability")
            # Stored tables carry no constraints over, which would double in each round and stall the planner.
            cells = broadcast_if_small(cells.join(steps, dimension).select(*DIMENSIONS, "n_words", "before", grown))
        if cells.agg(F.max(F.abs(F.col("probability") / F.col("before") - 1))).first()[0] <= TOLERANCE:
            break
    return cells.drop("before")


def cell_probabilities(described: DataFrame, targets: dict[str, dict[str, float]] | None = None, budget: int | None = None) -> DataFrame:
    """(source, lang, topic, probability) for rows of source, lang, topic and n_words.

    targets: shares by dimension and value; dimensions without any get
    even_shares. A target of 0 leaves a value out. budget: words to keep, or all
    that the targets admit if these are fewer; without one, KEPT of all words.
    """
    cells = described.groupBy(*DIMENSIONS).agg(F.greatest(F.sum("n_words"), F.lit(1)).alias("n_words")).checkpoint()
    given = targets or {}
    if budget is None:
        budget = KEPT * (cells.agg(F.sum("n_words")).first()[0] or 0)
    for dimension, shares in given.items():
        cells = cells.where(~F.col(dimension).isin([value for value, share in shares.items() if share <= 0]))
    most = cells.agg(F.sum("n_words")).first()[0] or 0
    budget = min(budget, most)
    if budget <= 0:
        return cells.select(*DIMENSIONS, F.lit(0.0).alias("probability"))
    shares = {d: given_shares(cells.sparkSession, d, given[d]) if d in given else even_shares(cells, d) for d in DIMENSIONS}
    wanted = {d: broadcast_if_small(wanted_words(cells, d, share, budget)) for d, share in shares.items()}
    return rake(cells, wanted, budget / most).select(*DIMENSIONS, "probability")


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, topics: dict[str, str] | None = None, budget: int | None = None) -> DataFrame:
    """Sample of docs (doc_id, text, lang, source and any others) that meets the targets, with its columns as they were.

    budget: words to keep; without one, KEPT of all words.

    Null texts have no words and topic other; a null source or language is a
    value of its own, (none). Equal rows are kept or left out together.
    """
    own = _described(docs, topics)
    chances = cell_probabilities(docs.select(*own), targets, budget)
    tagged = docs.select(F.struct(*docs.columns).alias("_row"), F.struct(*own).alias("_of"))
    same = [tagged["_of"][d] == chances[d] for d in DIMENSIONS]
    return tagged.join(chances, same).where(tagged["_of"]["draw"] < F.col("probability")).select("_row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents sampled to even out sources, languages and topics, with their cell and probability."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    described = docs.select("doc_id", *_described(docs, None)).checkpoint()
    sampled = described.join(cell_probabilities(described), list(DIMENSIONS)).where("draw < probability")
    return sampled.select("doc_id", *DIMENSIONS, "n_words", "probability")


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed sample of docs under the default targets; no table of sf_dir is needed."""
    return mix(docs)
