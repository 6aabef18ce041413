"""Prerequisite graphs of tech dumps: closure, depth, loops and cumulative unlocks.

Edges go from a research to a direct prerequisite, within one dump file.
Reachability is computed by path doubling: each round joins the pair table
with itself on the middle name and keeps the best length per pair, so a chain
of length L is found in about log2(L) rounds. Every round is checkpointed to
the shared checkpoint folder, which keeps the plan short and lets a lost
executor recompute one round instead of the whole history. Loops cannot stop
the job: the pair set is finite and a round that changes nothing ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.operators.parse import TECH_FACTS_SQL, tech_facts

MAX_ROUNDS = 64


def prerequisite_edges(tech_lines: DataFrame) -> DataFrame:
    """Distinct (file, research, prerequisite) edges from the tech entries."""
    return (
        tech_facts(tech_lines)
        .filter((F.col("data_type") == "RESEARCH") & (F.col("data_subtype") == "PREREQUISITE"))
        .select("file", F.col("data_name").alias("src"), F.col("value").alias("dst"))
        .distinct()
    )


def _signature(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("s")).first()
    return (row["n"], row["s"])


def path_lengths(edges: DataFrame, longest: bool = False) -> DataFrame:
    """(file, src, dst, d) for every pair joined by a chain of one or more edges.

    d is the fewest edges on such a chain, or with ``longest`` the most; the
    longest form is only defined on loop-free edges.
    """
    best = F.max if longest else F.min
    pairs = edges.select("file", "src", "dst", F.lit(1).alias("d")).distinct().checkpoint()
    sig = _signature(pairs)
    for _ in range(MAX_ROUNDS):
        a, b = pairs.alias("a"), pairs.alias("b")
        joined = a.join(b, (F.col("a.file") == F.col("b.file")) & (F.col("a.dst") == F.col("b.src"))).select(
            F.col("a.file").alias("file"),
            F.col("a.src").alias("src"),
            F.col("b.dst").alias("dst"),
            (F.col("a.d") + F.col("b.d")).alias("d"),
        )
        pairs = pairs.unionByName(joined).groupBy("file", "src", "dst").agg(best("d").alias("d")).checkpoint()
        new_sig = _signature(pairs)
        if new_sig == sig:
            return pairs
        sig = new_sig
    raise RuntimeError(f"prerequisite chains did not settle within {MAX_ROUNDS} doubling rounds")


def prerequisite_closure(tech_lines: DataFrame) -> DataFrame:
    """Every direct and indirect prerequisite of every research, with the shortest chain length."""
    return path_lengths(prerequisite_edges(tech_lines)).select(
        "file", F.col("src").alias("research"), F.col("dst").alias("prerequisite"), F.col("d").cast("int").alias("depth")
    )


def _on_loop(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("src") == F.col("dst")).select("file", F.col("src").alias("name"))


def prerequisite_cycles(tech_lines: DataFrame) -> DataFrame:
    """Researches that reach themselves, with the size of their strongly connected set."""
    pairs = path_lengths(prerequisite_edges(tech_lines))
    a, b = pairs.alias("a"), pairs.alias("b")
    mutual = a.join(
        b,
        (F.col("a.file") == F.col("b.file")) & (F.col("a.src") == F.col("b.dst")) & (F.col("a.dst") == F.col("b.src")),
    )
    return mutual.groupBy(F.col("a.file").alias("file"), F.col("a.src").alias("research")).agg(
        F.count(F.lit(1)).alias("loop_size")
    )


def research_depth(tech_lines: DataFrame) -> DataFrame:
    """Tier of every name of a dump: longest chain beneath it (null near a loop) and names it needs."""
    entries = tech_facts(tech_lines)
    edges = prerequisite_edges(tech_lines)
    names = (
        entries.select("file", F.col("data_name").alias("name"))
        .unionByName(edges.select("file", F.col("dst").alias("name")))
        .distinct()
    )
    pairs = path_lengths(edges)
    loops = _on_loop(pairs)
    near_loop = (
        pairs.join(loops, (pairs["file"] == loops["file"]) & (pairs["dst"] == loops["name"]), "left_semi")
        .select("file", F.col("src").alias("name"))
        .unionByName(loops)
        .distinct()
    )
    needed = pairs.groupBy("file", F.col("src").alias("name")).agg(F.count(F.lit(1)).alias("needed"))
    dag_edges = edges.join(near_loop.withColumnRenamed("name", "src"), ["file", "src"], "left_anti")
    longest = (
        path_lengths(dag_edges, longest=True)
        .groupBy("file", F.col("src").alias("name"))
        .agg(F.max("d").alias("longest"))
    )
    flagged = near_loop.withColumn("near_loop", F.lit(True))
    return (
        names.join(needed, ["file", "name"], "left")
        .join(longest, ["file", "name"], "left")
        .join(flagged, ["file", "name"], "left")
        .select(
            "file",
            F.col("name").alias("research"),
            F.when(F.col("near_loop").isNull(), F.coalesce(F.col("longest"), F.lit(0))).cast("int").alias("depth"),
            F.coalesce(F.col("needed"), F.lit(0)).cast("long").alias("needed"),
        )
    )


def cumulative_unlocks(tech_lines: DataFrame) -> DataFrame:
    """Grants of each research together with those of everything it requires."""
    entries = tech_facts(tech_lines)
    researches = entries.select("file", F.col("data_name").alias("research")).distinct()
    pairs = path_lengths(prerequisite_edges(tech_lines))
    reach = researches.select("file", "research", F.col("research").alias("via")).unionByName(
        pairs.select("file", F.col("src").alias("research"), F.col("dst").alias("via")).join(
            researches, ["file", "research"], "left_semi"
        )
    )
    grants = entries.filter(F.col("data_type") == "UNLOCKED").select(
        "file",
        F.col("data_name").alias("via"),
        F.col("data_subtype").alias("unlock_subtype"),
        F.col("value").alias("unlocked"),
    )
    return reach.join(grants, ["file", "via"], "inner").select("file", "research", "unlock_subtype", "unlocked").distinct()


# Reference SQL (DuckDB, over a table named tech_lines): every walk up to the
# number of names of its file, by a recursive query, instead of path doubling.

_EDGES_SQL = f"""(SELECT DISTINCT file, data_name AS src, value AS dst FROM ({TECH_FACTS_SQL})
  WHERE data_type = 'RESEARCH' AND data_subtype = 'PREREQUISITE')"""

_WALKS_SQL = f"""
WITH RECURSIVE e AS {_EDGES_SQL},
k AS (SELECT file, COUNT(*) AS n FROM (SELECT file, src AS x FROM e UNION SELECT file, dst FROM e) GROUP BY file),
walk(file, src, dst, d) AS (
  SELECT file, src, dst, 1 FROM e
  UNION
  SELECT w.file, w.src, e.dst, w.d + 1 FROM walk w
  JOIN e ON e.file = w.file AND e.src = w.dst JOIN k ON k.file = w.file WHERE w.d < k.n)
SELECT * FROM walk
"""

PREREQUISITE_CLOSURE_SQL = f"""
SELECT file, src AS research, dst AS prerequisite, CAST(MIN(d) AS INTEGER) AS depth FROM ({_WALKS_SQL}) GROUP BY file, src, dst
"""

PREREQUISITE_CYCLES_SQL = f"""
WITH c AS (SELECT DISTINCT file, src, dst FROM ({_WALKS_SQL}))
SELECT a.file, a.src AS research, COUNT(*) AS loop_size
FROM c a JOIN c b ON a.file = b.file AND a.src = b.dst AND a.dst = b.src
GROUP BY a.file, a.src
"""

RESEARCH_DEPTH_SQL = f"""
WITH w AS ({_WALKS_SQL}),
c AS (SELECT DISTINCT file, src, dst FROM w),
loops AS (SELECT file, src AS name FROM c WHERE src = dst),
near AS (SELECT DISTINCT c.file, c.src AS name FROM c JOIN loops l ON l.file = c.file AND l.name = c.dst
         UNION SELECT file, name FROM loops),
names AS (SELECT DISTINCT file, data_name AS name FROM ({TECH_FACTS_SQL})
          UNION SELECT file, dst FROM {_EDGES_SQL}),
needed AS (SELECT file, src AS name, COUNT(*) AS needed FROM c GROUP BY file, src),
longest AS (SELECT file, src AS name, MAX(d) AS longest FROM w GROUP BY file, src)
SELECT n.file, n.name AS research,
       CASE WHEN near.name IS NULL THEN CAST(COALESCE(longest.longest, 0) AS INTEGER) END AS depth,
       COALESCE(needed.needed, 0) AS needed
FROM names n
LEFT JOIN near ON near.file = n.file AND near.name = n.name
LEFT JOIN needed ON needed.file = n.file AND needed.name = n.name
LEFT JOIN longest ON longest.file = n.file AND longest.name = n.name
"""

CUMULATIVE_UNLOCKS_SQL = f"""
WITH t AS ({TECH_FACTS_SQL}),
r AS (SELECT DISTINCT file, data_name AS research FROM t),
reach AS (SELECT file, research, research AS via FROM r
          UNION SELECT DISTINCT w.file, w.src, w.dst FROM ({_WALKS_SQL}) w JOIN r ON r.file = w.file AND r.research = w.src)
SELECT DISTINCT reach.file, reach.research, t.data_subtype AS unlock_subtype, t.value AS unlocked
FROM reach JOIN t ON t.file = reach.file AND t.data_name = reach.via WHERE t.data_type = 'UNLOCKED'
"""
