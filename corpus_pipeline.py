"""Prepare documents for training: drop toxic and poor ones, near copies and benchmark copies, then mix.

Each stage takes the documents that the one before has kept and returns them with
the same columns. A stage's result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickledger.llm.contamination import drop_contaminated
from tickledger.llm.mixing import mix_documents
from tickledger.llm.quality import drop_poor
from tickledger.llm.shingles import drop_near_copies
from tickledger.llm.toxicity import drop_toxic
from tickledger.session import scratch_dir

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_contaminated),
    ("mixing", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; stages are stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
