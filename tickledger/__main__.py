"""Command line: load one run of a game from a history log and a tech dump.

    python -m tickledger LOG_FILE TECH_FILE GAME_NAME --table FACTS --rejects REJECTS [--skip-rejects] [--vocabulary JSON]

Paths may be any file system Spark reads. The fact table is appended to,
partitioned by game and load; rejected input goes to the rejects table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickledger.functions.vocabulary import DEFAULT_VOCABULARY, read_vocabulary
from tickledger.plans.ingest import SKIP, STRICT, IngestError, load_text_run


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="tickledger", description=__doc__.splitlines()[0])
    ap.add_argument("log_file")
    ap.add_argument("tech_file")
    ap.add_argument("game_name")
    ap.add_argument("--table", required=True, help="fact table folder")
    ap.add_argument("--rejects", required=True, help="rejected input folder")
    ap.add_argument("--date", help="load time 'YYYY-MM-DD HH:MM:SS' (default: now, UTC)")
    ap.add_argument("--skip-rejects", action="store_true", help="load the rest when some input is rejected")
    ap.add_argument("--vocabulary", help="JSON file of section types and markers to read besides the built-in ones")
    args = ap.parse_args(argv)
    vocab = read_vocabulary(args.vocabulary) if args.vocabulary else DEFAULT_VOCABULARY
    spark = SparkSession.builder.appName("tickledger-load").getOrCreate()
    try:
        failed = load_text_run(
            spark, args.log_file, args.tech_file, args.game_name, args.table, args.rejects, args.date,
            SKIP if args.skip_rejects else STRICT, vocab,
        ).collect()
    except IngestError as exc:
        print(f"not loaded: {exc}", file=sys.stderr)
        return 1
    for row in failed:
        print(f"not loaded: request {row['request_id']}: {row['skip_reason']}", file=sys.stderr)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
