"""One job per report, each reading the tables it needs from one folder.

A job takes a SparkSession and the folder holding ``load_requests``,
``log_lines``, ``tech_lines`` and ``fact_archive`` (one Parquet dataset
each) and returns a DataFrame. Most are lazy; loading, publishing, streaming and
tech-graph jobs write or checkpoint before they return. These are the entry
points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.functions.vocabulary import DEFAULT_VOCABULARY, FIGURES_VOCABULARY, Vocabulary
from tickledger.operators import flows, loads, parse, quality, research, series, sketches, techgraph, views
from tickledger.plans import balances, ingest, pruning, publish
from tickledger.sources import store, textfiles
from tickledger.session import broadcast_if_small, scratch_dir
from tickledger.streaming import log_stream
from tickledger.sources.tables import read_table


def _facts(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "fact_archive")


def _logs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "log_lines")


def _techs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "tech_lines")


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "load_requests")


# Views of the fact table.


def last_update(spark: SparkSession, d: str) -> DataFrame:
    return views.last_update(_facts(spark, d)).select("game_name", "date")


def last_data(spark: SparkSession, d: str) -> DataFrame:
    return views.last_data(_facts(spark, d))


def forces(spark: SparkSession, d: str) -> DataFrame:
    return views.forces(_facts(spark, d))


def completed_researches(spark: SparkSession, d: str) -> DataFrame:
    return views.completed_researches(_facts(spark, d))


def researches_prerequisites(spark: SparkSession, d: str) -> DataFrame:
    return views.researches_prerequisites(_facts(spark, d))


def unlocked_all(spark: SparkSession, d: str) -> DataFrame:
    return views.unlocked_all(_facts(spark, d))


def unlocked_items(spark: SparkSession, d: str) -> DataFrame:
    return views.unlocked_items(_facts(spark, d))


def unlocked_fluids(spark: SparkSession, d: str) -> DataFrame:
    return views.unlocked_fluids(_facts(spark, d))


def unlocked_recipes(spark: SparkSession, d: str) -> DataFrame:
    return views.unlocked_recipes(_facts(spark, d))


def unlocked_turret_attack(spark: SparkSession, d: str) -> DataFrame:
    return views.unlocked_turret_attack(_facts(spark, d))


def unlocked_gun_speed(spark: SparkSession, d: str) -> DataFrame:
    return views.unlocked_gun_speed(_facts(spark, d))


def unlocked_others(spark: SparkSession, d: str) -> DataFrame:
    return views.unlocked_others(_facts(spark, d))


def unlocked_gifts(spark: SparkSession, d: str) -> DataFrame:
    return views.unlocked_gifts(_facts(spark, d))


def solid_balance(spark: SparkSession, d: str) -> DataFrame:
    return views.solid_balance(_facts(spark, d))


def fluid_balance(spark: SparkSession, d: str) -> DataFrame:
    return views.fluid_balance(_facts(spark, d))


def kills_balance(spark: SparkSession, d: str) -> DataFrame:
    return views.kills_balance(_facts(spark, d))


def build_balance(spark: SparkSession, d: str) -> DataFrame:
    return views.build_balance(_facts(spark, d))


def all_flow_balances(spark: SparkSession, d: str) -> DataFrame:
    return views.all_flow_balances(_facts(spark, d))


def latest_flow_balances(spark: SparkSession, d: str) -> DataFrame:
    return views.latest_flow_balances(_facts(spark, d))


# Flow reports.


def net_flow_by_tick(spark: SparkSession, d: str) -> DataFrame:
    return flows.net_flow_by_tick(_facts(spark, d))


def running_net_flow(spark: SparkSession, d: str) -> DataFrame:
    return flows.running_net_flow(_facts(spark, d))


def shortage_periods(spark: SparkSession, d: str) -> DataFrame:
    return flows.shortage_periods(_facts(spark, d))


def unmatched_flow_facts(spark: SparkSession, d: str) -> DataFrame:
    return flows.unmatched_flow_facts(_facts(spark, d))


def item_totals_per_load(spark: SparkSession, d: str) -> DataFrame:
    return flows.item_totals_per_load(_facts(spark, d))


def top_output_items(spark: SparkSession, d: str) -> DataFrame:
    return flows.top_output_items(_facts(spark, d))


def cross_game_item_stats(spark: SparkSession, d: str) -> DataFrame:
    return flows.cross_game_item_stats(_facts(spark, d))


def non_numeric_flow_values(spark: SparkSession, d: str) -> DataFrame:
    return flows.non_numeric_flow_values(_facts(spark, d))


def flow_by_game_hour(spark: SparkSession, d: str) -> DataFrame:
    return flows.flow_by_game_hour(_facts(spark, d))


def evolution_by_tick(spark: SparkSession, d: str) -> DataFrame:
    return flows.evolution_by_tick(_facts(spark, d))


def first_seen_items(spark: SparkSession, d: str) -> DataFrame:
    return flows.first_seen_items(_facts(spark, d))


# Load reports.


def section_rollup(spark: SparkSession, d: str) -> DataFrame:
    return loads.section_rollup(_facts(spark, d))


def load_history(spark: SparkSession, d: str) -> DataFrame:
    return loads.load_history(_facts(spark, d))


def load_fact_diff(spark: SparkSession, d: str) -> DataFrame:
    return loads.load_fact_diff(_facts(spark, d))


def distinct_facts_across_loads(spark: SparkSession, d: str) -> DataFrame:
    return loads.distinct_facts_across_loads(_facts(spark, d))


def force_activity(spark: SparkSession, d: str) -> DataFrame:
    return loads.force_activity(_facts(spark, d))


def force_time_series(spark: SparkSession, d: str) -> DataFrame:
    return series.force_time_series(_facts(spark, d))


# Research reports.


def research_timeline(spark: SparkSession, d: str) -> DataFrame:
    return research.research_timeline(_facts(spark, d))


def unlocked_by_completed(spark: SparkSession, d: str) -> DataFrame:
    return research.unlocked_by_completed(_facts(spark, d))


def unlock_sources(spark: SparkSession, d: str) -> DataFrame:
    return research.unlock_sources(_facts(spark, d))


def unlock_counts(spark: SparkSession, d: str) -> DataFrame:
    return research.unlock_counts(_facts(spark, d))


def research_plan(spark: SparkSession, d: str) -> DataFrame:
    return research.research_plan(_facts(spark, d))


def research_impact(spark: SparkSession, d: str) -> DataFrame:
    return research.research_impact(_facts(spark, d))


def research_roots(spark: SparkSession, d: str) -> DataFrame:
    return research.research_roots(_facts(spark, d))


def missing_prerequisites(spark: SparkSession, d: str) -> DataFrame:
    return research.missing_prerequisites(_facts(spark, d))


def bonus_values(spark: SparkSession, d: str) -> DataFrame:
    return research.bonus_values(_facts(spark, d))


# Tech graphs.


def prerequisite_closure(spark: SparkSession, d: str) -> DataFrame:
    return techgraph.prerequisite_closure(_techs(spark, d))


def research_depth(spark: SparkSession, d: str) -> DataFrame:
    return techgraph.research_depth(_techs(spark, d))


def prerequisite_cycles(spark: SparkSession, d: str) -> DataFrame:
    return techgraph.prerequisite_cycles(_techs(spark, d))


def cumulative_unlocks(spark: SparkSession, d: str) -> DataFrame:
    return techgraph.cumulative_unlocks(_techs(spark, d))


# Parsing.


def scan_history_log(spark: SparkSession, d: str) -> DataFrame:
    return quality.scan_lines(_logs(spark, d))


def scan_tech_tree(spark: SparkSession, d: str) -> DataFrame:
    return quality.scan_lines(_techs(spark, d))


def log_records(spark: SparkSession, d: str) -> DataFrame:
    return parse.log_records(_logs(spark, d))


def game_clock(spark: SparkSession, d: str) -> DataFrame:
    return parse.game_clock(_logs(spark, d))


def migrate_legacy_sections(spark: SparkSession, d: str) -> DataFrame:
    return parse.migrate_legacy_sections(_logs(spark, d), _techs(spark, d))


def tag_sections(spark: SparkSession, d: str) -> DataFrame:
    return parse.tag_sections(_logs(spark, d), _techs(spark, d))


def log_facts(spark: SparkSession, d: str) -> DataFrame:
    return parse.log_facts(_logs(spark, d))


def tech_facts(spark: SparkSession, d: str) -> DataFrame:
    return parse.tech_facts(_techs(spark, d))


def rejected_records(spark: SparkSession, d: str) -> DataFrame:
    return parse.rejected_records(_logs(spark, d), _techs(spark, d))


def stamp_tech_facts(spark: SparkSession, d: str) -> DataFrame:
    """Tech entries of every request stamped with its log's last valid line."""
    reqs = ingest.with_load_date(_requests(spark, d))
    stamps = parse.last_valid_records(_logs(spark, d)).withColumnRenamed("file", "log_file")
    entries = parse.tech_facts(_techs(spark, d)).withColumnRenamed("file", "tech_file")
    stamped = broadcast_if_small(reqs.join(stamps, "log_file"))
    return stamped.join(entries, "tech_file").select(
        "request_id", "date", "game_name", "force", "ig_date", "ig_tick", "data_type", "data_subtype", "data_name", "value"
    )


# Data quality.


def reject_summary(spark: SparkSession, d: str) -> DataFrame:
    return quality.reject_summary(_logs(spark, d), _techs(spark, d))


def load_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.load_quality_report(_requests(spark, d), _logs(spark, d), _techs(spark, d))


def clock_resets(spark: SparkSession, d: str) -> DataFrame:
    return quality.clock_resets(_logs(spark, d))


def reload_tagged_facts(spark: SparkSession, d: str) -> DataFrame:
    return quality.reload_tagged_facts(_logs(spark, d))


def clock_gaps(spark: SparkSession, d: str) -> DataFrame:
    return quality.clock_gaps(_logs(spark, d))


def duplicate_deliveries(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_deliveries(_logs(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return quality.late_arrivals(_logs(spark, d))


# Loading.


def validate_load_requests(spark: SparkSession, d: str) -> DataFrame:
    return ingest.validate_load_requests(_requests(spark, d), _logs(spark, d), _techs(spark, d))


def rejects_by_load(spark: SparkSession, d: str) -> DataFrame:
    return ingest.rejects_by_load(_requests(spark, d), _logs(spark, d), _techs(spark, d))


# Each loading job writes to a fresh table under the session's checkpoint folder
# and returns what that table then holds.


def _load(spark: SparkSession, requests: DataFrame, d: str, vocab: Vocabulary = DEFAULT_VOCABULARY) -> str:
    """Load requests, rejects skipped, into a new fact table; returns its path."""
    root = scratch_dir(spark, "load")
    ingest.load_into(requests, _logs(spark, d), _techs(spark, d), f"{root}/facts", f"{root}/rejects", ingest.SKIP, vocab)
    return f"{root}/facts"


def ingest_requests(spark: SparkSession, d: str, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Facts of every loadable request, as stored."""
    return store.read_facts(spark, _load(spark, _requests(spark, d), d, vocab))


def ingest_with_figures(spark: SparkSession, d: str) -> DataFrame:
    """The same with a vocabulary that also reads rocket, launch and evolution figures."""
    return ingest_requests(spark, d, FIGURES_VOCABULARY)


def ingest_run(spark: SparkSession, d: str, request_id: int | None = None, on_error: str = ingest.SKIP) -> DataFrame:
    """One request's facts, as stored; without request_id, the lowest-numbered request that can load.

    Raises IngestError if the run fails. With on_error='fail' any reject but a payload without subtype fails it.
    """
    reqs = _requests(spark, d)
    if request_id is None:
        ok = ingest.validate_load_requests(reqs, _logs(spark, d), _techs(spark, d)).filter(F.col("status") == "ok")
        request_id = ok.agg(F.min("request_id")).first()[0]
        if request_id is None:
            raise ingest.IngestError("no load request can be loaded")
    root = scratch_dir(spark, "load")
    ingest.ingest_run(reqs, _logs(spark, d), _techs(spark, d), request_id, f"{root}/facts", f"{root}/rejects", on_error)
    return store.read_facts(spark, f"{root}/facts")


def load_failures(spark: SparkSession, d: str) -> DataFrame:
    """Every request with a fault, with the first one and its place."""
    return ingest.load_failures(_requests(spark, d), _logs(spark, d), _techs(spark, d))


def load_text_run(spark: SparkSession, d: str) -> DataFrame:
    """Put the text files on storage as they are, load every run from there, and return the facts stored."""
    root = scratch_dir(spark, "texts")
    textfiles.write_tree(read_table(spark, d, "text_files"), f"{root}/files").count()
    runs = read_table(spark, d, "text_runs").toDF("request_id", "game_name", "requested_at", "log_file", "tech_file")
    ingest.load_text_runs(runs, f"{root}/files", f"{root}/facts", f"{root}/rejects", ingest.SKIP)
    return store.read_facts(spark, f"{root}/facts")


def concurrent_ingest(spark: SparkSession, d: str) -> DataFrame:
    """The fact table after two loaders at once have added what the archived facts lack."""
    root = scratch_dir(spark, "loaders")
    store.append_facts(_facts(spark, d), f"{root}/facts")
    ingest.resume_at_once(_requests(spark, d), _logs(spark, d), _techs(spark, d), f"{root}/facts", f"{root}/rejects")
    return store.read_facts(spark, f"{root}/facts")


def prune_superseded_loads(spark: SparkSession, d: str) -> DataFrame:
    """The fact table without the loads that a later load of the same game repeats in full, as stored."""
    root = scratch_dir(spark, "pruned")
    pruning.prune_into(_facts(spark, d), f"{root}/facts", f"{root}/removed")
    return store.read_facts(spark, f"{root}/facts")


def balance_refresh(spark: SparkSession, d: str) -> DataFrame:
    """The stored balances after the newly requested loads; added marks the rows that they brought."""
    facts, table = _facts(spark, d), f"{scratch_dir(spark, 'balances')}/balances"
    balances.refresh_balances(store.empty_facts(spark), facts, table)
    first = [r.run for r in store.committed_runs(spark, table).select("run").distinct().collect()]
    balances.refresh_balances(facts, ingest_requests(spark, d), table)
    return balances.read_balances(spark, table).withColumn("added", ~F.col("run").isin(first)).drop("run")


def snapshot_refresh(spark: SparkSession, d: str) -> DataFrame:
    """The latest-load snapshot after the newly requested loads, and what they changed for each game."""
    table = f"{scratch_dir(spark, 'snapshot')}/facts"
    ingest.refresh_snapshot(spark, _facts(spark, d), table)
    return ingest.refresh_and_compare(spark, ingest_requests(spark, d), table)


def resume_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Facts of the loads that the fact table does not hold yet, as stored."""
    root = scratch_dir(spark, "resume")
    ingest.resume_into(spark, _requests(spark, d), _logs(spark, d), _techs(spark, d), f"{root}/facts", f"{root}/rejects", _facts(spark, d))
    return store.read_facts(spark, f"{root}/facts")


def append_facts(spark: SparkSession, d: str) -> DataFrame:
    """The fact table after every loadable request is appended to the archived rows."""
    table = _load(spark, _requests(spark, d), d)
    store.append_facts(_facts(spark, d), table)
    return store.read_facts(spark, table)


def merge_latest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """The snapshot table: per game, its latest load among the archive and the newly loaded requests."""
    new = store.read_facts(spark, _load(spark, _requests(spark, d), d))
    table = f"{scratch_dir(spark, 'snapshot')}/facts"
    ingest.refresh_snapshot(spark, _facts(spark, d).unionByName(new), table)
    return store.read_snapshot(spark, table)


def publish_views(spark: SparkSession, d: str) -> DataFrame:
    """Publish the seventeen views of the fact table as tables and SQL views, and report their sizes."""
    return publish.publish_views(spark, _facts(spark, d), scratch_dir(spark, "views"))


def sql_over_views(spark: SparkSession, d: str) -> DataFrame:
    return publish.sql_over_views(spark, _facts(spark, d))


# Fleet-wide sketches.


def approx_distinct_items(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_items(_facts(spark, d))


def approx_value_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_value_quantiles(_facts(spark, d))


def approx_frequent_items(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_frequent_items(_facts(spark, d))


# Streaming: each job tails the log_lines table until it has read all of it
# (an available-now trigger), with its state and output in a fresh folder under
# the session's checkpoint folder, and returns the result as the sink holds it.


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = scratch_dir(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def _log_source(d: str) -> str:
    return f"{d.rstrip('/')}/log_lines.parquet"


def streaming_log_ingest(spark: SparkSession, d: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "log-ingest")
    log_stream.start_log_ingest(spark, _log_source(d), out, chk, once=True).awaitTermination()
    return log_stream.read_batches(spark, out, "facts", log_stream.FACTS_SCHEMA)


def streaming_flow_balance(spark: SparkSession, d: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "flow-balance")
    log_stream.start_flow_balance(spark, _log_source(d), out, chk, once=True).awaitTermination()
    return spark.read.parquet(out)


def streaming_reject_counts(spark: SparkSession, d: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "reject-counts")
    log_stream.start_reject_counts(spark, _log_source(d), out, chk, once=True).awaitTermination()
    return log_stream.reject_counts(spark, out)


def streaming_force_clock(spark: SparkSession, d: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "force-clock")
    log_stream.start_force_clock(spark, _log_source(d), out, chk, once=True).awaitTermination()
    return log_stream.force_clock(spark, out)


def streaming_arrival_counts(spark: SparkSession, d: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "arrival-counts")
    for q in log_stream.start_arrival_counts(spark, _log_source(d), out, chk, once=True):
        q.awaitTermination()
    return log_stream.arrival_counts(spark, out)
