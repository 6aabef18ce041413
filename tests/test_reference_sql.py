"""Each job against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql
from tickledger.operators import flows, loads, parse, quality, research, series, techgraph, views
from tickledger.plans import balances, ingest, jobs, pruning, publish

CASES = {
    "last_update": (jobs.last_update, views.LAST_UPDATE_SQL),
    "last_data": (jobs.last_data, views.LAST_DATA_SQL),
    "forces": (jobs.forces, views.FORCES_SQL),
    "completed_researches": (jobs.completed_researches, views.COMPLETED_RESEARCHES_SQL),
    "researches_prerequisites": (jobs.researches_prerequisites, views.RESEARCHES_PREREQUISITES_SQL),
    "unlocked_items": (jobs.unlocked_items, views.UNLOCKED_ITEMS_SQL),
    "unlocked_fluids": (jobs.unlocked_fluids, views.UNLOCKED_FLUIDS_SQL),
    "unlocked_recipes": (jobs.unlocked_recipes, views.UNLOCKED_RECIPES_SQL),
    "unlocked_gifts": (jobs.unlocked_gifts, views.UNLOCKED_GIFTS_SQL),
    "unlocked_turret_attack": (jobs.unlocked_turret_attack, views.UNLOCKED_TURRET_ATTACK_SQL),
    "unlocked_gun_speed": (jobs.unlocked_gun_speed, views.UNLOCKED_GUN_SPEED_SQL),
    "unlocked_others": (jobs.unlocked_others, views.UNLOCKED_OTHERS_SQL),
    "unlocked_all": (jobs.unlocked_all, views.UNLOCKED_ALL_SQL),
    "solid_balance": (jobs.solid_balance, views.SOLID_BALANCE_SQL),
    "fluid_balance": (jobs.fluid_balance, views.FLUID_BALANCE_SQL),
    "kills_balance": (jobs.kills_balance, views.KILLS_BALANCE_SQL),
    "build_balance": (jobs.build_balance, views.BUILD_BALANCE_SQL),
    "all_flow_balances": (jobs.all_flow_balances, views.ALL_FLOW_BALANCES_SQL),
    "latest_flow_balances": (jobs.latest_flow_balances, views.LATEST_FLOW_BALANCES_SQL),
    "net_flow_by_tick": (jobs.net_flow_by_tick, flows.NET_FLOW_BY_TICK_SQL),
    "running_net_flow": (jobs.running_net_flow, flows.RUNNING_NET_FLOW_SQL),
    "unmatched_flow_facts": (jobs.unmatched_flow_facts, flows.UNMATCHED_FLOW_FACTS_SQL),
    "item_totals_per_load": (jobs.item_totals_per_load, flows.ITEM_TOTALS_PER_LOAD_SQL),
    "top_output_items": (jobs.top_output_items, flows.TOP_OUTPUT_ITEMS_SQL),
    "cross_game_item_stats": (jobs.cross_game_item_stats, flows.CROSS_GAME_ITEM_STATS_SQL),
    "non_numeric_flow_values": (jobs.non_numeric_flow_values, flows.NON_NUMERIC_FLOW_VALUES_SQL),
    "flow_by_game_hour": (jobs.flow_by_game_hour, flows.FLOW_BY_GAME_HOUR_SQL),
    "evolution_by_tick": (jobs.evolution_by_tick, flows.EVOLUTION_BY_TICK_SQL),
    "first_seen_items": (jobs.first_seen_items, flows.FIRST_SEEN_ITEMS_SQL),
    "section_rollup": (jobs.section_rollup, loads.SECTION_ROLLUP_SQL),
    "load_history": (jobs.load_history, loads.LOAD_HISTORY_SQL),
    "load_fact_diff": (jobs.load_fact_diff, loads.LOAD_FACT_DIFF_SQL),
    "distinct_facts_across_loads": (jobs.distinct_facts_across_loads, loads.DISTINCT_FACTS_ACROSS_LOADS_SQL),
    "force_activity": (jobs.force_activity, loads.FORCE_ACTIVITY_SQL),
    "force_time_series": (jobs.force_time_series, series.FORCE_TIME_SERIES_SQL),
    "research_timeline": (jobs.research_timeline, research.RESEARCH_TIMELINE_SQL),
    "unlocked_by_completed": (jobs.unlocked_by_completed, research.UNLOCKED_BY_COMPLETED_SQL),
    "unlock_sources": (jobs.unlock_sources, research.UNLOCK_SOURCES_SQL),
    "unlock_counts": (jobs.unlock_counts, research.UNLOCK_COUNTS_SQL),
    "research_roots": (jobs.research_roots, research.RESEARCH_ROOTS_SQL),
    "missing_prerequisites": (jobs.missing_prerequisites, research.MISSING_PREREQUISITES_SQL),
    "bonus_values": (jobs.bonus_values, research.BONUS_VALUES_SQL),
    "game_clock": (jobs.game_clock, parse.GAME_CLOCK_SQL),
    "log_records": (jobs.log_records, parse.LOG_RECORDS_SQL),
    "migrate_legacy_sections": (jobs.migrate_legacy_sections, parse.MIGRATE_LEGACY_SECTIONS_SQL),
    "tag_sections": (jobs.tag_sections, parse.TAG_SECTIONS_SQL),
    "log_facts": (jobs.log_facts, parse.LOG_FACTS_SQL),
    "tech_facts": (jobs.tech_facts, parse.TECH_FACTS_SQL),
    "rejected_records": (jobs.rejected_records, parse.REJECTED_RECORDS_SQL),
    "scan_history_log": (jobs.scan_history_log, quality.SCAN_HISTORY_LOG_SQL),
    "scan_tech_tree": (jobs.scan_tech_tree, quality.SCAN_TECH_TREE_SQL),
    "reject_summary": (jobs.reject_summary, quality.REJECT_SUMMARY_SQL),
    "load_quality_report": (jobs.load_quality_report, quality.LOAD_QUALITY_REPORT_SQL),
    "clock_resets": (jobs.clock_resets, quality.CLOCK_RESETS_SQL),
    "clock_gaps": (jobs.clock_gaps, quality.CLOCK_GAPS_SQL),
    "duplicate_deliveries": (jobs.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
    "late_arrivals": (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "validate_load_requests": (jobs.validate_load_requests, ingest.VALIDATE_LOAD_REQUESTS_SQL),
    "ingest_run": (jobs.ingest_run, ingest.INGEST_RUN_SQL),
    "ingest_requests": (jobs.ingest_requests, ingest.INGEST_REQUESTS_SQL),
    "resume_ingest": (jobs.resume_ingest, ingest.RESUME_INGEST_SQL),
    "append_facts": (jobs.append_facts, ingest.APPEND_FACTS_SQL),
    "merge_latest_snapshot": (jobs.merge_latest_snapshot, ingest.MERGE_LATEST_SNAPSHOT_SQL),
    "stamp_tech_facts": (jobs.stamp_tech_facts, ingest.STAMP_TECH_FACTS_SQL),
    "rejects_by_load": (jobs.rejects_by_load, ingest.REJECTS_BY_LOAD_SQL),
    "publish_views": (jobs.publish_views, publish.VIEW_ROW_COUNTS_SQL),
    "prerequisite_closure": (jobs.prerequisite_closure, techgraph.PREREQUISITE_CLOSURE_SQL),
    "prerequisite_cycles": (jobs.prerequisite_cycles, techgraph.PREREQUISITE_CYCLES_SQL),
    "research_depth": (jobs.research_depth, techgraph.RESEARCH_DEPTH_SQL),
    "cumulative_unlocks": (jobs.cumulative_unlocks, techgraph.CUMULATIVE_UNLOCKS_SQL),
    "load_text_run": (jobs.load_text_run, ingest.LOAD_TEXT_RUN_SQL),
    "concurrent_ingest": (jobs.concurrent_ingest, ingest.CONCURRENT_INGEST_SQL),
    "ingest_with_figures": (jobs.ingest_with_figures, ingest.INGEST_WITH_FIGURES_SQL),
    "load_failures": (jobs.load_failures, ingest.LOAD_FAILURES_SQL),
    "snapshot_refresh": (jobs.snapshot_refresh, ingest.SNAPSHOT_REFRESH_SQL),
    "balance_refresh": (jobs.balance_refresh, balances.BALANCE_REFRESH_SQL),
    "prune_superseded_loads": (jobs.prune_superseded_loads, pruning.PRUNE_SUPERSEDED_LOADS_SQL),
    "reload_tagged_facts": (jobs.reload_tagged_facts, quality.RELOAD_TAGGED_FACTS_SQL),
    "research_plan": (jobs.research_plan, research.RESEARCH_PLAN_SQL),
    "research_impact": (jobs.research_impact, research.RESEARCH_IMPACT_SQL),
    "shortage_periods": (jobs.shortage_periods, flows.SHORTAGE_PERIODS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same(rows_of_spark(job(spark, tables)), rows_of_sql(duck(tables), sql), name)
