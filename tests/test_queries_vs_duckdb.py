"""Each job against an independent DuckDB statement of the same query."""

from __future__ import annotations

import pytest

from scorebook.operators import duckdb_sql as Q
from scorebook.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "innings_scorecard": Q.INNINGS_SCORECARD_SQL,
    "season_summary": Q.SEASON_SUMMARY_SQL,
    "points_table": Q.POINTS_TABLE_SQL,
    "team_season_record": Q.TEAM_SEASON_RECORD_SQL,
    "head_to_head": Q.HEAD_TO_HEAD_SQL,
    "toss_impact": Q.TOSS_IMPACT_SQL,
    "match_results": Q.MATCH_RESULTS_SQL,
    "delivery_people": Q.DELIVERY_PEOPLE_SQL,
    "batting_order": Q.BATTING_ORDER_SQL,
    "delivery_numbering": Q.DELIVERY_NUMBERING_SQL,
    "batter_vs_bowler": Q.BATTER_VS_BOWLER_SQL,
    "batter_milestones": Q.BATTER_MILESTONES_SQL,
    "bowler_figures": Q.BOWLER_FIGURES_SQL,
    "batter_career": Q.BATTER_CAREER_SQL,
    "fall_of_wickets": Q.FALL_OF_WICKETS_SQL,
    "partnerships": Q.PARTNERSHIPS_SQL,
    "over_phase_rates": Q.OVER_PHASE_RATES_SQL,
    "player_of_match_counts": Q.PLAYER_OF_MATCH_COUNTS_SQL,
    "fielder_dismissals": Q.FIELDER_DISMISSALS_SQL,
    "umpire_appearances": Q.UMPIRE_APPEARANCES_SQL,
    "dismissal_kind_summary": Q.DISMISSAL_KIND_SUMMARY_SQL,
    "extras_conceded": Q.EXTRAS_CONCEDED_SQL,
    "score_consistency_check": Q.SCORE_CONSISTENCY_CHECK_SQL,
    "late_arrivals": Q.LATE_ARRIVALS_SQL,
    "lookup_check": Q.LOOKUP_CHECK_SQL,
    "match_enrichment": Q.MATCH_ENRICHMENT_SQL,
    "top_innings_totals": Q.TOP_INNINGS_TOTALS_SQL,
    "top_scorers_per_season": Q.TOP_SCORERS_PER_SEASON_SQL,
    "rolling_batter_form": Q.ROLLING_BATTER_FORM_SQL,
    "unregistered_people": Q.UNREGISTERED_PEOPLE_SQL,
    "player_identity_conflicts": Q.PLAYER_IDENTITY_CONFLICTS_SQL,
    "batting_position_runs": Q.BATTING_POSITION_RUNS_SQL,
    "venue_summary": Q.VENUE_SUMMARY_SQL,
    "unmapped_lookups": Q.UNMAPPED_LOOKUPS_SQL,
    "league_mismatch_audit": Q.LEAGUE_MISMATCH_AUDIT_SQL,
    "archive_scan": Q.ARCHIVE_SCAN_SQL,
    "winning_streaks": Q.WINNING_STREAKS_SQL,
    "malformed_quarantine": Q.MALFORMED_QUARANTINE_SQL,
    "incremental_landing": Q.INCREMENTAL_LANDING_SQL,
    "dim_batter": Q.DIM_BATTER_SQL,
    "dim_bowler": Q.DIM_BOWLER_SQL,
    "dim_non_striker": Q.DIM_NON_STRIKER_SQL,
    "dim_player_out": Q.DIM_PLAYER_OUT_SQL,
    "dim_fielder": Q.DIM_FIELDER_SQL,
    "dim_batting_team": Q.DIM_BATTING_TEAM_SQL,
    "dim_bowling_team": Q.DIM_BOWLING_TEAM_SQL,
    "dim_innings": Q.DIM_INNINGS_SQL,
    "dim_wicket_type": Q.DIM_WICKET_TYPE_SQL,
    "dim_batting_order": Q.DIM_BATTING_ORDER_SQL,
    "dim_date": Q.DIM_DATE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])
