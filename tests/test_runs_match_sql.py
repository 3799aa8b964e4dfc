"""Compare every built-in job that has an exact result with its DuckDB reference query."""

from collections.abc import Callable
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.actors import dimension, history, network
from tallyhouse.plans.actors import duckdb_sql as actors_sql
from tallyhouse.plans.arena import corrections, match_reports, profiles, rankings, star
from tallyhouse.plans.arena import duckdb_sql as arena_sql
from tallyhouse.plans.games import duckdb_sql as games_sql
from tallyhouse.plans.games import lines, players
from tallyhouse.plans.quality import checks
from tallyhouse.plans.quality import duckdb_sql as quality_sql
from tallyhouse.plans.sessions import duckdb_sql as sessions_sql
from tallyhouse.plans.sessions import messages, reports, visits
from tallyhouse.plans.web import (
    catch_up,
    cumulated,
    engagement,
    hits,
    identity,
    monthly,
)
from tallyhouse.plans.web import duckdb_sql as web_sql
from tallyhouse.streaming import actors as actor_streams
from tallyhouse.streaming import arena as arena_streams
from tallyhouse.streaming import duckdb_sql as streaming_sql
from tallyhouse.streaming import games as game_streams
from tallyhouse.streaming import messages as message_streams
from tallyhouse.streaming import sessions as session_streams
from tallyhouse.streaming import web as web_streams
from tests.compare import assert_matches_sql


@dataclass(frozen=True)
class SqlParityCase:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str
    ordered: bool = False
    adapts_to_scale: bool = False

    def check(self, spark: SparkSession, source: str) -> None:
        result = self.run(spark, source)
        if "actor_history_id" in result.columns:
            row_count, distinct_id_count = result.agg(
                F.count("*"), F.count_distinct("actor_history_id")
            ).first()
            assert distinct_id_count == row_count
        file_stat_columns = [
            name for name in result.columns if name.startswith(("files_", "bytes_"))
        ]
        ignored_columns = [
            "actor_history_id",
            "data_bytes",
            "is_smallest",
            *file_stat_columns,
        ]
        assert_matches_sql(
            result.drop(*ignored_columns), source, self.sql, self.ordered
        )


CASES = [
    SqlParityCase(
        dimension.actors_dimension_build,
        actors_sql.ACTOR_DIMENSION,
        adapts_to_scale=True,
    ),
    SqlParityCase(
        dimension.actors_cumulative_upsert,
        actors_sql.UPSERTED_ACTORS,
        adapts_to_scale=True,
    ),
    SqlParityCase(
        dimension.star_actor_films, actors_sql.STAR_FILMS, adapts_to_scale=True
    ),
    SqlParityCase(
        dimension.actors_yearly_snapshots,
        actors_sql.YEARLY_SNAPSHOTS,
        adapts_to_scale=True,
    ),
    SqlParityCase(dimension.actor_class_transitions, actors_sql.CLASS_TRANSITIONS),
    SqlParityCase(dimension.actors_films_json_export, actors_sql.EXPORTED_FILMS),
    SqlParityCase(history.actors_scd_initial_load, actors_sql.HISTORY_AFTER_2021),
    SqlParityCase(history.actors_scd_incremental, actors_sql.HISTORY_AFTER_2022),
    SqlParityCase(history.actors_scd_audit, actors_sql.HISTORY_AUDIT, ordered=True),
    SqlParityCase(history.actors_scd_backfill, actors_sql.FULL_HISTORY),
    SqlParityCase(history.actors_warehouse_refresh, actors_sql.REFRESHED_WAREHOUSE),
    SqlParityCase(history.actors_scd_restatement, actors_sql.RESTATED_HISTORY),
    SqlParityCase(
        history.credits_class_as_of,
        actors_sql.CREDITS_WITH_PRIOR_CLASS,
        adapts_to_scale=True,
    ),
    SqlParityCase(network.costar_rank, actors_sql.COSTAR_RANK, adapts_to_scale=True),
    SqlParityCase(
        network.costar_distance, actors_sql.COSTAR_DISTANCE, adapts_to_scale=True
    ),
    SqlParityCase(
        lines.game_details_dedupe_day,
        games_sql.ONE_DAY_DEDUPLICATED,
        adapts_to_scale=True,
    ),
    SqlParityCase(lines.game_details_dedupe_all, games_sql.ALL_DEDUPLICATED),
    SqlParityCase(lines.game_details_duplicate_report, games_sql.DUPLICATES_BY_DATE),
    SqlParityCase(
        players.player_seasons_dimension, games_sql.PLAYER_SEASONS, adapts_to_scale=True
    ),
    SqlParityCase(players.player_team_scd, games_sql.TEAM_HISTORY),
    SqlParityCase(hits.web_events_daily_load, web_sql.LOADED_HITS_BY_DAY),
    SqlParityCase(cumulated.user_devices_cumulated_load, web_sql.USER_DEVICE_DATES),
    SqlParityCase(cumulated.hosts_cumulated_load, web_sql.HOST_DATES),
    SqlParityCase(
        cumulated.user_devices_datelist_int, web_sql.USER_DEVICE_INTEGER_DATES
    ),
    SqlParityCase(cumulated.web_tables_compaction, web_sql.COMPACTED_DATE_LISTS),
    SqlParityCase(monthly.host_daily_metrics, web_sql.DAILY_HOST_METRICS),
    SqlParityCase(monthly.host_activity_reduced_load, web_sql.APPENDED_HOST_ARRAYS),
    SqlParityCase(monthly.host_activity_reduced_aligned, web_sql.ALIGNED_HOST_ARRAYS),
    SqlParityCase(monthly.monthly_traffic_rollup, web_sql.TRAFFIC_BY_MONTH),
    SqlParityCase(catch_up.web_facts_catch_up, web_sql.CATCH_UP_CHANGES),
    SqlParityCase(engagement.user_activity_bitmask, web_sql.ACTIVITY_BITMASKS),
    SqlParityCase(engagement.active_users_rolling, web_sql.ROLLING_ACTIVE_USERS),
    SqlParityCase(engagement.user_growth_accounting, web_sql.GROWTH_ACCOUNTING),
    SqlParityCase(engagement.user_retention_cohorts, web_sql.RETENTION_COHORTS),
    SqlParityCase(engagement.user_activity_streaks, web_sql.ACTIVITY_STREAKS),
    SqlParityCase(engagement.host_quiet_spells, web_sql.INACTIVITY_GAPS),
    SqlParityCase(
        identity.user_device_identity_groups,
        web_sql.IDENTITY_GROUPS,
        adapts_to_scale=True,
    ),
    SqlParityCase(visits.sessions_batch_backfill, sessions_sql.SESSIONS),
    SqlParityCase(
        visits.user_sessions, sessions_sql.USER_SESSIONS, adapts_to_scale=True
    ),
    SqlParityCase(
        visits.session_event_assignment,
        sessions_sql.EVENTS_IN_SESSIONS,
        adapts_to_scale=True,
    ),
    SqlParityCase(messages.message_lateness_audit, sessions_sql.LATENESS_BY_PARTITION),
    SqlParityCase(reports.session_average_for_domain, sessions_sql.DOMAIN_AVERAGE),
    SqlParityCase(
        reports.session_host_comparison, sessions_sql.HOST_COMPARISON, ordered=True
    ),
    SqlParityCase(
        reports.session_average_per_visitor, sessions_sql.AVERAGE_PER_VISITOR
    ),
    SqlParityCase(reports.session_daily_host_stats, sessions_sql.DAILY_HOST_STATS),
    SqlParityCase(reports.session_traffic_sources, sessions_sql.TRAFFIC_SOURCES),
    SqlParityCase(reports.session_country_report, sessions_sql.COUNTRY_REPORT),
    SqlParityCase(reports.session_gap_sensitivity, sessions_sql.SESSION_STATS_BY_GAP),
    SqlParityCase(
        match_reports.match_reports_job, arena_sql.MATCH_REPORTS, adapts_to_scale=True
    ),
    SqlParityCase(star.match_star_join, arena_sql.MATCH_FACT, adapts_to_scale=True),
    SqlParityCase(star.match_join_fanout_report, arena_sql.JOIN_FANOUT),
    SqlParityCase(star.sort_layout_size_report, arena_sql.SORT_KEY_COUNTS),
    SqlParityCase(rankings.player_kill_average, arena_sql.KILL_AVERAGES, ordered=True),
    SqlParityCase(
        rankings.playlist_popularity, arena_sql.PLAYLIST_COUNTS, ordered=True
    ),
    SqlParityCase(rankings.map_popularity, arena_sql.MAP_COUNTS, ordered=True),
    SqlParityCase(
        rankings.map_killing_spree_counts, arena_sql.KILLING_SPREES_BY_MAP, ordered=True
    ),
    SqlParityCase(
        rankings.playlist_top_players,
        arena_sql.TOP_PLAYERS_BY_PLAYLIST,
        adapts_to_scale=True,
    ),
    SqlParityCase(
        rankings.map_top_medals, arena_sql.TOP_MEDALS_BY_MAP, adapts_to_scale=True
    ),
    SqlParityCase(corrections.match_detail_csv_load, arena_sql.PARSED_LINES),
    SqlParityCase(
        corrections.match_details_upsert,
        arena_sql.CORRECTED_DETAILS,
        adapts_to_scale=True,
    ),
    SqlParityCase(
        profiles.player_medal_profile, arena_sql.MEDAL_PROFILES, adapts_to_scale=True
    ),
    SqlParityCase(
        profiles.player_monthly_reduced, arena_sql.PLAYER_MONTHS, adapts_to_scale=True
    ),
    SqlParityCase(checks.source_constraint_check, quality_sql.KEY_VIOLATIONS),
    SqlParityCase(checks.source_orphan_check, quality_sql.ORPHANED_FOREIGN_KEYS),
    SqlParityCase(session_streams.stream_sessions_by_ip_host, sessions_sql.SESSIONS),
    SqlParityCase(
        session_streams.stream_sessions_restart, streaming_sql.SESSIONS_ACROSS_RESTART
    ),
    SqlParityCase(
        session_streams.stream_sessions_shortfall,
        streaming_sql.SESSION_MISMATCHES_BY_HOST,
    ),
    SqlParityCase(session_streams.stream_session_host_stats, sessions_sql.HOST_SUMMARY),
    SqlParityCase(
        message_streams.stream_decode_quarantine, streaming_sql.MESSAGE_STATUSES
    ),
    SqlParityCase(message_streams.stream_message_dedupe, streaming_sql.DISTINCT_EVENTS),
    SqlParityCase(message_streams.stream_host_window_hits, streaming_sql.WINDOW_HITS),
    SqlParityCase(
        web_streams.stream_user_devices_cumulated, web_sql.USER_DEVICE_INTEGER_DATES
    ),
    SqlParityCase(
        web_streams.stream_host_activity_reduced, web_sql.ALIGNED_HOST_ARRAYS
    ),
    SqlParityCase(
        actor_streams.stream_actors_scd,
        streaming_sql.HISTORY_AFTER_2023,
        adapts_to_scale=True,
    ),
    SqlParityCase(
        game_streams.stream_game_details_dedupe, streaming_sql.FIRST_LOADED_LINES
    ),
    SqlParityCase(arena_streams.stream_map_medal_counts, streaming_sql.MEDALS_BY_MAP),
]


def parametrize_cases(cases):
    return pytest.mark.parametrize("case", cases, ids=lambda case: case.run.__name__)


@parametrize_cases(CASES)
def test_dirty_tables(spark, awkward_source, case):
    case.check(spark, awkward_source)


@parametrize_cases([case for case in CASES if case.adapts_to_scale])
def test_hot_keys_without_broadcasts(spark, awkward_source, at_scale, case):
    case.check(spark, awkward_source)


@pytest.mark.thorough
@parametrize_cases(CASES)
def test_sample_tables(spark, small_source, case):
    case.check(spark, small_source)


@pytest.mark.thorough
@parametrize_cases(CASES)
def test_empty_tables(spark, empty_source, case):
    case.check(spark, empty_source)
