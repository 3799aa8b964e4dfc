"""DuckDB reference queries over the raw tables for the final results of the streaming jobs.

Streams whose final output must match a batch job are compared with that job's SQL instead.
"""

from tallyhouse.plans.actors.duckdb_sql import build_history_sql
from tallyhouse.plans.sessions.duckdb_sql import (
    EVENTS,
    MESSAGES,
    SESSIONS,
    build_sessions_sql,
    with_session_start,
)

HISTORY_AFTER_2023 = build_history_sql(
    "actor_name IS NOT NULL AND snapshot_year >= 2021"
)

_RESTART = f"""
    events AS (
        SELECT msg_id, ip, host, url, ts, received_at < '2023-03-01' AS early FROM ({EVENTS})
    ),
    mark AS (SELECT max(ts) - INTERVAL 15 SECOND - INTERVAL 5 MINUTE FROM events WHERE early),
    too_late AS (SELECT msg_id FROM events WHERE NOT early AND ts <= (FROM mark))
"""

LATE_EVENTS_AFTER_RESTART = f"WITH {_RESTART} SELECT count(*) AS late FROM too_late"

SESSIONS_ACROSS_RESTART = f"""
    WITH {_RESTART},
    closed AS (
        SELECT msg_id FROM ({with_session_start("SELECT * FROM events WHERE early")})
        QUALIFY max(ts) OVER (PARTITION BY ip, host, session_start) <= (FROM mark)
    ),
    carried_on AS (
        SELECT * FROM events ANTI JOIN closed USING (msg_id) ANTI JOIN too_late USING (msg_id)
    )
    {build_sessions_sql("SELECT * FROM events SEMI JOIN closed USING (msg_id)")}
    UNION ALL {build_sessions_sql("SELECT * FROM carried_on")}
"""

SESSION_MISMATCHES_BY_HOST = f"""
    WITH streamed AS (
        SELECT host, count(*) AS sessions, sum(num_events) AS events
        FROM ({SESSIONS_ACROSS_RESTART}) GROUP BY host
    ),
    complete AS (
        SELECT host, count(*) AS sessions, sum(num_events) AS events FROM ({SESSIONS}) GROUP BY host
    )
    SELECT complete.host, coalesce(streamed.sessions, 0) AS streamed_sessions,
           complete.sessions AS complete_sessions,
           (complete.events - coalesce(streamed.events, 0))::BIGINT AS missing_events
    FROM complete LEFT JOIN streamed ON streamed.host IS NOT DISTINCT FROM complete.host
    WHERE streamed_sessions <> complete_sessions OR missing_events <> 0
"""

MESSAGE_STATUSES = f"""
    SELECT msg_id,
           CASE WHEN NOT is_object THEN 'bad_json' WHEN ts IS NULL THEN 'bad_time' ELSE 'ok' END
               AS status,
           ts AS event_timestamp, ip, referrer, host, url, geodata
    FROM ({MESSAGES})
"""

DISTINCT_EVENTS = (
    f"SELECT DISTINCT ip, host, url, ts AS event_timestamp FROM ({EVENTS})"
)

WINDOW_HITS = f"""
    SELECT host, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS hits,
           count(url) AS num_events
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start FROM ({EVENTS}))
    GROUP BY host, window_start
"""

FIRST_LOADED_LINES = """
    SELECT * FROM game_details WHERE game_id IS NOT NULL
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY game_id, player_id)
"""

MEDALS_BY_MAP = """
    SELECT mapid, name AS medal_name, count(*) AS award_rows,
           coalesce(sum(count), 0)::BIGINT AS total_medals
    FROM medals_matches_players
    JOIN arena_matches USING (match_id)
    LEFT JOIN medals USING (medal_id)
    GROUP BY ALL
"""
