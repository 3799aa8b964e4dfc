"""DuckDB reference queries for the session jobs, run against the raw tables."""

from tallyhouse.plans.web.duckdb_sql import HITS

MESSAGES = r"""
    SELECT msg_id, topic_partition, received_at, message IS NOT NULL AS is_object,
           message ->> 'ip' AS ip, message ->> 'referrer' AS referrer, message ->> 'host' AS host,
           message ->> 'url' AS url, message ->> 'geodata' AS geodata,
           message ->> 'event_time' AS event_time,
           CASE WHEN event_time NOT LIKE '0000%' AND regexp_full_match(
                        event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}Z')
                THEN try_cast(left(event_time, 23) AS TIMESTAMP) END AS ts
    FROM (
        SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END
            AS message
        FROM web_stream
    )
"""
EVENTS = f"SELECT * FROM ({MESSAGES}) WHERE ts IS NOT NULL"

_AVG_SESSION_SIZE = """
    ((200 * sum(num_events) + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(20, 2)
        AS avg_events_per_session
"""


def with_session_start(
    events_sql: str,
    key: str = "ip, host",
    order: str = "ts, msg_id",
    gap_minutes: int = 5,
) -> str:
    """Build SQL that adds the `previous` event time and `session_start` to `events_sql`."""
    return f"""
        SELECT *, max(if(ts <= previous + INTERVAL {gap_minutes} MINUTE, NULL, ts))
            OVER (PARTITION BY {key} ORDER BY ts) AS session_start
        FROM (
            SELECT *, lag(ts) OVER (PARTITION BY {key} ORDER BY {order}) AS previous FROM ({events_sql})
        )
    """


def build_sessions_sql(events_sql: str, extra_columns: str = "") -> str:
    """Build SQL that sessionizes the rows of `events_sql` by IP and host."""
    return f"""
        SELECT ip, host, session_start, max(ts) + INTERVAL 5 MINUTE AS session_end,
               count(url) AS num_events, {extra_columns}
        FROM ({with_session_start(events_sql)}) GROUP BY ip, host, session_start
    """


SESSIONS = build_sessions_sql(EVENTS)

USER_SESSIONS = f"""
    SELECT user_id, session_start, max(ts) + INTERVAL 5 MINUTE AS session_end,
           count(url) AS num_events, count(DISTINCT host) AS hosts,
           count(DISTINCT device_id) AS devices
    FROM ({with_session_start(HITS, key="user_id", order="ts")})
    WHERE user_id IS NOT NULL GROUP BY user_id, session_start
"""

EVENTS_IN_SESSIONS = f"""
    SELECT msg_id, ip, host, url, ts AS event_timestamp, session_start,
           row_number() OVER visit AS event_number,
           epoch_ms(ts) - epoch_ms(lag(ts) OVER visit) AS millis_since_previous
    FROM ({with_session_start(EVENTS)})
    WINDOW visit AS (PARTITION BY ip, host, session_start ORDER BY ts, msg_id)
"""

LATENESS_BY_PARTITION = f"""
    SELECT topic_partition, count(*) AS total_events, count(*) FILTER (behind = 0) AS in_order,
           count(*) FILTER (behind BETWEEN 1 AND 15000) AS within_allowance,
           count(*) FILTER (behind BETWEEN 15001 AND 314999) AS late_within_gap,
           count(*) FILTER (behind >= 315000) AS beyond_gap, max(behind) AS max_lag_millis
    FROM (
        SELECT *, epoch_ms(max(ts) OVER (PARTITION BY topic_partition ORDER BY msg_id))
            - epoch_ms(ts) AS behind
        FROM ({EVENTS})
    )
    GROUP BY topic_partition
"""

DOMAIN_AVERAGE = f"SELECT {_AVG_SESSION_SIZE} FROM ({SESSIONS}) WHERE suffix(host, '.quillfen.example')"

AVERAGE_PER_VISITOR = f"""
    SELECT ip, count(*) AS total_sessions, count(DISTINCT host) AS hosts,
           sum(num_events)::BIGINT AS total_events, {_AVG_SESSION_SIZE}
    FROM ({SESSIONS}) WHERE ip IS NOT NULL AND suffix(host, '.quillfen.example') GROUP BY ip
"""

HOST_SUMMARY = f"""
    SELECT host, count(*) AS total_sessions, {_AVG_SESSION_SIZE},
           max(num_events) AS max_events_in_session, min(num_events) AS min_events_in_session
    FROM ({SESSIONS}) GROUP BY host
"""

HOST_COMPARISON = f"""
    SELECT * FROM ({HOST_SUMMARY})
    WHERE host IN ('tavo.quillfen.example', 'tavo.example', 'miru.quillfen.example')
    ORDER BY avg_events_per_session DESC, host
"""

DAILY_HOST_STATS = f"""
    SELECT host, session_start::DATE AS session_date, count(*) AS total_sessions,
           count(DISTINCT ip) AS visitors, count(*) FILTER (num_events <= 1) AS bounced_sessions,
           avg(epoch_ms(session_end) - epoch_ms(session_start) - 300000) / 1000
               AS avg_duration_seconds
    FROM ({SESSIONS}) GROUP BY ALL
"""

TRAFFIC_SOURCES = f"""
    SELECT host,
           CASE WHEN referrer IS NULL OR referrer = '' THEN '(direct)'
                ELSE coalesce(nullif(lower(regexp_extract(referrer, '://([^/:?#]*)', 1)), ''),
                              '(other)')
           END AS traffic_source,
           count(*) AS total_sessions, sum(num_events)::BIGINT AS total_events
    FROM ({build_sessions_sql(EVENTS, "first(referrer ORDER BY ts, msg_id) AS referrer")}) GROUP BY ALL
"""

COUNTRY_REPORT = f"""
    SELECT json_extract_string(if(json_valid(geodata), geodata, NULL), '$.country') AS country,
           count(*) AS total_sessions, count(DISTINCT ip) AS visitors, {_AVG_SESSION_SIZE}
    FROM ({build_sessions_sql(EVENTS, "first(geodata ORDER BY ts, msg_id) AS geodata")}) GROUP BY ALL
"""

SORTED_SESSION_SIZES = f"""
    SELECT host, list(num_events ORDER BY num_events) AS sizes FROM ({SESSIONS}) GROUP BY host
"""

SESSION_STATS_BY_GAP = " UNION ALL ".join(f"""
    SELECT {minutes} AS gap_minutes, count(*) AS total_sessions,
           count(*) FILTER (num_events <= 1) AS bounced_sessions, {_AVG_SESSION_SIZE}
    FROM (
        SELECT count(url) AS num_events FROM ({with_session_start(EVENTS, gap_minutes=minutes)})
        GROUP BY ip, host, session_start
    )
    """ for minutes in [1, 5, 15, 30])
