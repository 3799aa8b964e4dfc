"""DuckDB reference queries that compute the web jobs' expected results from the raw tables."""

_TIMED_ROWS = r"""
    SELECT *, ts::DATE AS day FROM (
        SELECT *, CASE
            WHEN event_time NOT LIKE '0000%' AND regexp_full_match(
                event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?')
            THEN try_cast(left(event_time, 26) AS TIMESTAMP) END AS ts
        FROM web_events
    )
"""
HITS = f"SELECT * FROM ({_TIMED_ROWS}) WHERE ts IS NOT NULL"

_DAYS = "list(DISTINCT day ORDER BY day)"
_INTEGER_DAYS = "list_sort(list(DISTINCT strftime(day, '%Y%m%d')::INT))"
_LAST_UPDATED_AT = (
    "if(max(load_date) < '2023-03-01', '2023-03-01', '2023-04-01')::TIMESTAMP"
)
_USER_DAYS = f"SELECT DISTINCT user_id, day FROM ({HITS}) WHERE user_id IS NOT NULL"
_CALENDAR = """
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM active
"""


def _build_user_device_sql(last_column: str) -> str:
    return f"""
        SELECT user_id::VARCHAR AS user_id, device_id::VARCHAR AS device_id,
               {_DAYS} AS device_activity_datelist, {last_column}
        FROM ({HITS}) WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
    """


USER_DEVICE_DATES = _build_user_device_sql(f"{_LAST_UPDATED_AT} AS updated_at")
USER_DEVICE_INTEGER_DATES = _build_user_device_sql(f"{_INTEGER_DAYS} AS datelist_int")

HOST_DATES = f"""
    SELECT host, {_DAYS} AS host_activity_datelist, {_INTEGER_DAYS} AS datelist_int,
           {_LAST_UPDATED_AT} AS updated_at
    FROM ({HITS}) WHERE host IS NOT NULL GROUP BY host
"""

COMPACTED_DATE_LISTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           coalesce(sum(len({date_list_col})), 0)::BIGINT AS listed_days, count(*) AS stored_rows
    FROM ({query})
    """
    for table, date_list_col, query in [
        ("user_devices_cumulated", "device_activity_datelist", USER_DEVICE_DATES),
        ("hosts_cumulated", "host_activity_datelist", HOST_DATES),
    ]
)

DAILY_HOST_METRICS = f"""
    SELECT host, day AS event_date, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
    FROM ({HITS}) WHERE host IS NOT NULL GROUP BY ALL
"""

APPENDED_HOST_ARRAYS = f"""
    SELECT date_trunc('month', event_date)::DATE AS month_start, host,
           list(hits::INT ORDER BY event_date) AS hit_array,
           list(unique_visitors::INT ORDER BY event_date) AS unique_visitors_array
    FROM ({DAILY_HOST_METRICS}) GROUP BY ALL
"""

ALIGNED_HOST_ARRAYS = f"""
    WITH daily AS ({DAILY_HOST_METRICS}),
    months AS (
        SELECT host, date_trunc('month', event_date)::DATE AS month_start, max(event_date) AS ending
        FROM daily GROUP BY ALL
    ),
    slots AS (
        SELECT *, unnest(generate_series(month_start, ending, INTERVAL 1 DAY))::DATE AS event_date
        FROM months
    )
    SELECT month_start, host, list(coalesce(hits, 0)::INT ORDER BY event_date) AS hit_array,
           list(coalesce(unique_visitors, 0)::INT ORDER BY event_date) AS unique_visitors_array
    FROM slots LEFT JOIN daily USING (host, event_date) GROUP BY ALL
"""

TRAFFIC_BY_MONTH = f"""
    WITH daily AS ({DAILY_HOST_METRICS}),
    slots AS (
        SELECT month_start,
               unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE
                   AS event_date
        FROM (SELECT DISTINCT date_trunc('month', event_date)::DATE AS month_start FROM daily)
    ),
    days AS (
        SELECT month_start, event_date, coalesce(sum(hits), 0)::BIGINT AS hits, count(host) AS hosts
        FROM slots LEFT JOIN daily USING (event_date) GROUP BY ALL
    )
    SELECT month_start, list(hits ORDER BY event_date) AS hit_array,
           list(hosts ORDER BY event_date) AS active_hosts_array, sum(hits)::BIGINT AS total_hits,
           first(event_date ORDER BY hits DESC, event_date) AS peak_date
    FROM days GROUP BY month_start
"""

LOADED_HITS_BY_DAY = f"""
    SELECT day AS event_date, sum(copies)::BIGINT AS source_rows, count(day) AS stored_rows,
           count(*) FILTER (first_load > day) AS late_rows
    FROM (
        SELECT day, count(*) AS copies, min(load_date) AS first_load
        FROM ({_TIMED_ROWS}) GROUP BY user_id, device_id, host, url, ts, day
    )
    GROUP BY day
"""

CATCH_UP_CHANGES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER (NOT early) AS inserted_rows,
           count(*) FILTER (early AND late) AS updated_rows,
           count(*) FILTER (NOT late) AS untouched_rows, count(*) AS total_rows
    FROM (
        SELECT min(load_date) < '2023-03-01' AS early, max(load_date) >= '2023-03-01' AS late
        FROM ({HITS}) WHERE {" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs)}
        GROUP BY {", ".join(key_exprs)}
    )
    """
    for table, key_exprs in {
        "user_devices_cumulated": ["user_id", "device_id"],
        "hosts_cumulated": ["host"],
        "host_activity_reduced": ["date_trunc('month', day)", "host"],
    }.items()
)

ROLLING_ACTIVE_USERS = f"""
    WITH active AS ({_USER_DAYS})
    SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
           count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
           count(DISTINCT user_id) AS monthly_users
    FROM ({_CALENDAR}) LEFT JOIN active ON day BETWEEN activity_date - 29 AND activity_date
    GROUP BY activity_date
"""

GROWTH_ACCOUNTING = f"""
    WITH active AS (
        SELECT *, lag(day) OVER visits AS previous, lead(day) OVER visits AS following
        FROM ({_USER_DAYS}) WINDOW visits AS (PARTITION BY user_id ORDER BY day)
    )
    SELECT activity_date, count(*) FILTER (day = activity_date) AS active_users,
           count(*) FILTER (day = activity_date AND previous IS NULL) AS new_users,
           count(*) FILTER (day = activity_date AND previous = day - 1) AS retained_users,
           count(*) FILTER (day = activity_date AND previous < day - 1) AS resurrected_users,
           count(*) FILTER (day < activity_date AND active.following IS DISTINCT FROM activity_date)
               AS churned_users
    FROM ({_CALENDAR}) LEFT JOIN active ON day BETWEEN activity_date - 1 AND activity_date
    GROUP BY activity_date
"""

RETENTION_COHORTS = f"""
    WITH weeks AS (
        SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week,
               date_trunc('week', min(day) OVER (PARTITION BY user_id))::DATE AS cohort_week
        FROM ({_USER_DAYS})
    ),
    grid AS (
        SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
               unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INT
                   AS weeks_since
        FROM weeks GROUP BY cohort_week
    )
    SELECT grid.cohort_week, weeks_since, cohort_users, count(user_id) AS active_users,
           count(user_id) / cohort_users AS retention_rate
    FROM grid LEFT JOIN weeks
        ON weeks.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * weeks_since
    GROUP BY grid.cohort_week, weeks_since, cohort_users
"""

ACTIVITY_STREAKS = f"""
    WITH streaks AS (
        SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS length
        FROM (
            SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS anchor
            FROM ({_USER_DAYS})
        )
        GROUP BY user_id, anchor
    )
    SELECT user_id, min(first_day) AS first_date, max(last_day) AS last_date,
           sum(length)::INT AS active_days, count(*)::INT AS streak_count,
           max(length)::INT AS longest_streak,
           first(first_day ORDER BY length DESC, first_day) AS longest_streak_start
    FROM streaks GROUP BY user_id
"""

INACTIVITY_GAPS = f"""
    SELECT host, event_date + 1 AS quiet_from, resumed - 1 AS quiet_to,
           (resumed - event_date - 1)::INT AS quiet_days
    FROM (
        SELECT *, lead(event_date) OVER (PARTITION BY host ORDER BY event_date) AS resumed
        FROM ({DAILY_HOST_METRICS})
    )
    WHERE resumed > event_date + 1
"""

ACTIVITY_BITMASKS = f"""
    SELECT user_id, device_id,
           sum(if(age < 32, 1::BIGINT << least(age, 32), 0))::BIGINT AS activity_bits,
           (count(*) FILTER (age < 32))::INT AS active_days, min(age) < 1 AS is_daily_active,
           min(age) < 7 AS is_weekly_active, min(age) < 30 AS is_monthly_active
    FROM (SELECT DISTINCT user_id, device_id, DATE '2023-03-11' - day AS age FROM ({HITS}))
    WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND age >= 0
    GROUP BY user_id, device_id
"""

IDENTITY_GROUPS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT user_id, device_id FROM web_events
        WHERE user_id IS NOT NULL AND device_id IS NOT NULL
    ),
    labels (user_id, group_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM links
        UNION ALL
        SELECT links.user_id, min(offered)
        FROM (
            SELECT device_id, min(group_id) AS offered FROM labels JOIN links USING (user_id)
            GROUP BY device_id
        )
        JOIN links USING (device_id)
        JOIN recurring.labels known ON known.user_id = links.user_id AND offered < known.group_id
        GROUP BY links.user_id
    )
    SELECT user_id, group_id, group_users, group_devices
    FROM labels JOIN (
        SELECT group_id, count(DISTINCT user_id) AS group_users,
               count(DISTINCT device_id) AS group_devices
        FROM labels JOIN links USING (user_id) GROUP BY group_id
    ) USING (group_id)
"""

# Exact reference values for the sketch estimates.

EXACT_MONTHLY_VISITORS = f"""
    SELECT date_trunc('month', day)::DATE AS month_start, host, count(*) AS hits,
           count(DISTINCT user_id) AS visitors
    FROM ({HITS}) WHERE host IS NOT NULL GROUP BY ALL
"""

EXACT_AUDIENCE_OVERLAP = """
    WITH busiest AS (
        SELECT host, list(DISTINCT user_id) AS users FROM web_events
        WHERE host IS NOT NULL AND user_id IS NOT NULL
        GROUP BY host ORDER BY count(*) DESC, host LIMIT 20
    )
    SELECT a.host AS host_a, b.host AS host_b, list_unique(a.users || b.users)::BIGINT AS combined,
           len(list_intersect(a.users, b.users)) AS shared
    FROM busiest a JOIN busiest b ON a.host < b.host
"""

EXACT_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS key_value, count(*) AS row_count
    FROM web_events WHERE {column} IS NOT NULL GROUP BY {column}
    """ for column in ["host", "user_id", "device_id"])
