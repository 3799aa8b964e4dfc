"""DuckDB reference queries that compute the ball game jobs' results from the raw tables."""

_IS_FIRST_LOADED = "load_seq = min(load_seq) OVER (PARTITION BY game_id, player_id)"
_CALENDAR = """
    SELECT game_id, min(game_date_est) AS game_date, min(season) AS season FROM games GROUP BY ALL
"""
_LINES = f"""
    SELECT * FROM game_details JOIN ({_CALENDAR}) USING (game_id)
    WHERE player_id IS NOT NULL QUALIFY {_IS_FIRST_LOADED}
"""

ONE_DAY_DEDUPLICATED = f"""
    SELECT * FROM game_details line
    QUALIFY {_IS_FIRST_LOADED} OR NOT EXISTS (
        SELECT 1 FROM games WHERE games.game_id = line.game_id AND game_date_est = '2023-01-03'
    )
"""

ALL_DEDUPLICATED = f"""
    SELECT *, if(game_id IS NULL, 1, count(*) OVER (PARTITION BY game_id, player_id)) AS copies
    FROM game_details QUALIFY game_id IS NULL OR {_IS_FIRST_LOADED}
"""

DUPLICATES_BY_DATE = f"""
    SELECT game_date, sum(copies)::BIGINT AS total_rows, count(*) AS distinct_lines,
           (sum(copies) - count(*))::BIGINT AS surplus_rows,
           count(*) FILTER (copies > 1) AS repeated_lines,
           count(*) FILTER (variants > 1) AS conflicting_lines
    FROM (
        SELECT game_id, player_id, count(*) AS copies,
               count(DISTINCT (team_id, player_name, minutes_played, pts, reb, ast)) AS variants
        FROM game_details WHERE game_id IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN ({_CALENDAR}) USING (game_id)
    GROUP BY game_date
"""

PLAYER_SEASONS = f"""
    WITH lines AS (SELECT * FROM ({_LINES}) WHERE season IS NOT NULL),
    names AS (
        SELECT player_id,
               first(player_name ORDER BY load_seq DESC) FILTER (player_name IS NOT NULL)
                   AS player_name
        FROM lines GROUP BY player_id
    ),
    totals AS (
        SELECT player_id, season, count(*) AS games_listed, count(minutes_played) AS games_played,
               coalesce(sum(pts), 0)::BIGINT AS pts, coalesce(sum(reb), 0)::BIGINT AS reb,
               coalesce(sum(ast), 0)::BIGINT AS ast
        FROM lines GROUP BY player_id, season
    )
    SELECT player_id, player_name,
           list(struct_pack(season, games_listed, games_played, pts, reb, ast) ORDER BY season DESC)
               AS seasons,
           bool_or(season = 2022) AS is_active
    FROM totals JOIN names USING (player_id) GROUP BY player_id, player_name
"""

TEAM_HISTORY = f"""
    WITH days AS (
        SELECT player_id, game_date, arg_max(team_id, load_seq) AS team_id
        FROM ({_LINES}) WHERE game_date IS NOT NULL AND team_id IS NOT NULL
        GROUP BY player_id, game_date
    ),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date)
                - row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date) AS stint
        FROM days
    ),
    stints AS (
        SELECT player_id, team_id, min(game_date) AS start_date, count(*) AS game_days
        FROM numbered GROUP BY player_id, team_id, stint
    )
    SELECT player_id, team_id, start_date, lead(start_date) OVER career - 1 AS end_date,
           lead(start_date) OVER career IS NULL AS is_current, game_days
    FROM stints WINDOW career AS (PARTITION BY player_id ORDER BY start_date)
"""
