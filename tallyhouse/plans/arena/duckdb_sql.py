"""Reference DuckDB queries that compute the arena jobs' expected results from the raw tables."""

MATCH_FACT = """
    SELECT match_id, player_gamertag, player_total_kills, medal_id, count AS medal_count,
           playlist_id, mapid, medals.name AS medal_name, maps.name AS map_name
    FROM match_details
    JOIN medals_matches_players USING (match_id, player_gamertag)
    JOIN arena_matches USING (match_id)
    LEFT JOIN medals USING (medal_id)
    LEFT JOIN maps USING (mapid)
"""

SORT_KEY_COUNTS = " UNION ALL ".join(f"""
    SELECT '{key}' AS sort_key, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys
    FROM ({MATCH_FACT})
    """ for key in ["playlist_id", "mapid", "match_id", "player_gamertag"])

JOIN_FANOUT = """
    WITH details AS (SELECT match_id, count(*) AS n FROM match_details GROUP BY ALL),
    awards AS (
        SELECT match_id, count(*) AS n, sum(partners)::BIGINT AS pairs,
               count(*) FILTER (partners = 0) AS unpaired
        FROM (
            SELECT match_id, (
                SELECT count(*) FROM match_details d
                WHERE d.match_id = a.match_id AND d.player_gamertag = a.player_gamertag
            ) AS partners
            FROM medals_matches_players a
        )
        GROUP BY match_id
    )
    SELECT match_id, coalesce(details.n, 0) AS detail_rows, coalesce(awards.n, 0) AS award_rows,
           detail_rows * award_rows AS rows_on_match,
           coalesce(pairs, 0) AS rows_on_match_and_player,
           coalesce(unpaired, 0) AS awards_without_player
    FROM details FULL JOIN awards USING (match_id)
"""

KILL_AVERAGES = """
    SELECT player_gamertag, sum(player_total_kills)::BIGINT AS total_kills,
           count(*) AS games_played, total_kills / games_played AS avg_kills_per_game
    FROM match_details GROUP BY player_gamertag
    ORDER BY avg_kills_per_game DESC NULLS LAST, player_gamertag NULLS LAST
"""

PLAYLIST_COUNTS = """
    SELECT playlist_id, count(*) AS times_played FROM arena_matches
    GROUP BY playlist_id ORDER BY times_played DESC, playlist_id NULLS LAST
"""

MAP_COUNTS = """
    SELECT mapid, count(*) AS times_played FROM arena_matches
    GROUP BY mapid ORDER BY times_played DESC, mapid NULLS LAST
"""

KILLING_SPREES_BY_MAP = f"""
    SELECT mapid, sum(medal_count)::BIGINT AS num_spree_medals
    FROM ({MATCH_FACT}) WHERE medal_name = 'KillingSpree'
    GROUP BY mapid ORDER BY num_spree_medals DESC NULLS LAST, mapid NULLS LAST
"""

MATCH_REPORTS = f"""
    WITH pairs AS (
        SELECT details.player_gamertag, player_total_kills, mapid, name, count
        FROM match_details details
        JOIN medals_matches_players USING (match_id)
        JOIN arena_matches USING (match_id)
        LEFT JOIN medals USING (medal_id)
    )
    SELECT 'avg_kills_per_player' AS report, player_gamertag AS group_key,
           sum(player_total_kills)::BIGINT AS total, count(*) AS games_played,
           total / games_played AS avg_kills_per_game
    FROM pairs GROUP BY player_gamertag
    UNION ALL SELECT 'playlist_counts', *, NULL, NULL FROM ({PLAYLIST_COUNTS})
    UNION ALL SELECT 'map_counts', *, NULL, NULL FROM ({MAP_COUNTS})
    UNION ALL SELECT 'map_killing_spree_counts', mapid, sum(count)::BIGINT, NULL, NULL
    FROM pairs WHERE name = 'KillingSpree' GROUP BY mapid
"""

TOP_PLAYERS_BY_PLAYLIST = """
    SELECT playlist_id,
           (row_number() OVER (
               PARTITION BY playlist_id
               ORDER BY total_kills / games_played DESC, games_played DESC, player_gamertag
           ))::INT AS player_rank,
           player_gamertag, total_kills, games_played,
           total_kills / games_played AS avg_kills_per_game
    FROM (
        SELECT playlist_id, player_gamertag, count(*) AS games_played,
               coalesce(sum(player_total_kills), 0)::BIGINT AS total_kills
        FROM match_details JOIN arena_matches USING (match_id)
        WHERE player_gamertag IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
    )
    QUALIFY player_rank <= 10
"""

TOP_MEDALS_BY_MAP = f"""
    SELECT mapid,
           (row_number() OVER (PARTITION BY mapid ORDER BY total_medals DESC, medal_id))::INT
               AS medal_rank,
           maps.name AS map_name, medal_id, medals.name AS medal_name, total_medals,
           total_medals / times_played AS medals_per_match
    FROM (
        SELECT mapid, medal_id, coalesce(sum(count), 0)::BIGINT AS total_medals
        FROM medals_matches_players JOIN arena_matches USING (match_id)
        WHERE medal_id IS NOT NULL GROUP BY ALL
    )
    JOIN ({MAP_COUNTS}) USING (mapid)
    LEFT JOIN maps USING (mapid)
    LEFT JOIN medals USING (medal_id)
    QUALIFY medal_rank <= 3
"""

MEDAL_PROFILES = f"""
    WITH players AS (
        SELECT player_gamertag FROM match_details
        UNION SELECT player_gamertag FROM medals_matches_players
    ),
    won AS (
        SELECT player_gamertag, sum(total)::BIGINT AS medals,
               list(struct_pack(medal_id, name, total) ORDER BY total DESC, medal_id) AS listed
        FROM (
            SELECT player_gamertag, medal_id, name, coalesce(sum(count), 0)::BIGINT AS total
            FROM medals_matches_players LEFT JOIN medals USING (medal_id)
            WHERE medal_id IS NOT NULL GROUP BY ALL
        )
        GROUP BY player_gamertag
    )
    SELECT player_gamertag, coalesce(games_played, 0) AS games_played,
           coalesce(total_kills, 0) AS total_kills, coalesce(medals, 0) AS total_medals,
           coalesce(listed, []) AS medal_list
    FROM players
    LEFT JOIN ({KILL_AVERAGES}) USING (player_gamertag)
    LEFT JOIN won USING (player_gamertag)
    WHERE player_gamertag IS NOT NULL
"""

PLAYER_MONTHS = """
    WITH daily AS (
        SELECT player_gamertag, completion_date::DATE AS day, count(*) AS games,
               sum(player_total_kills)::BIGINT AS kills
        FROM match_details JOIN arena_matches USING (match_id)
        WHERE player_gamertag IS NOT NULL AND completion_date IS NOT NULL GROUP BY ALL
    ),
    slots AS (
        SELECT *,
               unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE
                   AS day
        FROM (
            SELECT DISTINCT player_gamertag, date_trunc('month', day)::DATE AS month_start
            FROM daily
        )
    )
    SELECT month_start, player_gamertag, list(coalesce(games, 0) ORDER BY day) AS games_array,
           list(coalesce(kills, 0) ORDER BY day) AS kills_array
    FROM slots LEFT JOIN daily USING (player_gamertag, day) GROUP BY ALL
"""

_CSV_LINE = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5)

PARSED_LINES = f"""
    WITH split AS (
        SELECT line_id, regexp_full_match(line, '{_CSV_LINE}') AS well_formed,
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN [regexp_extract(line, '^{_CSV_LINE}$', 1),
                              regexp_extract(line, '^{_CSV_LINE}$', 2),
                              regexp_extract(line, '^{_CSV_LINE}$', 3),
                              regexp_extract(line, '^{_CSV_LINE}$', 4),
                              regexp_extract(line, '^{_CSV_LINE}$', 5)]] AS fields
        FROM match_detail_csv WHERE line <> '' AND NOT prefix(line, 'match_id,')
    ),
    classified AS (
        SELECT line_id,
               CASE WHEN NOT well_formed THEN 'malformed'
                    WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_key'
                    WHEN len([text FOR text IN fields[3:5] IF text IS NOT NULL AND NOT (
                        regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) IS NOT NULL
                    )]) > 0 THEN 'bad_number'
                    ELSE 'ok' END AS status,
               if(status = 'ok', fields, NULL) AS kept
        FROM split
    )
    SELECT line_id, status, kept[1] AS match_id, kept[2] AS player_gamertag,
           kept[3]::INT AS player_total_kills, kept[4]::INT AS player_total_deaths,
           kept[5]::INT AS player_total_assists
    FROM classified
"""

CORRECTED_DETAILS = f"""
    WITH winners AS (
        SELECT * FROM ({PARSED_LINES}) WHERE status = 'ok'
        QUALIFY line_id = max(line_id) OVER (PARTITION BY match_id, player_gamertag)
    )
    SELECT match_id, player_gamertag, team,
           if(line_id IS NULL, d.player_total_kills, w.player_total_kills) AS player_total_kills,
           if(line_id IS NULL, d.player_total_deaths, w.player_total_deaths) AS player_total_deaths,
           if(line_id IS NULL, d.player_total_assists, w.player_total_assists)
               AS player_total_assists,
           player_total_headshots, did_win,
           CASE WHEN line_id IS NULL THEN 'kept' WHEN d.match_id IS NULL THEN 'inserted'
                ELSE 'updated' END AS merge_action
    FROM match_details d FULL JOIN winners w USING (match_id, player_gamertag)
"""
