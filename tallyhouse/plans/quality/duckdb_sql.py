"""DuckDB reference queries for the source checks, run against the raw tables."""

KEY_VIOLATIONS = """
    WITH keys (table_name, key_1, key_2, key_3, incomplete) AS (
        SELECT 'actor_films', actorid, filmid, NULL::VARCHAR, false FROM actor_films
        UNION ALL SELECT 'games', game_id::VARCHAR, NULL, NULL, false FROM games
        UNION ALL SELECT 'game_details', game_id::VARCHAR, player_id::VARCHAR, NULL,
                         game_id IS NULL OR player_id IS NULL FROM game_details
        UNION ALL SELECT 'match_details', match_id, player_gamertag, NULL,
                         player_gamertag IS NULL FROM match_details
        UNION ALL SELECT 'medals_matches_players', match_id, player_gamertag, medal_id::VARCHAR,
                         player_gamertag IS NULL OR medal_id IS NULL FROM medals_matches_players
    )
    SELECT table_name, key_1, key_2, key_3,
           if(incomplete, 'null_key', 'duplicate_key') AS violation, count(*) AS row_count
    FROM keys GROUP BY table_name, key_1, key_2, key_3, incomplete
    HAVING incomplete OR count(*) > 1
"""

ORPHANED_FOREIGN_KEYS = """
    WITH dangling (child_table, child_column, missing_value) AS (
        SELECT 'game_details', 'game_id', game_id::VARCHAR
        FROM game_details ANTI JOIN games USING (game_id)
        UNION ALL SELECT 'match_details', 'match_id', match_id
        FROM match_details ANTI JOIN arena_matches USING (match_id)
        UNION ALL SELECT 'medals_matches_players', 'match_id', match_id
        FROM medals_matches_players ANTI JOIN arena_matches USING (match_id)
        UNION ALL SELECT 'medals_matches_players', 'medal_id', medal_id::VARCHAR
        FROM medals_matches_players ANTI JOIN medals USING (medal_id)
        UNION ALL SELECT 'arena_matches', 'mapid', mapid
        FROM arena_matches ANTI JOIN maps USING (mapid)
    )
    SELECT *, count(*) AS row_count FROM dangling WHERE missing_value IS NOT NULL GROUP BY ALL
"""
