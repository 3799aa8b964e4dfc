"""Reference DuckDB queries that compute the actor jobs' expected results from the raw tables."""

_POINTS = "sum(rating) FILTER (year = latest)"
_RATED = "count(rating) FILTER (year = latest)"
_QUALITY_CLASS = f"""
    CASE WHEN {_POINTS} > 8 * {_RATED} THEN 'star'
         WHEN {_POINTS} > 7 * {_RATED} THEN 'good'
         WHEN {_POINTS} > 6 * {_RATED} THEN 'average'
         ELSE 'bad' END
"""
_FILM_ORDER = "year DESC NULLS FIRST, filmid, film NULLS LAST, votes NULLS LAST, rating NULLS LAST"
_ACTOR_COLUMNS = f"""
    first(actor ORDER BY year DESC NULLS FIRST, filmid, actor) FILTER (actor IS NOT NULL)
        AS actor_name,
    actorid AS actor_id,
    list(struct_pack(film, votes, rating, filmid) ORDER BY {_FILM_ORDER}) AS films,
    {_QUALITY_CLASS} AS quality_class
"""

_SNAPSHOTS = f"""
    SELECT snapshot_year, {_ACTOR_COLUMNS}, max(year) = snapshot_year AS is_active,
           snapshot_year - max(year) AS years_since_active
    FROM (
        SELECT *, max(year) OVER (PARTITION BY actorid, snapshot_year) AS latest
        FROM actor_films
        JOIN (SELECT range::INT AS snapshot_year FROM range(2000, 2024)) ON year <= snapshot_year
    )
    GROUP BY actorid, snapshot_year
"""


def build_history_sql(condition: str) -> str:
    """Return SQL for the SCD2 history of snapshot rows matching `condition`, without version ids."""
    return f"""
        SELECT actor_id, actor_name, quality_class, is_active, start_date,
               lead(start_date) OVER career - 1 AS end_date,
               lead(start_date) OVER career IS NULL AS is_current
        FROM (
            SELECT *, make_date(snapshot_year, 1, 1) AS start_date
            FROM ({_SNAPSHOTS}) WHERE {condition}
            WINDOW years AS (PARTITION BY actor_id ORDER BY snapshot_year)
            QUALIFY quality_class IS DISTINCT FROM lag(quality_class) OVER years
                 OR is_active IS DISTINCT FROM lag(is_active) OVER years
        )
        WINDOW career AS (PARTITION BY actor_id ORDER BY start_date)
    """


ACTOR_DIMENSION = f"""
    SELECT {_ACTOR_COLUMNS}, count(*) FILTER (year = 2023) > 0 AS is_active
    FROM (SELECT *, max(year) OVER (PARTITION BY actorid) AS latest FROM actor_films)
    GROUP BY actorid
"""

UPSERTED_ACTORS = f"""
    WITH loads AS (
        SELECT *, list_position([2020, 2022, 2021], snapshot_year) AS turn
        FROM ({_SNAPSHOTS}) WHERE snapshot_year IN (2020, 2021, 2022)
    )
    SELECT first_value(actor_name) OVER (PARTITION BY actor_id ORDER BY turn) AS actor_name,
           actor_id, films, quality_class, is_active
    FROM loads
    QUALIFY turn = max(turn) OVER (PARTITION BY actor_id)
"""

STAR_FILMS = f"""
    SELECT actor_name, film AS film_title, rating::VARCHAR AS film_rating
    FROM ({ACTOR_DIMENSION}) JOIN actor_films ON actorid = actor_id
    WHERE quality_class = 'star'
"""

YEARLY_SNAPSHOTS = f"""
    SELECT actor_id, snapshot_year, films, quality_class, is_active, years_since_active
    FROM ({_SNAPSHOTS})
"""

CLASS_TRANSITIONS = f"""
    WITH snapshots AS ({_SNAPSHOTS})
    SELECT this.snapshot_year, coalesce(prior.quality_class, 'new') AS from_class,
           this.quality_class AS to_class, count(*) AS actors,
           count(*) FILTER (this.is_active) AS active_actors
    FROM snapshots this
    LEFT JOIN snapshots prior
        ON prior.actor_id = this.actor_id AND prior.snapshot_year = this.snapshot_year - 1
    WHERE this.snapshot_year >= 2001
    GROUP BY ALL
"""

EXPORTED_FILMS = f"""
    SELECT actorid AS actor_id, film_position::INT AS film_position, film, votes::VARCHAR AS votes,
           rating::VARCHAR AS rating, filmid, 4 AS member_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY actorid ORDER BY {_FILM_ORDER}) AS film_position
        FROM actor_films
    )
"""

HISTORY_AFTER_2021 = build_history_sql(
    "actor_name IS NOT NULL AND snapshot_year = 2021"
)
HISTORY_AFTER_2022 = build_history_sql(
    "actor_name IS NOT NULL AND snapshot_year IN (2021, 2022)"
)
FULL_HISTORY = build_history_sql("actor_name IS NOT NULL")

HISTORY_AUDIT = f"""
    SELECT s.actor_id, s.actor_name AS current_actor_name, s.quality_class AS current_quality,
           s.is_active AS current_is_active, h.quality_class AS scd_quality,
           h.is_active AS scd_is_active, h.start_date, h.end_date, h.is_current
    FROM ({_SNAPSHOTS}) s
    LEFT JOIN (SELECT * FROM ({HISTORY_AFTER_2022}) WHERE is_current) h USING (actor_id)
    WHERE s.snapshot_year = 2023
    ORDER BY s.actor_id
"""

REFRESHED_WAREHOUSE = f"""
    WITH loads AS (
        SELECT *, list_position([2020, 2022, 2021, 2023], snapshot_year) AS turn,
               first_value(actor_name) OVER (PARTITION BY actor_id ORDER BY turn) AS first_name
        FROM ({_SNAPSHOTS}) WHERE snapshot_year >= 2020
    ),
    changes AS (
        SELECT actor_id, quality_class, is_active, make_date(2023, turn, 1) AS start_date
        FROM loads WHERE turn <= 3 AND first_name IS NOT NULL
        WINDOW turns AS (PARTITION BY actor_id ORDER BY turn)
        QUALIFY quality_class IS DISTINCT FROM lag(quality_class) OVER turns
             OR is_active IS DISTINCT FROM lag(is_active) OVER turns
    ),
    versions AS (
        SELECT *, lead(start_date) OVER (PARTITION BY actor_id ORDER BY start_date) - 1 AS end_date,
               end_date IS NULL AS is_current
        FROM changes
    )
    SELECT actor_id, first_name AS actor_name, loads.quality_class AS current_quality,
           loads.is_active AS current_is_active, versions.quality_class AS scd_quality,
           versions.is_active AS scd_is_active, start_date, end_date, is_current
    FROM loads LEFT JOIN versions USING (actor_id) WHERE turn = 4
"""

RESTATED_HISTORY = f"""
    WITH corrected AS (
        SELECT * FROM actor_films
        QUALIFY 1 = row_number() OVER (
            PARTITION BY actorid, filmid ORDER BY votes DESC, rating DESC, year DESC, actor DESC
        )
    ),
    both_forms AS (
        SELECT *, 0 AS turn FROM ({FULL_HISTORY})
        UNION ALL SELECT *, 1 FROM ({FULL_HISTORY.replace("actor_films", "corrected")})
    )
    SELECT actor_id, start_date, last(end_date ORDER BY turn) AS end_date,
           last(quality_class ORDER BY turn) AS quality_class,
           last(is_active ORDER BY turn) AS is_active,
           CASE WHEN min(turn) = 1 THEN 'added'
                WHEN max(turn) = 0 THEN 'removed'
                WHEN count(DISTINCT (end_date, quality_class, is_active)) = 1 THEN 'kept'
                ELSE 'changed' END AS change_type
    FROM both_forms GROUP BY actor_id, start_date
"""

CREDITS_WITH_PRIOR_CLASS = f"""
    SELECT actorid AS actor_id, filmid, year AS film_year, rating, quality_class AS prior_class,
           is_active AS prior_is_active, start_date AS version_start
    FROM actor_films
    LEFT JOIN ({build_history_sql("true")}) versions
        ON versions.actor_id = actorid AND year(start_date) < year
        AND (end_date IS NULL OR year(end_date) >= year - 1)
"""

_COSTARS = """
    actors AS (SELECT DISTINCT actorid AS actor_id FROM actor_films),
    costars AS MATERIALIZED (
        SELECT DISTINCT a.actorid AS actor_id, b.actorid AS costar
        FROM actor_films a JOIN actor_films b USING (filmid) WHERE a.actorid <> b.actorid
    )
"""

_RANK_STEPS = ", ".join(f"""
    rank_{step + 1} AS MATERIALIZED (
        SELECT own.actor_id, own.costars,
               (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM rank_{step} WHERE costars = 0))
                   / (SELECT count(*) FROM actors)
                   + 0.85 * coalesce(sum(other.score / other.costars), 0) AS score
        FROM rank_{step} own
        LEFT JOIN costars USING (actor_id)
        LEFT JOIN rank_{step} other ON other.actor_id = costar
        GROUP BY own.actor_id, own.costars
    )
    """ for step in range(10))

COSTAR_RANK = f"""
    WITH {_COSTARS},
    rank_0 AS MATERIALIZED (
        SELECT actor_id, count(costar) AS costars, 1 / (SELECT count(*) FROM actors) AS score
        FROM actors LEFT JOIN costars USING (actor_id) GROUP BY actor_id
    ),
    {_RANK_STEPS}
    SELECT * FROM rank_10
"""

COSTAR_DISTANCE = f"""
    WITH RECURSIVE {_COSTARS},
    origin AS (
        SELECT actorid FROM actor_films
        GROUP BY actorid ORDER BY count(DISTINCT filmid) DESC, actorid LIMIT 1
    ),
    reached (actor_id, distance) USING KEY (actor_id) AS (
        SELECT actorid, 0 FROM origin
        UNION ALL
        SELECT DISTINCT costar, distance + 1 FROM reached JOIN costars USING (actor_id)
        WHERE costar NOT IN (SELECT actor_id FROM recurring.reached)
    )
    SELECT actor_id, (SELECT actorid FROM origin) AS origin_id, distance
    FROM actors LEFT JOIN reached USING (actor_id)
"""
