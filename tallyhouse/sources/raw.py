"""Schemas and readers for the raw source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

_MESSAGE_SCHEMA = (
    "msg_id bigint, topic_partition int, received_at timestamp_ntz, value string"
)

SCHEMAS = {
    "actor_films": (
        "actor string, actorid string, film string, filmid string, year int, votes int, "
        "rating decimal(3,1)"
    ),
    "games": (
        "game_id bigint, game_date_est date, season int, home_team_id bigint, "
        "visitor_team_id bigint"
    ),
    "game_details": (
        "load_seq bigint, game_id bigint, team_id bigint, player_id bigint, player_name string, "
        "minutes_played int, pts int, reb int, ast int"
    ),
    "web_events": (
        "user_id bigint, device_id bigint, host string, url string, event_time string, "
        "load_date date"
    ),
    "web_stream": _MESSAGE_SCHEMA,
    "edge_stream": _MESSAGE_SCHEMA,
    "address_reviews": "review_id bigint, ip string, reviewed_on date, is_machine boolean",
    "arena_matches": (
        "match_id string, playlist_id string, mapid string, is_team_game boolean, "
        "completion_date timestamp_ntz"
    ),
    "match_details": (
        "match_id string, player_gamertag string, team int, player_total_kills int, "
        "player_total_deaths int, player_total_assists int, player_total_headshots int, "
        "did_win boolean"
    ),
    "medals_matches_players": "match_id string, player_gamertag string, medal_id bigint, count int",
    "medals": "medal_id bigint, name string, classification string, description string",
    "maps": "mapid string, name string, description string",
    "match_detail_csv": "line_id bigint, file_name string, line string",
}


def read_source(spark: SparkSession, source_folder: str, name: str) -> DataFrame:
    """Read the raw table `name` from the `<name>.parquet` file or folder in `source_folder`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join_path(source_folder, f"{name}.parquet")
    )


def stream_source(spark: SparkSession, source_folder: str, name: str) -> DataFrame:
    """Stream the files of the raw table `name` directly from `source_folder`."""
    return read_deliveries(spark, build_source_glob(source_folder, name), name)


def read_deliveries(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, using the raw table's declared schema.

    `maxFileAge` is raised because by default Spark ignores files more than a week older than the
    newest one, which could skip restored files.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFileAge", "4000000d")
        .parquet(folder)
    )


def build_source_glob(source_folder: str, name: str) -> str:
    """Return a raw table's path as a glob, so that `readStream` also accepts a single file."""
    return files.join_path(source_folder, f"{name}.{{parquet}}")


def read_optional_source(
    spark: SparkSession, source_folder: str, name: str
) -> DataFrame | None:
    """Read the raw table `name`, or return None if it does not exist."""
    if not files.exists(spark, files.join_path(source_folder, f"{name}.parquet")):
        return None
    return read_source(spark, source_folder, name)
