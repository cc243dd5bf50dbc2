"""Input table readers and their explicit schemas. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "match_archives": "archive_id bigint, downloaded_at timestamp, content binary",
    "match_files": "file_name string, ingested_at timestamp, raw_content string",
    "silver_matches": """
        match_id string, season string, match_date date, venue string, city string,
        team_home string, team_away string, toss_winner string, toss_decision string,
        winner string, win_margin_type string, win_margin int, method string,
        player_of_match string, officials string, raw_ingested_at timestamp, parsed_at timestamp
    """,
    "silver_deliveries": """
        match_id string, innings smallint, over_number smallint, ball_in_over smallint,
        batting_team string, bowling_team string, batter string, non_striker string,
        bowler string, runs_batter smallint, runs_extras smallint, runs_total smallint,
        extras_type string, wicket_kind string, player_out string
    """,
    "http_captures": """
        capture_id bigint, source string, url string, status_code int, headers string,
        content binary, fetched_at timestamp
    """,
    "http_responses": """
        response_id bigint, source string, url string, status_code int, response_body string,
        response_text string, content_sha256 string, headers string, fetched_at timestamp
    """,
    "team_aliases": "team_variant string, team_canonical string, team_short_name string",
    "venue_aliases": "entry_id bigint, venue_alias string, page_title string",
    "team_listings": "team_canonical string, team_short_name string, listed_at timestamp",
    "prediction_requests": """
        request_id bigint, target_date date, team_home string, team_away string, venue string,
        requested_at timestamp
    """,
    "prediction_log": """
        match_id string, model string, split string, match_date date,
        predicted_probability double, actual_outcome int
    """,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table `name` from the `<name>.parquet` file or directory in `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `folder` using the schema of input table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
