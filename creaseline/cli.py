"""Command-line interface with one subcommand per job, run against the lake given by `--lake`."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creaseline.evaluation.metrics import usable_scores
from creaseline.evaluation.significance import compare_with_baseline
from creaseline.features.history import ScoringHistory
from creaseline.features.tables import MATCH_SET
from creaseline.ingest import (
    archives,
    bronze,
    fixtures,
    matches,
    responses,
    teams,
    venues,
)
from creaseline.ingest.folders import ingest_match_folder
from creaseline.ingest.stored import adopt_stored_tables
from creaseline.models import (
    chases,
    comparison,
    ground_model,
    grounds,
    outlook,
    scoring,
    training,
)
from creaseline.models.bundle import Bundle, production_bundle
from creaseline.plans import backfill, refresh, release, warehouse
from creaseline.quality import delivery_keys, drift
from creaseline.runtime import build_session
from creaseline.sources import files
from creaseline.sources.lake import Lake
from creaseline.sources.tables import SCHEMAS, stream_table
from creaseline.streaming import ingest as ingest_streams
from creaseline.streaming import predictions as prediction_streams
from creaseline.streaming.responses import ResponsePipeline
from creaseline.streaming.teams import stream_team_state
from creaseline.warehouse import serving
from creaseline.warehouse.gold import FACT_MATCHES

CommandHandler = Callable[[Lake, Namespace], object]

_COMMANDS: dict[str, tuple[CommandHandler, dict[str, dict]]] = {}

_STRICT_OPTION = {
    "--strict": {
        "action": "store_true",
        "help": "stop at orphan aliases or failed checks",
    }
}
_SEASONS_OPTION = {"--seasons": {"nargs": "+", "default": archives.DEFAULT_SEASONS}}
_LEAGUE_MARKERS_OPTION = {
    "--league-markers": {"nargs": "+", "default": fixtures.LEAGUE_MARKERS}
}

_TRAINERS = {
    "baseline": training.train_baseline,
    "logistic": training.train_logistic,
    "boosted": training.train_boosted,
}

# Maps each stream to the input table that defines the schema of its source files.
_STREAM_INPUTS = {
    "match-files": "match_files",
    "captures": "http_captures",
    "responses": "http_captures",
    "fixtures": "http_responses",
    "venues": "http_responses",
    "team-state": "silver_matches",
    "requests": "prediction_requests",
    "calibration": "prediction_log",
}


def _register_command(
    name: str, arguments: dict[str, dict] | None = None
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, arguments or {})
        return handler

    return register


def _read_parquet(lake: Lake, path: str, table: str) -> DataFrame:
    return lake.spark.read.schema(SCHEMAS[table]).parquet(path)


@_register_command("adopt", {"data_dir": {}})
def _bootstrap_lake(lake: Lake, args: Namespace) -> list[str]:
    """Bootstrap the lake from the stored matches, deliveries and response log in a folder."""
    return adopt_stored_tables(lake, args.data_dir).tables()


@_register_command("load-teams", {"csv": {}})
def _load_team_aliases(lake: Lake, args: Namespace) -> DataFrame:
    """Overwrite the team alias table from a CSV file."""
    return teams.load_team_alias_csv(lake, args.csv)


@_register_command("extract", {"folder": {}} | _SEASONS_OPTION)
def _extract_archives(lake: Lake, args: Namespace) -> dict:
    """Extract the documents for the selected seasons from a folder of ZIP archives."""
    archives_df = files.read_archive_folder(lake.spark, args.folder)
    return archives.extract_archives(lake, archives_df, args.seasons)


@_register_command("load-bronze", {"folder": {"nargs": "?"}})
def _load_bronze(lake: Lake, args: Namespace) -> dict:
    """Load a folder of JSON files (default: the extracted files) into the bronze table."""
    if args.folder:
        return bronze.load_bronze(
            lake, files.read_match_folder(lake.spark, args.folder)
        )
    return bronze.load_bronze(lake, archives.extracted_match_files(lake))


@_register_command("load-matches")
def _load_matches(lake: Lake, args: Namespace) -> dict:
    """Parse new bronze documents into matches and deliveries."""
    return matches.load_unparsed_matches(lake)


@_register_command("ingest-folder", {"folder": {}})
def _ingest_folder(lake: Lake, args: Namespace) -> DataFrame:
    """Ingest a folder of JSON files into bronze and silver, and report each file's status."""
    return ingest_match_folder(lake, args.folder)


@_register_command("correct", {"folder": {}})
def _apply_corrections(lake: Lake, args: Namespace) -> dict:
    """Load a folder of new and corrected JSON files end to end into the star schema."""
    return warehouse.load_into_star_schema(
        lake, files.read_match_folder(lake.spark, args.folder)
    )


@_register_command(
    "reparse", {"--limit": {"type": int, "default": 0, "help": "first N ids only"}}
)
def _reparse(lake: Lake, args: Namespace) -> dict:
    """Reparse all bronze documents, for example after a parser change."""
    documents = matches.limit_documents(lake.read(bronze.BRONZE_MATCHES), args.limit)
    return matches.load_matches(lake, documents)


@_register_command("land", {"captures": {}})
def _land(lake: Lake, args: Namespace) -> dict:
    """Append a Parquet table of captured responses to the response log."""
    return responses.land_responses(
        lake, _read_parquet(lake, args.captures, "http_captures")
    )


@_register_command(
    "load-pages", {"venue_yaml": {}} | _STRICT_OPTION | _LEAGUE_MARKERS_OPTION
)
def _load_pages(lake: Lake, args: Namespace) -> None:
    """Parse the response log into venues, venue aliases and fixtures."""
    aliases = files.read_venue_alias_yaml(lake.spark, args.venue_yaml)
    warehouse.load_response_tables(
        lake, aliases, strict=args.strict, league_markers=args.league_markers
    )


@_register_command("backfill", {"folder": {}} | _SEASONS_OPTION)
def _backfill(lake: Lake, args: Namespace) -> DataFrame:
    """Backfill match facts from a folder of ZIP archives."""
    archives_df = files.read_archive_folder(lake.spark, args.folder)
    backfill.backfill(lake, archives_df, lake.read(teams.TEAM_ALIASES), args.seasons)
    return backfill.count_by_season(lake)


@_register_command(
    "build",
    _STRICT_OPTION
    | {"--rebuild": {"action": "store_true", "help": "start from nothing"}},
)
def _build_layers(lake: Lake, args: Namespace) -> DataFrame:
    """Update the gold and feature layers, and list the failed data quality checks."""
    aliases = lake.read(teams.TEAM_ALIASES)
    report = warehouse.build_layers(
        lake, aliases, strict=args.strict, rebuild=args.rebuild
    )
    return report.filter("failures > 0")


@_register_command("check-keys")
def _check_keys(lake: Lake, args: Namespace) -> dict:
    """Check that delivery keys are unique, and report gaps in over and ball numbers."""
    return {
        "passed": delivery_keys.check_delivery_keys(lake, lake.read(matches.DELIVERIES))
    }


@_register_command("drift")
def _report_schema_drift(lake: Lake, args: Namespace) -> DataFrame:
    """List every field and type in the bronze documents and responses, unmodelled fields first."""
    bronze_df = lake.read(bronze.BRONZE_MATCHES).selectExpr(
        "*", "match_id || '.json' AS file_name"
    )
    response_docs = drift.extract_response_documents(lake.read(responses.RESPONSES))
    field_profile = drift.profile_fields(
        drift.extract_file_documents(bronze_df).union(response_docs)
    )
    return field_profile.orderBy("modelled", "source", "path")


@_register_command("significance", {"log": {}, "--baseline": {"default": "baseline"}})
def _report_significance(lake: Lake, args: Namespace) -> DataFrame:
    """Report which models in a Parquet prediction log differ significantly from the baseline."""
    scores = usable_scores(_read_parquet(lake, args.log, "prediction_log"))
    return compare_with_baseline(scores, args.baseline)


@_register_command("train", {"model": {"choices": list(_TRAINERS)}})
def _train(lake: Lake, args: Namespace) -> DataFrame:
    """Train one model, log the run and show its metrics."""
    return _TRAINERS[args.model](lake, lake.read(MATCH_SET)).metrics


@_register_command("train-chases")
def _train_chase_model(lake: Lake, args: Namespace) -> DataFrame:
    """Train the ball-by-ball chase model and show its metrics."""
    deliveries_df = lake.read(matches.DELIVERIES)
    matches_df = lake.read(matches.MATCHES)
    return chases.train_chase_model(lake, deliveries_df, matches_df).metrics


@_register_command("train-grounds")
def _train_venue_cluster_model(lake: Lake, args: Namespace) -> DataFrame:
    """Cluster the venues, train the match model on the clusters and show its metrics."""
    input_tables = (
        matches.MATCHES,
        matches.DELIVERIES,
        venues.VENUE_ALIASES,
        venues.VENUES,
    )
    clusters = grounds.cluster_venues(*map(lake.read, input_tables))
    return ground_model.train_on_clusters(lake, lake.read(MATCH_SET), clusters).metrics


@_register_command("overfitting")
def _report_overfitting(lake: Lake, args: Namespace) -> DataFrame:
    """Compare each model's reliability curves on the training and holdout splits."""
    return comparison.overfitting_curves(lake, lake.read(MATCH_SET))


@_register_command("compare")
def _compare_models(lake: Lake, args: Namespace) -> DataFrame:
    """Compare the three models on the holdout split."""
    return comparison.compare_models(lake, lake.read(MATCH_SET))


@_register_command("publish")
def _publish(lake: Lake, args: Namespace) -> dict:
    """Fit the production model and publish its bundle and holdout predictions."""
    return training.publish_model(lake, lake.read(MATCH_SET)).holdout_metrics


@_register_command(
    "predict", {"requests": {}, "--bundle": {"help": "default: the published one"}}
)
def _predict(lake: Lake, args: Namespace) -> DataFrame:
    """Score a Parquet table of hypothetical matches, and upsert the predictions."""
    bundle = Bundle.load(lake.spark, args.bundle or production_bundle(lake))
    requests = _read_parquet(lake, args.requests, "prediction_requests")
    history = ScoringHistory.of(lake.read(FACT_MATCHES))
    with lake.transaction() as txn:
        predictions = scoring.predict_requests(txn, requests, history, bundle)
        return txn.upsert(
            prediction_streams.REQUEST_PREDICTIONS, predictions, ["request_id"]
        )


@_register_command("outlook", {"scores": {}, "cutoff": {"type": date.fromisoformat}})
def _forecast_standings(lake: Lake, args: Namespace) -> DataFrame:
    """Store teams' final-position probabilities, given rows of model, match_id and probability."""
    scores = lake.spark.read.parquet(args.scores)
    forecast = outlook.season_outlook(lake.read(FACT_MATCHES), scores, args.cutoff)
    with lake.transaction() as txn:
        return txn.replace(outlook.SEASON_OUTLOOK, forecast)


@_register_command("release", {"destination": {}, "--strict": {"action": "store_true"}})
def _release(lake: Lake, args: Namespace) -> DataFrame:
    """Replace the serving tables and model; --strict requires the model to beat the baselines."""
    tables = {name: lake.read(name) for name in serving.SERVED_TABLES}
    return release.build_release(
        tables, Lake(lake.spark, args.destination), strict=args.strict
    )


@_register_command("export", {"destination": {}})
def _export(lake: Lake, args: Namespace) -> DataFrame:
    """Overwrite the serving copy, which can then be queried as a standalone lake."""
    serving_lake = Lake(lake.spark, args.destination)
    serving.export_tables(
        {name: lake.read(name) for name in serving.SERVED_TABLES}, serving_lake
    )
    return serving.profile_tables(serving_lake)


@_register_command("compact", {"table": {}})
def _compact(lake: Lake, args: Namespace) -> None:
    """Compact a table's small files into fewer, larger files."""
    lake.compact(args.table)


@_register_command("bucket", {"number": {"type": int}})
def _bucket(lake: Lake, args: Namespace) -> None:
    """Bucket the silver matches and deliveries by match id to avoid a shuffle when joining them."""
    warehouse.bucket_by_match(lake, args.number)


@_register_command("sql", {"query": {}})
def _run_sql(lake: Lake, args: Namespace) -> DataFrame:
    """Run a SQL query against the lake, using qualified table names such as gold.fact_matches."""
    return serving.run_report_query(lake.spark, lake.root, args.query)


@_register_command(
    "refresh",
    {"data_dir": {}, "run_id": {}}
    | _STRICT_OPTION
    | _SEASONS_OPTION
    | _LEAGUE_MARKERS_OPTION,
)
def _refresh(lake: Lake, args: Namespace) -> DataFrame:
    """Run the weekly refresh end to end; reuse a run id to resume that run."""
    settings = refresh.RefreshSettings(args.strict, args.seasons, args.league_markers)
    inputs = refresh.RefreshInputs.from_folder(lake.spark, args.data_dir)
    refresh.refresh(lake, inputs, args.run_id, settings)
    return refresh.table_sizes(lake)


def _start_stream(
    lake: Lake, name: str, folder: str, args: Namespace
) -> StreamingQuery:
    stream_df = stream_table(
        lake.spark, folder, _STREAM_INPUTS[name], args.files_per_batch
    )
    if name == "responses":
        return ResponsePipeline(lake).start(stream_df, args.interval)
    if name == "team-state":
        return stream_team_state(
            lake, stream_df, lake.read(teams.TEAM_ALIASES), args.interval
        )
    if name == "requests":
        bundle = Bundle.load(lake.spark, production_bundle(lake))
        history = ScoringHistory.of(lake.read(FACT_MATCHES)).stored_in(lake)
        return prediction_streams.stream_requests(
            lake, stream_df, history, bundle, args.interval
        )
    start_query = {
        "match-files": ingest_streams.stream_match_files,
        "captures": ingest_streams.stream_captures,
        "fixtures": ingest_streams.stream_fixtures,
        "venues": ingest_streams.stream_venues,
        "calibration": prediction_streams.stream_calibration,
    }[name]
    return start_query(lake, stream_df, args.interval)


@_register_command(
    "stream",
    {
        "inputs": {
            "nargs": "+",
            "metavar": "NAME FOLDER",
            "help": f"one of {', '.join(_STREAM_INPUTS)}, and where its Parquet files arrive",
        },
        "--interval": {"help": "such as '1 minute'; default: catch up and stop"},
        "--files-per-batch": {"type": int},
    },
)
def _run_streams(lake: Lake, args: Namespace) -> None:
    """Stream incoming files into tables. Streams run concurrently, and all stop if one fails."""
    folders = dict(zip(args.inputs[::2], args.inputs[1::2], strict=True))
    if unknown_streams := folders.keys() - _STREAM_INPUTS.keys():
        raise ValueError(
            f"there is no stream called {', '.join(sorted(unknown_streams))}"
        )
    active_queries = []
    try:
        active_queries.extend(
            _start_stream(lake, name, folder, args) for name, folder in folders.items()
        )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creaseline", description=__doc__)
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output", help="write a resulting table to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        for argument, options in arguments.items():
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("creaseline").setLevel(logging.INFO)
    result = args.job(Lake(build_session(), args.lake), args)
    if not isinstance(result, DataFrame):
        if result is not None:
            print(json.dumps(result, indent=2))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
