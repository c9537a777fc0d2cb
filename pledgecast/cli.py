"""The command line: one subcommand per job, each from input paths to output paths."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pledgecast import schemas
from pledgecast.jobs import preparation, training
from pledgecast.jobs.chain import STEPS, Chain
from pledgecast.jobs.daily import DailyTable
from pledgecast.jobs.upsert import CampaignTable
from pledgecast.jobs.word_report import build_word_report
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.store import ModelRegistry, ModelStore, load_model
from pledgecast.models.tuning import METRICS
from pledgecast.plans import discover_queries
from pledgecast.session import build_session
from pledgecast.sources.csv_export import DOUBLED_QUOTE, read_export_inferring_types
from pledgecast.sources.tables import read_validated, build_tokenizer, write_parquet
from pledgecast.streaming import feed
from pledgecast.streaming.job import StreamJob, read_stream
from pledgecast.streaming.learning import OnlineModel
from pledgecast.streaming.words import WordFrequencies

MAX_DISPLAY_ROWS = 50
# Each streaming job with the layout of the files that it reads.
STREAM_JOBS = {
    "prepare": (feed.PrepareMessages, schemas.CAMPAIGN_FEED),
    "score": (feed.ScoreMessages, schemas.CAMPAIGN_FEED),
    "quality": (feed.FeedQuality, schemas.CAMPAIGN_FEED),
    "countries": (feed.SuccessByCountry, schemas.CAMPAIGN_FEED),
    "confusion": (feed.OutcomeConfusion, schemas.CAMPAIGN_FEED),
    "words": (WordFrequencies, schemas.STORY_LINES),
    "learn": (OnlineModel, schemas.PREPARED_CAMPAIGNS),
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _definition(spark: SparkSession, args: Namespace) -> ModelDefinition:
    definition = (
        ModelDefinition.load(spark, args.definition)
        if args.definition
        else ModelDefinition()
    )
    if args.stop_words:
        stop_words = read_validated(spark, schemas.STOP_WORDS, args.stop_words)
        definition = replace(definition, tokenizer=build_tokenizer(stop_words))
    return replace(definition, min_df=args.min_df) if args.min_df else definition


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean a CSV export into a new Parquet table."""
    if args.multiline:
        preparation.prepare_multiline_export(spark, args.export, args.output)
    elif args.by_header:
        preparation.prepare_export_by_header(spark, args.export, args.output)
    elif args.infer_types:
        preparation.prepare(
            read_export_inferring_types(spark, args.export), args.output
        )
    else:
        preparation.prepare_export(spark, args.export, args.output, args.escape)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Store a CSV export as a raw table, and its malformed lines beside it."""
    preparation.ingest_export(
        spark, args.export, args.output, args.malformed, args.escape
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Divide a raw table into sound rows and a quarantine."""
    preparation.screen(spark, args.raw, args.valid, args.quarantine)


def _words(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the most frequent words of text files."""
    return build_word_report(spark, args.text).orderBy("list_name", "place")


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune and save a model, and show the test confusion counts."""
    definition = _definition(spark, args)
    candidates = definition.grid(**dict(args.grid)) if args.grid else None
    result = training.train_and_evaluate(
        spark, args.table, args.model, definition, candidates, args.metric, args.folds
    )
    return result.confusion.orderBy(result.confusion.columns)


def _tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search a grid of settings, save the best model, and show how every candidate did."""
    definition = _definition(spark, args)
    return training.search_grid(
        spark,
        args.table,
        args.model,
        dict(args.grid),
        args.metric,
        args.folds,
        definition,
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Train on each campaign's latest state in a table of cleaned messages, and score them all."""
    training.train_from_messages(
        spark, args.messages, args.model, args.output, _definition(spark, args)
    )


def _vectors(spark: SparkSession, args: Namespace) -> None:
    """Store a prepared table's features as vector columns for any MLlib learner."""
    training.write_feature_table(
        spark, args.table, args.output, _definition(spark, args)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model so that plain Spark can load it as a PipelineModel."""
    training.export_saved_model(spark, args.model, args.output)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a prepared table with a saved model, or with the one that a registry serves."""
    training.score_table(spark, load_model(spark, args.model), args.table, args.output)


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Copy a saved model into a registry and put it into service."""
    registry = ModelRegistry(spark, args.registry)
    registry.serve(registry.models.save(ModelStore(spark, args.model).load()))


def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a fresh model and serve it if it beats the registry's current one."""
    return training.retrain_and_promote(
        spark, args.table, args.registry, _definition(spark, args)
    )


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Prepare, train and score, reusing whatever an earlier run finished."""
    Chain(spark, args.export, args.work, _definition(spark, args)).run(args.step)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed's newest states into a stored campaign table."""
    table = CampaignTable(spark, args.table)
    if args.seed:
        table.seed(training.read_prepared(spark, args.seed))
    table.merge(read_validated(spark, schemas.CAMPAIGN_FEED, args.feed))


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load a range of the feed's arrival days into a table stored by day."""
    messages = read_validated(spark, schemas.CAMPAIGN_FEED, args.feed)
    DailyTable(spark, args.table).load(
        messages, args.first_day, args.last_day, args.resume
    )


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.kind is feed.ScoreMessages:
        return feed.ScoreMessages(spark, args.folder, load_model(spark, args.model))
    if args.kind is feed.OutcomeConfusion:
        return feed.OutcomeConfusion(
            spark, args.folder, read_validated(spark, schemas.SCORE_LOG, args.score_log)
        )
    if args.kind is OnlineModel:
        return OnlineModel(spark, args.folder, _definition(spark, args))
    return args.kind(spark, args.folder)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job = _create_stream_job(spark, args)
    job.start(
        read_stream(spark, args.schema, args.arrivals, args.files_per_batch), args.every
    ).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a data folder."""
    result = discover_queries()[args.name](spark, args.data_dir)
    return write_parquet(result, args.output) if args.output else result


def _add_definition_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--definition",
        help="folder of a saved definition or model to take the settings from",
    )
    parser.add_argument(
        "--stop-words",
        help="Parquet table with a column 'word' (default: Spark's English list)",
    )
    parser.add_argument(
        "--min-df", type=int, help="campaigns that a term must appear in"
    )


def _grid_axis(text: str) -> tuple[str, list]:
    name, _, values = text.partition("=")
    if (
        name
        not in {setting.name for setting in fields(ModelDefinition)} - {"tokenizer"}
        or not values
    ):
        raise ArgumentTypeError(
            f"{text!r} is not a model setting with values, like penalty=0,0.01"
        )
    return name, json.loads(f"[{values}]")


def _add_search_options(parser: ArgumentParser, metric: str, needs_grid: bool) -> None:
    about = "values of a setting, like penalty=0,0.01 or standardise=true,false; may be repeated"
    parser.add_argument(
        "--grid", type=_grid_axis, action="append", required=needs_grid, help=about
    )
    parser.add_argument(
        "--metric",
        choices=METRICS,
        default=metric,
        help="picks the winner (default: %(default)s)",
    )
    parser.add_argument(
        "--folds", type=int, help="cross-validate instead of using one holdout"
    )


def _add_stream_jobs(parser: ArgumentParser) -> None:
    jobs = parser.add_subparsers(required=True, metavar="job")
    for name, (kind, schema) in STREAM_JOBS.items():
        job = jobs.add_parser(name, help=kind.__doc__.splitlines()[0])
        job.set_defaults(kind=kind, schema=schema)
        job.add_argument("arrivals")
        job.add_argument("folder", help="where the job keeps its tables and progress")
        job.add_argument(
            "--every",
            help="keep polling at this interval, like '1 minute' (default: stop when done)",
        )
        job.add_argument("--files-per-batch", type=int)
    jobs.choices["score"].add_argument("model")
    jobs.choices["confusion"].add_argument("score_log")
    _add_definition_options(jobs.choices["learn"])


def build_parser() -> ArgumentParser:
    """The parser of all subcommands."""
    parser = ArgumentParser(
        prog="pledgecast", description="Crowdfunding campaign jobs on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *paths: str) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for path in paths:
            own.add_argument(path)
        return own

    prepare = add(_prepare, "export", "output")
    ingest = add(_ingest, "export", "output", "malformed")
    dialect = prepare.add_mutually_exclusive_group()
    dialect.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    dialect.add_argument(
        "--by-header",
        action="store_true",
        help="files may differ in their columns and order",
    )
    dialect.add_argument(
        "--infer-types",
        action="store_true",
        help="go by the files' one header, and infer types",
    )
    for reader in (dialect, ingest):
        reader.add_argument(
            "--escape",
            default=DOUBLED_QUOTE,
            help="escapes a quote in a field (default: a quote)",
        )
    add(_validate, "raw", "valid", "quarantine")
    add(_words, "text")

    train = add(_train, "table", "model")
    promote = add(_promote, "table", "registry")
    chain = add(_chain, "export", "work")
    chain.add_argument("--step", choices=STEPS, help="run only this step")
    tune = add(_tune, "table", "model")
    history = add(_history, "messages", "model", "output")
    _add_search_options(train, "rmse", needs_grid=False)
    _add_search_options(tune, "auc", needs_grid=True)
    for trainer in (
        train,
        promote,
        chain,
        tune,
        history,
        add(_vectors, "table", "output"),
    ):
        _add_definition_options(trainer)
    add(_export, "model", "output")
    add(_score, "model", "table", "output")
    add(_serve, "model", "registry")

    add(_upsert, "feed", "table").add_argument(
        "--seed", help="prepared table to start over from"
    )
    daily = add(_daily, "feed", "table")
    daily.add_argument("--first-day", type=date.fromisoformat)
    daily.add_argument("--last-day", type=date.fromisoformat)
    daily.add_argument(
        "--resume",
        action="store_true",
        help="skip the days to which the feed has added nothing",
    )
    _add_stream_jobs(add(_stream))

    query = add(_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="also store the result as a new Parquet table")
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and show the start of its result, if it has one."""
    result = args.command(spark, args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start Spark and run the job, with its reports in the log."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pledgecast").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        except (
            schemas.SchemaError,
            FileNotFoundError,
            FileExistsError,
            AnalysisException,
        ) as error:
            raise SystemExit(f"pledgecast: {error}") from error
