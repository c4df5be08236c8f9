"""The command line: one command per job, for a person or a scheduler to call.

Jobs hand their results to each other through the folders of a workspace. Each folder can be placed
elsewhere with an option of its own.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swipewatch.models.boosting import TreeSettings
from swipewatch.models.registry import STAGES, ModelRegistry
from swipewatch.models.run_log import RunLog
from swipewatch.models.search import sample_tree_params
from swipewatch.models.supplied import SuppliedModel
from swipewatch.operators.currency import DollarRates
from swipewatch.operators.evaluation import SERVING_THRESHOLD
from swipewatch.operators.predictions import ALERT_RATIO
from swipewatch.operators.runs import rank_runs_by_recency
from swipewatch.plans import chains, loading, monitoring, preparation, scoring, training
from swipewatch.plans.chains import Locations
from swipewatch.queries.catalog import discover_queries
from swipewatch.session import build_session
from swipewatch.sources import storage
from swipewatch.streaming import landing, sliding_risk
from swipewatch.streaming.feeds import (
    DailyFeed,
    Feed,
    read_kafka_stream,
    read_dataset_stream,
)

MAX_DISPLAY_ROWS = 40

# The exit status by which shells recognise an interrupt.
EXIT_INTERRUPTED = 130

Job = Callable[[SparkSession, Namespace], DataFrame]
OptionsAdder = Callable[[ArgumentParser], None]


def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream messages into the landed dataset, with five risk flags and a fraud label."""
    at = _resolve_locations(args)
    return landing.land_with_risk(
        _build_feed(spark, args), _load_rates(spark, args), at.landed, at.checkpoint
    )


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the landed dataset with stored payments, flagged and labelled as one batch."""
    payments = spark.read.parquet(args.payments)
    return loading.backfill(
        payments, _load_rates(spark, args), _resolve_locations(args).landed
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the landed dataset to a new folder, with the loads of each date merged."""
    return loading.compact_loads(spark, _resolve_locations(args).landed, args.output)


def inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the landed dataset's schema, first rows and nulls."""
    landed = _resolve_locations(args).landed
    return preparation.inspect_dataset(spark.read.parquet(landed), landed)


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the model-ready dataset with the features and labels of the landed rows."""
    at = _resolve_locations(args)
    return preparation.prepare_risk_features(spark, at.landed, at.model_ready)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Prepare the landed rows, train boosted trees on them and register the model."""
    return chains.training_chain(
        spark, _resolve_locations(args), args.model, _get_candidate_params(args)
    )


def promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put a version of a model, by default the latest, in front of a stage."""
    registry = ModelRegistry(spark, _resolve_locations(args).tracking)
    registry.promote(args.model, args.stage, args.version)
    return registry.versions().select("model_name", "model_version", "stage", "run_id")


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the landed rows into the run date's predictions, then monitor all predictions."""
    options = {
        name: getattr(args, name) for name in ("run_time", "threshold", "alert_ratio")
    }
    model = (
        SuppliedModel.load(spark, args.model_folder)
        if args.model_folder
        else args.model
    )
    return chains.inference_chain(
        spark, _resolve_locations(args), model, args.stage, **options
    )


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure the share of predicted fraud, and record a notice if it is too high."""
    at = _resolve_locations(args)
    return monitoring.monitor(
        spark.read.parquet(at.predictions), at.tracking, args.alert_ratio
    )


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land the waiting messages, prepare, train, score and monitor."""
    feed = _build_feed(spark, args)
    rates = _load_rates(spark, args)
    at = _resolve_locations(args)
    return chains.full_chain(
        feed, rates, at, args.model, _get_candidate_params(args), args.alert_ratio
    )


def judge_windows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream older-layout messages into three-flag verdicts, one per sliding window."""
    at = _resolve_locations(args)
    return sliding_risk.land_window_verdicts(
        _build_feed(spark, args), at.landed, at.checkpoint
    )


def land_legacy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream older-layout messages into the landed dataset as typed payments."""
    at = _resolve_locations(args)
    return landing.land_legacy_payments(
        _build_feed(spark, args), at.landed, at.checkpoint
    )


def train_logistic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Prepare the scaled burst features of the landed payments, and train the logistic model."""
    at = _resolve_locations(args)
    preparation.prepare_burst_features(spark.read.parquet(at.landed), at.model_ready)
    run = training.train_logistic(spark, at.model_ready, at.tracking).run
    return RunLog(spark, at.tracking).entries(run.run_id)


def score_logistic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the predictions with those of a training run's logistic model."""
    at, run_id = _resolve_locations(args), args.run_id
    if args.payments:
        payments = spark.read.parquet(args.payments)
        return scoring.score_new_payments(payments, at.tracking, run_id, at.predictions)
    return scoring.score_scaled_payments(
        spark, at.tracking, run_id, at.model_ready, at.predictions
    )


def runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the recorded runs, newest first."""
    recorded = RunLog(spark, _resolve_locations(args).tracking).runs()
    return rank_runs_by_recency(recorded, args.experiment).orderBy(
        "experiment", "run_position"
    )


def check_storage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write, replace and read back a dataset in a new folder of the workspace."""
    folder = storage.create_unique_folder(spark, "storage-check", parent=args.workspace)
    return loading.check_storage(spark, folder, args.rows)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named job or report on a folder of tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def build_parser() -> ArgumentParser:
    """The parser of all commands. It leaves the function that runs a command in ``job``."""
    parser = ArgumentParser("swipewatch", description=__doc__)
    _add_key_value_option(parser, "--conf", "a Spark setting")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Job, *groups: OptionsAdder) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        own = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        own.set_defaults(job=job)
        for add_options in groups:
            add_options(own)
        return own

    command(land, _workspace_options, _feed_options, _rates_option)
    command(backfill, _workspace_options, _rates_option).add_argument(
        "--payments", required=True
    )
    command(compact, _workspace_options).add_argument(
        "--output", metavar="PATH", required=True
    )
    command(inspect, _workspace_options)
    command(prepare, _workspace_options)
    command(train, _workspace_options, _training_options)
    command(promote, _workspace_options, _stage_options).add_argument(
        "--version", type=int
    )
    command(score, _workspace_options, _stage_options, _decision_options, _alert_option)
    command(monitor, _workspace_options, _alert_option)
    command(
        run_all,
        _workspace_options,
        _feed_options,
        _rates_option,
        _training_options,
        _alert_option,
    )
    command(judge_windows, _workspace_options, _feed_options)
    command(land_legacy, _workspace_options, _feed_options)
    command(train_logistic, _workspace_options)
    command(score_logistic, _workspace_options, _logistic_options)
    command(runs, _workspace_options).add_argument("--experiment")
    command(check_storage, _workspace_options).add_argument(
        "--rows", type=int, default=1_000_000
    )
    command(query, _query_options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result. Returns the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    spark = build_session(f"swipewatch {args.job.__name__}", dict(args.conf))
    try:
        args.job(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)
    except KeyboardInterrupt:
        return EXIT_INTERRUPTED
    return 0


def _add_key_value_option(parser: ArgumentParser, option: str, meaning: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        option,
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=meaning,
    )


def _workspace_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "workspace", help="the folder below which the jobs keep their data"
    )
    for location in fields(Locations):
        option = "--" + location.name.replace("_", "-")
        parser.add_argument(
            option, metavar="PATH", help=f"instead of WORKSPACE/{location.name}"
        )


def _resolve_locations(args: Namespace) -> Locations:
    given = {
        location.name: getattr(args, location.name) for location in fields(Locations)
    }
    return Locations.below(
        args.workspace, **{name: path for name, path in given.items() if path}
    )


def _feed_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--messages", metavar="PATH", help="a Parquet dataset of messages"
    )
    source.add_argument(
        "--broker", nargs=2, metavar=("SERVERS", "TOPIC"), help="a Kafka topic"
    )
    _add_key_value_option(
        parser, "--source-option", "for the source, such as maxFilesPerTrigger=1000"
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval", help="keep running, with a batch every, say, '30 seconds'"
    )
    pace.add_argument(
        "--by-day", action="store_true", help="make a batch of each arrival day"
    )


def _build_feed(spark: SparkSession, args: Namespace) -> Feed:
    options = dict(args.source_option)
    if args.broker:
        feed = Feed(read_kafka_stream(spark, *args.broker, **options), args.interval)
    else:
        feed = Feed(read_dataset_stream(spark, args.messages, **options), args.interval)
    return (
        DailyFeed(feed, f"{_resolve_locations(args).checkpoint}/replay")
        if args.by_day
        else feed
    )


def _rates_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rates", metavar="PATH", help="a table of currency and dollar rate"
    )


def _load_rates(spark: SparkSession, args: Namespace) -> DollarRates:
    return (
        DollarRates(spark.read.parquet(args.rates))
        if args.rates
        else DollarRates.default(spark)
    )


def _training_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", default=training.TREE_MODEL, help="the name to register"
    )
    parser.add_argument(
        "--search", type=int, metavar="N", help="choose among N random settings"
    )


def _get_candidate_params(args: Namespace) -> list[TreeSettings]:
    return sample_tree_params(args.search) if args.search else [TreeSettings()]


def _stage_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", default=training.TREE_MODEL, help="the registered name"
    )
    parser.add_argument("--stage", choices=STAGES, default="Production")


def _decision_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model-folder", metavar="PATH", help="a saved Spark ML model to use"
    )
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC; by default now"
    )
    parser.add_argument(
        "--threshold",
        type=lambda text: text if text == scoring.TRAINED_THRESHOLD else float(text),
        default=SERVING_THRESHOLD,
        help=f"the probability that means fraud, or '{scoring.TRAINED_THRESHOLD}' for the model's own",
    )


def _logistic_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", required=True, help="the run that trained the model"
    )
    parser.add_argument(
        "--payments", metavar="PATH", help="instead of the model-ready dataset"
    )


def _alert_option(parser: ArgumentParser) -> None:
    parser.add_argument("--alert-ratio", type=float, default=ALERT_RATIO)


def _query_options(parser: ArgumentParser) -> None:
    names = sorted(discover_queries())
    parser.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result"
    )
