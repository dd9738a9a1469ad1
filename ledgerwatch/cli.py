"""The command line: one command per stage of the fraud workflow, and ``job`` for any ready-made job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.decisions import DECISION_THRESHOLD
from ledgerwatch.models.bundles import load_bundle
from ledgerwatch.models.fitting import (
    DEFAULT_SETTINGS,
    MissingClassError,
    ModelSettings,
)
from ledgerwatch.models.observed import select_on_observed
from ledgerwatch.models.selection import train_and_select
from ledgerwatch.operators.features import feature_names, feature_table
from ledgerwatch.operators.sampling import shuffle_rows
from ledgerwatch.plans import catalog
from ledgerwatch.plans.ledger import write_ingested
from ledgerwatch.plans.profiling import write_profile
from ledgerwatch.plans.scoring import write_scored
from ledgerwatch.plans.workflows import run_all_stages, run_on_dataset
from ledgerwatch.schemas import TRANSACTION_SCHEMA, to_ddl
from ledgerwatch.session import build_session
from ledgerwatch.sources import csv_dataset, topics
from ledgerwatch.sources.csv_lines import read_delivered_files, validate_lines
from ledgerwatch.sources.storage import exists, write_table
from ledgerwatch.streaming.ingest import read_ingest_stats, start_file_ingest
from ledgerwatch.streaming.latency import make_latency_monitor
from ledgerwatch.streaming.runner import StreamJob
from ledgerwatch.streaming.scoring import make_message_scorer, start_scorer
from ledgerwatch.streaming.totals import make_totals_updater

log = logging.getLogger(__name__)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate delivered CSV files into a typed table and a quarantine."""
    tables = write_ingested(
        validate_lines(read_delivered_files(spark, args.files)),
        f"{args.workdir}/ingest",
    )
    log.info(
        "Loaded %d lines and rejected %d",
        tables["transactions"].count(),
        tables["quarantine"].count(),
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files that are new in a folder, and print how the last files fared."""
    stream_job = StreamJob(f"{args.workdir}/deliveries", args.interval)
    start_file_ingest(spark, args.folder, stream_job).awaitTermination()
    read_ingest_stats(spark, stream_job).orderBy(F.desc("file_name")).show(
        truncate=False
    )


def profile(spark: SparkSession, args: Namespace) -> None:
    """Write the profile tables and print the headline figures."""
    figures = write_profile(_read_transactions(spark, args), f"{args.workdir}/profile")[
        "figures"
    ]
    figures.orderBy("segment", "metric").show(50, truncate=False)


def features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table and print the model features in order."""
    table = write_table(
        feature_table(_read_transactions(spark, args)), f"{args.workdir}/features"
    )
    print("\n".join(feature_names(table)))


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and compare the three classifiers, and save the best."""
    ledger = _read_transactions(spark, args, all_columns=args.observed_features)
    select = select_on_observed if args.observed_features else train_and_select
    select(
        ledger, f"{args.workdir}/training", _build_model_settings(args)
    ).comparison.show(truncate=False)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send transactions to the topic as JSON messages."""
    rows = _read_transactions(spark, args)
    if args.limit is not None:
        rows = shuffle_rows(rows).limit(args.limit)
    log.info(
        "Published %d messages",
        topics.publish(rows, _get_topic(args), keep_time=args.keep_time),
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the topic with the saved model and report running totals; without a topic, score the table in batch."""
    bundle = load_bundle(spark, args.model or f"{args.workdir}/training/bundle")
    topic = _get_topic(args)
    if not topic.is_available(spark):
        log.warning(
            "%s is not available; scoring the transactions in batch instead.", topic
        )
        write_scored(
            _read_transactions(spark, args),
            bundle,
            f"{args.workdir}/scored",
            args.threshold,
        )
        return
    stream_job = StreamJob(f"{args.workdir}/scorer", args.interval)
    if args.from_latest:
        stream_job.skip_backlog(topic.subscribe(spark))
    hooks = make_latency_monitor(spark, stream_job), make_totals_updater(
        spark, stream_job
    )
    start_scorer(
        topic.subscribe(spark),
        make_message_scorer(bundle, args.threshold),
        stream_job,
        *hooks,
    ).awaitTermination()


def run(spark: SparkSession, args: Namespace) -> None:
    """Profile the dataset, train on it and score it. An input is first exported as the dataset."""
    rows = _read_transactions(spark, args)
    if args.input:
        summary = run_all_stages(rows, args.workdir, _build_model_settings(args))
    else:
        summary = run_on_dataset(spark, args.workdir, _build_model_settings(args))
    summary.show(truncate=False, vertical=True)


def job(spark: SparkSession, args: Namespace) -> None:
    """Run one ready-made job on a folder of input tables."""
    if args.save and exists(spark, args.save):
        raise FileExistsError(f"{args.save} already exists; --save needs a new folder.")
    chosen = catalog.discover_jobs()[args.name]
    result = (
        chosen(spark, args.data, args.output)
        if catalog.writes_tables(chosen)
        else chosen(spark, args.data)
    )
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28}{catalog.summary(function)}"
                for name, function in catalog.discover_jobs().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.action(build_session(args.master, dict(args.conf)), args)
    except (FileExistsError, FileNotFoundError, MissingClassError) as error:
        log.error("%s", error)
        return 1
    return 0


def _read_transactions(
    spark: SparkSession, args: Namespace, *, all_columns: bool = False
) -> DataFrame:
    """``--input`` if it is given, otherwise the working folder's dataset."""
    path = args.input or f"{args.workdir}/dataset"
    if exists(spark, path) and (
        path.endswith(".parquet") or exists(spark, f"{path}/*.parquet")
    ):
        return (
            spark.read if all_columns else spark.read.schema(to_ddl(TRANSACTION_SCHEMA))
        ).parquet(path)
    return csv_dataset.read_dataset(spark, path)


def _get_topic(args: Namespace) -> topics.Topic:
    if args.brokers:
        return topics.KafkaTopic(args.brokers, args.topic)
    return topics.FolderTopic(f"{args.workdir}/topics/{args.topic}")


def _build_model_settings(args: Namespace) -> ModelSettings:
    return ModelSettings(forest_trees=args.trees, boosting_stages=args.stages)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerwatch", description="Fraud analytics for payment ledgers on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made jobs.")

    workdir = argparse.ArgumentParser(add_help=False)
    workdir.add_argument(
        "--workdir", required=True, help="folder in which the stages keep their results"
    )
    source = argparse.ArgumentParser(add_help=False, parents=[workdir])
    source.add_argument(
        "--input",
        help="transactions as CSV or Parquet; by default the dataset in the working folder",
    )
    models = argparse.ArgumentParser(add_help=False)
    models.add_argument(
        "--trees",
        type=int,
        default=DEFAULT_SETTINGS.forest_trees,
        help="trees in the random forest",
    )
    models.add_argument(
        "--stages",
        type=int,
        default=DEFAULT_SETTINGS.boosting_stages,
        help="boosting stages",
    )
    transport = argparse.ArgumentParser(add_help=False)
    transport.add_argument(
        "--brokers",
        help="Kafka bootstrap servers; without them a folder stands in for the topic",
    )
    transport.add_argument("--topic", default=topics.DEFAULT_TOPIC)
    trigger = argparse.ArgumentParser(add_help=False)
    trigger.add_argument(
        "--interval",
        help="keep running, with a micro-batch this often, such as '1 second'",
    )

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=catalog.summary(action), parents=parents
        )
        options.set_defaults(action=action)
        return options

    command(ingest, workdir).add_argument(
        "files", help="a delivered CSV file, or a folder of them"
    )
    command(watch, workdir, trigger).add_argument(
        "folder", help="the folder to which CSV files are delivered"
    )
    command(profile, source)
    command(features, source)
    command(train, source, models).add_argument(
        "--observed-features",
        action="store_true",
        help="use the data's own merchant types and extra numeric columns",
    )
    options = command(publish, source, transport)
    options.add_argument(
        "--limit", type=int, help="publish a repeatable random trial batch of this size"
    )
    options.add_argument(
        "--keep-time",
        action="store_true",
        help="keep the payment time instead of the send time",
    )
    options = command(score, source, transport, trigger)
    options.add_argument(
        "--model",
        help="a saved bundle; by default the one trained in the working folder",
    )
    options.add_argument(
        "--threshold",
        type=float,
        default=DECISION_THRESHOLD,
        help="probability from which to raise an alert",
    )
    options.add_argument(
        "--from-latest",
        action="store_true",
        help="on a first start, skip the waiting messages",
    )
    command(run, source, models)
    options = command(job)
    options.add_argument(
        "name",
        choices=catalog.discover_jobs(),
        metavar="NAME",
        help="a name shown by the list command",
    )
    options.add_argument("--data", required=True, help="folder of input tables")
    options.add_argument(
        "--output", help="folder for the tables that the job itself writes"
    )
    options.add_argument(
        "--save", help="also store the job's result as Parquet, in this new folder"
    )
    options.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    return parser
