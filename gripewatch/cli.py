"""Command-line interface for running the jobs."""

import argparse
import logging
import pkgutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from gripewatch.analytics.periods import Periods
from gripewatch.extract import Extract
from gripewatch.functions.times import utc_now
from gripewatch.plans import analyse, by_name, end_to_end, load, tag
from gripewatch.runtime.scratch import save_table
from gripewatch.runtime.session import build_session
from gripewatch.schemas import (
    BURST_TEMPLATES,
    KEYWORD_RULES,
    RAW_FEEDBACK,
    TAXONOMY,
    TIME_ORDER,
)
from gripewatch.sources.csv_files import write_csv
from gripewatch.sources.feed import CSV_NAMES
from gripewatch.sources.landing import LandingIngest
from gripewatch.sources.synthetic import SEED, synth_feed
from gripewatch.streaming.end_to_end import FeedToAlerts
from gripewatch.tagging.batching import BATCH_SIZE
from gripewatch.tagging.calls import CallLog, CallPolicy
from gripewatch.tagging.clients import HttpClient
from gripewatch.tagging.keywords import KeywordRules
from gripewatch.tagging.prompts import MODEL
from gripewatch.tagging.tagger import Tagger
from gripewatch.taxonomy import FOCUS_CAUSE, STANDARD_TAXONOMY, Taxonomy
from gripewatch.warehouse.retention import RETENTION_DAYS, apply_retention
from gripewatch.warehouse.tables import Warehouse

_PATH_HELP = {
    "input": "Parquet table, CSV file or folder of CSV files to read",
    "output": "where to write; an earlier result is replaced",
    "warehouse": "folder of the warehouse",
    "extract": "folder with one Parquet table per name, such as feedback.parquet",
    "landing": "folder in which CSV exports arrive",
    "location": "folder for the accepted table, the quarantine and the record of files read",
    "templates": "Parquet table of labelled text templates",
    "archive": "folder of the archive, which is a warehouse of its own",
    "feed": "folder in which Parquet files of the feed arrive",
    "state": "folder for the job's checkpoint, quarantine, detector table and alert log",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in `argv`, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gripewatch").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _synth(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a made-up, hand-labelled CSV feed that ends in a burst of billing complaints."""
    templates = spark.read.schema(BURST_TEMPLATES).parquet(options.templates)
    feed = synth_feed(
        templates,
        options.as_of,
        options.product,
        options.background,
        options.burst,
        seed=options.seed,
    )
    write_csv(feed.withColumnsRenamed(CSV_NAMES), options.output, TIME_ORDER)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the new CSV exports of a landing folder into a typed table."""
    LandingIngest(spark, options.location).run(options.landing)


def _tag(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tag a feed through a model and export it as CSV."""
    with _checked_tagger(spark, options) as tagger:
        tag.tag_feedback(spark, options.input, options.output, tagger)


def _tag_offline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tag a feed from its hand labels and export it as CSV."""
    tag.tag_from_labels(spark, options.input, options.output)


def _tag_backlog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tag the stored items that have no tag or only the fallback."""
    with _checked_tagger(spark, options) as tagger:
        tag.tag_backlog(spark, options.warehouse, tagger, options.as_of)


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a warehouse, empty or from the feedback and tag tables of an extract."""
    initial_data = Extract(spark, options.extract).stored() if options.extract else None
    Warehouse.create(spark, options.warehouse, initial_data, options.namespace)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert tagged rows into the warehouse."""
    load.load_warehouse(spark, options.input, options.warehouse, options.as_of)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite each warehouse table as one folder, ordered for reading."""
    Warehouse.open(spark, options.warehouse).compact()


def _retain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move old items to an archive, and print the paths of superseded data, which are safe to remove."""
    for path in apply_retention(
        spark, options.warehouse, options.archive, options.as_of, options.days
    ).obsolete_paths:
        print(path)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all stored feedback as time-ordered CSV."""
    load.export_feedback(
        Warehouse.open(spark, options.warehouse).feedback, options.output
    )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the four standard analyses and show the scorecard."""
    analyse.run_analyses(
        spark, options.warehouse, Periods(options.as_of), options.output
    ).show(truncate=False)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the dashboard report as one JSON file."""
    analyse.run_report(
        spark, options.warehouse, Periods(options.as_of), options.output, options.focus
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tag a feed through a model, load it, and publish the analyses and the report."""
    paths = (options.input, options.warehouse, options.output)
    with _checked_tagger(spark, options) as tagger:
        end_to_end.run_with_model(spark, *paths, Periods(options.as_of), tagger).show(
            truncate=False
        )


def _run_offline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tag a feed from its hand labels, load it, and publish the analyses and the report."""
    paths = (options.input, options.warehouse, options.output)
    end_to_end.run_offline(spark, *paths, Periods(options.as_of)).show(truncate=False)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tag and load the feed as it arrives and keep the alerts current."""
    feed = (
        spark.readStream.schema(RAW_FEEDBACK)
        .option("recursiveFileLookup", True)
        .parquet(options.feed)
    )
    with _checked_tagger(spark, options) as tagger:
        job = FeedToAlerts(
            spark,
            options.state,
            options.warehouse,
            tagger,
            lambda: Periods(options.as_of or utc_now()),
        )
        job.start(feed, options.every).awaitTermination()
        job.result().show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any ready-made query on a warehouse or an extract and write its result as a Parquet table."""
    location = options.warehouse or options.extract
    by_name.run_queries(
        spark, location, {options.query: options.output}, Periods(options.as_of)
    )[options.query].show()


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one SQL statement on the warehouse's feedback, feedback_tags and v_feedback_enriched."""
    warehouse = Warehouse.open(spark, options.warehouse)
    session = spark.newSession()
    warehouse.register_views()
    session.catalog.setCurrentDatabase(warehouse.namespace)
    result = session.sql(options.statement)
    (save_table(result, options.output) if options.output else result).show(
        truncate=False
    )


def _query_name(name: str) -> str:
    try:
        by_name.find_query(name)
    except LookupError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None
    return name


@contextmanager
def _checked_tagger(
    spark: SparkSession, options: argparse.Namespace
) -> Iterator[Tagger]:
    """Yield a tagger for a command. Once the command finishes, exit with an error if every model call failed."""
    tagger = _build_tagger(spark, options)
    yield tagger
    if tagger.batches["unanswered"] and not tagger.batches["answered"]:
        raise SystemExit(
            "No call to the model succeeded. The items sent have the fallback tag; run again to resend."
        )


def _build_tagger(spark: SparkSession, options: argparse.Namespace) -> Tagger:
    policy = CallPolicy(options.concurrency, options.pause, options.attempts)
    if options.client:
        factory = pkgutil.resolve_name(options.client)
    elif options.endpoint:
        factory = partial(
            HttpClient,
            options.endpoint,
            options.key_variable,
            options.key_header,
            dict(options.header),
        )
    else:
        factory = KeywordRules.from_table(
            spark.read.schema(KEYWORD_RULES).parquet(options.keyword_rules)
        ).client
        policy = CallPolicy.unthrottled(spark)
    taxonomy = STANDARD_TAXONOMY
    if options.taxonomy:
        taxonomy = Taxonomy.from_table(
            spark.read.schema(TAXONOMY).parquet(options.taxonomy)
        )
    call_log = CallLog(spark, options.call_log)
    return Tagger(
        factory,
        call_log,
        taxonomy,
        options.batch_size,
        policy,
        options.model,
        options.resend_unusable,
    )


def _build_parser() -> argparse.ArgumentParser:
    time_parser = _time_options()
    model_parser = _model_options()
    commands = {
        "synth": (_synth, ["templates", "output"], [time_parser, _synth_options()]),
        "ingest": (_ingest, ["landing", "location"], []),
        "tag": (_tag, ["input", "output"], [model_parser]),
        "tag-offline": (_tag_offline, ["input", "output"], []),
        "tag-backlog": (_tag_backlog, ["warehouse"], [time_parser, model_parser]),
        "create": (_create, ["warehouse"], []),
        "load": (_load, ["input", "warehouse"], [time_parser]),
        "compact": (_compact, ["warehouse"], []),
        "retain": (_retain, ["warehouse", "archive"], [time_parser]),
        "export": (_export, ["warehouse", "output"], []),
        "analyse": (_analyse, ["warehouse", "output"], [time_parser]),
        "report": (_report, ["warehouse", "output"], [time_parser]),
        "run": (_run, ["input", "warehouse", "output"], [time_parser, model_parser]),
        "run-offline": (_run_offline, ["input", "warehouse", "output"], [time_parser]),
        "watch": (_watch, ["feed", "warehouse", "state"], [model_parser]),
        "query": (_query, ["output"], [time_parser]),
        "sql": (_sql, ["warehouse"], []),
    }
    parser = argparse.ArgumentParser(
        prog="gripewatch", description="Tag, store and analyse customer feedback."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, path_args, parents) in commands.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=_PATH_HELP[path_arg]
            )
    _add_command_options(subparsers.choices)
    return parser


def _add_command_options(commands: dict[str, argparse.ArgumentParser]) -> None:
    commands["create"].add_argument("--extract", help=_PATH_HELP["extract"])
    commands["create"].add_argument(
        "--namespace",
        help="catalog namespace for the SQL names (derived from the folder)",
    )
    commands["retain"].add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="days to keep (%(default)s)"
    )
    commands["report"].add_argument(
        "--focus", default=FOCUS_CAUSE, help="root cause to feature"
    )
    commands["watch"].add_argument(
        "--as-of", type=datetime.fromisoformat, help="fixed UTC time (follow the clock)"
    )
    commands["watch"].add_argument(
        "--every", help='interval such as "1 minute" (stop when caught up)'
    )
    commands["query"].add_argument(
        "query", type=_query_name, help="such as anomaly_by_product"
    )
    source_group = commands["query"].add_mutually_exclusive_group(required=True)
    for path_arg in ("warehouse", "extract"):
        source_group.add_argument(f"--{path_arg}", help=_PATH_HELP[path_arg])
    commands["sql"].add_argument("statement")
    commands["sql"].add_argument("--output", help=_PATH_HELP["output"])


def _time_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="UTC time of the run (now)",
    )
    return parser


def _synth_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--product", required=True, help="product that all items are about"
    )
    parser.add_argument(
        "--background",
        type=int,
        default=170,
        help="items spread over 45 days (%(default)s)",
    )
    parser.add_argument(
        "--burst",
        type=int,
        default=34,
        help="billing items in the last 3 days (%(default)s)",
    )
    parser.add_argument("--seed", type=int, default=SEED)
    return parser


def _model_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    client_group = parser.add_mutually_exclusive_group(required=True)
    client_group.add_argument(
        "--client", metavar="MODULE:FACTORY", help="your own factory of model clients"
    )
    client_group.add_argument(
        "--endpoint", metavar="URL", help="service to post the JSON requests to"
    )
    client_group.add_argument(
        "--keyword-rules",
        metavar="PATH",
        help="Parquet table of rules to answer by, without a model",
    )
    add, policy = parser.add_argument, CallPolicy()
    add(
        "--key-variable",
        default="MODEL_API_KEY",
        help="executor variable with the endpoint's key (%(default)s)",
    )
    add(
        "--key-header",
        default="Authorization",
        help="header that carries the key (%(default)s)",
    )
    add(
        "--header",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="further header to send",
    )
    add(
        "--call-log",
        required=True,
        help="folder of saved responses; reuse it to avoid paying twice",
    )
    add(
        "--resend-unusable",
        action="store_true",
        help="ask again about items whose saved answers all failed",
    )
    add(
        "--taxonomy",
        metavar="PATH",
        help="Parquet table of allowed labels, instead of the standard ones",
    )
    add(
        "--model", default=MODEL, help="model name to put in the requests (%(default)s)"
    )
    add(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="items per call (%(default)s)",
    )
    add(
        "--concurrency",
        type=int,
        default=policy.concurrency,
        help="calls at a time (%(default)s)",
    )
    add(
        "--pause",
        type=float,
        default=policy.pause_seconds,
        help="seconds to wait after each call (%(default)s)",
    )
    add(
        "--attempts",
        type=int,
        default=policy.max_attempts,
        help="tries per batch (%(default)s)",
    )
    return parser
