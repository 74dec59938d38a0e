"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.months import month_range, parse_month, parse_months
from comeback.operators.features import build_training_set
from comeback.operators.preparation import prepare_lines, union_feed_messages
from comeback.plans.ingest import ingest_files, load_lines
from comeback.plans.ledger import InvoiceLedger
from comeback.plans.prediction import (
    RunSettings,
    explain_customers,
    rank_customers,
    run_predictions,
    train_and_save,
)
from comeback.plans.promotion import ModelRegistry
from comeback.plans.training_tables import (
    RefreshableTrainingSet,
    backfill_snapshots,
    build_snapshots,
)
from comeback.queries import (
    baselines,
    customers,
    lines,
    loading,
    model_input,
    models,
    streams,
    training,
)
from comeback.session import start_session
from comeback.sources.delimited import ISO_DATE_FORMAT, Dialect, stream_text_lines
from comeback.sources.files import read_messages, stream_messages
from comeback.sources.schemas import EXPORT_COLUMNS, LINE_COLUMNS
from comeback.streaming.customers import LiveFeatures, LiveLabels, LiveScoresJob
from comeback.streaming.jobs import StreamJob
from comeback.streaming.lines import (
    CustomerMonthDays,
    DailySpend,
    FileLoadJob,
    PreparedLines,
)

log = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (
        loading,
        lines,
        customers,
        training,
        model_input,
        baselines,
        models,
        streams,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
FEED_TABLES = {
    "lines": PreparedLines,
    "month-days": CustomerMonthDays,
    "daily-spend": DailySpend,
}


def month(text: str) -> str:
    """Validate a ``yyyy-MM`` argument before Spark starts."""
    parse_month(text)
    return text


def month_list(text: str) -> list[str]:
    """Parse comma-separated months and month ranges, such as ``2011-03,2011-05..2011-09``."""
    months = []
    for part in text.split(","):
        first, separator, last = part.partition("..")
        months += month_range(first, last if separator else first)
    parse_months(months)
    return months


ARGUMENTS = {
    "source": {"help": "invoice files: a file, a folder or a pattern"},
    "feed": {"help": "Parquet files of feed messages"},
    "model": {"help": "folder of the saved model"},
    "target": {"help": "folder that the job writes to"},
    "table": {"choices": FEED_TABLES},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of the Parquet tables"},
    "--month": {
        "type": month,
        "required": True,
        "help": "the month to score or label, yyyy-MM",
    },
    "--months": {
        "type": month_list,
        "required": True,
        "help": "snapshots, as 2011-05..2011-09",
    },
    "--format": {
        "default": "csv",
        "help": "csv, parquet, orc, json, records or ledger",
    },
    "--export-names": {
        "action": "store_true",
        "help": "columns are named as in the CSV header",
    },
    "--separator": {"default": ","},
    "--no-header": {"action": "store_true"},
    "--date-format": {"default": ISO_DATE_FORMAT},
    "--by-name": {
        "action": "store_true",
        "help": "find columns by each file's own header",
    },
    "--features": {
        "type": lambda text: text.split(","),
        "default": RunSettings.features,
    },
    "--test-share": {"type": float, "default": RunSettings.test_share},
    "--boosted-trees": {"type": int, "default": RunSettings.boosted_trees},
    "--forest-trees": {"type": int, "default": RunSettings.forest_trees},
    "--max-depth": {"type": int, "default": RunSettings.max_depth},
    "--rebuild": {
        "action": "store_true",
        "help": "also build the months that are stored already",
    },
    "--every": {
        "help": "keep running at this interval, as '1 hour', instead of only catching up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "by default a batch takes all waiting files",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}
DIALECT_ARGS = ("--separator", "--no-header", "--date-format", "--by-name")
MODEL_ARGS = (
    "--features",
    "--test-share",
    "--boosted-trees",
    "--forest-trees",
    "--max-depth",
)
SOURCE_ARGS = ("source", "--format", "--export-names", *DIALECT_ARGS)
TRIGGER_ARGS = ("--every", "--files-per-batch")
STREAM_ARGS = ("feed", "target", *TRIGGER_ARGS)


def _build_dialect(args: Namespace) -> Dialect:
    return Dialect(
        args.separator, not args.no_header, args.date_format, by_name=args.by_name
    )


def _build_source_options(args: Namespace) -> dict:
    return {
        "input_path": args.source,
        "file_format": args.format,
        "records_path": f"{args.target if 'target' in args else args.model}/records",
        "dialect": _build_dialect(args),
        "columns": EXPORT_COLUMNS if args.export_names else LINE_COLUMNS,
    }


def _load_source_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_lines(spark, **_build_source_options(args)).select(*LINE_COLUMNS)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    messages = stream_messages(job.spark, args.feed, args.files_per_batch)
    job.start(messages, args.every).awaitTermination()


def predict(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate both classifiers, then score a later month."""
    month_options = {"training_months": args.months, "scoring_month": args.month}
    settings = RunSettings(
        **{field.name: vars(args)[field.name] for field in fields(RunSettings)}
    )
    (run,) = run_predictions(
        spark, **month_options, **_build_source_options(args), settings=[settings]
    )
    for line in run.report:
        log.info("%s", line)
    run.save(args.target)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load delimited files into a table of typed lines and quarantined records."""
    ingest_files(spark, args.source, args.target, _build_dialect(args))


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Write customer invoice lines with derived columns, keeping extra columns when read by name."""
    prepare_lines(load_lines(spark, **_build_source_options(args))).write.parquet(
        f"{args.target}/lines"
    )


def merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge feed messages into the ledger, initializing it from the invoice files if needed."""
    ledger = InvoiceLedger(spark, args.target)
    if ledger.is_unwritten():
        ledger.open_with(_load_source_lines(spark, args))
    ledger.merge(read_messages(spark, args.feed))


def snapshots(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing monthly snapshots in a training table."""
    build = build_snapshots if args.rebuild else backfill_snapshots
    build(_load_source_lines(spark, args), args.months, args.target)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving feed lines into a training set initialized from the invoice files."""
    ledger_df = _load_source_lines(spark, args)
    training_set = RefreshableTrainingSet(spark, args.target, args.months)
    training_set.open_with(ledger_df)
    training_set.refresh(ledger_df, read_messages(spark, args.feed)).groupBy(
        "row_status"
    ).count().show()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the gradient-boosted tree model."""
    train_and_save(
        build_training_set(_load_source_lines(spark, args), args.months), args.model
    )


def rank(spark: SparkSession, args: Namespace) -> None:
    """Rank customers by purchase probability for a month, using a saved model."""
    rank_customers(
        build_training_set(_load_source_lines(spark, args), [args.month]),
        args.model,
        args.target,
    )


def explain(spark: SparkSession, args: Namespace) -> None:
    """Write per-customer feature contributions for a saved gradient-boosted model."""
    features_df = build_training_set(_load_source_lines(spark, args), [args.month])
    explain_customers(features_df, args.model).write.parquet(f"{args.target}/reasons")


def close_month(spark: SparkSession, args: Namespace) -> None:
    """Retrain at month end, promote the new model if it is better, and score the next month."""
    all_lines = union_feed_messages(
        _load_source_lines(spark, args), read_messages(spark, args.feed)
    )
    registry = ModelRegistry(spark, args.target)
    registry.open_with(all_lines, args.months)
    registry.close_month(all_lines, args.month)


def follow_files(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load delimited files as they arrive in a directory."""
    job = FileLoadJob(spark, args.target, _build_dialect(args))
    text_lines = stream_text_lines(
        spark, args.source, job.dialect, args.files_per_batch
    )
    job.start(text_lines, args.every).awaitTermination()


def follow_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream the feed into a table of prepared lines or aggregates."""
    _run_stream(FEED_TABLES[args.table](spark, args.target), args)


def live_features(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update customer features from the feed."""
    job = LiveFeatures(spark, args.target)
    if job.table.is_unwritten():
        job.open_with(_load_source_lines(spark, args))
    _run_stream(job, args)


def live_labels(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the labels of an open month from the feed."""
    job = LiveLabels(spark, args.target, args.month)
    if job.table.is_unwritten():
        job.open_with(_load_source_lines(spark, args))
    _run_stream(job, args)


def live_scores(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each customer's purchase probability for a month from the feed."""
    job = LiveScoresJob(spark, args.target, args.month)
    if job.table.is_unwritten():
        job.open_with(_load_source_lines(spark, args), args.months)
    _run_stream(job, args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the standard queries."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    predict: (*SOURCE_ARGS, "target", "--months", "--month", *MODEL_ARGS),
    ingest: ("source", "target", *DIALECT_ARGS),
    prepare: (*SOURCE_ARGS, "target"),
    merge_feed: (*SOURCE_ARGS, "feed", "target"),
    snapshots: (*SOURCE_ARGS, "target", "--months", "--rebuild"),
    refresh: (*SOURCE_ARGS, "feed", "target", "--months"),
    train: (*SOURCE_ARGS, "model", "--months"),
    rank: (*SOURCE_ARGS, "model", "target", "--month"),
    explain: (*SOURCE_ARGS, "model", "target", "--month"),
    close_month: (*SOURCE_ARGS, "feed", "target", "--months", "--month"),
    follow_files: ("source", "target", *TRIGGER_ARGS, *DIALECT_ARGS),
    follow_feed: ("table", *STREAM_ARGS),
    live_features: (*SOURCE_ARGS, *STREAM_ARGS),
    live_labels: (*SOURCE_ARGS, *STREAM_ARGS, "--month"),
    live_scores: (*SOURCE_ARGS, *STREAM_ARGS, "--months", "--month"),
    query: ("name", "data_dir", "--output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "comeback",
        description="Repurchase prediction on Spark.",
        epilog="@FILE stands for the arguments in that file, one on each line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        command_name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            command_name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand in ``argv``, logging job reports to stderr."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("comeback").setLevel(logging.INFO)
    args.command(start_session(f"comeback {args.command.__name__}"), args)
