"""Command-line interface. Run `python -m fleetwear <job> ...`, or pass the package's `__main__.py` to `spark-submit`."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwear import schemas
from fleetwear.evaluation.metrics import Evaluation
from fleetwear.features.codes import Codes
from fleetwear.features.events import AGE_CUTOFF
from fleetwear.functions.time import HOUR, as_datetime
from fleetwear.incremental.feeds import ALLOWED_LATENESS
from fleetwear.incremental.final_features import FinalFeatureLog
from fleetwear.ingest.loader import CsvLoader
from fleetwear.learning.classifier import Boosting
from fleetwear.learning.splits import DATASET_SPLITS, RAW_SPLITS, TimeSplit
from fleetwear.plans.archive_job import ArchiveWorkflow
from fleetwear.plans.backfill import FeatureBackfill
from fleetwear.plans.feature_job import run_feature_job
from fleetwear.plans.onboarding_job import run_onboarding_job
from fleetwear.plans.report import Report
from fleetwear.plans.scoring_job import run_backtest_job, run_scoring_job
from fleetwear.plans.training_job import run_raw_training_job, run_training_job
from fleetwear.session import build_session
from fleetwear.sources.scratch import short_lived_tables
from fleetwear.sources.tables import InputPaths, is_parquet, read_machines, read_table
from fleetwear.streaming import jobs as streaming_jobs
from fleetwear.streaming.job import StreamJob, watch_folder

_FEATURE_INPUTS = ["telemetry", "errors", "maintenance", "machines"]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session()
    with short_lived_tables(spark):
        print(options.run(spark, options))


def _features(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Turn the five raw inputs into a labelled dataset in CSV."""
    paths = _get_input_paths(options)
    time_range = (options.first, options.last)
    fleet_args = *_get_fleet_config(options), options.age_cutoff
    return run_feature_job(
        spark,
        paths,
        options.out,
        *time_range,
        options.horizon_bins,
        *fleet_args,
        options.compress,
    ).report


def _run_train(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Fit, save and evaluate a classifier per time split of a labelled dataset."""
    splits, hyperparams = _get_training_config(options, DATASET_SPLITS)
    return run_training_job(
        spark,
        options.dataset,
        options.out,
        splits,
        hyperparams,
        *_get_fleet_config(options),
    ).report


def _run_train_raw(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Fit and save a classifier per time split, straight from the five raw inputs."""
    paths, (splits, hyperparams) = _get_input_paths(options), _get_training_config(
        options, RAW_SPLITS
    )
    fleet_args = *_get_fleet_config(options), options.age_cutoff
    return run_raw_training_job(
        spark, paths, options.out, splits, hyperparams, *fleet_args
    ).report


def _run_train_archives(spark: SparkSession, options: argparse.Namespace) -> str:
    """Unpack zipped datasets, train and publish the models, going on where an earlier run stopped."""
    training_config = _get_training_config(options, DATASET_SPLITS)
    workflow = ArchiveWorkflow(
        spark,
        options.archives,
        options.out,
        *training_config,
        *_get_fleet_config(options),
    )
    workflow.run()
    return workflow.report()


def _run_onboard(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Build the dataset and a first classifier of a fleet with its own codes and register columns."""
    (*_, split), hyperparams = _get_training_config(options, RAW_SPLITS)
    paths = (_get_input_paths(options), options.out, options.models)
    codes = (options.error_codes, options.components)
    return run_onboarding_job(
        spark, *paths, options.age_cutoff, split, *codes, hyperparams, options.compress
    ).report


def _run_score(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write unlabelled feature rows with the prediction and risk of each published classifier."""
    return f"{run_scoring_job(spark, options.features, options.models, options.out).count()} rows scored"


def _run_backtest(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write each split's test rows of a labelled dataset with the prediction of its published classifier."""
    return f"{run_backtest_job(spark, options.dataset, options.models, options.out).count()} rows scored"


def _run_evaluate(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Show the 23 metrics of each split of a table of predictions."""
    required_fields = [
        schemas.TABLES["prediction_log"][name]
        for name in ("split", "failure", "predicted_failure")
    ]
    predictions = read_table(spark, options.predictions, StructType(required_fields))
    evaluation = Evaluation(predictions, labels=_get_codes(options).labels)
    report = Report(spark)
    report.add(
        {"Metrics": lambda: evaluation.report_table().orderBy("split", "metric_no")}
    )
    return report


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> str:
    """Build the unfinished months of a stored feature table."""
    feed_dfs = [
        read_table(spark, getattr(options, feed), schemas.INPUTS[feed])
        for feed in schemas.FEEDS
    ]
    backfill = FeatureBackfill(spark, options.out, options.age_cutoff)
    built_months = backfill.run(
        *_prepare_feature_inputs(spark, options, *feed_dfs),
        options.redo,
        options.max_months,
    )
    return f"Months built: {', '.join(f'{month:%Y-%m}' for month in built_months) or 'none'}"


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Load the landed CSV files that are new into typed tables, setting bad lines aside."""
    loader = CsvLoader(spark, options.out)
    if is_parquet(spark, options.files):
        loader.load(read_table(spark, options.files, schemas.TABLES["csv_files"]))
    else:
        loader.load_folder(options.files)
    report = Report(spark)
    report.add(
        {
            "Files so far": lambda: loader.files()
            .groupBy("kind", "status")
            .count()
            .orderBy("kind", "status")
        }
    )
    return report


def _run_stream_features(spark: SparkSession, options: argparse.Namespace) -> str:
    """Keep a feature table current from folders in which Parquet files land."""
    streams = [
        watch_folder(spark, getattr(options, feed), schemas.INPUTS[feed])
        for feed in schemas.FEEDS
    ]
    job = streaming_jobs.feature_table(
        *_prepare_feature_inputs(spark, options, *streams),
        options.out,
        options.age_cutoff,
    )
    _run_stream(job, options)
    return f"{job.result().count()} feature rows stored"


def _run_final_features(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write each feature row once, from folders of Parquet files with arrival times, and set late rows aside."""
    streams = [
        watch_folder(spark, getattr(options, feed), schema)
        for feed, schema in schemas.FEEDS.items()
    ]
    *streams, machines = _prepare_feature_inputs(spark, options, *streams)
    feature_log = FinalFeatureLog(
        spark, options.out, machines, options.lateness_hours * HOUR, options.age_cutoff
    )
    _run_stream(streaming_jobs.final_features(*streams, feature_log), options)
    if options.close:
        feature_log.close()
    quarantine_counts = (
        feature_log.set_aside.read().groupBy("table_name", "reason").count()
    )
    report = Report(spark)
    report.add(
        {
            "Rows set aside so far": lambda: quarantine_counts.orderBy(
                "table_name", "reason"
            )
        }
    )
    return f"{report}\n{feature_log.read().count()} feature rows stored"


def _run_stream(job: StreamJob, options: argparse.Namespace) -> None:
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.drain()


def _prepare_feature_inputs(
    spark: SparkSession,
    options: argparse.Namespace,
    telemetry: DataFrame,
    errors: DataFrame,
    maintenance: DataFrame,
) -> list[DataFrame]:
    attributes, codes = _get_fleet_config(options)
    machines = read_machines(spark, options.machines, attributes)
    return [
        telemetry,
        codes.standard_errors(errors),
        codes.standard_maintenance(maintenance),
        machines,
    ]


def _get_input_paths(options: argparse.Namespace) -> InputPaths:
    return InputPaths(**{name: getattr(options, name) for name in schemas.INPUTS})


def _get_fleet_config(options: argparse.Namespace) -> tuple[StructType, Codes]:
    return (
        StructType.fromDDL(options.attributes)
        if options.attributes
        else schemas.ATTRIBUTES
    ), _get_codes(options)


def _get_codes(options: argparse.Namespace) -> Codes:
    components = tuple(options.components or schemas.COMPONENTS)
    return Codes(
        tuple(options.error_codes or schemas.ERROR_CODES), components, components
    )


def _get_training_config(
    options: argparse.Namespace, default_splits: Sequence[TimeSplit]
) -> tuple[Sequence[TimeSplit], Boosting]:
    hyperparams = Boosting(
        **{field.name: getattr(options, field.name) for field in fields(Boosting)}
    )
    return [
        TimeSplit(*bounds) for bounds in options.split
    ] or default_splits, hyperparams


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetwear", description="Predictive maintenance on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(f"--{option}", required=True, metavar="PATH")
        return command

    features = add_command("features", _features, *schemas.INPUTS, "out")
    features.add_argument(
        "--first", type=as_datetime, help="first date or time to keep"
    )
    features.add_argument("--last", type=as_datetime, help="last date or time to keep")
    features.add_argument(
        "--horizon-bins",
        type=int,
        default=0,
        help="3-hour bins before a failure to label too",
    )

    train = add_command("train", _run_train, "dataset", "out")
    train_raw = add_command("train-raw", _run_train_raw, *schemas.INPUTS, "out")
    train_archives = add_command(
        "train-archives", _run_train_archives, "archives", "out"
    )
    onboard = add_command("onboard", _run_onboard, *schemas.INPUTS, "out", "models")
    for command in (train, train_raw, train_archives, onboard):
        _add_training_options(command)
    for command in (features, onboard):
        command.add_argument(
            "--plain",
            dest="compress",
            action="store_false",
            help="do not gzip the CSV parts",
        )

    add_command("score", _run_score, "features", "models", "out")
    add_command("backtest", _run_backtest, "dataset", "models", "out")
    evaluate = add_command("evaluate", _run_evaluate, "predictions")
    add_command("ingest", _run_ingest, "files", "out")

    backfill = add_command("backfill", _run_backfill, *_FEATURE_INPUTS, "out")
    backfill.add_argument(
        "--redo",
        type=date.fromisoformat,
        nargs="+",
        default=[],
        help="dates of months to redo",
    )
    backfill.add_argument("--max-months", type=int, help="stop after this many months")

    stream_features = add_command(
        "stream-features", _run_stream_features, *_FEATURE_INPUTS, "out"
    )
    final_features = add_command(
        "final-features", _run_final_features, *_FEATURE_INPUTS, "out"
    )
    final_features.add_argument(
        "--lateness-hours",
        type=float,
        default=ALLOWED_LATENESS / HOUR,
        help="default: %(default)s",
    )
    final_features.add_argument(
        "--close",
        action="store_true",
        help="the feeds have ended: make all remaining rows final",
    )
    for command in (stream_features, final_features):
        command.add_argument(
            "--every", help='keep running, with a batch this often, such as "5 minutes"'
        )

    feature_commands = features, train_raw, backfill, stream_features, final_features
    for command in (*feature_commands, onboard):
        command.add_argument(
            "--age-cutoff",
            type=as_datetime,
            default=AGE_CUTOFF,
            help="ages are null up to this time",
        )
    for command in (*feature_commands, train, train_archives):
        command.add_argument(
            "--attributes",
            help='required columns of the register; default: "model string, age int"',
        )
    for command in (*feature_commands, train, train_archives, onboard, evaluate):
        command.add_argument(
            "--error-codes",
            nargs="+",
            help="the fleet's own names for error1 to error5",
        )
        command.add_argument(
            "--components", nargs="+", help="the fleet's own names for comp1 to comp4"
        )
    return parser


def _add_training_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--split",
        nargs=2,
        type=as_datetime,
        action="append",
        default=[],
        metavar=("TRAIN_BEFORE", "TEST_AFTER"),
        help="a time split; repeat the option for several",
    )
    for field in fields(Boosting):
        option = f"--{field.name.replace('_', '-')}"
        command.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )
