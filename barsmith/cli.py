"""Check price bars, build features and labels from them, and train, run and monitor models on Spark."""

from __future__ import annotations

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barsmith.contracts.acceptance import get_bar_versions, invalid_bars
from barsmith.contracts.csv_exports import ValidatedExports
from barsmith.contracts.order import Position, RowOrder
from barsmith.contracts.rules import ContractViolation
from barsmith.contracts.verdicts import validate_feature_snapshot, validate_market_bars
from barsmith.features.definitions import BASIC_FEATURES, POINT_IN_TIME_FEATURES
from barsmith.features.labels import compute_labels
from barsmith.functions.times import to_utc_datetime
from barsmith.plans import snapshots
from barsmith.plans.backfill import Backfill
from barsmith.plans.backtest import run_backtest
from barsmith.plans.csv_snapshots import export_csv_snapshots
from barsmith.plans.daily_bars import store_daily_bars
from barsmith.plans.feature_store import FeatureStore
from barsmith.plans.intake import BarHistory, run_intake
from barsmith.plans.labels import store_direction_labels, store_volatility_labels
from barsmith.plans.predictions import (
    PredictionStore,
    monitor_coverage,
    run_batch_inference,
)
from barsmith.plans.refresh import live_features, live_labels
from barsmith.plans.retraining import RetrainingPipeline
from barsmith.plans.staged_serving import STAGES, StagedServingPipeline
from barsmith.plans.succession import ChampionChallenger
from barsmith.queries.catalog import all_queries
from barsmith.schemas import PREDICTION_SCHEMA, tag_load_columns
from barsmith.session import get_session
from barsmith.sources.csv_bars import ISO_TIMESTAMP_PATTERN, read_csv_exports
from barsmith.sources.parquet import read_bars_parquet, read_feature_sets, read_table
from barsmith.sources.positions import (
    fingerprint_input_files,
    with_file_metadata,
    with_row_id,
)
from barsmith.sources.views import read_bars_view
from barsmith.storage.tables import StoredTable
from barsmith.storage.warehouse import Warehouse
from barsmith.streaming import append_only, bars, csv_arrivals, ledger, predictions
from barsmith.streaming.batches import (
    run_available_now,
    read_bar_stream,
    read_parquet_stream,
)

FEATURE_SETS = {"basic": BASIC_FEATURES, "pit": POINT_IN_TIME_FEATURES}

OPTIONS = {
    "parquet": {
        "metavar": "PATH",
        "help": "Parquet file, folder or published table of bars",
    },
    "csv": {"metavar": "PATH", "help": "CSV export of bars, or a folder of them"},
    "view": {"metavar": "NAME", "help": "table or view of bars in the catalog"},
    "features": {
        "metavar": "PATH",
        "help": "Parquet file, folder or published table of feature rows",
    },
    "live-features": {
        "dest": "features",
        "default": None,
        "metavar": "PATH",
        "help": "inputs of the live models",
    },
    "registry": {"metavar": "PATH", "help": "Parquet table of registered models"},
    "log": {"metavar": "PATH", "help": "Parquet file or folder of logged predictions"},
    "folds": {"metavar": "PATH", "help": "Parquet table of walk-forward folds"},
    "landing": {
        "metavar": "PATH",
        "help": "folder with the subfolders exports and notices",
    },
    "new-bars": {
        "dest": "parquet",
        "default": None,
        "metavar": "PATH",
        "help": "store these Parquet bars first",
    },
    "cutoff": {
        "metavar": "TIME",
        "help": "train on what lies before this time and score the rest",
    },
    "stages": {
        "nargs": "+",
        "choices": STAGES,
        "default": STAGES,
        "help": "stages to run (default: all)",
    },
    "warehouse": {"metavar": "PATH", "help": "folder for the output tables"},
    "delivery": {
        "metavar": "NAME",
        "help": "name of this delivery; loading it again doubles nothing",
    },
    "schema": {
        "metavar": "DDL",
        "help": "columns and types of the arriving feature rows",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {
        "metavar": "PATH",
        "help": "folder with one <table>.parquet per input table",
    },
    "load-columns": {
        "nargs": "*",
        "default": (),
        "metavar": "NAME",
        "help": "columns that are not features",
    },
    "set": {
        "choices": FEATURE_SETS,
        "default": "pit",
        "help": "feature set to build (default: pit)",
    },
    "feature-set-version": {
        "default": None,
        "metavar": "TEXT",
        "help": "store it under this version",
    },
    "generated-at": {
        "default": None,
        "metavar": "TIME",
        "help": "time to stamp the output with (default: now)",
    },
    "strict": {
        "action": "store_true",
        "default": False,
        "help": "stop at the first failure; quarantine nothing",
    },
    "months-per-step": {
        "type": int,
        "default": 1,
        "metavar": "N",
        "help": "months to publish together",
    },
    "every": {
        "default": None,
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '5 minutes' (default: catch up)",
    },
    "output": {
        "default": None,
        "metavar": "PATH",
        "help": "write the result to this new folder instead of showing it",
    },
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: list[tuple[Command, Sequence[str]]] = []


def command(*options: str) -> Callable[[Command], Command]:
    """Register a subcommand. Options without a default are required; ``a|b`` requires exactly one of the two."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options))
        return handler

    return register


@command("parquet|csv|view")
def validate_bars(spark: SparkSession, args: Namespace) -> None:
    """Validate bars against their contract and fail on the first violation."""
    if args.csv:
        ValidatedExports(
            read_csv_exports(spark, args.csv, times=ISO_TIMESTAMP_PATTERN)
        ).raise_first_failure()
    elif args.view:
        validate_market_bars(spark.table(args.view), position=None)
    else:
        table = read_table(spark, args.parquet)
        validate_market_bars(table, position=_resolve_row_order(table, args.parquet))


@command("features", "load-columns")
def validate_features(spark: SparkSession, args: Namespace) -> None:
    """Validate a feature snapshot against its contract and fail on the first violation."""
    for table in _load_feature_sets(spark, args):
        validate_feature_snapshot(
            table, position=_resolve_row_order(table, args.features)
        )


@command(
    "parquet|csv|view",
    "warehouse",
    "set",
    "feature-set-version",
    "generated-at",
    "strict",
)
def build_features(spark: SparkSession, args: Namespace) -> None:
    """Validate bars, build a feature set, validate it and store it."""
    target = (_warehouse(spark, args), FEATURE_SETS[args.set])
    metadata = {
        "feature_set_version": args.feature_set_version,
        "generated_at": args.generated_at,
    }
    if args.csv:
        snapshots.features_from_csv(
            read_csv_exports(spark, args.csv, times=ISO_TIMESTAMP_PATTERN),
            *target,
            **metadata,
        )
    elif args.view:
        snapshots.features_from_view(args.view, *target, **metadata)
    else:
        snapshots.features_from_deliveries(
            _read_deliveries(spark, args), *target, **metadata, strict=args.strict
        )


@command("parquet", "warehouse", "strict")
def build_labels(spark: SparkSession, args: Namespace) -> None:
    """Build and store the volatility and direction labels."""
    deliveries = _read_deliveries(spark, args)
    warehouse = _warehouse(spark, args)
    store_volatility_labels(deliveries, warehouse, strict=args.strict)
    store_direction_labels(deliveries, warehouse)


@command("parquet", "warehouse")
def intake(spark: SparkSession, args: Namespace) -> None:
    """Store the latest valid version of each delivered bar and quarantine all other rows."""
    run_intake(_read_deliveries(spark, args), _warehouse(spark, args))


@command("parquet", "warehouse")
def daily_bars(spark: SparkSession, args: Namespace) -> None:
    """Store one bar per symbol and UTC date."""
    store_daily_bars(_read_deliveries(spark, args), _warehouse(spark, args))


@command("parquet", "warehouse")
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Write the accepted bars as validated CSV snapshots, and print their folders."""
    print(
        *export_csv_snapshots(
            _read_deliveries(spark, args), _warehouse(spark, args)
        ).folders(),
        sep="\n",
    )


@command("view", "parquet", "delivery", "warehouse")
def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered bars into the history table, which is initialized from the view."""
    history = BarHistory(_warehouse(spark, args))
    history.start_from(read_bars_view(spark, args.view))
    history.merge(_read_named_delivery(spark, args, args.delivery), args.delivery)


@command("parquet", "delivery", "warehouse", "set", "generated-at")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply a delivery of new, late or restated bars to the live features and labels."""
    deliveries = _read_named_delivery(spark, args, args.delivery)
    warehouse = _warehouse(spark, args)
    warehouse.save_part("quarantine/refresh", args.delivery, invalid_bars(deliveries))
    live_features(warehouse, FEATURE_SETS[args.set], args.generated_at).take(deliveries)
    live_labels(warehouse).refresh(deliveries)


@command("parquet", "warehouse", "set", "generated-at", "months-per-step")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a feature set month by month. Rerun to resume or to add more bars."""
    job = Backfill(_warehouse(spark, args), FEATURE_SETS[args.set])
    delivery_name = fingerprint_input_files(read_bars_parquet(spark, args.parquet))
    job.take(_read_named_delivery(spark, args, delivery_name), delivery_name)
    job.run(args.generated_at, months_per_step=args.months_per_step)


@command("features", "load-columns", "warehouse")
def publish_features(spark: SparkSession, args: Namespace) -> None:
    """Publish externally computed feature rows, overwriting the versions they belong to."""
    for table in _load_feature_sets(spark, args):
        FeatureStore(_warehouse(spark, args)).publish_deliveries(with_row_id(table))


@command("features", "load-columns", "registry", "warehouse")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score feature rows with the production and candidate models."""
    run_batch_inference(
        _load_feature_sets(spark, args),
        read_table(spark, args.registry),
        _warehouse(spark, args),
    )


@command("log", "delivery", "warehouse")
def load_predictions(spark: SparkSession, args: Namespace) -> None:
    """Upsert a delivery of logged predictions into the prediction store."""
    PredictionStore(_warehouse(spark, args)).load(
        read_table(spark, args.log), args.delivery
    )


@command(
    "parquet",
    "live-features",
    "load-columns",
    "folds",
    "registry",
    "log",
    "warehouse",
    "generated-at",
)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from raw bars to promoted models and forecasts. Rerun to resume."""
    tables = (read_table(spark, path) for path in (args.folds, args.registry, args.log))
    feature_deliveries = (
        [with_row_id(table) for table in _load_feature_sets(spark, args)]
        if args.features
        else []
    )
    run_at = to_utc_datetime(args.generated_at)
    RetrainingPipeline(
        _read_deliveries(spark, args),
        *tables,
        _warehouse(spark, args),
        run_at,
        feature_deliveries,
    ).run().show()


@command("parquet", "folds", "warehouse", "set")
def backtest(spark: SparkSession, args: Namespace) -> None:
    """For each fold, compare the model trained on point-in-time bars with one trained on the latest revisions."""
    folds = read_table(spark, args.folds)
    run_backtest(
        _read_deliveries(spark, args),
        folds,
        _warehouse(spark, args),
        FEATURE_SETS[args.set],
    ).show()


@command("parquet", "folds", "warehouse", "set")
def succession(spark: SparkSession, args: Namespace) -> None:
    """Let each new fold's model challenge the production model, on the features that build-features published."""
    warehouse = _warehouse(spark, args)
    feature_set = FEATURE_SETS[args.set]
    features = FeatureStore(warehouse).read(feature_set.version)
    labels = compute_labels(get_bar_versions(_read_deliveries(spark, args)))
    ChampionChallenger(warehouse, feature_set).run(
        features, labels, read_table(spark, args.folds)
    ).show()


@command("new-bars", "cutoff", "stages", "warehouse", "set", "generated-at")
def serve(spark: SparkSession, args: Namespace) -> None:
    """Run some or all of the stages from stored bars to stored volatility predictions."""
    job = StagedServingPipeline(
        _warehouse(spark, args), args.cutoff, args.generated_at, FEATURE_SETS[args.set]
    )
    if args.parquet:
        job.store_bars(_read_deliveries(spark, args))
    job.run(*args.stages)


@command("features", "load-columns", "log", "registry", "warehouse")
def coverage(spark: SparkSession, args: Namespace) -> None:
    """Count expected and actual predictions per model and day, and list the coverage gaps."""
    prediction_log = read_table(spark, args.log)
    registry = read_table(spark, args.registry)
    monitor_coverage(
        _load_feature_sets(spark, args),
        prediction_log,
        registry,
        _warehouse(spark, args),
    )


@command("landing", "warehouse", "every")
def stream_ledger(spark: SparkSession, args: Namespace) -> None:
    """Ingest exports from delivery notices in arrival order, and record how each changed the stored bars."""
    _run_stream(
        ledger.maintain_delivery_ledger(args.landing, _warehouse(spark, args)), args
    )


@command("csv", "warehouse", "every")
def stream_csv(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of CSV exports and maintain a bar table from those that pass validation."""
    _run_stream(
        csv_arrivals.watch_csv_folder(
            args.csv, _warehouse(spark, args), times=ISO_TIMESTAMP_PATTERN
        ),
        args,
    )


@command("parquet", "warehouse", "every")
def stream_bars(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of Parquet deliveries and maintain the current version of each bar."""
    _run_stream(bars.maintain_current_bars(*_open_bar_stream(spark, args)), args)


@command("parquet", "warehouse", "set", "generated-at", "every")
def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a feature set, applying corrections for late or restated bars."""
    _run_stream(
        bars.maintain_live_features(
            *_open_bar_stream(spark, args), FEATURE_SETS[args.set], args.generated_at
        ),
        args,
    )


@command("parquet", "warehouse", "set", "every")
def stream_features_once(spark: SparkSession, args: Namespace) -> None:
    """Emit the features of each new bar once, and quarantine late bars."""
    _run_stream(
        append_only.emit_features_once(
            *_open_bar_stream(spark, args), FEATURE_SETS[args.set]
        ),
        args,
    )


@command("parquet", "warehouse", "every")
def stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the volatility and direction labels."""
    _run_stream(bars.maintain_live_labels(*_open_bar_stream(spark, args)), args)


@command("parquet", "warehouse", "every")
def stream_delivery_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily counts of invalid and late bars per source."""
    _run_stream(bars.monitor_deliveries(*_open_bar_stream(spark, args)), args)


@command("features", "schema", "load-columns", "registry", "warehouse", "every")
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score feature rows on arrival and maintain the latest prediction per symbol."""
    feature_stream = tag_load_columns(
        with_file_metadata(read_parquet_stream(spark, args.features, args.schema)),
        *args.load_columns,
    )
    _run_stream(
        predictions.score_on_arrival(
            feature_stream, read_table(spark, args.registry), _warehouse(spark, args)
        ),
        args,
    )


@command("log", "parquet", "registry", "warehouse", "every")
def stream_errors(spark: SparkSession, args: Namespace) -> None:
    """Join the prediction and bar streams and track each model's daily error."""
    prediction_log = read_parquet_stream(spark, args.log, PREDICTION_SCHEMA)
    deliveries, warehouse = _open_bar_stream(spark, args)
    _run_stream(
        predictions.track_daily_errors(
            prediction_log, deliveries, read_table(spark, args.registry), warehouse
        ),
        args,
    )


@command("name", "data", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="barsmith", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for name in option.split("|"):
                    exclusive_group.add_argument(f"--{name}", **OPTIONS[name])
            else:
                subparser.add_argument(
                    f"--{option}",
                    required="default" not in OPTIONS[option],
                    **OPTIONS[option],
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 on a contract violation."""
    args = build_parser().parse_args(argv)
    try:
        args.run(spark or get_session(), args)
    except ContractViolation as violation:
        print(f"contract violation: {violation}", file=sys.stderr)
        return 1
    return 0


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _read_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    return with_row_id(read_bars_parquet(spark, args.parquet))


def _read_named_delivery(
    spark: SparkSession, args: Namespace, delivery_name: str
) -> DataFrame:
    return with_row_id(
        read_bars_parquet(spark, args.parquet),
        _warehouse(spark, args).delivery_number(delivery_name),
    )


def _load_feature_sets(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        tag_load_columns(table, *args.load_columns)
        for table in read_feature_sets(spark, args.features)
    ]


def _resolve_row_order(table: DataFrame, path: str) -> Position:
    """Return the row order to validate, or ``None`` for a published table, which is only sorted within partitions."""
    if StoredTable(table.sparkSession, path).exists():
        return None
    return "row_id" if "row_id" in table.columns else RowOrder.FILES


def _open_bar_stream(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Warehouse]:
    return read_bar_stream(spark, args.parquet), _warehouse(spark, args)


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
