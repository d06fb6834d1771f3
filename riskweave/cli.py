"""Command-line interface: ``python -m riskweave <job> --warehouse <folder> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from riskweave.plans import audit, master, refresh, scoring, training
from riskweave.plans.inputs import ModelInputs
from riskweave.plans.selection import SelectionOptions
from riskweave.runtime import build_session, size_shuffles
from riskweave.sources.csv import describe_loaded, load_csv_folder
from riskweave.sources.location import Location
from riskweave.sources.tables import (
    HISTORY_PARENT_TABLES,
    RawTables,
    read_table,
    read_tables,
)
from riskweave.sources.warehouse import Warehouse
from riskweave.streaming import applications, histories
from riskweave.streaming.endpoints import arriving_files

Job = Callable[[Warehouse, argparse.Namespace], None]

# Stream name -> (raw table that defines the input schema, function that starts the query).
STREAMING_JOBS = {
    "bureau-status": ("bureau_balance", histories.track_bureau_status),
    "instalments": ("installments_payments", histories.track_instalments),
    "card-limits": ("credit_card_balance", histories.track_card_limits),
    "features": ("application_test", applications.append_features),
    "scores": ("application_test", applications.append_scores),
}

MAX_DISPLAY_ROWS = 1000


def _load_raw_tables(warehouse: Warehouse, options: argparse.Namespace) -> RawTables:
    if options.data:
        return read_tables(warehouse.spark, options.data)
    return RawTables(warehouse.spark, warehouse.read)


def _load_tables_with_late_rows(
    warehouse: Warehouse, options: argparse.Namespace
) -> RawTables:
    return refresh.with_late_rows(_load_raw_tables(warehouse, options), warehouse)


def run_load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load a folder of CSV files into typed tables."""
    describe_loaded(warehouse, load_csv_folder(options.data, warehouse)).show(
        MAX_DISPLAY_ROWS
    )


def run_ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load a folder of CSV files and build the train and test master tables."""
    master.csv_to_masters(options.data, warehouse)


def run_audit(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Profile the raw tables and check key integrity."""
    tables = _load_tables_with_late_rows(warehouse, options)
    audit.profile_tables(tables, warehouse)
    warehouse.write("key_integrity", audit.audit_keys(tables)).show(truncate=False)


def run_master(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Build the train and test master tables."""
    master.write_train_test_masters(
        _load_tables_with_late_rows(warehouse, options), warehouse
    )


def run_history(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Store the per-applicant history features that the application streams look up."""
    master.store_history_features(
        _load_tables_with_late_rows(warehouse, options), warehouse
    )


def run_refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge a late delivery of history rows into the stored master tables."""
    batch_dir = Location(warehouse.spark, options.delivery)
    table_names = (
        name
        for name in HISTORY_PARENT_TABLES
        if (batch_dir / f"{name}.parquet").exists()
    )
    late_rows = {
        name: read_table(warehouse.spark, batch_dir, name) for name in table_names
    }
    refresh.refresh_masters(
        _load_raw_tables(warehouse, options), warehouse, options.id, late_rows
    )


def run_train(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Build the master tables, select features, tune the model and save it."""
    tables = _load_tables_with_late_rows(warehouse, options)
    inputs = ModelInputs.build(tables, warehouse, holdout_share=options.holdout_share)
    selection_options = SelectionOptions(
        options.protected_first, options.correlation_rows
    )
    stages_df = training.build_default_model(
        inputs, trials=options.trials, options=selection_options
    )
    stages_df.drop("features").orderBy("stage_no").show()


def run_score(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Score the stored unlabelled master table with a saved model."""
    scoring.score_applications(
        warehouse.read(master.MASTER_TEST), warehouse, options.model
    )


def run_stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming query that updates a table from new Parquet files in a folder."""
    table_name, start_query = STREAMING_JOBS[options.stream]
    schema = _load_raw_tables(warehouse, options)[table_name].schema
    stream_df = arriving_files(
        warehouse.spark, options.inbox, schema, options.files_per_batch
    )
    start_query(stream_df, warehouse, options.interval).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskweave")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_subcommand(name: str, job: Job, reads_tables: bool = True) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, data=None)
        subparser.add_argument(
            "--warehouse", required=True, help="folder for tables and models"
        )
        if reads_tables:
            subparser.add_argument(
                "--data", help="folder of raw Parquet tables, if not yet loaded"
            )
        return subparser.add_argument

    for name, job in ("load", run_load), ("ingest", run_ingest):
        add_argument = add_subcommand(name, job, reads_tables=False)
        add_argument("data", metavar="delivery", help="folder of CSV files")
    add_subcommand("audit", run_audit)
    add_subcommand("master", run_master)
    add_subcommand("history", run_history)

    add_argument = add_subcommand("refresh", run_refresh)
    add_argument("delivery", help="folder with <history table>.parquet files")
    add_argument(
        "--id", required=True, help="the delivery's name; each name counts once"
    )

    add_argument = add_subcommand("train", run_train)
    add_argument(
        "--trials", type=int, default=training.TRIALS, help="number of settings to try"
    )
    add_argument(
        "--holdout-share",
        type=float,
        default=0.0,
        help="share of rows kept for a final test",
    )
    add_argument(
        "--protected-first",
        action="store_true",
        help="drop protected attributes up front",
    )
    add_argument(
        "--correlation-rows",
        type=int,
        help="look for near-copies on a sample of this size",
    )

    add_argument = add_subcommand("score", run_score, reads_tables=False)
    add_argument("--model", help="folder that holds models/, if not the warehouse")

    add_argument = add_subcommand("stream", run_stream)
    add_argument("stream", choices=STREAMING_JOBS)
    add_argument("inbox", help="folder where files arrive")
    add_argument("--interval", help='run on with this trigger, such as "1 minute"')
    add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskweave").setLevel(logging.INFO)
    spark = build_session()
    size_shuffles(spark, Location(spark, options.data or options.warehouse))
    options.job(Warehouse(spark, options.warehouse), options)
