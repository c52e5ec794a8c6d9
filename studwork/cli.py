"""Run the library's jobs and queries from the command line."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.streaming import StreamingQuery

from studwork.models.registry import ModelRegistry
from studwork.operators import metrics
from studwork.operators.recordings.annotations import build_numbered_cues
from studwork.parameters import LICENSED_THEME_IDS, RiskCalendar
from studwork.plans import data_guide, recording_tables, risk_publish, semantic_layer
from studwork.plans.catalog_load import load_catalog
from studwork.plans.layered_ingest import ingest
from studwork.plans.recording_publish import (
    PUBLISHED_ANNOTATIONS_TABLE,
    publish_recordings,
)
from studwork.plans.risk_run import run_retirement_risk
from studwork.plans.risk_training import RiskModelTrainer
from studwork.plans.weekly_refresh import run_weekly_refresh, write_set_history
from studwork.queries.index import all_queries
from studwork.session import build_session
from studwork.sources import recording_files
from studwork.sources.catalog import Catalog
from studwork.sources.database import Database
from studwork.sources.parquet import read_catalog_tables, read_table, stream_table
from studwork.sources.store import TableStore
from studwork.streaming import feed, prices, recordings, scoring

_STREAM_INPUTS = {
    "feed": "supplier_files",
    "parts": "supplier_files",
    "scores": "supplier_files",
    "premiums": "set_prices",
    "price-weeks": "set_prices",
    "recordings": "recordings",
}
_DEFAULT_CALENDAR = RiskCalendar()

_OPTIONS = {
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of the names from 'list'",
    },
    "stream": {"choices": _STREAM_INPUTS},
    "--input": {
        "required": True,
        "help": "folder with a <table>.parquet for each input table",
    },
    "--output": {"required": True, "help": "folder for the job's tables"},
    "--landing": {"required": True, "help": "folder with the catalog's CSV files"},
    "--from-landing": {"help": "folder with CSV files to ingest first"},
    "--database": {"required": True, "help": "database in the Spark catalog"},
    "--location": {"help": "folder of the database (default: in Spark's warehouse)"},
    "--files": {"required": True, "help": "folder with one JSON file per recording"},
    "--export": {"help": "new folder for the files that a player loads"},
    "--save": {"help": "new folder to write the whole result to, as Parquet"},
    "--interval": {"help": "keep running, with a batch every e.g. '1 minute'"},
    "--licensed-ids": {
        "type": int,
        "nargs": "*",
        "default": LICENSED_THEME_IDS,
        "metavar": "ID",
    },
    "--training-day": {
        "type": date.fromisoformat,
        "default": _DEFAULT_CALENDAR.training_day,
    },
    "--scoring-day": {
        "type": date.fromisoformat,
        "default": _DEFAULT_CALENDAR.scoring_day,
    },
    "--history-end": {
        "type": date.fromisoformat,
        "default": _DEFAULT_CALENDAR.history_end,
    },
    "--horizon-months": {"type": int, "default": _DEFAULT_CALENDAR.horizon_months},
}
_DATABASE_OPTIONS = ("--database", "--location")
_CALENDAR_OPTIONS = (
    "--training-day",
    "--scoring-day",
    "--history-end",
    "--horizon-months",
)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query."""
    result = all_queries()[args.name](spark, args.input)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the catalog's CSV files into a database."""
    return load_catalog(
        spark, args.landing, args.database, args.location, args.licensed_ids
    )


def _run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Describe a loaded database, define its metric views and write its data guide."""
    database = semantic_layer.publish(
        spark, {}, args.database, args.location, args.licensed_ids
    )
    data_guide.write_data_guide(database)
    print(f"Data guide: {data_guide.guide_path(database)}")
    return semantic_layer.list_published(database)


def _run_publish_premiums(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the resale quotes in a database and define the premium view over them."""
    quotes = read_table(spark, args.input, "set_prices")
    database = semantic_layer.publish_premiums(
        spark, quotes, args.database, args.location
    )
    return database.table(semantic_layer.PREMIUM_VIEW)


def _run_publish_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish feature, score and report tables, from CSV files or from a loaded database."""
    history = read_table(spark, args.input, "set_lifecycle")
    settings = _build_calendar(args), args.licensed_ids
    if args.from_landing:
        database = risk_publish.publish_from_landing(
            spark, args.from_landing, history, args.database, args.location, *settings
        )
    else:
        database = Database(spark, args.database, args.location)
        risk_publish.publish_risk(database, history, *settings)
    return risk_publish.build_set_outlook(database).sort(asc_nulls_last("risk_rank"))


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every set's dated history, from the catalog and the supplier feed."""
    supplier_files = read_table(spark, args.input, "supplier_files")
    catalog = Catalog.from_folder(spark, args.input)
    return write_set_history(supplier_files, catalog, TableStore(spark, args.output))


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the supplier feed to a loaded database and show how the scores moved."""
    database = Database(spark, args.database, args.location)
    supplier_files = read_table(spark, args.input, "supplier_files")
    return run_weekly_refresh(supplier_files, Catalog(database.read), database)


def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the catalog's raw, clean and quarantine layers."""
    return ingest(
        read_catalog_tables(spark, args.input), TableStore(spark, args.output)
    )


def _run_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from the raw catalog to the sets most at risk of retirement."""
    return run_retirement_risk(
        spark, args.input, args.output, _build_calendar(args), args.licensed_ids
    )


def _run_tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate candidate risk models and save the best."""
    traits = metrics.set_traits(
        Catalog.from_folder(spark, args.input, args.licensed_ids)
    )
    history = read_table(spark, args.input, "set_lifecycle")
    return RiskModelTrainer(
        traits, history, TableStore(spark, args.output), _build_calendar(args)
    ).tune()


def _runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the recorded training runs, newest first."""
    return (
        ModelRegistry(TableStore(spark, args.output))
        .runs()
        .sort("recorded_at", ascending=False)
    )


def _run_import_recordings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the recordings table of an input folder from exported JSON files."""
    recordings_df = recording_files.read_recording_files(spark, args.files)
    recordings_df.write.parquet(f"{args.input}/recordings.parquet")
    return read_table(spark, args.input, "recordings")


def _run_recordings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Edit, redact and publish the session recordings."""
    store = TableStore(spark, args.output)
    recordings_df = read_table(spark, args.input, "recordings")
    published_df = publish_recordings(recordings_df, store)
    if args.export:
        cues = build_numbered_cues(store.read(PUBLISHED_ANNOTATIONS_TABLE))
        documents = recording_files.build_annotation_documents(cues, recordings_df)
        recording_files.write_recording_files(published_df, f"{args.export}/events")
        recording_files.write_annotation_files(documents, f"{args.export}/annotations")
    return published_df


def _run_bookmarks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Draft each recording's bookmarks and export them as the player's Markdown files."""
    store = TableStore(spark, args.output)
    exported_df = recording_tables.export_bookmarks(
        read_table(spark, args.input, "recordings"), store
    )
    print(f"Files: {store.location(recording_tables.BOOKMARK_FILES)}")
    return exported_df.drop("markdown")


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint in the output folder."""
    _start_stream(spark, args).awaitTermination()


def _start_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    store = TableStore(spark, args.output)
    interval = args.interval
    catalog = Catalog.from_folder(spark, args.input, args.licensed_ids)
    source = stream_table(spark, args.input, _STREAM_INPUTS[args.stream])
    match args.stream:
        case "feed":
            return feed.start_feed_ingest(source, store, interval)
        case "parts":
            return feed.start_parts_refresh(
                source, catalog["inventory_parts"], store, interval
            )
        case "scores":
            traits = metrics.set_traits(catalog)
            year = args.scoring_day.year
            return scoring.start_delivery_scoring(
                source, catalog, traits, store, year, interval
            )
        case "premiums":
            return prices.start_latest_premiums(source, store, interval)
        case "price-weeks":
            flags = metrics.ip_dependency_flags(catalog)
            return prices.start_weekly_price_stats(source, flags, store, interval)
        case _:
            return recordings.start_recording_intake(source, store, interval)


def _build_calendar(args: Namespace) -> RiskCalendar:
    return RiskCalendar(
        args.training_day, args.scoring_day, args.history_end, args.horizon_months
    )


_COMMANDS = {
    "query": (_run_query, ["name", "--input", "--save"]),
    "load": (_run_load, ["--landing", *_DATABASE_OPTIONS, "--licensed-ids"]),
    "publish": (_run_publish, [*_DATABASE_OPTIONS, "--licensed-ids"]),
    "publish-premiums": (_run_publish_premiums, ["--input", *_DATABASE_OPTIONS]),
    "publish-risk": (
        _run_publish_risk,
        [
            "--input",
            "--from-landing",
            *_DATABASE_OPTIONS,
            *_CALENDAR_OPTIONS,
            "--licensed-ids",
        ],
    ),
    "history": (_history, ["--input", "--output"]),
    "refresh": (_refresh, ["--input", *_DATABASE_OPTIONS]),
    "ingest": (_run_ingest, ["--input", "--output"]),
    "risk": (_run_risk, ["--input", "--output", *_CALENDAR_OPTIONS, "--licensed-ids"]),
    "tune": (_run_tune, ["--input", "--output", *_CALENDAR_OPTIONS, "--licensed-ids"]),
    "runs": (_runs, ["--output"]),
    "import-recordings": (_run_import_recordings, ["--files", "--input"]),
    "recordings": (_run_recordings, ["--input", "--output", "--export"]),
    "bookmarks": (_run_bookmarks, ["--input", "--output"]),
    "stream": (
        _run_stream,
        [
            "stream",
            "--input",
            "--output",
            "--interval",
            "--scoring-day",
            "--licensed-ids",
        ],
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="studwork", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=50, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<27}{inspect.getdoc(query)}")
    elif (result := args.run(build_session(), args)) is not None:
        result.show(args.show, truncate=60)
