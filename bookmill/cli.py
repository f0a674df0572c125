"""Command-line interface: `python -m bookmill <command>` or `spark-submit bookmill/__main__.py <command>`."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bookmill.catalog import BOOK_REPORTS, REPORTS
from bookmill.plans.exchange.triage import triage_folder
from bookmill.plans.ingest.job import JOB_TABLES, ingest, ingest_one
from bookmill.plans.ingest.loads import STORED_TABLES
from bookmill.plans.ingest.recovery import resume
from bookmill.plans.ingest.staged import apply_writes
from bookmill.plans.stored.maintenance import repair_store
from bookmill.schemas import ARRIVALS, BOOK_FILES, LAUNCH_LOG, OUTCOMES, STAGED_ENTRIES
from bookmill.session import build_session
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sinks.outcomes import write_outcome_files
from bookmill.sinks.store import Store
from bookmill.sources.books import BookTable, Exchange
from bookmill.sources.folder import BookFolder
from bookmill.sources.tables import read_parquet, read_table
from bookmill.streaming.ingest import start_ingest
from bookmill.streaming.runner import StreamRun, read_folder_stream

# A rejected book is a business outcome, not a job failure.
EXIT_CODES = {"ACCEPTED": 0, "FILE_FATAL": 0, "FAILED": 1, "REFUSED": 3}


def _create_exchange(spark: SparkSession, args: argparse.Namespace) -> Exchange:
    if args.book_folder:
        return BookFolder(spark, args.book_folder)
    return BookTable(lambda: read_parquet(spark, args.book_table, BOOK_FILES))


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(args.amount_scale, args.v1_enabled, args.outcome_folder)


def _run_launch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one book. The exit code is 0 if it was accepted or rejected, 1 if it failed, 3 if it was refused."""
    result = ingest_one(
        Store(spark, args.store),
        _create_exchange(spark, args),
        args.arrival_id,
        args.input_file,
        original_name=args.original_name,
        attempt=args.attempt,
        job_name=args.job_name,
        settings=_build_settings(args),
    )
    print(
        f"{result.status}: {result.reason or result.fault or f'{result.entries_written} entries'}"
    )
    return EXIT_CODES[result.status]


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process a table of launches and show counts by status and fault."""
    store = Store(spark, args.store)
    launches = read_parquet(spark, args.launches, ARRIVALS)
    ingest(store, launches, _create_exchange(spark, args), _build_settings(args))
    launch_log = store.read(LAUNCH_LOG).join(launches, "launch_id", "left_semi")
    launch_log.groupBy("status", "fault").count().orderBy("status", "fault").show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process a stream of launches from Parquet files arriving in a folder."""
    launches = read_folder_stream(spark, args.launches, ARRIVALS, args.files_per_batch)
    run_config = StreamRun(args.checkpoint, args.interval)
    start_ingest(
        launches,
        _create_exchange(spark, args),
        Store(spark, args.store),
        run_config,
        _build_settings(args),
    ).awaitTermination()


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mark stale runs as abandoned and relaunch all unfinished runs."""
    resumed = resume(
        Store(spark, args.store),
        _create_exchange(spark, args),
        time.time_ns() // 1000,
        _build_settings(args),
    )
    resumed.groupBy("status", "fault").count().orderBy("status", "fault").show()


def _run_apply_writes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table of staged entry rows into the entry table."""
    apply_writes(
        Store(spark, args.store),
        read_parquet(spark, args.writes, STAGED_ENTRIES),
        args.strict,
    )


def _run_adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise a new store from the headers, entries, runs and outcomes in a data folder."""
    Store(spark, args.store).load(
        {table: read_table(spark, args.data, table) for table in STORED_TABLES}
    )


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the stored hashes again and, with --amount-scale, the stored amounts."""
    repair_store(
        Store(spark, args.store),
        None if args.amount_scale is None else Settings(args.amount_scale),
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact the files of each ingest table. The exit code is 1 on a conflict with a concurrent job."""
    store = Store(spark, args.store)
    return int(not all([store.compact(table) for table in JOB_TABLES]))


def _run_outcomes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a file for each stored outcome that does not have one yet."""
    print(
        f"{write_outcome_files(Store(spark, args.store).read(OUTCOMES), args.outcome_folder)} new outcome files"
    )


def _run_triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and profile every file in a folder, and quarantine invalid records."""
    _write_or_show(triage_folder(spark, args.book_folder, args.quarantine), args.out)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a data folder or a folder of books, and show its first rows or write all of them."""
    if args.data:
        _write_or_show(REPORTS[args.name](spark, args.data), args.out)
    elif args.name in BOOK_REPORTS:
        _write_or_show(
            BOOK_REPORTS[args.name](BookFolder(spark, args.book_folder).open()),
            args.out,
        )
    else:
        raise SystemExit(f"{args.name} needs the tables of a data folder")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    store_options = argparse.ArgumentParser(add_help=False)
    store_options.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )

    ingest_options = argparse.ArgumentParser(add_help=False, parents=[store_options])
    book_source_group = ingest_options.add_mutually_exclusive_group(required=True)
    book_source_group.add_argument(
        "--book-folder", help="folder with one file per book"
    )
    book_source_group.add_argument(
        "--book-table", help="Parquet table with one row per book"
    )
    ingest_options.add_argument(
        "--amount-scale",
        type=int,
        default=DEFAULT_SETTINGS.amount_scale,
        help="decimals of a raw amount",
    )
    ingest_options.add_argument(
        "--v1-enabled", action="store_true", help="accept the legacy 161-byte layout"
    )
    ingest_options.add_argument(
        "--outcome-folder",
        help="folder in which each verdict is also left, as a file named for it",
    )

    parser = argparse.ArgumentParser(
        prog="bookmill", description="Load and analyse fixed-width payment books."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            **options,
        )
        subparser.set_defaults(run=handler)
        return subparser

    launch_parser = add_command("launch", _run_launch, ingest_options)
    launch_parser.add_argument("--arrival-id", required=True)
    launch_parser.add_argument(
        "--input-file", required=True, help="the book's path within the folder or table"
    )
    launch_parser.add_argument(
        "--original-name", help="the name under which the client sent the book"
    )
    launch_parser.add_argument(
        "--attempt", type=int, help="a new number processes a completed arrival again"
    )
    launch_parser.add_argument("--job-name", help="the name of the outcome")

    add_command("ingest", _run_ingest, ingest_options).add_argument(
        "--launches", required=True, help="Parquet table of launches"
    )

    stream_parser = add_command("stream", _run_stream, ingest_options)
    stream_parser.add_argument("--launches", required=True, help="folder to watch")
    stream_parser.add_argument(
        "--checkpoint", required=True, help="folder on shared storage"
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream ends once it has caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    add_command("resume", _run_resume, ingest_options)

    writes_parser = add_command("apply-writes", _run_apply_writes, store_options)
    writes_parser.add_argument(
        "--writes", required=True, help="Parquet table of staged rows"
    )
    writes_parser.add_argument(
        "--strict",
        action="store_true",
        help="write nothing if any row breaks a constraint",
    )

    add_command("adopt", _run_adopt, store_options).add_argument(
        "--data", required=True, help="data folder"
    )
    add_command("repair", _run_repair, store_options).add_argument(
        "--amount-scale", type=int, help="decimals of a raw amount"
    )
    add_command("compact", _run_compact, store_options)
    add_command("outcomes", _run_outcomes, store_options).add_argument(
        "--outcome-folder", required=True
    )

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument("--out", help="new folder for the result, as Parquet")

    triage_parser = add_command("triage", _run_triage, output_options)
    triage_parser.add_argument(
        "--book-folder", required=True, help="folder with one file per book"
    )
    triage_parser.add_argument(
        "--quarantine", help="new folder for the faulty records, as Parquet"
    )

    report_listing = "\n".join(
        f"{name}\n    {inspect.getdoc(report).splitlines()[0]}"
        for name, report in REPORTS.items()
    )
    report_parser = add_command(
        "report",
        _run_report,
        output_options,
        epilog=report_listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports listed below"
    )
    report_source_group = report_parser.add_mutually_exclusive_group(required=True)
    report_source_group.add_argument("--data", help="data folder")
    report_source_group.add_argument(
        "--book-folder",
        help=f"folder with one file per book, for {', '.join(BOOK_REPORTS)}",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bookmill").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
