"""The steps of the ingest job as pure functions.

The result is equivalent to running the launches serially in order, but no step is sequential: the effect of
earlier and later launches is derived from a min or max aggregate per arrival.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from bookmill.functions.identity import launch_identity
from bookmill.operators.joins import skew_join
from bookmill.operators.parsing import select_parseable_details
from bookmill.operators.upsert import latest_per_key
from bookmill.operators.validation import IS_COMPLETED, IS_ACCEPTED
from bookmill.operators.wanted import KeyFilter
from bookmill.schemas import HEADER_VALUE_COLUMNS
from bookmill.sources.books import Books


def refuse_completed(
    verdicts: DataFrame, ledger: DataFrame, order: str = "launch_id"
) -> DataFrame:
    """Set status REFUSED on launches whose identity was already completed by a ledger run or an earlier launch.

    Adds `completed_run` and `completed_launch`: the first run and the first launch that complete the identity.
    """
    completed_runs = ledger.filter("status = 'COMPLETED'").select(
        launch_identity(), "run_id"
    )
    completions = (
        verdicts.filter(IS_COMPLETED)
        .select(launch_identity(), order)
        .unionByName(completed_runs, allowMissingColumns=True)
        .groupBy("identity")
        .agg(
            expr("min(run_id) AS completed_run"),
            expr(f"min({order}) AS completed_launch"),
        )
    )
    joined = skew_join(
        verdicts.select("*", launch_identity()), completions, "identity"
    ).drop("identity")
    return _override_status(
        joined,
        f"completed_run IS NOT NULL OR completed_launch < {order}",
        "REFUSED",
        "already_complete",
    )


def fail_changed(verdicts: DataFrame, changed_files: DataFrame) -> DataFrame:
    """Set status FAILED on launches whose `input_file` is in `changed_files`."""
    flagged = skew_join(
        verdicts, changed_files.withColumn("has_changed", lit(True)), "input_file"
    )
    return _override_status(flagged, "has_changed", "FAILED", "changed_file").drop(
        "has_changed"
    )


def _override_status(
    verdicts: DataFrame, condition: str, status: str, fault: str
) -> DataFrame:
    overrides = {"status": f"'{status}'", "fault": f"'{fault}'", "reason": "NULL"}
    return verdicts.withColumns(
        {
            name: expr(f"if({condition}, {value}, {name})")
            for name, value in overrides.items()
        }
    )


def get_latest_accepted_headers(launches: DataFrame) -> DataFrame:
    """Return the header of each arrival's latest accepted book."""
    accepted = launches.filter(IS_ACCEPTED).select(
        "arrival_id", "turn", "launch_id", *HEADER_VALUE_COLUMNS
    )
    return latest_per_key(accepted, ("arrival_id",), "turn")


def get_latest_accepted_details(
    launches: DataFrame, books: Books, key_filter: KeyFilter
) -> DataFrame:
    """Return the detail record for each arrival and sequence from the latest accepted book that contains it.

    An accepted book holds sequences 1 to `details`, so a launch contributes only those beyond the longest later
    book. This is resolved from launch metadata, so overwritten details are never parsed or shuffled.

    Args:
        key_filter: must cover at least these launches. Its measured size determines the launch-to-book join strategy.
    """
    # Deduplicate first, so the window has one row per book length however often an arrival was launched.
    latest_by_length = latest_per_key(
        launches.filter(IS_ACCEPTED).select(
            "arrival_id", "details", "turn", "launch_id", "input_file"
        ),
        ("arrival_id", "details"),
        "turn",
    )
    later_window = (
        Window.partitionBy("arrival_id")
        .orderBy(desc("turn"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = latest_by_length.withColumn(
        "overwritten", coalesce(F.max("details").over(later_window), lit(0))
    )
    chunks = books.pieces_for(
        key_filter.as_lookup_side(candidates.filter("details > overwritten"))
    )
    return select_parseable_details(chunks).filter("sequence > overwritten")


def build_new_outcomes(
    launches: DataFrame, outcomes: DataFrame, now: Column
) -> DataFrame:
    """Return the verdict of the first completed launch for each job name that has no outcome yet."""
    return (
        launches.filter(IS_COMPLETED)
        .groupBy("job_name")
        .agg(
            expr(
                "min(struct(turn, launch_id, concat('BUSINESS_', status) AS verdict, reason)) AS offer"
            )
        )
        .join(outcomes, "job_name", "left_anti")
        .select("job_name", "offer.*", now.alias("written_at"))
    )


def with_entries_written(launches: DataFrame) -> DataFrame:
    return launches.selectExpr("*", f"if({IS_ACCEPTED}, details, 0) AS entries_written")


def build_new_log_rows(launches: DataFrame, log: DataFrame) -> DataFrame:
    """Build log rows for the queued launches that are not logged yet."""
    return with_entries_written(launches.filter("launch_id IS NOT NULL")).join(
        log, "launch_id", "left_anti"
    )
