"""Validation verdicts for queued launches, and the client reports and notices built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

from bookmill import filesystem
from bookmill.functions.clock import utc_day
from bookmill.functions.text import folder_name
from bookmill.operators.joins import skew_join
from bookmill.operators.validation import (
    IS_COMPLETED,
    IS_ACCEPTED,
    RULES,
    validate_launches,
)
from bookmill.plans.ingest.steps import refuse_completed
from bookmill.schemas import ARRIVALS, BOOK_FILES, JOB_RUNS
from bookmill.scratch import materialize, new_scratch_path
from bookmill.session import batched_listing
from bookmill.sources.tables import read_books, read_table


def validate_queued_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_launches(
        read_table(spark, data_dir, ARRIVALS), read_books(spark, data_dir).profiles()
    )


def weekly_scorecard(verdicts: DataFrame, files: DataFrame) -> DataFrame:
    """Count launches per client folder and week, by status and by rejection reason."""
    status_counts = (
        f"count_if(status = '{s}') AS {s.lower()}"
        for s in ("ACCEPTED", "FAILED", "FILE_FATAL")
    )
    reason_counts = (
        f"count_if(fault = '{rule.fault}') AS {rule.fault}"
        for rule in RULES
        if rule.reason
    )
    return (
        skew_join(verdicts, files.select("input_file", "client_dir"), "input_file")
        .groupBy(
            expr("ifnull(client_dir, '(missing)') AS client_dir"),
            trunc(utc_day("requested_at"), "week").alias("week_start"),
        )
        .agg(*map(expr, ("count(*) AS launches", *status_counts, *reason_counts)))
        .selectExpr("*", "file_fatal / launches AS rejection_rate")
    )


def get_unresolved_rejections(launches: DataFrame, files: DataFrame) -> DataFrame:
    """Return the arrivals whose latest completed launch was rejected, with the sending client's folder."""
    rejected = (
        launches.filter(IS_COMPLETED)
        .groupBy("arrival_id")
        .agg(
            expr(
                "max(struct(launch_id, status, input_file, original_name, reason)) AS last"
            ),
            expr("count_if(status = 'FILE_FATAL') AS rejections"),
            expr(f"bool_or({IS_ACCEPTED}) AS accepted_before"),
        )
        .filter("last.status = 'FILE_FATAL'")
        .select("arrival_id", "last.*", "rejections", "accepted_before")
    )
    return skew_join(
        rejected, files.select("input_file", "client_dir"), "input_file"
    ).select(
        "arrival_id",
        "client_dir",
        "launch_id",
        "original_name",
        "reason",
        "rejections",
        "accepted_before",
    )


def explain_refusals(verdicts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each refused launch with the run (or else the launch) that blocks it, and whether their files differ."""
    refused = refuse_completed(
        verdicts.selectExpr("*", "status AS book_status"), ledger
    ).filter("status = 'REFUSED'")
    run_files = ledger.selectExpr("run_id AS completed_run", "input_file AS run_file")
    launch_files = verdicts.selectExpr(
        "launch_id AS completed_launch", "input_file AS launch_file"
    )
    return skew_join(
        skew_join(refused, run_files, "completed_run"), launch_files, "completed_launch"
    ).selectExpr(
        "launch_id",
        "arrival_id",
        "attempt",
        "book_status",
        "completed_run",
        "nvl2(completed_run, NULL, completed_launch) AS completed_launch",
        "NOT input_file <=> nvl2(completed_run, run_file, launch_file) AS other_file",
    )


def write_client_notices(notices: DataFrame, folder: str) -> None:
    """Append notices to `folder`, partitioned by client, skipping launches that already have one."""
    spark = notices.sparkSession
    if filesystem.is_folder(spark, folder):
        with batched_listing(spark):
            existing = (
                spark.read.schema("launch_id bigint")
                .option("recursiveFileLookup", True)
                .parquet(folder)
            )
        notices = notices.join(existing, "launch_id", "left_anti").select(
            *notices.columns
        )
    with_client = notices.withColumn("client", folder_name("client_dir"))
    with_client.hint("rebalance", "client").write.mode("append").partitionBy(
        "client"
    ).parquet(folder)


def book_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each launch's book, ignoring the ledger, and return its status and a single client-facing reason."""
    return validate_queued_launches(spark, data_dir).select(
        "launch_id", "arrival_id", "status", "reason"
    )


def client_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client's weekly file quality: how many launches pass, fail or are rejected, and why."""
    return weekly_scorecard(
        validate_queued_launches(spark, data_dir),
        read_table(spark, data_dir, BOOK_FILES),
    )


def refused_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every refusal, to find corrected books that were skipped because they reused an attempt number."""
    return explain_refusals(
        materialize(validate_queued_launches(spark, data_dir)),
        read_table(spark, data_dir, JOB_RUNS),
    )


def rejection_notices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the unresolved rejections and their reasons to one folder per client, and return them."""
    launches = refuse_completed(
        materialize(validate_queued_launches(spark, data_dir)),
        read_table(spark, data_dir, JOB_RUNS),
    )
    notices = materialize(
        get_unresolved_rejections(launches, read_table(spark, data_dir, BOOK_FILES))
    )
    write_client_notices(notices, folder or new_scratch_path(spark, "notices"))
    return notices
