"""Audit the run ledger and outcomes, and select the entries that are ready for downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bookmill.functions.identity import launch_identity, outcome_name
from bookmill.operators.joins import skew_join
from bookmill.operators.upsert import latest_per_key
from bookmill.plans.ingest.runs import OVERTAKEN
from bookmill.plans.stored.entries import IS_DECLARED, with_header_columns
from bookmill.schemas import JOB_RUNS, OUTCOMES, TX_ENTRY, TX_HEADER
from bookmill.sources.tables import read_table, read_tables


def audit_outcomes(ledger_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Reconcile runs and outcomes per job name. Outcomes are write-once, so a second completion's verdict is masked."""
    run_stats_df = ledger_df.groupBy(outcome_name("run_id").alias("job_name")).agg(
        expr("count(*) AS runs"),
        expr("count_if(status = 'COMPLETED') AS completed_runs"),
        expr("min(run_id) FILTER (WHERE status = 'COMPLETED') AS first_completed_run"),
    )
    state_expr = """CASE
        WHEN verdict IS NULL THEN if(completed_runs > 0, 'MISSING', 'UNFINISHED')
        WHEN completed_runs = 0 THEN 'UNFOUNDED'
        WHEN completed_runs = 1 THEN 'OK'
        ELSE 'MASKED'
    END AS state"""
    return (
        run_stats_df.join(outcomes_df.select("job_name", "verdict"), "job_name", "full")
        .fillna(0, ["runs", "completed_runs"])
        .selectExpr("*", state_expr)
    )


def build_recovery_history(ledger_df: DataFrame) -> DataFrame:
    """Summarize the runs of each launch identity. Runs are ordered by `run_id` because timestamps may be null."""
    runs_df = ledger_df.select("*", launch_identity())
    completions_df = (
        runs_df.filter("status = 'COMPLETED'")
        .groupBy("identity")
        .agg(expr("min(run_id) AS completed_run"))
    )
    return (
        skew_join(runs_df, completions_df, "identity")
        .groupBy("arrival_id", "attempt")
        .agg(
            expr("count(*) AS runs"),
            expr("min(completed_run) AS completed_run"),
            expr(
                "count_if(status IN ('FAILED', 'ABANDONED') AND ifnull(run_id < completed_run, true)) AS setbacks"
            ),
            expr("max_by(status, run_id) AS last_status"),
            expr("min(start_time) AS first_started_at"),
            expr(
                "unix_micros(max(end_time) FILTER (WHERE run_id = completed_run)) - unix_micros(min(start_time))"
            ).alias("micros_to_complete"),
            expr(
                r"max_by(substring_index(exit_message, '\n', 1), run_id) FILTER (WHERE exit_message IS NOT NULL)"
            ).alias("last_error"),
        )
    )


def get_latest_runs(ledger_df: DataFrame) -> DataFrame:
    """Return each arrival's latest run with its outcome name, ignoring runs superseded by another job."""
    runs_df = ledger_df.filter(f"NOT status <=> '{OVERTAKEN}'").withColumn(
        "job_name", outcome_name("run_id")
    )
    return latest_per_key(
        runs_df.select("arrival_id", "run_id", "status", "job_name"),
        ("arrival_id",),
        "run_id",
    )


def get_ready_arrivals(
    latest_runs_df: DataFrame,
    outcomes_df: DataFrame,
    headers_df: DataFrame,
    entries_df: DataFrame,
) -> DataFrame:
    """Return the arrivals whose latest run completed and was accepted, and that have no sequence gaps."""
    accepted_outcomes_df = outcomes_df.filter("verdict = 'BUSINESS_ACCEPTED'")
    accepted_runs_df = skew_join(
        latest_runs_df.filter("status = 'COMPLETED'"),
        accepted_outcomes_df,
        "job_name",
        "left_semi",
    )
    entry_counts_df = (
        with_header_columns(entries_df, headers_df, "tx_count")
        .filter(IS_DECLARED)
        .groupBy("arrival_id")
        .count()
    )
    return (
        headers_df.join(entry_counts_df, "arrival_id", "left")
        .filter("ifnull(count, 0) >= tx_count")
        .join(accepted_runs_df, "arrival_id")
        .select("arrival_id", "run_id", "tx_count", "initg_pty", "business_date")
    )


def get_ready_entries(ready_arrivals_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the entries of ready arrivals whose sequence is within the declared count."""
    return (
        skew_join(entries_df, ready_arrivals_df, "arrival_id", "inner")
        .filter(IS_DECLARED)
        .select(
            *TX_ENTRY.key,
            "run_id",
            "initg_pty",
            "business_date",
            "e2e",
            "currency",
            "amount",
            "content_hash",
        )
    )


def outcome_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find verdicts that are missing, have no completed run, or are masked by a reused job name."""
    return audit_outcomes(*read_tables(spark, data_dir, JOB_RUNS, OUTCOMES))


def run_recovery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the run count and time to completion for each launch identity."""
    return build_recovery_history(read_table(spark, data_dir, JOB_RUNS))


def accepted_entry_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the entries of accepted, complete arrivals. A missing outcome is never treated as success."""
    ledger_df, outcomes_df, headers_df, entries_df = read_tables(
        spark, data_dir, JOB_RUNS, OUTCOMES, TX_HEADER, TX_ENTRY
    )
    return get_ready_entries(
        get_ready_arrivals(
            get_latest_runs(ledger_df), outcomes_df, headers_df, entries_df
        ),
        entries_df,
    )
