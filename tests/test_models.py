"""Test model quality on held-out data and check that held-out data does not leak into training."""

import json
import math
import statistics
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from bookmill.plans.models.amounts import unusual_amount_model
from bookmill.plans.models.failures import payment_failure_model
from bookmill.plans.models.volumes import daily_volume_forecast, compute_weekday_factors
from bookmill.sql import load_sql
from tests.support import (
    timestamp_at,
    encode_records,
    make_detail_record,
    make_entry_row,
    make_header_record,
    run_sql,
    make_header_row,
    collect_sorted_tuples,
    write_data_folder,
)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_failure_model_auc_is_at_least_amount_to_cap_ratio_baseline(
    spark, large_dir, tmp_path
):
    scored_pdf = (
        payment_failure_model(spark, large_dir, str(tmp_path)).toArrow().to_pandas()
    )
    sql = f"""
        SELECT
            input_file,
            csv_line,
            sha256(input_file)[1] IN ('0', '1', '2', '3') AS held_out,
            if(cap_value > 0, coalesce(amount, 0) / cap_value, 'infinity'::DOUBLE) AS share
        FROM ({load_sql("manifest_load")})
        WHERE well_formed"""
    baseline_pdf = run_sql(large_dir, sql).to_pandas()
    merged_pdf = scored_pdf.merge(baseline_pdf)
    assert (
        len(merged_pdf) == len(scored_pdf) == len(baseline_pdf)
        and merged_pdf.risk.between(0, 1).all()
    )

    held_out_pdf = merged_pdf[merged_pdf.held_out & merged_pdf.failed.notna()]
    auc = area_under_roc(held_out_pdf.risk, held_out_pdf.failed.astype(bool))
    assert auc >= area_under_roc(held_out_pdf.share, held_out_pdf.failed.astype(bool))
    assert json.loads((tmp_path / "held_out.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_held_out_labels_do_not_leak_into_risk_scores(spark, awkward_dir, tmp_path):
    flipped_labels = expr(
        "if(sha2(input_file, 256) < '4', replace(csv_text, ',PASS,', ',FAIL_CLOSED,'), csv_text)"
    )
    manifests_df = spark.read.parquet(f"{awkward_dir}/book_manifests.parquet")
    manifests_df.withColumn("csv_text", flipped_labels).write.parquet(
        str(tmp_path / "book_manifests.parquet")
    )
    original_df, flipped_df = (
        payment_failure_model(spark, data_dir)
        for data_dir in (awkward_dir, str(tmp_path))
    )
    assert original_df.where("failed").count() < flipped_df.where("failed").count()
    risks = [
        [row[2] for row in collect_sorted_tuples(df, "input_file", "csv_line", "risk")]
        for df in (original_df, flipped_df)
    ]
    assert risks[0] == pytest.approx(risks[1])


def test_amount_model_is_within_tolerance_of_exact_median_baseline(spark, large_dir):
    scored_pdf = unusual_amount_model(spark, large_dir).toArrow().to_pandas()
    sql = f"""
        SELECT input_file, sequence, usual IS NOT NULL AS has_history, abs(ln(amount / usual)) AS exact_score
        FROM ({load_sql("detail_parse")})
        LEFT JOIN (
            SELECT creditor_account, currency, median(amount::DOUBLE) AS usual
            FROM tx_entry
            WHERE amount > 0 AND creditor_account != ''
            GROUP BY ALL
        ) USING (creditor_account, currency)
        WHERE amount > 0"""
    baseline_pdf = run_sql(large_dir, sql).to_pandas()
    merged_pdf = scored_pdf.merge(baseline_pdf)
    assert len(merged_pdf) == len(scored_pdf) == len(baseline_pdf)
    assert merged_pdf.expected_amount.between(0, math.inf, inclusive="neither").all()
    assert (
        merged_pdf[merged_pdf.has_history].score.median()
        <= 1.05 * merged_pdf.exact_score.median()
    )


def test_detects_misplaced_decimal_point_with_or_without_history(spark, tmp_path):
    no_history_record = make_detail_record(amount=10, creditor="", currency="EUR")
    payments = [
        make_detail_record(amount=100),
        make_detail_record(amount=1000),
        make_detail_record(amount=0),
        no_history_record,
    ]
    book = {
        "input_file": "book",
        "content": encode_records(make_header_record(4), *payments),
    }
    data_dir = write_data_folder(
        tmp_path / "a",
        book_files=[book],
        tx_entry=[make_entry_row("a", n) for n in range(3)],
    )
    tenfold_score = pytest.approx(math.log(10))
    scored_df = unusual_amount_model(spark, data_dir)
    assert collect_sorted_tuples(scored_df, "sequence", "has_history", "score") == [
        (1, True, 0),
        (2, True, tenfold_score),
        (4, False, tenfold_score),
    ]
    cold_start_df = unusual_amount_model(
        spark, write_data_folder(tmp_path / "b", book_files=[book])
    )
    assert cold_start_df.where("expected_amount > 0 AND NOT has_history").count() == 3


def test_forecast_beats_per_client_mean_baseline(spark, large_dir, tmp_path):
    forecast = daily_volume_forecast(spark, large_dir, str(tmp_path)).collect()
    headers_pdf = run_sql(
        large_dir, "SELECT initg_pty, created_at::DATE AS day FROM tx_header"
    ).to_pandas()
    first_test_day = min(row.forecast_day for row in forecast)
    client_means = (
        headers_pdf[headers_pdf.day < first_test_day].initg_pty.value_counts()
        / (first_test_day - headers_pdf.day.min()).days
    )
    actual_counts = headers_pdf.value_counts().to_dict()
    assert (
        len(forecast) == 14 * len(client_means)
        and (headers_pdf.day.max() - first_test_day).days == 13
    )
    assert all(
        row.actual_books == actual_counts.get((row.initg_pty, row.forecast_day), 0)
        for row in forecast
    )

    def compute_rmse(predict):
        return math.sqrt(
            statistics.mean((predict(row) - row.actual_books) ** 2 for row in forecast)
        )

    assert compute_rmse(lambda row: row.forecast_books) < compute_rmse(
        lambda row: client_means[row.initg_pty]
    )
    reported_rmse = json.loads((tmp_path / "test_days.json").read_text())["rmse"]
    assert reported_rmse == pytest.approx(compute_rmse(lambda row: row.forecast_books))


def test_held_out_days_do_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(name, day_offsets):
        headers = [
            make_header_row(str(n), 1, created_at=timestamp_at(days=day))
            for n, day in enumerate(day_offsets)
        ]
        forecast_df = daily_volume_forecast(
            spark, write_data_folder(tmp_path / name, tx_header=headers)
        )
        return collect_sorted_tuples(forecast_df, "forecast_day", "forecast_books")

    mondays = [0, 7, 14, 21] * 5
    assert (
        run_forecast("quiet", [*mondays, 41])
        == run_forecast("busy", [*mondays, *range(28, 42), 30, 30])
        != []
    )
    assert run_forecast("too short", [0, 13]) == []


def test_weekday_factors_are_robust_to_single_outlier():
    monday = date(2025, 3, 3)
    daily_counts = {monday + timedelta(n): 10 for n in range(28)} | {monday: 290}
    assert compute_weekday_factors(daily_counts, monday, 28) == [0.5] * 7


@pytest.mark.parametrize(
    "model", [payment_failure_model, unusual_amount_model, daily_volume_forecast]
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
