"""Check that each report with a reference SQL query returns exactly that query's rows, columns and types."""

import pytest

from bookmill.catalog import REPORTS
from bookmill.operators import wanted
from bookmill.operators.ordered import SLICE_ROWS_SETTING
from bookmill.session import configured
from bookmill.sql import load_sql, list_sql_names
from tests.support import assert_same_rows, run_sql

REPORTS_WITH_SQL = sorted(set(REPORTS) & list_sql_names())

# Force the large-data code paths (sliced windows, shuffle joins) on small inputs. Results must not depend on the time zone.
CLUSTER_LIKE_CONF = {
    SLICE_ROWS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def assert_report_matches_sql(spark, name, data_dir):
    assert_same_rows(
        REPORTS[name](spark, data_dir).toArrow(), run_sql(data_dir, load_sql(name))
    )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_report_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    with configured(spark, CLUSTER_LIKE_CONF):
        assert_report_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["ingest_entry_table", "reprocess_stored_arrivals", "staged_entry_upsert"]
)
def test_upserts_match_sql_when_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(wanted, "BROADCAST_BYTES", 0)
    with configured(spark, CLUSTER_LIKE_CONF):
        assert_report_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_recovered_runs_match_sql_except_for_run_id(spark, request, data):
    data_dir = request.getfixturevalue(data)
    runs = REPORTS["crashed_run_recovery"](spark, data_dir).toArrow()
    assert_same_rows(
        runs.drop_columns("run_id"), run_sql(data_dir, load_sql("recovered_runs"))
    )
    assert len(runs["run_id"].drop_null().unique()) == len(runs)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_report_matches_sql(spark, name, empty_dir)
