"""Verify that each approximate result is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from bookmill.plans.estimates.screening import approx_stored_hash_screen
from bookmill.plans.estimates.sketches import (
    approx_amount_quantiles,
    approx_distinct_payments,
    approx_heavy_accounts,
    build_daily_summaries,
    find_heavy_hitter_accounts,
    merge_summaries,
)
from bookmill.schemas import TX_ENTRY, TX_HEADER
from bookmill.session import configured
from bookmill.sources.tables import read_tables
from bookmill.sql import load_sql
from tests.support import run_sql, collect_sorted_tuples

ENTRY_HEADER_JOIN = "tx_entry JOIN tx_header USING (arrival_id)"


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql, num_key_columns):
    rows = (tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def collect_by_key(df, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:] for row in map(tuple, df.collect())
    }


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT level, name, count(*), count(DISTINCT content_hash), count(DISTINCT nullif(creditor_account, ''))
        FROM (
            SELECT *, unnest(['DAY', 'CLIENT', 'ALL']) AS level, unnest([business_date, initg_pty, 'ALL']) AS name
            FROM {ENTRY_HEADER_JOIN}
        )
        GROUP BY ALL"""
    expected = exact(data_dir, sql, 2)
    actual = collect_by_key(approx_distinct_payments(spark, data_dir), 2)
    assert actual.keys() == expected.keys()
    for group, (entry_count, *distinct_counts) in expected.items():
        assert actual[group][0] == entry_count
        assert actual[group][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_incremental_summary_merge_matches_full_recompute(spark, awkward_dir):
    entries_df, headers_df = read_tables(spark, awkward_dir, TX_ENTRY, TX_HEADER)
    earlier_df, later_df = (
        build_daily_summaries(entries_df.filter(f"pmod(sequence, 2) = {n}"), headers_df)
        for n in (0, 1)
    )
    assert collect_sorted_tuples(
        merge_summaries(earlier_df.union(later_df))
    ) == collect_sorted_tuples(
        merge_summaries(build_daily_summaries(entries_df, headers_df))
    )


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    sql = f"""
        SELECT if(grouping(initg_pty) = 1, 'CURRENCY', 'CLIENT'), currency, initg_pty, list(amount ORDER BY amount)
        FROM {ENTRY_HEADER_JOIN}
        GROUP BY currency, ROLLUP (initg_pty)"""
    expected = exact(data_dir, sql, 3)
    actual = collect_by_key(approx_amount_quantiles(spark, data_dir), 3)
    assert actual.keys() == expected.keys()
    for group, (amounts,) in expected.items():
        count, min_amount, *quantiles, max_amount = actual[group]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        tolerance = 0.001 * count + 1
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_heavy_hitters(actual, expected):
    for account, (count, total) in expected.items():
        assert account in actual or count < 0.005 * total
    for account, (estimate, role_total) in actual.items():
        count, total = expected[account]
        assert (
            role_total == total
            and count >= 0.004 * total
            and abs(estimate - count) <= 0.001 * total
        )


def test_finds_all_heavy_hitter_accounts(spark, data_dir):
    sql = f"""
        SELECT role, account, count(*), (sum(count(*)) OVER (PARTITION BY role))::BIGINT
        FROM (
            SELECT unnest(['DEBTOR', 'CREDITOR']) AS role, unnest([debtor_account, creditor_account]) AS account
            FROM ({load_sql("detail_parse")})
        )
        WHERE account != ''
        GROUP BY role, account"""
    assert_heavy_hitters(
        collect_by_key(approx_heavy_accounts(spark, data_dir), 2),
        exact(data_dir, sql, 2),
    )


def test_heavy_hitter_thresholds_hold_with_high_cardinality(spark):
    total = 400_000
    account_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 256 = 1 THEN 'just out' ELSE string(id) END"
    details_df = spark.range(0, total, 1, 6).selectExpr(
        f"{account_expr} AS debtor_account", "'' AS creditor_account"
    )
    expected = {
        ("DEBTOR", "just in"): (2000, total),
        ("DEBTOR", "just out"): (1563, total),
    }
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_heavy_hitters(
            collect_by_key(find_heavy_hitter_accounts(details_df), 2), expected
        )


def test_hash_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    screened_df = approx_stored_hash_screen(spark, data_dir, str(tmp_path))
    stored_hashes = set(
        run_sql(data_dir, "SELECT content_hash FROM tx_entry")[
            "content_hash"
        ].to_pylist()
    )
    details = exact(
        data_dir,
        f"SELECT input_file, sequence, content_hash FROM ({load_sql('detail_parse')})",
        3,
    )
    results = collect_by_key(screened_df, 3)
    assert results.keys() == details.keys() and screened_df.count() == len(details)

    incoming_hashes = {key[2] for key in results}
    positive_hashes = {
        key[2] for key, (maybe_stored,) in results.items() if maybe_stored
    }
    assert all(
        maybe_stored is True
        for key, (maybe_stored,) in results.items()
        if key[2] in stored_hashes
    )
    assert (
        len(positive_hashes - stored_hashes)
        <= 0.01 * len(incoming_hashes - stored_hashes) + 5
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).glob("blocks/part-*"))
        < 4 * len(stored_hashes) + 5000
    )
