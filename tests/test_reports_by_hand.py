"""Test reports on small synthetic datasets against hand-computed results. Some rows are intentionally malformed."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from bookmill.catalog import REPORTS
from bookmill.plans.exchange.invariance import compare_readings, read_in_ranges
from tests.support import (
    timestamp_at,
    encode_records,
    make_detail_record,
    make_detail_records,
    make_entry_row,
    make_exchange,
    make_header_record,
    make_launch_row,
    sum_line_checksums,
    make_valid_book,
    make_header_row,
    collect_sorted_tuples,
    write_data_folder,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, books=None, **tables):
        files = [
            {"input_file": path, "content": data}
            for path, data in (books or {}).items()
        ]
        return REPORTS[name](
            spark, write_data_folder(tmp_path, book_files=files, **tables)
        )

    return run_report


def test_in_file_duplicates(report):
    hashes = [
        ("a", 4, "x"),
        ("a", 2, "x"),
        ("a", 9, "x"),
        ("a", 3, "y"),
        ("b", 1, "x"),
        ("b", 2, None),
        ("b", 3, None),
    ]
    result_df = report(
        "in_file_duplicates",
        tx_entry=[make_entry_row(*key, content_hash=value) for *key, value in hashes],
    )
    assert collect_sorted_tuples(
        result_df, "arrival_id", "sequence", "first_sequence", "copy_no"
    ) == [("a", 4, 2, 2), ("a", 9, 2, 3)]


def test_book_diff(report):
    headers = [
        make_header_row(arrival_id, 2, created_at=timestamp_at(hours=n))
        for n, arrival_id in enumerate(["old", "new", "same"])
    ]
    entries = [
        make_entry_row("old", 1, mandate_ref=None),
        make_entry_row("old", 2),
        *(
            make_entry_row(arrival_id, 1, mandate_ref="", amount=Decimal("-0.50"))
            for arrival_id in ("new", "same")
        ),
        *(make_entry_row(arrival_id, 3) for arrival_id in ("new", "same", "alone")),
    ]
    result_df = report(
        "book_diff",
        tx_header=[*headers, make_header_row("alone", 1, msg_id="OTHER")],
        tx_entry=entries,
    )
    assert collect_sorted_tuples(result_df) == [
        ("new", 1, "amount", "old", "CHANGED", "1.00", "-0.50"),
        ("new", 1, "mandate_ref", "old", "CHANGED", None, ""),
        ("new", 2, "*", "old", "REMOVED", None, None),
        ("new", 3, "*", "old", "ADDED", None, None),
    ]


def test_mandate_coverage(report):
    mandates = {"v3": ["M1", "M1", "m1", None], "v2": ["", None], "headless": ["M1"]}
    entries = [
        make_entry_row(arrival_id, n, mandate_ref=ref)
        for arrival_id, refs in mandates.items()
        for n, ref in enumerate(refs, 1)
    ]
    headers = [
        make_header_row("v3", 4, layout_version=3),
        make_header_row("v2", 1),
        make_header_row("bare", 0),
    ]
    assert collect_sorted_tuples(
        report("mandate_coverage", tx_header=headers, tx_entry=entries)
    ) == [
        ("headless", None, 1, 1, 0, 1, 1.0, False),
        ("v2", 2, 2, 1, 1, 1, 0.5, True),
        ("v3", 3, 4, 3, 1, 2, 0.75, False),
    ]


def test_sequence_gaps(report):
    entries = [
        *(make_entry_row("holes", n) for n in (0, 3, 4, 6, 11)),
        make_entry_row("whole", 1),
        make_entry_row("headless", 5),
    ]
    headers = [
        make_header_row(*args)
        for args in [("holes", 9), ("whole", 1), ("none", 2), ("bare", 0)]
    ]
    assert collect_sorted_tuples(
        report("sequence_gaps", tx_header=headers, tx_entry=entries)
    ) == [
        ("holes", 1, 2, 2, "ACME01"),
        ("holes", 5, 5, 1, "ACME01"),
        ("holes", 7, 9, 3, "ACME01"),
        ("none", 1, 2, 2, "ACME01"),
    ]


def test_client_control_totals(report):
    headers = [
        make_header_row("a", 3),
        make_header_row("b", 1, business_date="20250304"),
    ]
    duplicates = [
        make_entry_row(*key, content_hash="x")
        for key in [("a", 1), ("a", 2), ("a", 4), ("b", 1), ("headless", 1)]
    ]
    result_df = report(
        "client_control_totals",
        tx_header=headers,
        tx_entry=[*duplicates, make_entry_row("a", 3, currency="USD")],
    )
    assert collect_sorted_tuples(result_df) == [
        ("CLIENT", "USD", "ACME01", None, 1, 1, 0, 1, 1),
        ("CLIENT", "ZAR", "ACME01", None, 2, 3, 1, 3, 2),
        ("CURRENCY", "USD", None, None, 1, 1, 0, 1, 1),
        ("CURRENCY", "ZAR", None, None, 2, 3, 1, 3, 2),
        ("DAY", "USD", "ACME01", "20250303", 1, 1, 0, 1, 1),
        ("DAY", "ZAR", "ACME01", "20250303", 1, 2, 1, 2, 1),
        ("DAY", "ZAR", "ACME01", "20250304", 1, 1, 0, 1, 1),
    ]


def test_amount_reconciliation(report):
    entries = [
        make_entry_row("a", 1),
        make_entry_row("a", 2, amount=Decimal("100.00")),
        make_entry_row("a", 3, amount=Decimal("1.01")),
        make_entry_row("a", 4, amount_raw="1OO"),
    ]
    result_df = report("amount_reconciliation", tx_entry=entries)
    assert collect_sorted_tuples(
        result_df, "sequence", "problem", "expected_amount", "implied_scale"
    ) == [
        (2, "OTHER_SCALE", 1, 0),
        (3, "MISMATCH", 1, None),
        (4, "BAD_DIGITS", None, None),
    ]


def test_book_length_profile(report):
    ragged_book = encode_records(
        make_header_record(4),
        make_detail_record(),
        make_detail_record(),
        make_detail_record(length=204),
        "cut",
        end="",
    )
    assert collect_sorted_tuples(
        report(
            "book_length_profile",
            {"bare": make_valid_book(0), "empty": b"", "ragged": ragged_book},
        )
    ) == [
        ("bare", 110, 109, 0, 0, 0, 0, 0, None, None, None, True),
        ("empty", 0, None, 0, 0, 0, 0, 0, None, None, None, False),
        ("ragged", 658, 109, 4, 0, 2, 1, 1, 3, 204, 3, False),
    ]


def test_faulty_record_quarantine(report):
    records = [
        "",
        make_detail_record(),
        make_detail_record(length=204),
        make_detail_record(length=161),
        make_detail_record(amount="1O"),
    ]
    books = {
        "many": encode_records(make_header_record(9), *records),
        "short": b"hi\n",
        "sound": make_valid_book(2),
        "empty": b"",
    }
    assert collect_sorted_tuples(
        report("faulty_record_quarantine", books),
        "input_file",
        "record_index",
        "fault",
        "record_text",
    ) == [
        ("many", 0, "WRONG_COUNT", make_header_record(9)),
        ("many", 1, "UNKNOWN_LENGTH", ""),
        ("many", 3, "UNEVEN_LENGTH", records[2]),
        ("many", 4, "LEGACY_LAYOUT", records[3]),
        ("many", 5, "BAD_AMOUNT", records[4]),
        ("short", 0, "SHORT_HEADER", "hi"),
    ]


def test_manifest_load(report):
    format_line = (
        "b.txt,2,PAY,2,{},E1,7001,,ZAR,{},1250,2,,,C1,,,,NONE,PASS,,,1.0".format
    )
    csv_text = f"names\r\n{format_line(1, '12.5')}\r\n\n{format_line(2, '-1')}\n{format_line('', '1')}\n{format_line(4, '')}"
    result_df = report(
        "manifest_load", book_manifests=[{"input_file": "b.txt", "csv_text": csv_text}]
    )
    assert collect_sorted_tuples(
        result_df,
        "csv_line",
        "well_formed",
        "bad_line",
        "detail_seq",
        "amount",
        "product_code",
        "currency",
    ) == [
        (2, True, None, 1, Decimal("12.50"), None, "ZAR"),
        (4, False, format_line(2, "-1"), None, None, None, None),
        (5, False, format_line("", "1"), None, None, None, None),
        (6, True, None, 4, None, None, "ZAR"),
    ]


def test_partition_invariance(report):
    checksum = sum_line_checksums(make_detail_records(7))
    assert collect_sorted_tuples(
        report("partition_invariance", {"empty": b"", "seven": make_valid_book(7)})
    ) == [
        ("empty", 1, 0, 0, 0),
        ("empty", 5, 0, 0, 0),
        ("seven", 1, 7, checksum, 0),
        ("seven", 5, 7, checksum, 0),
    ]


def test_partition_invariance_detects_incorrect_split(spark):
    def read_off_by_one(books, num_ranges):
        return read_in_ranges(books, num_ranges).withColumn(
            "first_index", expr("first_index + int(first_index > 0)")
        )

    result_df = compare_readings(
        make_exchange(spark, {"four": make_valid_book(4)}).open(), 2, read_off_by_one
    )
    assert collect_sorted_tuples(result_df, "ranges", "entries", "unmatched") == [
        (1, 4, 2),
        (2, 4, 2),
    ]


def test_header_padding_invariance(report):
    books = {
        "padded": make_valid_book(2, length=150),
        "short": b"hi\n",
        "wrong": encode_records(make_header_record(5), make_detail_record(length=204)),
    }
    checksum = sum_line_checksums(make_detail_records(2))
    reason = "header tx_count=5 but file has 1"
    assert collect_sorted_tuples(report("header_padding_invariance", books)) == [
        ("padded", "BARE", 109, "ACCEPTED", None, 2, checksum),
        ("padded", "PADDED", 169, "ACCEPTED", None, 2, checksum),
        ("wrong", "BARE", 109, "FILE_FATAL", reason, 0, 0),
        ("wrong", "PADDED", 204, "FILE_FATAL", reason, 0, 0),
    ]


def test_refused_launches(report):
    launches = [
        make_launch_row(1, "a", "empty"),
        make_launch_row(2, "a", "sound"),
        make_launch_row(3, "a", "sound", attempt=2),
        make_launch_row(4, "b", "sound"),
    ]
    job_runs = [
        {"run_id": 7, "arrival_id": "b", "input_file": "sound", "status": "COMPLETED"}
    ]
    result_df = report(
        "refused_launches",
        {"empty": b"", "sound": make_valid_book(1)},
        arrivals=launches,
        job_runs=job_runs,
    )
    assert collect_sorted_tuples(result_df) == [
        (2, "a", None, "ACCEPTED", None, 1, True),
        (4, "b", None, "ACCEPTED", 7, None, False),
    ]


def test_export_reload_check(report):
    parsed_rows = [
        row.asDict()
        for row in report("detail_parse", {"book": make_valid_book(3)}).collect()
    ]
    all_entries = [
        make_entry_row(arrival_id, **row)
        for arrival_id in ("whole", "gap", "legacy")
        for row in parsed_rows
    ]
    entries = [
        row for row in all_entries if (row["arrival_id"], row["sequence"]) != ("gap", 2)
    ]
    legacy_header = make_header_row(
        "legacy", 3, layout_version=1, msg_id_raw="ACMEPY2025030308000001"
    )
    headers = [make_header_row("whole", 3), make_header_row("gap", 3), legacy_header]
    assert collect_sorted_tuples(
        report("export_reload_check", tx_header=headers, tx_entry=entries)
    ) == [
        ("gap", "ACCEPTED", None, 2, 1),
        ("legacy", "FILE_FATAL", "legacy_layout", 3, 0),
        ("whole", "ACCEPTED", None, 3, 3),
    ]


def test_staged_change_log(report):
    writes = [
        *[make_entry_row("a", 1, write_id=1)] * 2,
        make_entry_row("a", 1, write_id=2, amount=Decimal("3.50"), e2e="OTHER"),
        make_entry_row("a", 1, write_id=3, currency=None),
        make_entry_row("a", 2, write_id=4),
    ]
    assert collect_sorted_tuples(
        report(
            "staged_change_log",
            staged_entries=writes,
            tx_entry=[make_entry_row("a", 1)],
        )
    ) == [
        (1, "a", 1, "REPLAY", None, 0),
        (2, "a", 1, "CHANGE", "amount,e2e", Decimal("2.50")),
        (4, "a", 2, "INSERT", None, 1),
    ]


def test_crashed_run_recovery(report):
    launches = [
        make_launch_row(1, "a", "absent"),
        make_launch_row(2, "a", "sound"),
        make_launch_row(3, "a", "sound"),
        make_launch_row(4, "b", "empty"),
    ]
    job_runs = [
        {"run_id": 7, "arrival_id": "done", "status": "COMPLETED"},
        {
            "run_id": 8,
            "arrival_id": "earlier",
            "input_file": "sound",
            "status": "FAILED",
        },
    ]
    books = {"empty": b"", "sound": make_valid_book(2)}
    result_df = report(
        "crashed_run_recovery",
        books,
        arrivals=[*launches * 2, make_launch_row(5, "done", "sound")],
        job_runs=job_runs,
    )
    sorted_runs = collect_sorted_tuples(
        result_df,
        "run_id",
        "launch_id",
        "run_no",
        "run_status",
        "reason",
        "entries_stored",
    )
    assert len({run[0] for run in sorted_runs}) == 5 and sorted_runs[0][0] > 8
    assert [run[1:] for run in sorted_runs] == [
        (1, 1, "ABANDONED", None, 2),
        (4, 1, "ABANDONED", None, 0),
        (1, 2, "FAILED", None, 2),
        (4, 2, "COMPLETED", "empty file", 0),
        (2, 1, "COMPLETED", None, 2),
    ]


def test_exchange_cycle(report):
    launches = [
        make_launch_row(1, "stopped", "sound"),
        make_launch_row(2, "bare", "bare", job_name="../odd name"),
        make_launch_row(3, "lost", "absent"),
        make_launch_row(4, "masked", "sound", job_name="used"),
    ]
    result_df = report(
        "exchange_cycle",
        {"sound": make_valid_book(2), "bare": make_valid_book(0)},
        arrivals=launches,
        job_runs=[
            {
                "run_id": 7,
                "arrival_id": "stopped",
                "input_file": "sound",
                "status": "ABANDONED",
            }
        ],
        outcomes=[{"job_name": "used", "verdict": "BUSINESS_FILE_FATAL"}],
        tx_entry=[make_entry_row("stopped", 1), make_entry_row("stopped", 9)],
    )
    assert collect_sorted_tuples(result_df) == [
        ("bare", "../odd name", True, "BUSINESS_ACCEPTED", True, 0, 0),
        ("lost", "local-3", False, None, False, 0, 0),
        ("masked", "used", True, "BUSINESS_FILE_FATAL", False, 0, 0),
        ("stopped", "local-7", True, "BUSINESS_ACCEPTED", True, 2, 3),
    ]
