"""Verify that folder and table sources return the same results. Several books are intentionally malformed."""

import gzip
import os
from dataclasses import replace

import pytest

from bookmill.catalog import BOOK_REPORTS
from bookmill.operators.validation import validate_launches
from bookmill.operators.wanted import LISTED_ROWS, KeyFilter
from bookmill.plans.exchange.catalogue import scan_folder, scan_records
from bookmill.plans.exchange.triage import triage
from bookmill.plans.ingest.job import ingest
from bookmill.schemas import ARRIVALS, LAUNCH_LOG, TX_ENTRY, TX_HEADER
from bookmill.sources.files import HEAD_BYTES, list_files, read_ranges
from bookmill.sources.folder import BookFolder
from tests.support import (
    encode_records,
    make_detail_records,
    make_exchange,
    make_df,
    make_header_record,
    make_launch_row,
    make_valid_book,
    collect_sorted_tuples,
    write_files,
)

EDGE_CASE_FILE_NAMES = (
    "a b/one+two %20.txt",
    "deep/er/x=1/[odd]*{name}.txt",
    "_x.txt",
    "_in/b.txt",
    "C/.y.txt",
    "a:b.txt",
    "plain.gz",
)
BOOKS = {
    **{
        name: make_valid_book(12, tag=f"{n}-")
        for n, name in enumerate(EDGE_CASE_FILE_NAMES)
    },
    "packed.gz": gzip.compress(b"x\n" + make_valid_book(12), compresslevel=0, mtime=0),
    "empty.txt": b"",
    "newline.txt": b"\n",
    "marked.txt": b"\xef\xbb\xbf" + make_valid_book(1),
    "long/sound.txt": make_valid_book(2500),
    "long/unterminated.txt": make_valid_book(300)[:-1],
    "long/marked.txt": b"\xef\xbb\xbf" + make_valid_book(300)[:-1],
    "long/ragged +%.txt": encode_records(
        make_header_record(400),
        *make_detail_records(250, name="\xe9\r\x00"),
        "",
        "cut",
        *make_detail_records(148, length=204),
    ),
    "long/wide header.txt": encode_records(
        make_header_record(3, length=2999), *make_detail_records(3)
    ),
    "long/uneven at a cut.txt": encode_records(
        make_header_record(9, length=149),
        *make_detail_records(5),
        *make_detail_records(4, length=204),
    ),
    "long/junk.txt": bytes(range(256)) * 100,
    "long/one line.txt": b"x" * 150_000,
}
# Synthetic test data, most of it intentionally malformed.
LONG_RECORDS = {
    "small": make_valid_book(2),
    "header": encode_records(
        make_header_record(3, length=9000), *make_detail_records(3)
    ),
    "details": encode_records(
        make_header_record(5),
        "x" * 7000,
        "y" * 5000,
        *make_detail_records(2),
        "z" * 6000,
        end="",
    ),
    "carriage returns": make_valid_book(60).replace(b"\n", b"\r"),
}
SMALL_RANGE_BYTES = 1000


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = write_files(tmp_path_factory.mktemp("books") / "in [box] +%", BOOKS)
    os.mkfifo(f"{folder}/pipe")
    return folder


@pytest.fixture(scope="module")
def from_table(spark):
    return make_exchange(spark, BOOKS).open()


@pytest.fixture(scope="module")
def in_ranges(spark, root):
    return BookFolder(spark, root, SMALL_RANGE_BYTES).open()


@pytest.fixture(scope="module")
def long_records(spark, tmp_path_factory):
    folder = write_files(tmp_path_factory.mktemp("long"), LONG_RECORDS)
    return BookFolder(spark, folder, SMALL_RANGE_BYTES, max_record_bytes=2000).open()


def make_launches_df(spark, file_names):
    return make_df(
        spark,
        ARRIVALS,
        [make_launch_row(n, str(n), name) for n, name in enumerate(file_names)],
    )


def test_folder_scan_preserves_file_names_and_content(spark, root, from_table):
    assert collect_sorted_tuples(scan_folder(spark, root)) == collect_sorted_tuples(
        scan_records(from_table)
    )


@pytest.mark.parametrize("name", BOOK_REPORTS)
def test_reports_from_byte_range_reads_match_table_source(in_ranges, from_table, name):
    assert in_ranges.files.count() == 3
    assert collect_sorted_tuples(
        BOOK_REPORTS[name](in_ranges)
    ) == collect_sorted_tuples(BOOK_REPORTS[name](from_table))


@pytest.mark.parametrize("name", BOOK_REPORTS)
def test_oversized_records_only_truncate_record_text(spark, long_records, name):
    expected_df = BOOK_REPORTS[name](make_exchange(spark, LONG_RECORDS).open())
    if "record_text" in expected_df.columns:
        expected_df = expected_df.withColumn(
            "record_text", expected_df.record_text.substr(1, HEAD_BYTES)
        )
    assert collect_sorted_tuples(
        BOOK_REPORTS[name](long_records)
    ) == collect_sorted_tuples(expected_df)


def test_300_mb_record_follows_normal_validation_rules(spark, store, tmp_path):
    # Synthetic data: two intentionally malformed books and a valid one with a heavily padded header.
    padded_length = 300_000_000
    file_parts = {
        "carriage returns": (make_valid_book(3).replace(b"\n", b"\r"), b"\r"),
        "detail": (encode_records(make_header_record(1)), b"\n"),
        "header": (
            make_header_record(2).encode(),
            encode_records("", *make_detail_records(2)),
        ),
    }
    (tmp_path / "in").mkdir()
    for name, (prefix, suffix) in file_parts.items():
        with open(tmp_path / "in" / name, "wb") as file:
            file.write(prefix)
            file.seek(padded_length)
            file.write(suffix)
    folder = BookFolder(spark, str(tmp_path / "in"))
    assert collect_sorted_tuples(
        triage(folder.open()), "path", "size_bytes", "status", "reason", "first_fault"
    ) == [
        (
            "carriage returns",
            padded_length + 1,
            "FILE_FATAL",
            "header tx_count=3 but file has 0",
            "WRONG_COUNT",
        ),
        (
            "detail",
            padded_length + 1,
            "FILE_FATAL",
            f"detail LRECL {padded_length - 110} matches no layout",
            "UNKNOWN_LENGTH",
        ),
        (
            "header",
            padded_length + len(file_parts["header"][1]),
            "ACCEPTED",
            None,
            None,
        ),
    ]
    ingest(store, make_launches_df(spark, file_parts), folder)
    assert collect_sorted_tuples(store.read(LAUNCH_LOG), "status") == [
        ("ACCEPTED",),
        ("FILE_FATAL",),
        ("FILE_FATAL",),
    ]
    assert collect_sorted_tuples(store.read(TX_ENTRY), "sequence", "e2e") == [
        (1, "E1"),
        (2, "E2"),
    ]


def test_triage_marks_only_unreadable_file_as_failed(in_ranges, from_table):
    rows_by_path = {row[0]: row[1:] for row in collect_sorted_tuples(triage(in_ranges))}
    assert rows_by_path.pop("pipe") == (
        None,
        None,
        None,
        None,
        None,
        "FAILED",
        None,
        0,
        None,
        None,
        None,
    )
    assert rows_by_path == {
        row[0]: row[1:] for row in collect_sorted_tuples(triage(from_table))
    }
    assert rows_by_path["empty.txt"] == (
        0,
        0,
        0,
        None,
        None,
        "FILE_FATAL",
        "empty file",
        0,
        None,
        None,
        None,
    )
    reason = "detail LRECL 0 matches no layout"
    assert rows_by_path["long/ragged +%.txt"] == (
        72_955,
        400,
        2,
        0,
        204,
        "FILE_FATAL",
        reason,
        150,
        251,
        400,
        "UNKNOWN_LENGTH",
    )


@pytest.mark.parametrize(
    ("size", "range_bytes"),
    [
        (LISTED_ROWS, 1 << 22),
        (LISTED_ROWS + 1, 1 << 22),
        (LISTED_ROWS + 1, SMALL_RANGE_BYTES),
    ],
)
def test_validation_is_independent_of_batch_and_file_size(
    spark, root, size, range_bytes
):
    missing_paths = [
        "absent.txt",
        "long",
        "../in [box] +%/_x.txt",
        f"{root}/_x.txt",
        "./_x.txt",
        "_x.txt/a",
        "\0",
        "",
        None,
    ]
    expected_faults = {
        **dict.fromkeys(EDGE_CASE_FILE_NAMES),
        **dict.fromkeys(missing_paths, "missing_file"),
        "packed.gz": "short_header",
        "empty.txt": "empty_file",
        "pipe": "unreadable_file",
    }
    launches_df = make_launches_df(
        spark, [*expected_faults, *["_x.txt"] * (size - len(expected_faults))]
    )
    books = BookFolder(spark, root, range_bytes).open(
        KeyFilter(launches_df.select("input_file"))
    )
    assert (
        dict(
            collect_sorted_tuples(
                validate_launches(launches_df, books.profiles()), "input_file", "fault"
            )
        )
        == expected_faults
    )
    assert books.names().count() == len(EDGE_CASE_FILE_NAMES) + 2


def test_single_launch_ingests_book_spanning_multiple_ranges(spark, root, store):
    ingest(
        store,
        make_launches_df(spark, ["long/sound.txt"]),
        BookFolder(spark, root, 20_000),
    )
    assert collect_sorted_tuples(store.read(TX_ENTRY), "sequence", "e2e") == [
        (n, f"E{n}") for n in range(1, 2501)
    ]


def test_book_modified_after_read_fails_without_affecting_others(
    spark, store, tmp_path
):
    class MutatingBookFolder(BookFolder):
        def open(self, *args):
            books = super().open(*args)
            write_files(tmp_path / "in", {"changed": make_valid_book(1)})
            return books

    folder = MutatingBookFolder(
        spark,
        write_files(
            tmp_path / "in",
            {"changed": make_valid_book(3), "still": make_valid_book(2)},
        ),
    )
    ingest(store, make_launches_df(spark, ["changed", "still"]), folder)
    assert collect_sorted_tuples(store.read(LAUNCH_LOG), "status", "fault") == [
        ("ACCEPTED", None),
        ("FAILED", "changed_file"),
    ]
    assert (
        collect_sorted_tuples(store.read(TX_ENTRY), "arrival_id")
        == collect_sorted_tuples(store.read(TX_HEADER), "arrival_id") * 2
        == [("1",)] * 2
    )


def test_file_modified_or_deleted_after_listing_has_null_content(spark, tmp_path):
    root = write_files(tmp_path, {"changed": b"a\n", "gone": b"b\n", "still": b"c\n"})
    ranges_df = list_files(spark, root, None).selectExpr(
        "*", "0L AS start", "size AS end"
    )
    (tmp_path / "changed").write_bytes(b"a\nb\n")
    (tmp_path / "gone").unlink()
    content_by_file = dict(
        collect_sorted_tuples(read_ranges(ranges_df, root), "input_file", "content")
    )
    assert content_by_file == {"changed": None, "gone": None, "still": b"c\n"}


def test_missing_folder_raises_instead_of_returning_no_books(spark, root):
    with pytest.raises(NotADirectoryError):
        replace(BookFolder(spark, root), root=f"{root}/absent").open()
