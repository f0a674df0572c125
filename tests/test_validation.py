"""Validation tests using intentionally malformed books: one per rule, plus pairs of faults to check precedence."""

from dataclasses import replace
from typing import NamedTuple

import pytest

from bookmill.operators.validation import RULES, validate_launches
from bookmill.schemas import ARRIVALS
from bookmill.settings import Settings
from tests.support import (
    encode_records,
    make_detail_record,
    make_detail_records,
    make_exchange,
    make_df,
    make_header_record,
    make_launch_row,
    make_valid_book,
)

LEGACY_LAYOUT_REASON = "V1 layout fails closed in production (A-2)"
SHORT_HEADER_REASON = "header shorter than attested content length 109"
LONG_CLIENT = "A" * 17


class ValidationCase(NamedTuple):
    book: bytes | None
    status: str
    fault: str | None = None
    reason: str | None = None
    name: str | None = "ACME01_march.txt"


CASES = {
    "sound": ValidationCase(make_valid_book(3), "ACCEPTED"),
    "padded header": ValidationCase(make_valid_book(3, length=169), "ACCEPTED"),
    "no final newline": ValidationCase(make_valid_book(3)[:-1], "ACCEPTED"),
    "no details": ValidationCase(make_valid_book(0), "ACCEPTED"),
    "version unlike the details": ValidationCase(
        make_valid_book(3, version="03"), "ACCEPTED"
    ),
    "no name": ValidationCase(make_valid_book(1), "ACCEPTED", name=None),
    "unreadable name": ValidationCase(make_valid_book(1), "ACCEPTED", name="OTHER.txt"),
    "missing": ValidationCase(None, "FAILED", "missing_file"),
    "empty": ValidationCase(b"", "FILE_FATAL", "empty_file", "empty file"),
    "lone newline": ValidationCase(
        b"\n", "FILE_FATAL", "short_header", SHORT_HEADER_REASON
    ),
    "short header before cut detail": ValidationCase(
        encode_records(make_header_record(1, length=80), "cut"),
        "FILE_FATAL",
        "short_header",
        SHORT_HEADER_REASON,
    ),
    "first of two cut details": ValidationCase(
        encode_records(
            make_header_record(9, version="xx"),
            make_detail_record(),
            make_detail_record(length=100),
            make_detail_record(length=50),
        ),
        "FILE_FATAL",
        "unknown_length",
        "detail LRECL 100 matches no layout",
    ),
    "blank last line": ValidationCase(
        make_valid_book(2) + b"\n",
        "FILE_FATAL",
        "unknown_length",
        "detail LRECL 0 matches no layout",
    ),
    "crlf": ValidationCase(
        make_valid_book(2).replace(b"\n", b"\r\n"),
        "FILE_FATAL",
        "unknown_length",
        "detail LRECL 170 matches no layout",
    ),
    "bad version before wrong count": ValidationCase(
        encode_records(make_header_record(9, version="xx")), "FAILED", "bad_version"
    ),
    "legacy": ValidationCase(
        encode_records(
            make_header_record(2, version="01"), *make_detail_records(2, length=161)
        ),
        "FILE_FATAL",
        "legacy_layout",
        LEGACY_LAYOUT_REASON,
    ),
    "legacy before bad count": ValidationCase(
        encode_records(make_header_record("x", version=" 1")),
        "FILE_FATAL",
        "legacy_layout",
        LEGACY_LAYOUT_REASON,
    ),
    "bad count before wrong name": ValidationCase(
        encode_records(make_header_record("x", client="BOLT02")), "FAILED", "bad_count"
    ),
    "wrong count before wrong name": ValidationCase(
        encode_records(
            make_header_record(31, client="BOLT02"), *make_detail_records(30)
        ),
        "FILE_FATAL",
        "wrong_count",
        "header tx_count=31 but file has 30",
    ),
    "wrong name before bad amount": ValidationCase(
        encode_records(
            make_header_record(1, client="acme01"), make_detail_record(amount="x")
        ),
        "FILE_FATAL",
        "name_mismatch",
        "R-31 mismatch: filename client ACME01 != header destination acme01",
    ),
    "long token": ValidationCase(
        make_valid_book(1, client=LONG_CLIENT),
        "FAILED",
        "long_token",
        name=f"{LONG_CLIENT}_a.txt",
    ),
    "mixed": ValidationCase(
        encode_records(
            make_header_record(2), make_detail_record(), make_detail_record(length=204)
        ),
        "FAILED",
        "mixed_lengths",
    ),
    "legacy details": ValidationCase(
        encode_records(make_header_record(2), *make_detail_records(2, length=161)),
        "FAILED",
        "legacy_details",
    ),
    "bad amount": ValidationCase(
        encode_records(
            make_header_record(2), make_detail_record(), make_detail_record(amount="-1")
        ),
        "FAILED",
        "bad_amount",
    ),
    "unreadable": ValidationCase(None, "FAILED", "unreadable_file"),
}


def verdicts(spark, settings):
    books = make_exchange(
        spark,
        {name: case.book for name, case in CASES.items() if case.book is not None},
    ).open()
    books = replace(books, unreadable=spark.sql("SELECT 'unreadable' AS input_file"))
    launches = [
        make_launch_row(n, name, name, original_name=case.name)
        for n, (name, case) in enumerate(CASES.items())
    ]
    validated_df = validate_launches(
        make_df(spark, ARRIVALS, launches), books.profiles(), settings
    )
    return {
        row.arrival_id: (row.status, row.fault, row.reason)
        for row in validated_df.collect()
    }


@pytest.fixture(scope="module")
def gate_closed(spark):
    return verdicts(spark, Settings())


@pytest.mark.parametrize("name", CASES)
def test_returns_expected_validation_result(gate_closed, name):
    case = CASES[name]
    assert gate_closed[name] == (case.status, case.fault, case.reason)


def test_every_rule_has_a_case():
    assert {rule.fault for rule in RULES} <= {case.fault for case in CASES.values()}


def test_enabling_v1_disables_only_legacy_rules(spark, gate_closed):
    changed = dict(
        verdicts(spark, Settings(v1_enabled=True)).items() - gate_closed.items()
    )
    assert changed == {
        "legacy": ("ACCEPTED", None, None),
        "legacy details": ("ACCEPTED", None, None),
        "legacy before bad count": ("FAILED", "bad_count", None),
    }
