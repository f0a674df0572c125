import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from bookmill.functions.money import parse_amount
from bookmill.functions.records import split_lines
from bookmill.functions.text import (
    client_token,
    folder_name,
    integer,
    strip,
    valid_date,
)
from bookmill.operators.parsing import entries_of
from bookmill.settings import Settings
from tests.support import (
    encode_records,
    make_detail_record,
    make_exchange,
    make_header_record,
)


def assert_maps(spark, column_fn, cases: dict):
    results = spark.range(1).select(*(column_fn(lit(value)) for value in cases)).first()
    assert dict(zip(cases, results)) == cases


def test_strip_removes_padding_and_preserves_other_whitespace(spark):
    assert_maps(
        spark,
        strip,
        {
            " \t a b\r\x1f ": "a b",
            "\x00a\xa0": "\x00a\xa0",
            "\x85 ": "\x85",
            " \x0b\x0c": "",
        },
    )


def test_integer_accepts_optional_sign_and_ascii_digits_in_int32_range(spark):
    valid = {"00000000000030": 30, " +7\t": 7, "-2147483648": -(2**31)}
    invalid = ["2147483648", "1.0", "1 2", "", "+", "1e2", "٣", "\x001", "1\x85"]
    assert_maps(spark, integer, valid | dict.fromkeys(invalid))


def test_valid_date_accepts_only_calendar_dates_from_1900(spark):
    invalid = [
        "20250229",
        "18991231",
        "2025031",
        "20250301 ",
        "20251301",
        "00000000",
        "15821010",
    ]
    valid = {"20240229": date(2024, 2, 29), "19000101": date(1900, 1, 1)}
    assert_maps(spark, valid_date, valid | dict.fromkeys(invalid))


def test_client_token_requires_full_file_name_match(spark):
    invalid = ["A_.txt", "_b.txt", "Ab.txt", "A_b.TXT", "A_b.txt.bak", "A_b.txt\n", ""]
    assert_maps(
        spark,
        client_token,
        {"A_b.txt": "A", "a_b_c.txt": "a", "A__.txt": "A"} | dict.fromkeys(invalid),
    )


def test_folder_name_hashes_only_unsafe_values(spark):
    unsafe_cases = {
        value: hashlib.sha256(value.encode()).hexdigest()
        for value in ("", "../x", "é", "a" * 64)
    }
    assert_maps(spark, folder_name, {"ACME-01": "ACME-01", **unsafe_cases})


@pytest.mark.parametrize(
    ("scale", "small", "largest"),
    [
        (0, "1235", "999999999999999"),
        (2, "12.35", "9999999999999.99"),
        (3, "1.24", "1000000000000"),
        (15, "0", "1"),
    ],
)
def test_amounts_are_exact_at_every_scale(spark, scale, small, largest):
    cases = {
        "000000000001235": Decimal(small),
        "9" * 15: Decimal(largest),
        "1235": None,
        "-00000000001235": None,
    }
    assert_maps(spark, lambda raw: parse_amount(raw, scale), cases)


def test_settings_rejects_invalid_amount_scale():
    with pytest.raises(ValueError, match="amount_scale"):
        Settings(amount_scale=-1)


def test_split_lines_splits_only_on_line_feed(spark):
    cases = {
        b"": [],
        b"\n": [""],
        b"a": ["a"],
        b"a\r\nb\n": ["a\r", "b"],
        b"a\n\n": ["a", ""],
        b"\xc3\xa9": ["Ã©"],
    }
    assert_maps(spark, split_lines, cases)


def parse_and_collect(spark, *records):
    books = make_exchange(
        spark, {"book": encode_records(make_header_record(len(records)), *records)}
    ).open()
    return entries_of(books.pieces()).orderBy("sequence").collect()


def test_content_hash_depends_only_on_payment_fields(spark):
    equivalent_records = [
        make_detail_record(),
        make_detail_record("OTHER"),
        make_detail_record(name="X"),
        make_detail_record(length=161),
        make_detail_record(mandate="M", length=204),
    ]
    distinct_records = [
        make_detail_record(amount=1),
        make_detail_record(creditor="1"),
        make_detail_record(debtor="1"),
        make_detail_record(currency="zar"),
        make_detail_record(contract=""),
    ]
    hashes = [
        row.content_hash
        for row in parse_and_collect(spark, *equivalent_records, *distinct_records)
    ]
    assert set(hashes[: len(equivalent_records)]) == {
        hashlib.sha256(b"7001|4001|250|000000000012345|ZAR|C1").hexdigest()
    }
    assert len(set(hashes)) == 1 + len(distinct_records)


def test_fields_are_parsed_by_record_layout(spark):
    records = (
        make_detail_record(length=161, contract=""),
        make_detail_record(),
        make_detail_record(length=204),
        make_detail_record(length=204, mandate=" M1"),
    )
    assert [
        (row.contract_ref, row.acc_type_seq, row.mandate_ref)
        for row in parse_and_collect(spark, *records)
    ] == [
        ("", None, None),
        ("C1", "CHQ MNTH", None),
        ("C1", "CHQ MNTH", None),
        ("C1", "CHQ MNTH", "M1"),
    ]
