"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from bookmill.llm.pii import detect_pii, redact
from bookmill.llm.queries import personal_data
from tests.llm.support import make_documents_df, generate_text


def count_digits(text):
    return len(re.findall("[0-9]", text))


def passes_luhn(text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    return (
        sum(
            digit if n % 2 == 0 else (2 * digit) % 10 + digit // 5
            for n, digit in enumerate(digits)
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= count_digits(text) <= 19 and passes_luhn(text),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= count_digits(text) <= 15),
}
EXPECTED_PII_BY_TEXT = {
    "😀 É mailto:Jo.Doe+x@mail.example.com.": [("email", "Jo.Doe+x@mail.example.com")],
    "a@b.cc@d.ee @x.yy z@nodot": [("email", "a@b.cc")],
    "10.0.0.256 then 001.2.3.4.5.6.7.8": [("ip", "001.2.3.4"), ("ip", "5.6.7.8")],
    "4111-1111-1111-1111, not 4111111111111112": [("card", "4111-1111-1111-1111")],
    "call +1 (202) 555-0100.": [("phone", "+1 (202) 555-0100")],
    "write jo [AT] example [dot] com": [("spelled_email", "jo [AT] example [dot] com")],
    "from 2001:db8::8a2e:7334, not std::cafe at 10:30:15": [
        ("ipv6", "2001:db8::8a2e:7334")
    ],
    "ftp://jo:madeup@localhost/": [("login", "jo:madeup")],
    "Tel: (202) 555-0100, hotel: 202 555 0101": [("local_phone", "(202) 555-0100")],
    "IBAN: GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "Account no. 12-345678 and account 42": [("account", "12-345678")],
    "SSN: 219-09-9999, SSN 000-12-3456": [("ssn", "219-09-9999")],
    'API_KEY = "madeup0123456789" but password: forgotten': [
        ("secret", "madeup0123456789")
    ],
    "at 12 Invented Hill Road, after 12 long road trips": [
        ("street_address", "12 Invented Hill Road")
    ],
    "1" * 200_000 + ".1.1.1 " + "a" * 200_000 + "@" * 1000: [],
    generate_text(1, 30_000) + " jo@example.org": [("email", "jo@example.org")],
    "": [],
    None: [],
}


def searched(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def spans(spark):
    return {
        row.doc_id: row.spans
        for row in detect_pii(
            make_documents_df(spark, enumerate(EXPECTED_PII_BY_TEXT))
        ).collect()
    }


@pytest.mark.parametrize("number", range(len(EXPECTED_PII_BY_TEXT)))
def test_detects_full_spans_of_valid_pii(spans, number):
    text, expected = list(EXPECTED_PII_BY_TEXT.items())[number]
    assert [
        (span.kind, text[span.start : span.end]) for span in spans[number]
    ] == expected


def test_span_expansion_matches_full_text_regex_search(spark):
    rng = random.Random(1)
    fragments = [
        *"@@...+ -()aZ_é😀\n",
        "1",
        "25",
        "300",
        "007",
        "1.2",
        "+49",
        "b.c",
        "4111111111111111",
        "555 0100",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)]
    rows = detect_pii(make_documents_df(spark, enumerate(texts))).collect()
    actual = {
        row.doc_id: [
            tuple(span) for span in row.spans if span.kind in REFERENCE_DETECTORS
        ]
        for row in rows
    }
    assert actual == dict(enumerate(map(searched, texts)))
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(None, "a@b.cc"), (1, "a@b.cc"), (1, "a@b.cc")])
    assert [len(row.spans) for row in detect_pii(docs_df).collect()] == [1, 1, 1]
    assert detect_pii(docs_df.limit(0)).isEmpty()


def test_redaction_merges_overlapping_spans(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "😀 at 10.0.0.1 mail jo@10.0.0.2.example!"), (2, "clean"), (3, None)],
    )
    assert redact(docs_df).columns == docs_df.columns
    assert [row.text for row in redact(docs_df).collect()] == [
        "😀 at [ip] mail [email]!",
        "clean",
        None,
    ]


def test_sample_report_hashes_and_counts_match_reference(spark, sample_dir):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        expected, row = searched(document["text"]), rows_by_id[document["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            serialized_spans.count(kind) for kind in REFERENCE_DETECTORS
        ]


def test_redacts_unlabeled_provider_keys_and_adjacent_numbers(spark):
    # All keys and numbers are synthetic.
    key = "AKIA" + "MADEUP00" * 2
    card = "4111111111111111"
    expected = {
        f"use {key}, or ghp_{'a1' * 18}.": "use [provider_key], or [provider_key].",
        f"+1 (555) 010-0199 {card}": "[run_on_phone] [run_on_card]",
        f"{card} {card}": "[run_on_card] [run_on_card]",
        f"+1 (555) 010-0199 and {card}": "[phone] and [card]",
    }
    non_pii_texts = [
        f"X{key} {key}X {key.lower()} SLOVAKIA in Asia",
        "12345 4111111111111112",
        "+" + "1" * 30,
    ]
    expected |= {text: text for text in non_pii_texts}
    redacted_df = redact(make_documents_df(spark, enumerate(expected))).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted_df.collect()] == list(expected.values())
