"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass over the text finds anchors: at-signs, digits, URL schemes and keywords. From each anchor,
a recognizer expands to the boundaries of a value and validates it. Patterns are never searched for across the whole
text, so the running time is linear in the text length regardless of its content.
"""

import ipaddress
import re
from collections.abc import Callable, Sequence
from functools import partial
from operator import itemgetter
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from bookmill.llm.per_text import map_texts


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Matches with fewer than three groups are loopback addresses, or slices and scoped names in source code.
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    card_digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (
        13 <= len(card_digits) <= 19
        and (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        len(iban) >= 15
        and int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
        % 97
        == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


class PiiRecognizer(NamedTuple):
    """Rules for matching and validating one kind of PII.

    Attributes:
        anchors: lower-case strings that trigger the recognizer.
        shape: regex that must match at the expanded start position. Its capture group, if any, is the value.
        reach: characters over which the start position expands left from the anchor before matching.
        is_valid: validator for the matched value. A match that fails validation is skipped entirely.
    """

    name: str
    anchors: Sequence[str]
    shape: str
    reach: str = ""
    is_valid: Callable[[str], bool] = bool


_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_SECRET_KEYWORDS = (
    "token",
    "secret",
    "password",
    "passwd",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
# Documented API key prefixes of common providers. These keys are detected without a preceding keyword.
_KEY_PREFIXES = ("akia", "asia", "aiza", "ghp_", "gho_", "ghs_", "xoxb-", "xoxp-")
_ACCOUNT_KEYWORDS = ("account", "acct", "konto", "compte", "cuenta")
_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
_KEYWORD_SUFFIX_PATTERN = r"(?i:\.? ?(?:number|nummer|no\.?|nr\.?|is)?[ :#=]{0,3})"

BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
    ),
    PiiRecognizer(
        "ip",
        [f".{digit}" for digit in digits],
        r"[0-9]+(?:\.[0-9]+){3}",
        digits,
        _is_ipv4,
    ),
    PiiRecognizer("card", digits, r"[0-9](?:[ -]?[0-9])+", is_valid=_is_card),
    PiiRecognizer(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_make_digit_count_validator(9, 15),
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    PiiRecognizer(
        "spelled_email",
        ("[at]", "(at)", " [at]", " (at)"),
        r"(?ai)[\w.%+-]+ ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
    ),
    PiiRecognizer(
        "ipv6",
        ":",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hexdigits,
        _is_ipv6,
    ),
    PiiRecognizer("login", ("://",), r"://([^\s/:@]{1,256}:[^\s/@]{1,256})@"),
    PiiRecognizer(
        "local_phone",
        ("tel:", "sms:", "fax:"),
        r"\b.{4} ?([(0-9][ ().0-9-]{5,24}[0-9])",
        "",
        _make_digit_count_validator(7, 15),
    ),
    PiiRecognizer(
        "iban",
        digits,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        ascii_uppercase,
        _is_iban,
    ),
    PiiRecognizer(
        "account",
        _ACCOUNT_KEYWORDS,
        rf"\b(?i:{'|'.join(_ACCOUNT_KEYWORDS)}){_KEYWORD_SUFFIX_PATTERN}([0-9](?:[ -]?[0-9])+)",
        is_valid=_make_digit_count_validator(6, 23),
    ),
    PiiRecognizer(
        "ssn",
        ("ssn",),
        rf"\b.{{3}}{_KEYWORD_SUFFIX_PATTERN}((?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}})\b",
    ),
    PiiRecognizer(
        "secret",
        _SECRET_KEYWORDS,
        rf"""(?i:{'|'.join(_SECRET_KEYWORDS)})["']? ?[:=] ?["']?([A-Za-z0-9_+/.=-]{{7,}}[A-Za-z0-9=])""",
        is_valid=lambda value: bool(_extract_digits(value)),
    ),
    PiiRecognizer(
        "provider_key",
        _KEY_PREFIXES,
        r"(?a)\b(?:A[KS]IA[A-Z0-9]{16}|AIza[\w-]{35}|gh[pos]_[A-Za-z0-9]{36,255}|xox[bp]-[A-Za-z0-9-]{10,255})(?!\w)",
    ),
    # A phone or card number adjacent to another number has too many digits for the base recognizers to accept.
    PiiRecognizer(
        "run_on_phone",
        "+",
        r"(?=\+(?:[ ().-]{0,3}[0-9]){16})\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?=\.? )",
    ),
    PiiRecognizer(
        "run_on_card",
        digits,
        r"(?<=[0-9][ -])[0-9]{13,19}(?![0-9])|(?<![0-9])[0-9]{13,19}(?=[ -][0-9])",
        is_valid=_is_card,
    ),
    PiiRecognizer(
        "street_address",
        [f"{digit} " for digit in digits],
        rf"\b[0-9]{{1,5}} (?:[A-Z][a-z]+ ){{1,3}}(?:{'|'.join(_STREET_SUFFIXES)})\b",
        digits,
    ),
)


def detect_pii(
    docs_df: DataFrame, recognizers: Sequence[PiiRecognizer] = RECOGNIZERS
) -> DataFrame:
    """Return each row's key and PII `spans` (kind, start, end), as code point offsets with an exclusive end.

    Spans are sorted by recognizer order, then by start. Spans of the same kind are leftmost matches and never
    overlap; spans of different kinds may. Null or empty text has no spans. Rows, including duplicates, are processed
    independently without a shuffle. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    return map_texts(
        docs_df,
        _build_span_finder(recognizers),
        "spans array<struct<kind: string, start: int, end: int>>",
    )


def redact(
    docs_df: DataFrame, recognizers: Sequence[PiiRecognizer] = RECOGNIZERS
) -> DataFrame:
    """Replace each PII span in `text` with `[kind]`. Overlapping spans are merged and nulls are preserved."""
    find_spans = _build_span_finder(recognizers)

    def redact_text(content: bytes) -> str:
        text = content.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end in sorted(find_spans(content), key=itemgetter(1)):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact_text(text.as_py()) if text.is_valid else None for text in texts],
            pa.string(),
        )

    return docs_df.withColumn("text", redact_batch(col("text").cast("binary")))


def _build_span_finder(
    recognizers: Sequence[PiiRecognizer],
) -> Callable[[bytes], list[tuple[str, int, int]]]:
    automaton = ahocorasick.Automaton()
    for anchor in {
        anchor for recognizer in recognizers for anchor in recognizer.anchors
    }:
        recognizer_indices = [
            index
            for index, recognizer in enumerate(recognizers)
            if anchor in list(recognizer.anchors)
        ]
        automaton.add_word(anchor, (len(anchor), recognizer_indices))
    automaton.make_automaton()
    return partial(
        _expand_anchors,
        automaton,
        recognizers,
        [re.compile(recognizer.shape) for recognizer in recognizers],
    )


def _expand_anchors(
    automaton: ahocorasick.Automaton,
    recognizers: Sequence[PiiRecognizer],
    patterns: Sequence[re.Pattern],
    content: bytes,
) -> list[tuple[str, int, int]]:
    text = content.decode(errors="replace")
    cursors, spans = [0] * len(recognizers), []
    for anchor_end, (anchor_length, recognizer_indices) in automaton.iter(
        content.lower().decode(errors="replace")
    ):
        for index in recognizer_indices:
            recognizer, start = recognizers[index], anchor_end + 1 - anchor_length
            if start < cursors[index]:
                continue
            while start > cursors[index] and text[start - 1] in recognizer.reach:
                start -= 1
            if match := patterns[index].match(text, start):
                cursors[index], value_group = match.end(), match.lastindex or 0
                if recognizer.is_valid(match[value_group]):
                    spans.append((index, *match.span(value_group)))
    return [
        (recognizers[index].name, start, end) for index, start, end in sorted(spans)
    ]
