"""Structural validation: one result per launch, based on the profile of its whole book.

FILE_FATAL is a business rejection: the run completes and the client receives the reason. FAILED is a technical
failure: the client is not notified and the launch may be retried. In both cases nothing from the book is stored.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from bookmill.functions.text import client_token
from bookmill.layouts import DETAIL_LENGTHS, HEADER_LENGTH
from bookmill.operators.joins import skew_join
from bookmill.operators.parsing import parse_headers
from bookmill.schemas import TX_HEADER
from bookmill.settings import DEFAULT_SETTINGS, Settings

IS_ACCEPTED = "status = 'ACCEPTED'"
IS_COMPLETED = "status IN ('ACCEPTED', 'FILE_FATAL')"


class Rule(NamedTuple):
    """A validation rule: a fault code, its SQL condition and, for business rejections, a SQL expression for the reason."""

    fault: str
    condition: str
    reason: str | None = None
    v1_gate: bool = False

    @property
    def status(self) -> str:
        return "FILE_FATAL" if self.reason else "FAILED"


# The first matching rule determines the result. Reasons are sent to clients verbatim.
RULES = (
    Rule("unreadable_file", "unreadable"),
    Rule("missing_file", "details IS NULL"),
    Rule("empty_file", "header_length IS NULL", "'empty file'"),
    Rule(
        "short_header",
        f"header_length < {HEADER_LENGTH}",
        f"'header shorter than attested content length {HEADER_LENGTH}'",
    ),
    Rule(
        "unknown_length",
        "first_unknown_length IS NOT NULL",
        "printf('detail LRECL %d matches no layout', first_unknown_length)",
    ),
    Rule("bad_version", "layout_version IS NULL"),
    Rule(
        "legacy_layout",
        "layout_version = 1",
        "'V1 layout fails closed in production (A-2)'",
        v1_gate=True,
    ),
    Rule("bad_count", "tx_count IS NULL"),
    Rule(
        "wrong_count",
        "tx_count != details",
        "printf('header tx_count=%d but file has %d', tx_count, details)",
    ),
    Rule(
        "name_mismatch",
        "client_token != initg_pty",
        "printf('R-31 mismatch: filename client %s != header destination %s', client_token, initg_pty)",
    ),
    Rule("long_token", f"length(client_token) > {TX_HEADER.widths['client_token']}"),
    Rule("mixed_lengths", "min_length != max_length"),
    Rule("legacy_details", f"min_length = {DETAIL_LENGTHS['V1']}", v1_gate=True),
    Rule("bad_amount", "has_bad_amount"),
)


def apply_rules(
    profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the header columns, `status`, `fault` and `reason` to book profiles. Requires an `original_name` column."""
    when_clauses = " ".join(
        f"WHEN {rule.condition} THEN "
        f"struct('{rule.status}' AS status, '{rule.fault}' AS fault, {rule.reason or 'NULL'} AS reason)"
        for rule in RULES
        if not (rule.v1_gate and settings.v1_enabled)
    )
    result_sql = f"CASE {when_clauses} ELSE struct('ACCEPTED' AS status, NULL AS fault, NULL AS reason) END"
    parsed = parse_headers(profiles).withColumn(
        "client_token", client_token("original_name")
    )
    # The generator evaluates the rules once per row and stops predicate pushdown from duplicating them in filters.
    return parsed.selectExpr("*", f"inline(array({result_sql}))")


def validate_launches(
    launches: DataFrame, profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate launches and add the profile, header columns and validation result of each launch's book."""
    return apply_rules(skew_join(launches.distinct(), profiles, "input_file"), settings)
