"""Parsing of fixed-width records into the typed columns of the header and entry tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import encode, expr

from bookmill.functions.identity import HASHED_COLUMNS, content_hash
from bookmill.functions.money import parse_amount
from bookmill.functions.records import decode_field, is_known_length
from bookmill.functions.text import blank_to_null, integer, strip
from bookmill.layouts import CHARSET, DETAIL_FIELDS, HEADER_FIELDS
from bookmill.operators.pieces import explode_records
from bookmill.settings import DEFAULT_SETTINGS, Settings

_STRIPPED_FIELDS = (
    "creditor_account",
    "contract_ref",
    "branch_code",
    "debtor_name",
    "debtor_account",
    "mandate_ref",
)


def parse_headers(books: DataFrame) -> DataFrame:
    """Replace the binary `header` column with the header columns parsed from it."""
    fields = {
        name: decode_field("header", span) for name, span in HEADER_FIELDS.items()
    }
    return books.withColumns(
        {
            "msg_id_raw": fields["msg_id"],
            "msg_id": strip(fields["msg_id"]),
            "created_ts": fields["created_ts"],
            "layout_version": integer(fields["layout_version"]),
            "tx_count": integer(fields["tx_count"]),
            "initg_pty": strip(fields["destination_id"]),
            "business_date": fields["business_date"],
        }
    ).drop("header")


def select_parseable_details(pieces: DataFrame) -> DataFrame:
    """Return the detail records whose length matches a known layout, with their `sequence`.

    Skipped records still count towards the sequence numbers.
    """
    return (
        explode_records(pieces)
        .filter(expr("record_index > 0") & is_known_length("record_length"))
        .selectExpr("*", "int(record_index) AS sequence")
    )


def parse_entries(
    details: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the fourteen entry columns parsed from `record_text`. Spark prunes any that are unused."""
    fields = {
        name: decode_field("_bytes", span) for name, span in DETAIL_FIELDS.items()
    }
    extracted = details.withColumn(
        "_bytes", encode("record_text", CHARSET)
    ).withColumns(
        {
            "record_type": fields["record_type"],
            "e2e_raw": fields["end_to_end"],
            "currency": fields["currency"],
            "amount_raw": fields["amount"],
            "acc_type_seq": fields["acc_type_seq"],
            **{name: strip(fields[name]) for name in _STRIPPED_FIELDS},
        }
    )
    # Fields past the end of a shorter layout are extracted as empty strings, and so become null.
    return extracted.withColumns(
        {
            "e2e": strip("e2e_raw"),
            "amount": parse_amount("amount_raw", settings.amount_scale),
            "acc_type_seq": blank_to_null("acc_type_seq"),
            "mandate_ref": blank_to_null("mandate_ref"),
            "content_hash": content_hash(*HASHED_COLUMNS),
        }
    ).drop("_bytes")


def entries_of(pieces: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return one parsed entry per parseable detail record."""
    return parse_entries(select_parseable_details(pieces), settings)
