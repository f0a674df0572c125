"""Parsing of manifests, the optional CSV listings that senders supply with their books.

Fields are comma-separated and never quoted, so each line is validated against the declared schema with one regex and
then split. A general CSV reader would accept signs, spaces and exponents, which manifests do not allow.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, posexplode, split

from bookmill.schemas import AMOUNT_TYPE

# The fields of a manifest line, in order.
MANIFEST_FIELDS = {
    "file_name": "string",
    "layout_version": "int",
    "flow": "string",
    "line_no": "int",
    "detail_seq": "int",
    "e2e_ref": "string",
    "creditor_account": "string",
    "product_code": "string",
    "currency": "string",
    "amount": AMOUNT_TYPE,
    "amount_minor": "bigint",
    "amount_scale": "int",
    "cap_type": "string",
    "cap_value": AMOUNT_TYPE,
    "contract_ref": "string",
    "mandate_ref": "string",
    "mandate_status": "string",
    "mandate_max": "string",
    "fault": "string",
    "expected_outcome": "string",
    "accounts_fpr": "string",
    "mandates_fpr": "string",
    "toolkit_version": "string",
}
_REQUIRED_FIELD = "detail_seq"

# Regex for the valid values of each data type.
_VALUE_PATTERNS = {
    "string": "[^,]+",
    "int": "[0-9]{1,9}",
    "bigint": "[0-9]{1,18}",
    AMOUNT_TYPE: r"[0-9]{1,16}(?:\.[0-9]{1,2})?",
}
_LINE_PATTERN = ",".join(
    f"(?>{_VALUE_PATTERNS[data_type]}){'' if name == _REQUIRED_FIELD else '?'}"
    for name, data_type in MANIFEST_FIELDS.items()
)


def explode_manifest_lines(manifests_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header, with a 1-based `csv_line` number and a `well_formed` flag."""
    return (
        manifests_df.select(
            "input_file", posexplode(split("csv_text", "\n")).alias("position", "line")
        )
        .selectExpr(
            "input_file",
            "position + 1 AS csv_line",
            r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line",
        )
        .filter("csv_line > 1 AND line != ''")
        # Wrapping the regex in explode() evaluates it once per line, regardless of downstream filters.
        .withColumn(
            "well_formed", explode(array(col("line").rlike(rf"\A{_LINE_PATTERN}\z")))
        )
    )


def parse_manifest_lines(manifests_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns, treating empty fields as null. Malformed lines are kept in `bad_line`."""
    cast_exprs = (
        f"try_cast(nullif(get(fields, {position}), '') AS {data_type}) AS {name}"
        for position, (name, data_type) in enumerate(MANIFEST_FIELDS.items())
    )
    lines_df = explode_manifest_lines(manifests_df).withColumn(
        "fields", expr("if(well_formed, split(line, ','), NULL)")
    )
    return lines_df.selectExpr(
        "input_file",
        "csv_line",
        "well_formed",
        "if(well_formed, NULL, line) AS bad_line",
        *cast_exprs,
    )


def parse_valid_payments(manifests_df: DataFrame) -> DataFrame:
    """Return the well-formed lines as typed columns."""
    return (
        parse_manifest_lines(manifests_df)
        .filter("well_formed")
        .drop("well_formed", "bad_line")
    )
