"""Fixed-width layout of a book: one header record followed by one detail record per payment."""

from typing import NamedTuple

CHARSET = "ISO-8859-1"


class Span(NamedTuple):
    """Zero-based, end-exclusive byte offsets of a field."""

    start: int
    end: int

    @property
    def width(self) -> int:
        return self.end - self.start


# Record lengths in bytes. Headers may have extra trailing padding; detail records must match exactly.
HEADER_LENGTH = 109
DETAIL_LENGTHS = {"V1": 161, "V2": 169, "V3": 204}
KNOWN_LENGTHS = tuple(DETAIL_LENGTHS.values())

# Header field offsets. msg_id overlaps created_ts and layout_version.
HEADER_FIELDS = {
    "msg_id": Span(4, 26),
    "created_ts": Span(10, 24),
    "layout_version": Span(24, 26),
    "tx_count": Span(52, 66),
    "destination_id": Span(66, 101),
    "business_date": Span(101, 109),
}

# Detail field offsets. Each layout includes only the fields that fit within its record length.
DETAIL_FIELDS = {
    "record_type": Span(0, 2),
    "end_to_end": Span(2, 37),
    "creditor_account": Span(37, 60),
    "contract_ref": Span(60, 74),
    "currency": Span(74, 77),
    "amount": Span(77, 92),
    "branch_code": Span(92, 103),
    "debtor_name": Span(103, 138),
    "debtor_account": Span(138, 161),
    "acc_type_seq": Span(161, 169),
    "mandate_ref": Span(169, 204),
}

AMOUNT_DIGITS = DETAIL_FIELDS["amount"].width
