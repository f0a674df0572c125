"""Generate a small synthetic dataset of edge cases, including many deliberately malformed rows.

Values are drawn from small pools, so ties, duplicates and nulls are common. Most key columns are skewed,
with one hot key accounting for about a third of the rows.
"""

import random
from decimal import Decimal

from bookmill.layouts import DETAIL_FIELDS, DETAIL_LENGTHS, HEADER_FIELDS, HEADER_LENGTH
from bookmill.schemas import ENTRY_VALUE_COLUMNS
from bookmill.sources.manifests import MANIFEST_FIELDS
from tests.support import (
    timestamp_at,
    encode_records,
    make_detail_record,
    make_entry_row,
    make_header_record,
    payment_hash,
    make_header_row,
)

INT_MAX = 2**31 - 1
CLIENTS = ["ACME01", "acme01", "BOLT02", "SEVENTEEN-LETTERS", ""]
# U+FFFD and U+1F4B8 sort differently by code point than by UTF-16 code unit.
TEXTS = [
    "",
    " ",
    "x",
    "X",
    " x\t",
    "\x00",
    "\xa0é\x85",
    "a|b",
    "two\nlines",
    "�",
    "\U0001f4b8",
]
ACCOUNTS = [
    "4001",
    "7001",
    "7002",
    "10",
    "9",
    "",
    " 9",
    "�",
    "\U0001f4b8",
    *(f"A{n}" for n in range(40)),
]
ARRIVAL_IDS = [
    "hot",
    "",
    "A/b=c%20",
    "�",
    "\U0001f4b8",
    *(f"arrival-{n}" for n in range(35)),
]
JOB_NAMES = [
    None,
    "job",
    "Job",
    "job ",
    "local-3",
    "local-40",
    *(f"job-{n}" for n in range(30)),
]
DATES = [
    "20250303",
    "20250304",
    "20240229",
    "20250229",
    "18991231",
    "        ",
    "2025033 ",
    "+2025033",
]
RAW_AMOUNTS = [
    "000000000012345",
    "000000000001235",
    "0" * 15,
    "9" * 15,
    "00000000000012 ",
    "+00000000000012",
]
AMOUNTS = [
    "123.45",
    "12.35",
    "1.24",
    "12345.00",
    "0.00",
    "-0.50",
    "9999999999999.99",
    "9999999999999999.99",
]
NAMES = [
    "ACME01_a.txt",
    None,
    "BOLT02_a_b.txt",
    "SEVENTEEN-LETTERS_a.txt",
    "ACME01_.txt",
    "_a.txt",
    "ACME01_a.txt\n",
]
MINUTE_OFFSETS = [
    0,
    0.5,
    1,
    15,
    15.001,
    30,
    60,
    90.001,
    24 * 60,
    24 * 60 + 1,
    9 * 24 * 60,
    40 * 24 * 60,
    -56 * 365 * 24 * 60,
]


class EdgeCaseGenerator(random.Random):
    def hot(self, values):
        """Return a skewed choice: the first value a third of the time, otherwise a uniformly random one."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def rarely(self, default, *alternatives, chance=0.1):
        return self.choice(alternatives) if self.random() < chance else default

    def moment(self):
        return timestamp_at(minutes=self.hot(MINUTE_OFFSETS))

    def payment(self, length, chance=0.03):
        return make_detail_record(
            self.hot(["E1", "E2", " E1", "e1", "", "\x1cE3\r"]),
            self.rarely(
                self.hot(RAW_AMOUNTS[:4]),
                *RAW_AMOUNTS[4:],
                "00000000000001\xb2",
                chance=chance,
            ),
            creditor=self.hot(["7001", "7002".rjust(23), ""]),
            name=self.hot(["ACME", "Caf\xe9", "\xc3\xa9", "\x00\x85\xa0", "\x7f"]),
            currency=self.rarely("ZAR", "zar", "   "),
            mandate=self.choice(["", "M1", "\t"]),
            length=self.rarely(length, 0, 100, 161, 169, 204, 300, chance=chance),
        )

    def book(self):
        length = self.hot([169, 169, 204, 204, 161])
        details = [self.payment(length) for _ in range(self.choice([0, 1, 1, 2, 5, 9]))]
        header = make_header_record(
            self.rarely(
                len(details),
                7,
                f"+{len(details)}".ljust(14),
                "1.0",
                "1 2",
                INT_MAX + 1,
                " " * 14,
                "-1".rjust(14),
            ),
            version=self.rarely(
                "02", "01", " 1", "+3", "03", "x2", "  ", "-1", chance=0.2
            ),
            client=self.rarely("ACME01", *CLIENTS, chance=0.2),
            date=self.hot(DATES),
            sender=self.rarely("ACMEPY", " ACME\xe9"),
            length=self.rarely(self.choice([109, length]), 0, 108, 110),
        )
        return encode_records(
            header, *details, end=self.rarely("\n", "", "", "\n\n", "\r\n", chance=0.2)
        )

    def books(self):
        details = [self.payment(169, chance=0) for _ in range(2100)]
        fixed_cases = [
            encode_records(
                make_header_record(2),
                self.payment(169, chance=0),
                self.payment(169, chance=0),
            ),
            b"",
            b"\n",
            b"\n\n",
            b"\xef\xbb\xbf" + encode_records(make_header_record(0)),
            bytes(range(256)) * 3,
            encode_records(make_header_record(2100), *details),
            encode_records(
                make_header_record(2101), *details[:1500], "cut", *details[1500:]
            ),
            encode_records(make_header_record(0, client="SEVENTEEN-LETTERS")),
        ]
        return [
            {
                "input_file": f"in/book {n}+%20.txt",
                "client_dir": self.hot([*CLIENTS, "a/b=\U0001f4b8"]),
                "route": self.choice(
                    ["payments", "payments", "collections", "Collections"]
                ),
                "landed_at": self.moment(),
                "content": content,
            }
            for n, content in enumerate(
                [*fixed_cases, *(self.book() for _ in range(110))]
            )
        ]

    def request(self, paths):
        return {
            "arrival_id": self.hot(ARRIVAL_IDS),
            "attempt": self.hot([None, 0, *range(2, 9)]),
            "input_file": self.rarely(self.hot(paths), None, "in/absent.txt"),
            "original_name": self.hot(NAMES),
            "job_name": self.hot(JOB_NAMES),
        }

    def launches(self, paths):
        launch_ids = [-(2**63), *range(220), 2**63 - 1]
        rows = [
            {**self.request(paths), "launch_id": n, "requested_at": self.moment()}
            for n in launch_ids
        ]
        for row, path in zip(rows[1:], paths[:9]):
            row.update(
                arrival_id=f"new-{row['launch_id']}",
                input_file=path,
                original_name=None,
            )
        rows[9]["original_name"] = "SEVENTEEN-LETTERS_a.txt"
        return self.with_copies(rows)

    def runs(self, paths):
        return [
            {
                **self.request(paths),
                "run_id": n,
                "status": self.hot(
                    [
                        "COMPLETED",
                        "FAILED",
                        "ABANDONED",
                        "STARTED",
                        "STARTED",
                        "completed",
                        None,
                    ]
                ),
                "start_time": self.rarely(self.moment(), None),
                "end_time": self.rarely(self.moment(), None),
                "last_updated": self.rarely(
                    timestamp_at(seconds=self.choice([0, 0.001, 60, 60.001])), None
                ),
                "exit_message": self.hot([None, *TEXTS, "\nafter a blank line"]),
            }
            for n in range(120)
        ]

    def entry_values(self, arrival_id, sequence):
        known_hashes = [
            payment_hash(make_detail_record(amount=raw)) for raw in RAW_AMOUNTS[:3]
        ]
        return make_entry_row(
            arrival_id,
            sequence,
            e2e=self.hot(["E1", "E2", *TEXTS, *(f"R{n}" for n in range(60))]),
            e2e_raw=self.hot(TEXTS),
            creditor_account=self.hot(ACCOUNTS[1:]),
            debtor_account=self.rarely(self.hot(ACCOUNTS), None),
            contract_ref=self.hot(["C1", "C2", None, "", "\U0001f4b8" * 14]),
            branch_code=self.hot([None, *TEXTS]),
            debtor_name=self.hot([None, *TEXTS]),
            mandate_ref=self.hot([None, *TEXTS]),
            currency=self.rarely("ZAR", "zar", "   ", ""),
            amount_raw=self.rarely(
                self.hot(RAW_AMOUNTS), "12", "00000000001234\n", "١" * 15
            ),
            amount=Decimal(self.hot(AMOUNTS)),
            content_hash=self.hot([*known_hashes, None, "", *"abcdefgh"]),
            version=self.rarely(0, 3),
            created_at=self.moment(),
        )

    def stored(self):
        headers, entries = [], []
        for arrival_id in ARRIVAL_IDS[:-5]:
            entry_count = (
                110 if arrival_id == "hot" else self.choice([0, 1, 1, 2, 3, 6, 25])
            )
            invalid_sequences = (0, -4, entry_count + 3, INT_MAX, -INT_MAX - 1)
            sequences = {
                self.rarely(n, *invalid_sequences, chance=0.04)
                for n in range(1, entry_count + 1)
            }
            entries += [
                self.entry_values(arrival_id, sequence)
                for sequence in sorted(sequences)
            ]
            if arrival_id == "hot" or self.random() < 0.9:
                headers.append(
                    make_header_row(
                        arrival_id,
                        self.rarely(
                            entry_count, 0, -2, entry_count + 2, INT_MAX, chance=0.2
                        ),
                        initg_pty=self.hot(CLIENTS),
                        msg_id=self.hot(["M1", "M2", ""]),
                        msg_id_raw=self.hot(
                            [
                                "ACMEPY2025030308000002",
                                *TEXTS,
                                "longer than the field3 of 22",
                            ]
                        ),
                        business_date=self.hot(DATES),
                        layout_version=self.choice([1, 2, 3, 9]),
                        created_at=self.moment(),
                    )
                )
        self.shuffle(entries)
        return headers, entries

    def writes(self, entries):
        rows = []
        for write_id in range(240):
            existing = self.hot(entries)
            new = self.entry_values(
                existing["arrival_id"],
                self.rarely(existing["sequence"], 500, 501, chance=0.3),
            )
            row = {**self.choice([existing, new]), "write_id": write_id}
            if self.random() < 0.3:
                column = self.choice(["arrival_id", "sequence", *ENTRY_VALUE_COLUMNS])
                row[column] = (
                    self.choice([None, "x" + " " * 64])
                    if ENTRY_VALUE_COLUMNS.get(column) == "string"
                    else None
                )
            rows.append(row)
        return self.with_copies(rows)

    def manifest(self):
        lines = ["names of the columns"]
        for _ in range(self.choice([0, 1, 3, 12])):
            values = dict.fromkeys(MANIFEST_FIELDS, "") | {
                "file_name": self.hot(['"quoted', "", "\x00", "#"]),
                "detail_seq": self.rarely(
                    str(self.hot(range(1, 7))), "", "+1", "0", "1234567890", "١"
                ),
                "e2e_ref": self.hot(["E1", " E1", "e1", "", "E\r2"]),
                "creditor_account": self.hot(["7001", "7002", " "]),
                "contract_ref": "C1",
                "currency": "ZAR",
                "amount": self.rarely(
                    "123.45",
                    "",
                    "0.5",
                    "7",
                    "1.",
                    "1.234",
                    "1e2",
                    "9" * 16,
                    "9" * 17,
                    chance=0.4,
                ),
                "cap_value": self.hot(["100", "200.00", "", "0"]),
                "expected_outcome": self.hot(["PASS", "FAIL_LIMIT", "pass", ""]),
                "toolkit_version": self.rarely("1.8", "", "1,8", "1.8\r"),
            }
            lines.append(self.rarely(",".join(values.values()), "", " ", "cut,short"))
        return self.choice(["\n", "\r\n"]).join(lines) + self.choice(["", "\n", "\r"])

    def with_copies(self, rows):
        rows = rows + [self.hot(rows) for _ in range(len(rows) // 8)]
        self.shuffle(rows)
        return rows


def make_layout_registry() -> list[dict]:
    """Return the standard layouts as rows of the registry table."""
    rows = [
        ("HEADER", name, HEADER_LENGTH, *span) for name, span in HEADER_FIELDS.items()
    ]
    rows += [
        (layout, name, length, *span)
        for layout, length in DETAIL_LENGTHS.items()
        for name, span in DETAIL_FIELDS.items()
        if span.end <= length
    ]
    return _make_registry_rows(rows)


def _make_registry_rows(rows):
    return [
        dict(
            zip(("layout", "field_name", "record_length", "start_pos", "end_pos"), row)
        )
        for row in rows
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = EdgeCaseGenerator(seed)
    books = generator.books()
    paths = [book["input_file"] for book in books]
    headers, entries = generator.stored()
    edge_case_fields = [
        ("HEADER", "padding", 150, 109, 400),
        ("HEADER", "any", -1, -5, 2),
        ("header", "backwards", 169, 10, 5),
        ("CUT", "all", 100, -INT_MAX - 1, INT_MAX),
        ("CUT", "beyond", 100, INT_MAX, INT_MAX),
        ("BLANK", "nothing", 0, 0, 3),
        ("NEVER", "negative", -1, 0, 3),
    ]
    verdicts = ["BUSINESS_ACCEPTED", "BUSINESS_ACCEPTED", "BUSINESS_FILE_FATAL"]
    job_names = [*JOB_NAMES[1::2], *(f"local-{n}" for n in range(60, 120))]
    return {
        "book_files": books,
        "arrivals": generator.launches(paths),
        "tx_header": headers,
        "tx_entry": entries,
        "staged_entries": generator.writes(entries),
        "job_runs": generator.runs(paths),
        "outcomes": [
            {
                "job_name": name,
                "verdict": generator.hot(verdicts),
                "written_at": timestamp_at(),
            }
            for name in job_names
        ],
        "book_manifests": [
            {"input_file": path, "csv_text": generator.rarely(generator.manifest(), "")}
            for path in [*paths[8:70], "in/absent.txt"]
        ],
        "record_layouts": make_layout_registry()
        + _make_registry_rows(edge_case_fields),
    }
