"""Ingest job settings."""

from dataclasses import dataclass

from bookmill.layouts import AMOUNT_DIGITS


@dataclass(frozen=True)
class Settings:
    """Options for validating and parsing books, and for writing outcomes.

    Attributes:
        amount_scale: number of implied decimal places in an amount.
        v1_enabled: whether books in the legacy V1 layout may be loaded.
        outcome_folder: optional folder where each outcome is also written as a file named after its run.
    """

    amount_scale: int = 2
    v1_enabled: bool = False
    outcome_folder: str | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.amount_scale <= AMOUNT_DIGITS:
            raise ValueError(
                f"amount_scale must be from 0 to {AMOUNT_DIGITS}, not {self.amount_scale}"
            )


DEFAULT_SETTINGS = Settings()
