"""Configuration for ledger compilation and CSV export."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from outyears.schema import BUDGET_TYPES, FIRST_VINTAGE, LATEST_VINTAGE, OUTLAYS

# The year in which the published price index equals 1, keyed by the first vintage that used it.
INDEX_BASE_YEARS = {2008: 2000, 2011: 2005, 2015: 2009, 2020: 2012}


@dataclass(frozen=True)
class Edition:
    """Settings for one compilation of the ledger.

    Attributes:
        budget_type: Whether to compile budget authority or outlays.
        from_year: The first vintage.
        to_year: The current vintage. Its price series deflates all vintages to that year's prices.
        index_base_year: Overrides the recorded base year of that series. It only affects column
            names; values are not rescaled.
        security_per_line: Put only discretionary lines in the original security category. By
            default all lines of the listed organisations are included, matching previously
            published compilations.
    """

    budget_type: str = OUTLAYS
    from_year: int = FIRST_VINTAGE
    to_year: int = LATEST_VINTAGE
    index_base_year: int | None = None
    security_per_line: bool = False

    def __post_init__(self):
        if self.budget_type not in BUDGET_TYPES:
            raise ValueError(
                f"budget_type must be one of {BUDGET_TYPES}: {self.budget_type!r}"
            )
        if self.from_year > self.to_year:
            raise ValueError(
                f"vintages run backwards: {self.from_year} to {self.to_year}"
            )
        if self.from_year < FIRST_VINTAGE:
            raise ValueError(f"vintages before {FIRST_VINTAGE} are not supported")

    @property
    def vintages(self) -> range:
        return range(self.from_year, self.to_year + 1)

    @property
    def index_bases(self) -> dict[int, int]:
        """The index base years up to ``to_year``, keyed by the first vintage that used each."""
        bases = {
            start: base
            for start, base in INDEX_BASE_YEARS.items()
            if start <= self.to_year
        }
        if self.index_base_year is not None:
            bases[max(bases)] = self.index_base_year
        return bases

    @property
    def published_base_year(self) -> int:
        """The base year of the current vintage's price index."""
        return self.index_bases[max(self.index_bases)]


@dataclass(frozen=True)
class ExportOptions:
    """Options for writing CSV exports.

    Attributes:
        folder: The output directory. Defaults to a scratch directory that lasts for the session.
        enabled: If false, nothing is written.
        clock: Returns the timestamp used in file names.
        dotted_headers: Write headers such as ``base.year`` and ``FY``, for compatibility with
            consumers of the legacy exports.
    """

    folder: str | None = None
    enabled: bool = True
    clock: Callable[[], datetime] = datetime.now
    dotted_headers: bool = False
