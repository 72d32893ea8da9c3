"""Settings shared by all named queries."""

from dataclasses import dataclass
from datetime import date

from dunlin.functions.dates import Period


@dataclass(frozen=True)
class Settings:
    """Reference dates and warehouse location for a query.

    Transforms never read the system clock, so results are reproducible with the same settings. The defaults describe
    the 2025/26 campaign season; the CLI passes the current date instead.

    Attributes:
        today: As-of date for evaluating due dates, open portfolios and reporting windows.
        process_date: Date used by queries that inspect a single load.
        history_start: Start date of the operation's history.
        warehouse_dir: Directory containing the staged tables. If unset, reports are computed from the raw inputs
            and jobs write to a new temporary directory.
    """

    today: date = date(2026, 2, 28)
    process_date: date = date(2026, 2, 17)
    history_start: date = date(2025, 11, 3)
    warehouse_dir: str | None = None

    @property
    def history(self) -> Period:
        return Period(self.history_start, self.today)


DEFAULTS = Settings()
