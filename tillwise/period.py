"""The reporting period, a range of whole calendar months."""

from dataclasses import dataclass
from datetime import date, timedelta


def parse_month(text: str) -> date:
    """Parse a ``yyyy-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class Period:
    """The months from ``start`` (inclusive) to ``end`` (exclusive). Recency is measured at ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.end.day != 1 or self.start >= self.end:
            raise ValueError(
                f"a period spans one or more whole months, not {self.start} to {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start:%Y-%m} to {self.last_month:%Y-%m}"

    @classmethod
    def of_month(cls, month: date) -> "Period":
        return cls(add_months(month, 0), add_months(month, 1))

    @property
    def months(self) -> list[date]:
        num_months = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return [add_months(self.start, offset) for offset in range(num_months)]

    @property
    def last_month(self) -> date:
        return self.months_before_end(1)

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def covers(self, other: "Period") -> bool:
        return self.start <= other.start and other.end <= self.end

    def months_before_end(self, num_months: int) -> date:
        """Return the first day of the month ``num_months`` before ``end``."""
        return add_months(self.end, -num_months)


FIRST_HALF_2024 = Period(date(2024, 1, 1), date(2024, 7, 1))
