"""Time windows for the analyses. All are relative to an explicit `as_of`, never the system clock."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gripewatch.functions.times import timestamp_literal


@dataclass(frozen=True)
class Periods:
    """The recent, baseline and pain windows relative to `as_of`.

    The recent and pain windows start at a timestamp and have no upper bound, so they include future-dated rows.
    The baseline covers whole days and ends at the midnight before the recent window starts, which excludes a
    spike from its own baseline. Rows between that midnight and the recent window belong to neither.
    """

    as_of: datetime
    recent_hours: int = 48
    baseline_days: int = 30
    pain_days: int = 7

    def __post_init__(self) -> None:
        if min(self.recent_hours, self.baseline_days, self.pain_days) < 1:
            raise ValueError(f"Every period must be at least 1 long, got {self}.")

    @property
    def recent_start(self) -> datetime:
        """The inclusive start of the recent window."""
        return self.as_of - timedelta(hours=self.recent_hours)

    @property
    def recent_days(self) -> Fraction:
        """The length of the recent window in days."""
        return Fraction(self.recent_hours, 24)

    @property
    def baseline_start(self) -> date:
        """The inclusive start date of the baseline."""
        return self.baseline_end - timedelta(days=self.baseline_days)

    @property
    def baseline_end(self) -> date:
        """The exclusive end date of the baseline."""
        return self.recent_start.date()

    @property
    def pain_start(self) -> datetime:
        """The inclusive start of the pain window."""
        return self.as_of - timedelta(days=self.pain_days)

    def is_recent(self) -> Column:
        """Return a predicate for rows created in the recent window."""
        return created_since(self.recent_start)

    def is_compared(self) -> Column:
        """Return a predicate for rows created in the baseline or recent window."""
        return created_since(self.baseline_start) & (
            ~created_since(self.baseline_end) | self.is_recent()
        )

    def recent_window(self, df: DataFrame) -> DataFrame:
        """Filter to rows created in the recent window."""
        return df.filter(self.is_recent())

    def baseline_window(self, df: DataFrame) -> DataFrame:
        """Filter to rows created in the baseline window."""
        return df.filter(created_between(self.baseline_start, self.baseline_end))

    def pain_window(self, df: DataFrame) -> DataFrame:
        """Filter to rows created in the pain window."""
        return df.filter(created_since(self.pain_start))


def created_since(start: datetime | date) -> Column:
    """Return the predicate `created_at >= start`. Compares the column directly to allow predicate pushdown."""
    return col("created_at") >= timestamp_literal(start)


def created_between(start: datetime | date, end: datetime | date) -> Column:
    """Return the predicate `start <= created_at < end`."""
    return created_since(start) & ~created_since(end)
