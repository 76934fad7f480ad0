"""Count statistics that use exact integer arithmetic until the final step.

In floating point, the standard deviation of equal counts can evaluate to 1e-16, giving any increase a huge z-score,
and a z-score exactly at a threshold can round to either side of it. High-precision integers avoid both problems.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)


def exact(value: Column | int) -> Column:
    """Cast to `decimal(38,0)`, which is wide enough to hold products of row counts."""
    return lit(value).cast("decimal(38,0)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null when `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a percentage."""
    return ratio(numerator * 100, denominator)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def square_as_fraction(threshold: float) -> Fraction:
    """Return the squared threshold as an exact fraction, so comparisons can avoid a square root."""
    if threshold < 0:
        raise ValueError(f"A threshold cannot be negative, got {threshold}.")
    return Fraction(str(threshold)) ** 2


@dataclass(frozen=True)
class Moments:
    """The length, sum and sum of squares of a series with one count per period."""

    periods: Column
    total: Column
    squares: Column

    @classmethod
    def of_rows(cls, count: Column, window: WindowSpec | None = None) -> "Moments":
        """Compute the moments of the non-null counts in a group or window frame."""
        aggs = [F.count(count), F.sum(count), F.sum(exact(count) * count)]
        return cls(
            *(coalesce(agg.over(window) if window else agg, lit(0)) for agg in aggs)
        )

    @classmethod
    def of_array(cls, counts: Column) -> "Moments":
        """Compute the moments of an array of counts."""
        return cls(
            size(counts).cast("long"),
            aggregate(counts, lit(0).cast("long"), lambda acc, n: acc + n),
            aggregate(counts, exact(0), lambda acc, n: acc + exact(n) * n),
        )

    @classmethod
    def unpack(cls, packed: Column) -> "Moments":
        """Read the moments from a struct column created by `pack`."""
        return cls(packed["periods"], packed["total"], packed["squares"])

    def pack(self) -> Column:
        """Combine the three fields into a single struct column."""
        return struct(
            self.periods.alias("periods"),
            self.total.alias("total"),
            self.squares.alias("squares"),
        )

    def padded_to(self, num_periods: int) -> "Moments":
        """Return the moments of the series zero-padded to length `num_periods`."""
        return Moments(lit(num_periods), self.total, self.squares)

    def without(self, subset: "Moments") -> "Moments":
        """Return the moments of the series with `subset` removed."""
        return Moments(
            self.periods - subset.periods,
            self.total - subset.total,
            self.squares - subset.squares,
        )

    @property
    def mean(self) -> Column:
        """The mean count per period."""
        return ratio(self.total, self.periods)

    @property
    def stddev(self) -> Column:
        """The population standard deviation; exactly 0 when all counts are equal."""
        return ratio(sqrt(self._scaled_variance), self.periods)

    @property
    def varies(self) -> Column:
        """Whether the series has non-zero variance."""
        return self._scaled_variance > 0

    def z_score(self, observed: Column, span: Fraction | int = 1) -> Column:
        """Return the z-score of the per-period rate `observed / span`, or null if the variance is zero."""
        return ratio(
            self._scaled_excess(observed, span),
            sqrt(self._scaled_variance) * span.numerator,
        )

    def exceeded_by(
        self, observed: Column, threshold: float, span: Fraction | int = 1
    ) -> Column:
        """Check whether the per-period rate `observed / span` is strictly above `mean + threshold * stddev`."""
        excess = self._scaled_excess(observed, span)
        limit_sq = square_as_fraction(threshold) * span.numerator**2
        return (excess > 0) & (
            excess * excess * limit_sq.denominator
            > self._scaled_variance * limit_sq.numerator
        )

    @property
    def _scaled_variance(self) -> Column:
        return exact(self.periods) * self.squares - exact(self.total) * self.total

    def _scaled_excess(self, observed: Column, span: Fraction | int) -> Column:
        return (
            exact(observed) * self.periods * span.denominator
            - exact(self.total) * span.numerator
        )
