"""Column expressions for comparing proportions between two samples."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    sqrt,
    try_divide,
    try_multiply,
)

from gripewatch.functions.stats import exact, ratio, square_as_fraction


@dataclass(frozen=True)
class Proportions:
    """Two sample proportions: `hits` out of `size` rows and `other_hits` out of `other_size` rows."""

    hits: Column
    size: Column
    other_hits: Column
    other_size: Column

    @property
    def share(self) -> Column:
        """The proportion of hits in the first sample."""
        return ratio(self.hits, self.size)

    @property
    def other_share(self) -> Column:
        """The proportion of hits in the second sample, or 0 if that sample is empty."""
        return coalesce(ratio(self.other_hits, self.other_size), lit(0.0))

    @property
    def scaled_difference(self) -> Column:
        """The difference in proportions times both sample sizes. This is an integer, so ties compare exactly."""
        return (
            exact(self.hits) * greatest(self.other_size, lit(1))
            - exact(self.other_hits) * self.size
        )

    @property
    def z_score(self) -> Column:
        """The pooled two-proportion z-score, or null when the pooled proportion is 0 or 1."""
        pooled = ratio(self.hits + self.other_hits, self.size + self.other_size)
        standard_error = sqrt(
            pooled * (1 - pooled) * (1 / self.size + 1 / self.other_size)
        )
        return try_divide(self.share - self.other_share, standard_error)

    def z_exceeds(self, threshold: float) -> Column:
        """Check `z_score > threshold` using integer arithmetic, falling back to floating point beyond 38 digits."""
        threshold_sq = square_as_fraction(threshold)
        difference = self.scaled_difference
        hits = self.hits + self.other_hits
        size = self.size + self.other_size
        lhs = try_multiply(
            try_multiply(difference, difference), exact(size) * threshold_sq.denominator
        )
        rhs = try_multiply(
            exact(hits) * (size - hits),
            exact(self.size) * self.other_size * threshold_sq.numerator,
        )
        return (difference > 0) & coalesce(lhs > rhs, self.z_score > threshold)
