"""Allowed label values and the fallback tag for items without a valid tag."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gripewatch.operators.small_tables import collect_small
from gripewatch.schemas import LABEL_COLUMNS

# The default root cause for reports and drills.
FOCUS_CAUSE = "billing"

# Replaces a missing or invalid tag. Downstream jobs identify it by its summary.
FALLBACK_TAG = {
    "sentiment": "neutral",
    "root_cause": "other",
    "urgency": "low",
    "summary": "(validation failed, defaulted)",
}


@dataclass(frozen=True)
class Taxonomy:
    """The allowed values of each label. Matching is exact, including case and whitespace."""

    sentiment: tuple[str, ...]
    root_cause: tuple[str, ...]
    urgency: tuple[str, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Taxonomy":
        """Build a taxonomy from a table with `tag_field` and `tag_value` columns."""
        rows = collect_small(table.select("tag_field", "tag_value"), "taxonomy")
        return cls(
            *(
                tuple(value for field, value in rows if field == label)
                for label in LABEL_COLUMNS
            )
        )

    def values(self, label: str) -> list[str]:
        """Return the allowed values for `label` in ascending order."""
        return sorted(getattr(self, label))

    def allows(self, label: str, column: str | None = None) -> Column:
        """Return whether `column` (defaults to `label`) contains an allowed value for `label`. Never null."""
        return coalesce(col(column or label).isin(self.values(label)), lit(False))

    def allows_all(self, columns: Mapping[str, str] | None = None) -> Column:
        """Return whether all three labels are valid. `columns` optionally maps labels to column names. Never null."""
        return reduce(
            and_,
            (self.allows(label, (columns or {}).get(label)) for label in LABEL_COLUMNS),
        )


# The default taxonomy, used when a job does not specify one.
STANDARD_TAXONOMY = Taxonomy(
    sentiment=("positive", "neutral", "negative"),
    root_cause=(
        "billing",
        "reliability",
        "performance",
        "ui_ux",
        "integration",
        "support_responsiveness",
        "onboarding",
        "feature_request",
        "feature_praise",
        "other",
    ),
    urgency=("low", "medium", "high"),
)


def is_fallback() -> Column:
    """Return whether a row has the fallback tag. Never null."""
    return col("summary").eqNullSafe(FALLBACK_TAG["summary"])
