"""Step functions for binning numeric columns, and the named risk score bands."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrate.functions.numbers import ColumnOrName, column


@dataclass(frozen=True)
class Bands:
    """A step function whose ascending `edges` define `len(edges) + 1` bands.

    Bands include their upper edge by default, or their lower edge if `upper_included` is False.
    """

    edges: tuple
    values: tuple
    upper_included: bool = True

    def __post_init__(self):
        if len(self.values) != len(self.edges) + 1:
            raise ValueError("Bands need exactly one more value than edges.")

    def of(self, col: ColumnOrName, missing=None) -> Column:
        """Map a numeric column to its band value, or to `missing` if null."""
        col = column(col)
        result = F.when(col.isNull(), missing)
        for edge, value in zip(self.edges, self.values):
            result = result.when(
                col <= edge if self.upper_included else col < edge, value
            )
        return result.otherwise(self.values[-1])

    def giving(self, *values) -> "Bands":
        """Return a copy with the same edges and the given values."""
        return replace(self, values=values)


# The five bands of a 0-100 risk score. Out-of-range scores get band 0 and a null label.
SCORE_BAND_NUMBER = Bands((-0.1, 20, 40, 60, 80, 100), (0, 1, 2, 3, 4, 5, 0))
SCORE_CATEGORY = SCORE_BAND_NUMBER.giving(
    None, "Very Low", "Low", "Medium", "High", "Very High", None
)
SCORE_TIER = SCORE_BAND_NUMBER.giving(
    None,
    "Tier 1 - Preferred Plus",
    "Tier 2 - Preferred",
    "Tier 3 - Standard",
    "Tier 4 - Standard Plus",
    "Tier 5 - High Risk",
    None,
)

# The four coarser, customer-facing categories of a risk probability.
PROBABILITY_CATEGORY = Bands(
    (-1, 0.2, 0.5, 0.8, 1.1), (None, "Low", "Medium", "High", "Very High", None)
)
