"""Range checks and binning: validation bounds, labelled bands and decades."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when


@dataclass(frozen=True)
class Bounds:
    """An inclusive range, with no upper bound if `high` is None."""

    low: float
    high: float | None = None

    def contain(self, value: Column) -> Column:
        """Return true for a non-null value within the range. The result is never null."""
        in_range = (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )
        return value.isNotNull() & in_range

    def exclude(self, value: Column) -> Column:
        """Return true for a non-null value outside the range. Null is not a range violation."""
        return value.isNotNull() & ~self.contain(value)


@dataclass(frozen=True)
class Bands:
    """Labelled numeric bins. A value equal to an edge falls in the higher band."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("bands need one more label than edges")
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError("band edges must rise")

    def label(self, value: Column, unknown: str | None = None) -> Column:
        """Return the label of the value's band, or `unknown` for a null value."""
        band = when(value.isNull(), lit(unknown))
        for edge, label in zip(self.edges, self.labels):
            band = band.when(value < edge, label)
        return band.otherwise(self.labels[-1])


def decade_of(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return (year - pmod(year, 10)).cast("bigint")
