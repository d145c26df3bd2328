"""Quantile-based fences (generalised Tukey fences) for outlier detection."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName, as_column


def quantile_position(size: ColumnOrName, fraction: float) -> Column:
    """Return the 1-based position `ceil(fraction * size)` of a nearest-rank quantile.

    Integer arithmetic avoids rounding errors: in floating point, 0.07 * 100 is greater than 7.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not {fraction}")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(100_000).as_integer_ratio()
    )
    scaled = as_column(size).cast("bigint") * numerator + (denominator - 1)
    return F.greatest(F.call_function("div", scaled, F.lit(denominator)), F.lit(1))


@dataclass(frozen=True)
class FenceRule:
    """Outlier bounds that extend the `lo` and `hi` quantiles by `k` times the interquantile range."""

    lo: float = 0.4
    hi: float = 0.6
    k: float = 1.5

    @property
    def fractions(self) -> dict[str, float]:
        return {"q_lo": self.lo, "q_hi": self.hi}

    def bounds(
        self, q_lo: ColumnOrName = "q_lo", q_hi: ColumnOrName = "q_hi"
    ) -> dict[str, Column]:
        """Return the `lower_bound` and `upper_bound` column expressions."""
        q_lo, q_hi = as_column(q_lo), as_column(q_hi)
        margin = (q_hi - q_lo) * float(self.k)
        return {"lower_bound": q_lo - margin, "upper_bound": q_hi + margin}

    def bounds_of_sorted(self, values: ColumnOrName) -> dict[str, Column]:
        """Compute the bounds from a small array sorted in ascending order, such as one month of daily counts."""
        q_lo, q_hi = (
            F.get(values, quantile_position(F.size(values), fraction).cast("int") - 1)
            for fraction in (self.lo, self.hi)
        )
        return self.bounds(q_lo, q_hi)


# Daily volume is so stable that standard IQR fences flag nothing, so the default uses the 40th and 60th percentiles.
NARROW_FENCES = FenceRule()
QUARTILE_FENCES = FenceRule(0.25, 0.75)


def anomaly_label(value: ColumnOrName) -> Column:
    """Label a value `High` above `upper_bound`, `Low` below `lower_bound`, else `Normal`; null if bounds are null."""
    value = as_column(value)
    return (
        F.when(value > F.col("upper_bound"), "High")
        .when(value < F.col("lower_bound"), "Low")
        .when(F.isnotnull("lower_bound"), "Normal")
    )
