"""Column expressions for ratios, changes and comparisons. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_ERROR_STATUS = 400
FIRST_SERVER_ERROR_STATUS = 500

# Relative differences below this are treated as floating-point rounding error.
_FLOAT_TOLERANCE = 1e-12


def as_column(value: Column | str | float) -> Column:
    """Convert a column name or number to a Column, passing existing Columns through."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_error(status: str, min_status: int = FIRST_ERROR_STATUS) -> Column:
    """Check whether an HTTP status is an error. A null status counts as a success."""
    return is_true(F.col(status) >= min_status)


def share(
    numerator: Column | str,
    denominator: Column | str | float,
    places: int | None = None,
) -> Column:
    """Return `numerator / denominator` as a double, rounded half-up to `places` if given."""
    ratio = F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
    return ratio if places is None else F.round(ratio, places)


def percent(
    numerator: Column | str,
    denominator: Column | str | float,
    places: int | None = None,
) -> Column:
    """Return the ratio as a percentage, multiplying before dividing so exact halves round up."""
    return share(as_column(numerator).cast("double") * 100, denominator, places)


def percent_change(current: Column | str, baseline: Column | str) -> Column:
    """Return the percentage change from `baseline` to `current`."""
    return percent(as_column(current) - as_column(baseline), baseline)


def exceeds(value: Column | str | float, threshold: Column | str | float) -> Column:
    """Check `value > threshold` with floating-point tolerance, so 1.05 doesn't exceed 1.5 * 0.7."""
    threshold = as_column(threshold)
    return as_column(value) > threshold + F.abs(threshold) * _FLOAT_TOLERANCE


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to `[low, high]`, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
