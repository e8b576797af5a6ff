"""Numeric expressions for ratios, rounding, error metrics and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare computed scores at this precision so that floating-point error does not break ties.
TIE_DECIMALS = 9


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def rounded_mean(total: Column, count: Column, digits: int = 0) -> Column:
    """Return ``total / count`` for integers, rounded half away from zero; null if ``count`` is 0.

    Rounding uses integer arithmetic because a double cannot exactly represent midpoints such as
    1.005.
    """
    scale = 10**digits
    numerator = F.abs(total.cast("decimal(20,0)")) * (2 * scale) + count
    scaled_mean = F.call_function("div", numerator, F.when(count > 0, 2 * count))
    return F.when(total < 0, -scaled_mean).otherwise(scaled_mean) / float(scale)


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate: return the sum of a column, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls with 0, for example after an outer join."""
    return F.coalesce(column, F.lit(0))


def rounded_sort_key(score: Column) -> Column:
    """Return a sort key for ``score`` at ``TIE_DECIMALS`` precision, avoiding slow decimal rounding."""
    return F.rint(score * 10.0**TIE_DECIMALS)


def rmse(error: Column) -> Column:
    """Aggregate: return the root mean squared error."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def mae(error: Column) -> Column:
    """Aggregate: return the mean absolute error."""
    return F.avg(F.abs(error))


def explode_range(limit: Column | int) -> Column:
    """Generator: emit one row per integer from 0 to ``limit - 1``. Requires ``limit`` >= 1."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(limit) - 1))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), num_buckets)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
