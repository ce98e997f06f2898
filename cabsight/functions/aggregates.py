"""Exact aggregates with half-up rounding.

Summing doubles gives an answer that depends on the order rows meet in, and so
on how they are spread over tasks. Here each value is first scaled to a whole
number of ten-thousandths (``rint(x * 10_000)`` as a long, a cheap double
operation that stays in generated code), so sums are exact integer sums and do
not depend on partitioning. That is exact for every value with at most four
decimal places (cents, hundredths of a mile, the 2-place per-trip ratios).
Rounded reports round values with more places to four first; unrounded sums
also add up what lies beyond the fourth place. Means and shares are then
divided and rounded half up (away from zero) in decimal arithmetic, once per
group. Values that cannot be scaled (NaN, infinite, or 9e14 and more) are added
up as doubles instead, so they count in a sum or mean as in any other; a sum of
scaled values beyond about 9e14 fails instead of wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values are summed as whole multiples of 1 / SCALE.
SCALE = 10_000
# Unrounded sums count what is left of each value in units of 1 / FINE_SCALE.
FINE_SCALE = 10 ** 12
_LIMIT = 9.0e14


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bad(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) >= F.lit(_LIMIT))


def _scaled(c: Column) -> Column:
    return F.when(~_bad(c), F.rint(c * F.lit(float(SCALE))).cast("long"))


def _dec(c: Column, precision: int = 20) -> Column:
    return c.cast(T.DecimalType(precision, 0))


def scaled_sum(c: Column | str) -> Column:
    """Exact sum in units of 1 / SCALE, as a long; partial sums of this kind can
    be added up again in a later aggregate without losing exactness."""
    return F.sum(_scaled(_col(c)))


def unscaled_sum(c: Column | str) -> Column:
    """Plain sum of the values that :func:`scaled_sum` leaves out: NaN, infinite or very large
    ones; NULL if there are none."""
    x = _col(c)
    return F.sum(F.when(_bad(x), x))


def scaled_to_decimal(total: Column | str) -> Column:
    """A :func:`scaled_sum` back in the value's own units, as an exact decimal."""
    return _dec(_col(total)) / F.lit(SCALE).cast(T.DecimalType(5, 0))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero, as a double."""
    return F.round(_col(c), places).cast("double")


def _with_unscaled(total: Column, rest: Column) -> Column:
    """Double sum of a :func:`scaled_sum` and the :func:`unscaled_sum` of the same values."""
    return F.coalesce(total.cast("double") / F.lit(float(SCALE)), F.lit(0.0)) + rest


def mean_from_scaled(total: Column | str, count: Column | str, places: int = 2,
                     rest: Column | str | None = None) -> Column:
    """Rounded mean from a :func:`scaled_sum`, the count of summed values and, where there may be
    any, their :func:`unscaled_sum` ``rest``; NULL when the count is 0."""
    n, total = _col(count), _col(total)
    mean = F.when(n > 0, round_half_up(_dec(total) / _dec(n * F.lit(SCALE), 24), places))
    if rest is None:
        return mean
    rest = _col(rest)
    return F.when(rest.isNotNull(), round_half_up(_with_unscaled(total, rest) / n, places)).otherwise(mean)


def sum_from_scaled(total: Column | str, places: int = 2, rest: Column | str | None = None) -> Column:
    """A :func:`scaled_sum`, with the :func:`unscaled_sum` ``rest`` where there may be any, rounded
    half up to ``places`` decimals."""
    total = _col(total)
    rounded = round_half_up(scaled_to_decimal(total), places)
    if rest is None:
        return rounded
    rest = _col(rest)
    return F.when(rest.isNotNull(), round_half_up(_with_unscaled(total, rest), places)).otherwise(rounded)


def sum_parts(c: Column | str) -> list[Column]:
    """Aggregates that hold the unrounded sum of a column. Sums of each part over several groups
    hold the sum of all; :func:`sum_from_parts` puts them together."""
    x = _col(c)
    left = x - F.rint(x * F.lit(float(SCALE))) / F.lit(float(SCALE))
    return [scaled_sum(x), F.sum(F.when(~_bad(x), F.rint(left * F.lit(float(FINE_SCALE))).cast("long"))), unscaled_sum(x)]


def _decimal_parts(total: Column, fine: Column) -> Column:
    return scaled_to_decimal(total) + _dec(fine) / F.lit(FINE_SCALE).cast(T.DecimalType(13, 0))


def sum_from_parts(total: Column, fine: Column, rest: Column) -> Column:
    """The unrounded sum, as a double; NULL when every value is NULL."""
    return F.when(rest.isNotNull(), _with_unscaled(total, rest)).otherwise(_decimal_parts(total, fine).cast("double"))


def exact_sum(c: Column | str) -> Column:
    """Unrounded sum as a double, the same however rows are spread; NULL when every value is NULL."""
    return sum_from_parts(*sum_parts(c))


def exact_mean(c: Column | str) -> Column:
    """Unrounded mean as a double, skipping NULLs; NULL when there are no values."""
    total, fine, rest = sum_parts(c)
    n = F.count(_col(c))
    return F.when(rest.isNotNull(), _with_unscaled(total, rest) / n).when(
        n > 0, (_decimal_parts(total, fine) / _dec(n)).cast("double"))


def sum_half_up(c: Column | str, places: int = 2) -> Column:
    """Sum of a column rounded half up."""
    return sum_from_scaled(scaled_sum(c), places, unscaled_sum(c))


def mean_half_up(c: Column | str, places: int = 2) -> Column:
    """Mean of a column, skipping NULLs, rounded half up after averaging."""
    return mean_from_scaled(scaled_sum(c), F.count(_col(c)), places, unscaled_sum(c))


def pct_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole for non-negative counts, to 2 places rounded half up.

    Computed in integers as floor((20000 * part + whole) / (2 * whole)) / 100,
    so no double rounding can move a value across a half. NULL when whole is 0.
    """
    p, w = part.cast("long"), whole.cast("long")
    num = (p * F.lit(20000) + w).cast(T.DecimalType(20, 0))
    den = F.when(w != 0, w * F.lit(2)).cast(T.DecimalType(20, 0))
    return F.floor(num / den).cast("long") / F.lit(100.0)


def minutes_from_parts(seconds: Column | str, count: Column | str, places: int = 2) -> Column:
    """Rounded mean in minutes from a total of whole seconds and a count."""
    n = _col(count)
    total = _col(seconds).cast(T.DecimalType(28, 0))
    return F.when(n > 0, round_half_up(total / (n * F.lit(60)).cast(T.DecimalType(20, 0)),
                                       places))
