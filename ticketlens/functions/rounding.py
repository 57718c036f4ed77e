"""The two roundings of the reports.

* Averages are exact decimal means rounded half away from zero.  The values are summed as
  decimals and the rounding is done in integer arithmetic, so a mean that lands exactly on a
  half (1.005) rounds up, whatever the binary value of the double mean would be.
* Medians, quartiles, bounds and reason strings round the exact binary value of the double,
  with ties to even, the way a number is printed with a fixed number of decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored hours carry at most two fractional digits and ratings one; ten leave room for finer sources,
# and a sum of such values times 2 * 10**4 still fits a decimal.
_SUM_TYPE = "decimal(20,10)"


def round_binary(col: Column, digits: int) -> Column:
    """Round a double by its exact binary value (ties to even), as fixed-point printing does."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", col, F.lit(pattern)).cast("double")


def mean_half_away(col: Column, digits: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half away from zero; NULL when none.

    ``floor((2|S| 10^d + n) / 2n)`` is the half-away rounding of ``|S|/n`` at ``d`` decimals; the
    integral division of two decimals is exact, so no intermediate rounding can shift a tie.  Where
    some value is too large or too fine for that, the mean of the doubles is rounded instead.
    """
    exact = col.try_cast(_SUM_TYPE)
    fits = F.bool_and(F.when(col.isNotNull(), F.coalesce(exact.cast("double") == col, F.lit(False))))
    total = F.sum(F.when(exact.cast("double") == col, exact))
    n = F.count(col)
    scaled = F.abs(total) * F.lit(2 * 10**digits) + n
    units = F.call_function("div", scaled, n * 2)
    return F.when(n > 0, F.when(fits, F.signum(total) * units / F.lit(float(10**digits))).otherwise(F.round(F.avg(col), digits)))
