"""Money arithmetic: exact sums and cent rounding with halves to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Amounts are summed as decimals so totals are exact and do not depend on how rows
# are split across tasks; 28 integer digits and 10 decimal places.
EXACT_MONEY = T.DecimalType(38, 10)


def exact_sum(col: Column | str) -> Column:
    """Sum of a DOUBLE money column, computed exactly and returned as DOUBLE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT_MONEY)).cast("double")


def round_half_even(col: Column | str, scale: int = 2) -> Column:
    """Round a DOUBLE to `scale` decimal places, halves to even, on the scaled
    binary value (`rint(x * 10^scale) / 10^scale`), so 0.125 -> 0.12 and
    1.015 -> 1.01 (1.015 is stored just below the half)."""
    c = F.col(col) if isinstance(col, str) else col
    factor = float(10**scale)
    return F.rint(c * F.lit(factor)) / F.lit(factor)
