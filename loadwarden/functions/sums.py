"""Checksums that do not depend on row order or partitioning.

Floating-point sums change with the order in which partial sums meet, so a
checksum summed as ``double`` differs between runs.  Measures are summed as
``decimal(38, 18)`` instead (a double converts to the decimal of its shortest
text form) and rounded to a double once at the end.  NaN and infinities
cannot be decimals; they are counted aside and decide the result as IEEE
arithmetic would.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MEASURE_SUM_TYPE = DecimalType(38, 18)
ID_SUM_TYPE = DecimalType(38, 0)
DECIMAL_LIMIT = 1e12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_double_sum(c, decimal_type: DecimalType = MEASURE_SUM_TYPE) -> Column:
    """Aggregate: exact sum of the non-null values rounded once to a double.

    NaN if any value is NaN or both infinities occur, an infinity if only
    that one occurs, null if there is no non-null value.  Values from
    ``DECIMAL_LIMIT`` on would overflow the decimal and are added as doubles.
    """
    v = _col(c).cast("double")
    small = F.sum(F.when(F.abs(v) < DECIMAL_LIMIT, v).cast(decimal_type)).cast("double")
    huge = F.sum(F.when((F.abs(v) >= DECIMAL_LIMIT) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v))
    total = F.when(huge.isNull(), small).otherwise(huge + F.coalesce(small, F.lit(0.0)))
    nans = F.count_if(F.isnan(v))
    pos = F.count_if(v == F.lit(float("inf")))
    neg = F.count_if(v == F.lit(float("-inf")))
    return (
        F.when((nans > 0) | ((pos > 0) & (neg > 0)), F.lit(float("nan")))
        .when(pos > 0, F.lit(float("inf")))
        .when(neg > 0, F.lit(float("-inf")))
        .otherwise(total)
    )


def exact_long_sum(c) -> Column:
    """Aggregate: exact integer sum as ``bigint``; null when there is no value."""
    return F.sum(_col(c).cast("bigint"))


def id_sum(c) -> Column:
    """Aggregate: exact sum of row ids, which overflows ``bigint`` on large loads."""
    return F.sum(_col(c).cast(ID_SUM_TYPE))
