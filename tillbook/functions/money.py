"""Exact decimal arithmetic for monetary amounts.

Calculations use decimals, so sums and ties do not depend on the order in which partitions are
aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 4)
MONEY_TOTAL = DecimalType(30, 4)

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"\A\s*+{_DIGITS}\s*+\z"
_SCIENTIFIC_NUMBER = rf"\A\s*+{_DIGITS}[eE][+-]?\d++\s*+\z"


def parse_number(text: Column, kind: DecimalType = MONEY) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent; otherwise return null.

    The value is rounded half away from zero to the scale of ``kind``, and is null on overflow.
    """
    value = text.try_cast(kind)
    # Rounding 1e-999999999 as a decimal would build a number with a billion digits.
    underflows = F.abs(text.try_cast("double")) < 10.0 ** -(kind.scale + 1)
    return F.when(text.rlike(_PLAIN_NUMBER), value).when(
        text.rlike(_SCIENTIFIC_NUMBER),
        F.when(underflows, F.lit(0).cast(kind)).otherwise(value),
    )


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def exact_mean(amount: Column, count: Column) -> Column:
    """Divide a monetary total by a count to twelve decimal places; null if the count is 0."""
    return F.try_divide(amount.cast(MONEY_TOTAL), count)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def safe_log1p(value: Column) -> Column:
    """Return ``log(1 + value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def format_dollars(value: Column) -> Column:
    """Format as ``$1,234.50`` or ``-$3.00``, rounding half away from zero; null is ``$0.00``."""
    rounded = F.round(F.coalesce(value, F.lit(0)), 2)
    return F.concat(
        F.when(rounded < 0, "-$").otherwise("$"), F.format_number(F.abs(rounded), 2)
    )
