"""Reconcilable financial arithmetic: exact literals, safe division and consistent rounding.

Amounts are added, compared and rounded as decimals, so results do not depend on how rows are
partitioned. Ties round away from zero (HALF_UP). Division by zero returns null.

A string passed as an ``Expr`` is parsed as a Spark SQL expression.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, when

Expr = Column | str
Number = Decimal | float | int

# When dividing two decimals of this type, Spark rounds the exact quotient once, to this scale.
_OPERAND_TYPE = "decimal(38,8)"
_QUOTIENT_SCALE = 6


def to_column(value: Expr) -> Column:
    """Parse a string as a SQL expression, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def to_decimal(number: Number) -> Decimal:
    """Convert to Decimal via ``str``, so ``0.1`` is exact rather than a binary approximation."""
    return Decimal(str(number))


def decimal_lit(number: Number) -> Column:
    """Create a decimal literal. A float literal would coerce decimal operands to double."""
    return expr(f"{to_decimal(number):f}BD")


def ratio(numerator: Expr, divisor: Expr) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(divisor).cast("double")
    )


def percent(part: Expr, total: Expr) -> Column:
    """Return the unrounded percentage as a double."""
    return ratio(part, total) * 100


def rounded_ratio(numerator: Expr, divisor: Expr, places: int) -> Column:
    """Divide two decimals of scale at most 8, rounding the exact quotient once to ``places``.

    ``round(a / b, places)`` rounds twice and so turns 0.0049999996 into 0.01. Scaling an operand
    makes the division itself round at the requested digit instead.
    """
    numerator = to_column(numerator)
    divisor = to_column(divisor)
    scale_factor = decimal_lit(Decimal(10) ** (_QUOTIENT_SCALE - places))
    if places <= _QUOTIENT_SCALE:
        divisor *= scale_factor
    else:
        numerator *= decimal_lit(10 ** (places - _QUOTIENT_SCALE))
    quotient = try_divide(numerator.cast(_OPERAND_TYPE), divisor.cast(_OPERAND_TYPE))
    return F.round(quotient.cast("decimal(30,6)") * scale_factor, places)


def rounded_percent(part: Expr, total: Expr, places: int) -> Column:
    """Return the exact percentage, rounded once to ``places``."""
    return rounded_ratio(to_column(part) * 100, total, places)


def compound_growth_pct(start: Expr, end: Expr, periods: Expr) -> Column:
    """Return the compound growth rate per period, as a percentage rounded to 1 decimal place.

    The result is null unless ``start`` and ``periods`` are positive and ``end`` is non-negative.
    """
    start = to_column(start)
    end = to_column(end)
    periods = to_column(periods)
    growth_factor = when((start > 0) & (end >= 0) & (periods > 0), ratio(end, start))
    growth_pct = (F.pow(growth_factor, ratio("1", periods)) - 1) * 100
    # The cast removes floating-point error from pow, so exact ties still round away from zero.
    return F.round(growth_pct.cast("decimal(38,11)"), 1)
