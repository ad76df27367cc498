"""Decimal-exact rounding, sums and means of double columns.

Published figures are rounded half away from zero at every stage, so exact ties are common and
plain floating-point arithmetic would round them either way depending on row order. These helpers
use fixed-point arithmetic instead, scaling each value to integer *units* of its last decimal place
(7.3 is 73 tenths). Doubles add integers exactly up to about 10**15, at a fraction of the cost of
``DecimalType``, and beyond that they lose precision rather than overflow.

Values are passed as column names or SQL expressions. The formulas are SQL strings because nearly
every plan contains many of them, and a string takes one JVM call where Column operators take dozens.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import expr, rint

# ``rint`` rounds half to even. Scaling a quotient by one machine epsilon first makes ties round
# away from zero, and is far too small to push any other quotient of integers past a tie.
_ONE_PLUS_EPSILON = 1 + 2.0**-52


def round_exact(value: str, places: int) -> Column:
    """Round any double based on its shortest decimal representation: 1.005 becomes 1.01."""
    return _from_units(_round_to_units(value, places), places)


def to_percent(fraction: str, places: int) -> Column:
    """Convert a fraction to a rounded percentage: 0.62345 becomes 62.35 at two places."""
    return _from_units(_round_to_units(fraction, places + 2), places)


def exact_difference(left: str, right: str, places: int) -> Column:
    """Compute ``left - right`` exactly for values with at most ``places`` decimals."""
    return _from_units(
        expr(f"{_scaled_units_sql(left, places)} - {_scaled_units_sql(right, places)}"),
        places,
    )


def ratio_to_percent(numerator: str, denominator: str, places: int, to: int) -> Column:
    """Compute ``100 * numerator / denominator`` at ``to`` decimals, or null on division by zero."""
    quotient = f"try_divide({_scaled_units_sql(numerator, places)} * 1e{to + 2}, {_scaled_units_sql(denominator, places)})"
    return _round_units(expr(quotient), to)


def total(
    value: str, places: int, to: int | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum values with ``places`` decimals, optionally rounding the result to ``to`` decimals."""
    return _round_units(_aggregate_units("sum", value, places, over), places, to)


def mean(
    value: str, places: int, to: int | None = None, over: WindowSpec | None = None
) -> Column:
    """Average values with ``places`` decimals, rounding to ``to`` decimals (default ``places``)."""
    return _round_units(_aggregate_units("avg", value, places, over), places, to)


def unrounded_mean(value: str, places: int) -> Column:
    """Compute the full-precision mean, which is deterministic regardless of row order."""
    return _from_units(_aggregate_units("avg", value, places), places)


def median(value: str, places: int, over: WindowSpec | None = None) -> Column:
    """Compute the unrounded median. Distinct values are held in memory, so groups must be bounded."""
    return _from_units(_aggregate_units("median", value, places, over), places)


def split_for_exact_sum(value: str) -> tuple[Column, Column]:
    """Split an unrounded double into integer millionths and a remainder, both of which sum exactly.

    Only values with more than six decimals have a remainder, in units of 1e-18, and incur the cost
    of a decimal cast. Use ``rounded_sum`` to recombine the sums of the two parts.
    """
    millionths = _scaled_units_sql(value, 6)
    rounded = f"{millionths} / 1e6"
    residual = (
        f"try_cast({value} AS decimal(37, 18)) - try_cast({rounded} AS decimal(37, 18))"
    )
    remainder = (
        f"if({rounded} = ({value}), 0, coalesce({_scaled_units_sql(residual, 18)}, 0))"
    )
    return expr(millionths), expr(remainder)


def rounded_sum(
    millionths: str, remainder: str, places: int, divisor: str = "1"
) -> Column:
    """Recombine the summed parts from ``split_for_exact_sum``, divide by ``divisor`` and round.

    ``divisor`` must be an integer and ``places`` must be less than six.
    """
    carry = f"({remainder}) / 1e12"
    # Every tie is an exact number of millionths, so truncating toward zero never crosses one.
    truncated = f"({millionths}) + if(({millionths}) + {carry} >= 0, floor({carry}), ceil({carry}))"
    return _round_units(expr(f"({truncated}) / (({divisor}) * 1e{6 - places})"), places)


def _scaled_units_sql(value: str, places: int) -> str:
    return f"rint(({value}) * 1e{places})"


def _round_to_units(value: str, places: int) -> Column:
    """Round to integer units, using Spark's exact but string-based ``round`` only for near ties."""
    fast_units = _scaled_units_sql(value, places)
    exact_units = _scaled_units_sql(f"round({value}, {places})", places)
    return expr(
        f"if(abs(({value}) * 1e{places} - {fast_units}) < 0.49, {fast_units}, {exact_units})"
    )


def _aggregate_units(
    agg_func: str, value: str, places: int, over: WindowSpec | None = None
) -> Column:
    units = expr(f"{agg_func}({_scaled_units_sql(value, places)})")
    return units if over is None else units.over(over)


def _round_units(quotient: Column, places: int, to: int | None = None) -> Column:
    if to is not None:
        quotient = quotient / 10.0 ** (places - to)
        places = to
    return _from_units(rint(quotient * _ONE_PLUS_EPSILON), places)


def _from_units(units: Column, places: int) -> Column:
    """Convert units back to the original scale. Adding 0.0 normalizes negative zero."""
    return units / 10.0**places + 0.0
