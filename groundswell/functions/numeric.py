"""Exact rounding, with ties rounded away from zero (HALF_UP).

Published metrics are rounded, and downstream models aggregate the rounded values. Rounding a double
directly would round values such as 1.005 the wrong way, so each kind of value has its own helper.
Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(
    numerator: str, denominator: str, places: int, factor: int = 1
) -> Column:
    """Return rounded `factor * numerator / denominator` for integers; null on division by zero.

    Uses 64-bit arithmetic where it cannot overflow, and falls back to slower decimals otherwise.
    """
    scale = 10**places
    overflow_limit = 2**61 // (scale * factor)
    dividend = f"bigint({numerator})"
    divisor = f"bigint({denominator})"
    return F.expr(f"""
        CASE WHEN {divisor} = 0 THEN NULL
             WHEN abs({dividend}) < {overflow_limit} AND abs({divisor}) < {overflow_limit}
             THEN (({2 * scale * factor} * {dividend} + if({dividend} < 0, -1, 1) * abs({divisor}))
                   div (2 * {divisor})) / {scale}
             ELSE double(round(cast({dividend} AS decimal(19)) * {factor}
                               / cast({divisor} AS decimal(19)), {places}))
        END""")


def percent(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, to two decimals; null when `total` is 0."""
    return exact_ratio(part, total, places=2, factor=100)


def to_hundredths(value: str) -> Column:
    """Scale a two-decimal value to a whole number, avoiding error in sums and interpolation."""
    return F.expr(f"rint(({value}) * 100)")


def from_hundredths(value: str) -> Column:
    """Round a mean or percentile of `to_hundredths` values back to a two-decimal value."""
    return F.expr(f"round({value}) / 100")


def mean_of_rounded(value: str) -> Column:
    """Aggregate function: return the mean of two-decimal values, rounded to two decimals."""
    return F.round(F.avg(to_hundredths(value))) / 100


def mean_of_counts(value: str, places: int) -> Column:
    """Aggregate function: return the rounded mean of 64-bit counts; a bigint if `places` is 0."""
    result_type = "double" if places else "bigint"
    return F.expr(
        f"{result_type}(round(avg(cast({value} AS decimal(28, 9))), {places}))"
    )


def round_float(value: str, places: int = 2) -> Column:
    """Round a double, first discarding floating-point error beyond the tenth decimal place."""
    return F.expr(f"double(round(cast({value} AS decimal(38, 10)), {places}))")


def sorted_percentile(values: str, percentile: int) -> Column:
    """Return the linearly interpolated percentile of a sorted array; null if it is empty."""
    position = f"({percentile} * (size({values}) - 1))"
    lower = f"get({values}, int({position} div 100))"
    upper = f"get({values}, int(({position} + 99) div 100))"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} % 100) / 100")


def parse_digits(text: str, max_digits: int) -> Column:
    """Parse 1 to `max_digits` ASCII digits as a bigint; null for any other input."""
    return F.expr(
        rf"if({text} RLIKE r'^[0-9]{{1,{max_digits}}}\z', bigint({text}), NULL)"
    )


def parse_finite(text: str) -> Column:
    """Parse a finite double in decimal or scientific notation; null for any other input."""
    pattern = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
    parsed = f"try_cast({text} AS double)"
    return F.expr(
        f"if({text} RLIKE r'{pattern}' AND abs({parsed}) < double('inf'), {parsed}, NULL)"
    )
