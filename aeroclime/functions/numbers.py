"""Arithmetic and aggregate expressions for readings."""

from collections.abc import Sequence

from aeroclime.functions.text import comma_join, parse_integer
from aeroclime.measures import Field

ZERO_TOLERANCE = 1e-9


def parse_reading(field: Field) -> str:
    """Parse a field's raw string column as an integer, or return null if it is malformed or the field's sentinel.

    Referencing the number twice makes it a common subexpression, which Spark compiles into a separate method. With
    `nullif`, all fields share one generated method that is too large for the JVM to optimize.
    """
    number = parse_integer(field.source)
    return f"({number} + if({number} = {field.sentinel}, NULL, 0))"


def scale_reading(value: str, field: Field) -> str:
    """Scale a reading of `field`, or an aggregate of readings, to the field's unit."""
    return f"({value}) / {field.divisor}D"


def _round_hundredths(hundredths: str) -> str:
    """Round a value in hundredths half to even and convert it to whole units.

    Integer hundredths sum without floating-point error, so ties reach `rint` as exact halves. Adding zero normalizes
    negative zero.
    """
    return f"rint({hundredths}) / 100 + 0D"


def _to_hundredths(field: Field) -> str:
    return f"{field.name} * {100 // field.divisor}D"


def _sum_if_complete(value: str) -> str:
    """Aggregate: return the sum, or null if any value is null.

    Propagating nulls as NaN shuffles one number per group instead of a sum and a count.
    """
    return f"nanvl(sum(coalesce({value}, double('NaN'))), NULL)"


def rounded_mean(field: Field) -> str:
    """Aggregate: return the exact mean of non-null readings in the field's unit, rounded half to even to two places."""
    return _round_hundredths(f"avg({_to_hundredths(field)})")


def complete_mean(field: Field) -> str:
    """Aggregate: like `rounded_mean`, but return null if any reading in the group is null."""
    return _round_hundredths(f"{_sum_if_complete(_to_hundredths(field))} / count(*)")


def complete_decimal_mean(value: str) -> str:
    """Aggregate: like `complete_mean`, for doubles parsed from strings with up to 15 decimal places.

    Each value is summed as integer hundredths plus a remainder scaled to an integer. Decimal arithmetic is ten times
    slower, so it is used only for the rare values that have a remainder.
    """
    hundredths = f"rint({value} * 100)"
    remainder = f"try_cast({value} AS DECIMAL(30, 15)) - try_cast({hundredths} / 100 AS DECIMAL(30, 15))"
    scaled_remainder = f"CASE WHEN {hundredths} / 100 <> {value} THEN rint(double({remainder}) * 1e15) END"
    return _round_hundredths(
        f"({_sum_if_complete(hundredths)} + coalesce(sum({scaled_remainder}), 0) / 1e13) / count(*)"
    )


def last_by(order_cols: Sequence[str], value_cols: Sequence[str]) -> str:
    """Aggregate: return a struct of `order_cols` and `value_cols` from the row that sorts last by `order_cols`."""
    return f"max(struct({comma_join([*order_cols, *value_cols])}))"


def snap_to_zero(value: str) -> str:
    """Replace values within `ZERO_TOLERANCE` of zero with zero to remove floating-point error."""
    return f"if(abs({value}) < {ZERO_TOLERANCE}D, 0D, {value})"
