"""Strict integer parsing and overflow-safe sums that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    expr,
    lit,
    pmod,
    raise_error,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

# An optional sign followed by ASCII digits. Unlike ``$``, ``\z`` rejects a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

_OVERFLOW = "A sum is beyond 64 bits"
_DIGIT_MASK = 2**22 - 1


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ``text`` as an integer, returning null if invalid or out of range for ``data_type``.

    Unlike a cast, this rejects surrounding whitespace and fractional values.
    """
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_digits(
    text: Column, min_digits: int, max_digits: int, data_type: str
) -> Column:
    """Parse a string of ``min_digits`` to ``max_digits`` ASCII digits, or return null if invalid."""
    return when(
        text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text.try_cast(data_type)
    )


def exact_sum(*column_names: str) -> Column:
    """Sum 64-bit columns into a single total, failing if the result overflows 64 bits.

    A plain sum can overflow on intermediate results depending on row order, and decimal sums are
    slow. Instead, values are summed as three base-2^22 digits, which supports trillions of rows,
    and carries are propagated at the end.
    """
    return _combine_digit_sums([_digit_sums(name) for name in column_names])


def partial_sum(name: str) -> Column:
    """Compute an overflow-safe partial sum of a 64-bit column for :func:`final_sum`."""
    return array(*map(expr, _digit_sums(name))).alias(name)


def merged_sum(name: str) -> Column:
    """Merge multiple partial sums into a single partial sum."""
    return array(*map(expr, _merge_digit_sums(name))).alias(name)


def final_sum(*column_names: str) -> Column:
    """Aggregate partial sums into a total, failing only if the result overflows 64 bits."""
    return _combine_digit_sums([_merge_digit_sums(name) for name in column_names])


def wide_sum(*column_names: str) -> Column:
    """Sum 64-bit columns into a single decimal total without overflow."""
    low, middle, high = (
        " + ".join(sums) for sums in zip(*map(_digit_sums, column_names), strict=True)
    )
    return (
        to_wide_decimal(expr(high)) * 2**44
        + to_wide_decimal(expr(middle)) * 2**22
        + expr(low)
    )


def _digit_sums(name: str) -> list[str]:
    digits = (
        f"{name} & {_DIGIT_MASK}",
        f"({name} >> 22) & {_DIGIT_MASK}",
        f"bigint({name}) >> 44",
    )
    return [f"sum({digit})" for digit in digits]


def _merge_digit_sums(name: str) -> list[str]:
    return [f"sum({name}[{i}])" for i in range(3)]


def _combine_digit_sums(digit_sums: list[list[str]]) -> Column:
    low, middle, high = (" + ".join(sums) for sums in zip(*digit_sums, strict=True))
    middle = f"(({low}) >> 22) + {middle}"
    high = f"(({middle}) >> 22) + {high}"
    in_range = f"({high}) BETWEEN {-(2**19)} AND {2**19 - 1}"
    total = f"(({high}) << 44) | ((({middle}) & {_DIGIT_MASK}) << 22) | (({low}) & {_DIGIT_MASK})"
    return expr(f"IF(NOT {in_range}, raise_error('{_OVERFLOW}'), {total})")


def to_wide_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal to avoid overflow in arithmetic on byte counts."""
    return value.cast("decimal(20,0)")


def to_bigint(value: Column) -> Column:
    """Cast a wide integer to bigint, failing the job on overflow."""
    return when(
        value.isNotNull(), coalesce(value.try_cast("bigint"), raise_error(_OVERFLOW))
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def root_mean_square(error: Column) -> Column:
    """Aggregate an error column into its root mean square (RMSE)."""
    return sqrt(avg(error * error))


def hash_bucket(value: Column | str, n_buckets: int) -> Column:
    """Hash a value to a deterministic bucket number from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(value), lit(n_buckets)).cast("int")
