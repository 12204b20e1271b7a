"""Finite-value checks, safe division and exact number formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    floor,
    get,
    lit,
    log2,
    lpad,
    ltrim,
    rint,
    sequence,
    signum,
    struct,
    transform,
    try_divide,
    when,
)


def is_finite(number: Column) -> Column:
    """Return true unless NaN or infinite, and null for null. Spark orders NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return when(is_finite(number), number.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def multiply_as_decimal(left: Column, right: Column) -> Column:
    """Multiply two counts exactly as decimals; a bigint product overflows at a few billion rows."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """A sort key for a fraction of counts between 0 and 1: its first 26 decimals.

    Equal fractions always tie, and fractions with denominators up to 10^13 tie only if they are
    equal. Doubles guarantee neither once the counts are large.
    """
    scale = lit(10**13).cast("decimal(14,0)")
    divisor = denominator.cast("decimal(25,0)")
    scaled = numerator.cast("decimal(25,0)") * scale
    return struct(
        call_function("div", scaled, divisor).alias("leading"),
        call_function("div", scaled % divisor * scale, divisor).alias("trailing"),
    )


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format with 1 to 6 decimal places, rounding the double's exact binary value half to even.

    `format_string` and `bround` both round the shortest decimal representation instead, which is
    wrong for values such as 0.00015 whose binary value is just above or below a rounding tie.
    """
    magnitude = F.abs(number)
    fraction = _rounded_product(magnitude % 1.0, 10**decimals) / 10**decimals
    rounded = floor(magnitude) + fraction.cast(f"decimal({decimals + 1},{decimals})")
    sign = when(number.cast("string").startswith("-"), "-").otherwise("")
    fallback = concat(
        _format_large_double(finite_or_null(magnitude)), lit("." + "0" * decimals)
    )
    return concat(
        sign, when(magnitude < 2.0**63, rounded.cast("string")).otherwise(fallback)
    )


def _format_large_double(magnitude: Column) -> Column:
    """Format a double beyond the bigint range exactly, doubling its mantissa in 18-digit limbs."""
    exponent = (floor(log2(magnitude)) - 58).cast("int")
    mantissa = (magnitude / F.pow(2.0, exponent)).cast("bigint")
    limbs = array_append(array_repeat(lit(0).cast("bigint"), 17), mantissa)

    def multiply_by_two(acc: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            carry = when(2 * get(acc, index + 1) >= 10**18, 1).otherwise(0)
            return 2 * limb % 10**18 + carry

        return transform(acc, double_with_carry)

    limbs = aggregate(sequence(lit(1), exponent), limbs, multiply_by_two)
    padded = transform(limbs, lambda limb: lpad(limb.cast("string"), 18, "0"))
    return ltrim(array_join(padded, ""), lit("0"))


def _rounded_product(fraction: Column, scale: int) -> Column:
    """Round `fraction * scale` to an integer as if the product had been computed exactly.

    Only a product ending in exactly .5 is ambiguous. Dekker's split of the fraction into high and
    low parts recovers the multiplication's rounding error, whose sign breaks the tie.
    """
    product = fraction * scale
    split_product = fraction * (2.0**27 + 1)
    high = split_product - (split_product - fraction)
    error = (high * scale - product) + (fraction - high) * scale
    correction = when(product % 1.0 == 0.5, signum(error) / 4).otherwise(0.0)
    return rint(product + correction)
