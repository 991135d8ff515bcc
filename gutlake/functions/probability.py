"""Probability functions missing from Spark, written as native expressions that support codegen."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, exp, expm1, log1p, when

from gutlake.functions.literals import double_array

# Coefficients of Hart's (1968) rational approximation of the normal tail, highest power first, as
# given in West (2005), "Better approximations to cumulative normal functions".
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

# At or above this threshold, three terms of Stirling's series are accurate to 1e-13.
STIRLING_THRESHOLD = 25


def two_sided_normal_p(z: Column | str) -> Column:
    """Return the two-sided standard normal p-value for ``z``, accurate to 1e-14."""
    abs_z = F.abs(z)
    ratio = _evaluate_polynomial(abs_z, TAIL_NUMERATOR) / _evaluate_polynomial(
        abs_z, TAIL_DENOMINATOR
    )
    return 2 * exp(-abs_z * abs_z / 2) * ratio


def probability_at_least_one(successes: Column, total: Column, draws: Column) -> Column:
    """Return the hypergeometric probability of drawing at least one success without replacement.

    Computes ``1 - C(total - successes, draws) / C(total, draws)``. The four factorials are expanded
    with Stirling's formula and paired into ``log1p`` terms to avoid catastrophic cancellation when
    ``total`` is large.
    """
    total_arg = total + 1.0
    failures_arg = total_arg - successes
    undrawn_arg = total_arg - draws
    undrawn_failures_arg = failures_arg - draws
    log_p_zero = (
        draws * log1p(-successes / total_arg)
        + (undrawn_arg - 0.5) * log1p(-draws / total_arg)
        - (undrawn_failures_arg - 0.5) * log1p(-draws / failures_arg)
        + (_stirling_error(failures_arg) - _stirling_error(undrawn_failures_arg))
        - (_stirling_error(total_arg) - _stirling_error(undrawn_arg))
    )
    return when(undrawn_failures_arg < 1, 1.0).otherwise(-expm1(log_p_zero))


def _evaluate_polynomial(x: Column, coefficients: tuple[float, ...]) -> Column:
    return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)


def _stirling_error(n: Column) -> Column:
    """Return ``lgamma(n)`` minus its Stirling approximation, for integers ``n >= 1``."""
    exact = double_array(
        math.lgamma(k) - (k - 0.5) * math.log(k) + k - math.log(math.tau) / 2
        for k in range(1, STIRLING_THRESHOLD)
    )
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (n * n)) / (n * n)) / n
    return when(n < STIRLING_THRESHOLD, element_at(exact, n.cast("int"))).otherwise(
        series
    )
