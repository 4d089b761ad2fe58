"""Tail probabilities of test statistics, computed in Python on each test's single aggregated row."""

import math
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark import cloudpickle

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRECISION = 1e-14
_TINY = 1e-300

# Integration offsets from the start of a tail, log-spaced to resolve a bell curve of any width.
_TAIL_STEPS = np.exp(np.arange(-60, 5, 1 / 16))


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) for terms (a, b) using Lentz's method."""
    value = c = b0 or _TINY
    d = 0.0
    for a, b in terms:
        d = 1 / ((b + a * d) or _TINY)
        c = (b + a / c) or _TINY
        value *= c * d
        if not abs(c * d - 1) > _PRECISION:
            break
    return value


def normal_two_sided(z: float) -> float:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_upper(statistic: float, dof: int) -> float:
    """Return P(X >= statistic) for a chi-square distribution with ``dof`` degrees of freedom.

    Evaluates the incomplete gamma function as a series below ``dof + 2`` and as a continued fraction otherwise.
    """
    shape, x = dof / 2, statistic / 2
    if x <= 0:
        return 1.0
    prefactor = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x >= shape + 1:
        terms = ((k * (shape - k), x - shape + 1 + 2 * k) for k in count(1))
        return prefactor / _continued_fraction(x - shape + 1, terms)
    total = term = 1 / shape
    for k in count(1):
        term *= x / (shape + k)
        total += term
        if not term > total * _PRECISION:
            return 1 - prefactor * total


def correlation_two_sided(rho: float, n: int) -> float:
    """Return the two-sided p-value of correlation ``rho`` over ``n`` pairs, based on Student's t distribution.

    Under the null hypothesis, z = atanh(rho) has a density proportional to cosh(z) ** -(n - 2). Integrating it
    avoids catastrophic cancellation, so precision is preserved even for very large samples.
    """

    def integrate_tail(start: float) -> float:
        log_cosh = np.log1p(2 * np.sinh((start + _TAIL_STEPS) / 2) ** 2)
        return float(np.exp(-(n - 2) * log_cosh) @ _TAIL_STEPS)

    return (
        0.0
        if abs(rho) >= 1
        else integrate_tail(math.atanh(abs(rho))) / integrate_tail(0.0)
    )


def _count_integer_partitions(total: int, parts: list[int]) -> int:
    """Return the coefficient of q^total in 1 / prod(1 - q^part) using the Bostan-Mori algorithm."""
    numerator = denominator = np.array([1], dtype=object)
    for part in parts:
        denominator = np.convolve(
            denominator, np.array([1, *[0] * (part - 1), -1], dtype=object)
        )
    while total:
        denominator_neg_q = denominator * np.resize([1, -1], len(denominator))
        numerator = np.convolve(numerator, denominator_neg_q)[total % 2 :: 2]
        denominator = np.convolve(denominator, denominator_neg_q)[::2]
        total //= 2
    return numerator[0]


def mann_whitney_exact(u: float, n_first: int, n_second: int) -> float:
    """Return the exact two-sided p-value of the Mann-Whitney U statistic, assuming no ties.

    One sample must be small; the other can be any size. Orderings with U <= u are counted using the
    Gaussian binomial coefficient divided by 1 - q.
    """
    n_small, n_large = sorted((n_first, n_second))
    u_min = int(min(u, n_small * n_large - u))
    coefficients = Counter({0: 1})
    for step in range(n_large + 1, n_large + n_small + 1):
        coefficients.subtract(
            {
                power + step: coeff
                for power, coeff in coefficients.items()
                if power + step <= u_min
            }
        )
    parts = [1, *range(1, n_small + 1)]
    n_orderings = sum(
        coeff * _count_integer_partitions(u_min - power, parts)
        for power, coeff in coefficients.items()
    )
    return min(1.0, 2 * n_orderings / math.comb(n_small + n_large, n_small))
