"""Validate tail probabilities against published tables and brute-force calculations."""

import math
from collections import Counter
from itertools import combinations

import pytest

from vacantia.functions import tails


@pytest.mark.parametrize(
    ("statistic", "dof", "p"),
    [
        (3.841459, 1, 0.05),
        (9.210340, 2, 0.01),
        (3.940299, 10, 0.95),
        (124.342113, 100, 0.05),
        (0, 4, 1),
        (1e6, 3, 0),
    ],
)
def test_chi_square_matches_published_tables(statistic, dof, p):
    assert tails.chi_square_upper(statistic, dof) == pytest.approx(p, abs=1e-7)


@pytest.mark.parametrize("dof", [2, 8, 40, 200])
def test_chi_square_matches_poisson_sum_below_and_above_mode(dof):
    for statistic in (dof * factor for factor in (0.1, 0.9, 1.0, 1.2, 3.0)):
        rate = statistic / 2
        expected = sum(
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            for k in range(dof // 2)
        )
        assert tails.chi_square_upper(statistic, dof) == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize(
    ("t", "dof", "p"),
    [
        (12.706205, 1, 0.05),
        (2.228139, 10, 0.05),
        (2.749996, 30, 0.01),
        (0.726687, 5, 0.5),
        (1.959966, 10**6, 0.05),
    ]
    + [(1.959964, 10**11, 0.05), (0, 7, 1)],
)
def test_correlation_p_value_matches_t_tables(t, dof, p):
    rho = t / math.sqrt(t * t + dof)
    assert tails.correlation_two_sided(-rho, dof + 2) == pytest.approx(p, abs=1e-6)


@pytest.mark.parametrize("dof", [10**7 - 1, 10**7, 10**9])
def test_t_tail_is_heavier_than_normal_tail_at_large_dof(dof):
    t = 2.0
    excess = (t**3 + t) / (2 * dof) * math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
    p = tails.correlation_two_sided(t / math.sqrt(t * t + dof), dof + 2)
    assert p - tails.normal_two_sided(t) == pytest.approx(excess, rel=1e-3)


@pytest.mark.parametrize("rho", [1.0, -1.0, 1.0000000000000002])
def test_perfect_correlation_has_zero_p_value(rho):
    assert (
        tails.correlation_two_sided(rho, 5)
        == tails.correlation_two_sided(rho, 10**9)
        == 0
    )


@pytest.mark.parametrize(("small", "large"), [(5, 5), (5, 12), (8, 9)])
def test_exact_mann_whitney_matches_brute_force_enumeration(small, large):
    u_counts = Counter(
        sum(ranks) - sum(range(small))
        for ranks in combinations(range(small + large), small)
    )
    for u in range(small * large + 1):
        tail_count = sum(
            count
            for other_u, count in u_counts.items()
            if other_u <= min(u, small * large - u)
        )
        assert tails.mann_whitney_exact(u, large, small) == pytest.approx(
            min(1, 2 * tail_count / u_counts.total())
        )


def test_exact_mann_whitney_handles_one_very_large_sample():
    # For very large n, U / n approaches a sum of five uniform variables, which is below 1 with probability 1 / 5!.
    assert tails.mann_whitney_exact(10**10, 5, 10**10) == pytest.approx(2 / 120)
