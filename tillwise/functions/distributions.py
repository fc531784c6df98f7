"""Tail probabilities for test statistics."""

import math

SMALLEST_REPORTED_PROBABILITY = 1e-300


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability (p-value) of ``statistic`` for integer degrees of freedom.

    Uses the finite series of Abramowitz and Stegun, 26.4.4 and 26.4.5, with each term computed in log space.
    """
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    is_odd = dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    p_value = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    if is_odd:
        p_value += math.erfc(math.sqrt(half_stat))
    return min(p_value, 1.0) if p_value >= SMALLEST_REPORTED_PROBABILITY else 0.0
