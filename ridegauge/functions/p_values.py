"""Upper-tail p-values for the drift tests."""

import math

from ridegauge.functions.literals import double

_LOG_GAMMA_THREE_HALVES = double(math.lgamma(1.5))


def ks_p_value(scaled_statistic: str) -> str:
    """Compute the Kolmogorov-Smirnov p-value from the scaled statistic D * sqrt(n * m / (n + m))."""
    series = (
        "aggregate(sequence(40, 1), 0D, "
        f"(rest, k) -> exp(-2 * k * k * pow({scaled_statistic}, 2)) - rest)"
    )
    return f"IF({scaled_statistic} < 0.2D, 1D, least(1D, greatest(0D, 2 * {series})))"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Compute the chi-square p-value for integer degrees of freedom.

    The upper tail is a finite sum of Poisson terms, plus the complementary error function when
    ``dof`` is odd. Terms are computed in log space so that large statistics cannot overflow.
    """
    half_statistic = f"({statistic} / 2D)"
    is_odd = f"({dof} % 2 = 1)"
    initial_state = (
        f"named_struct('total', IF({is_odd}, {_erfc_sqrt(half_statistic)}, 0D), "
        f"'log_term', IF({is_odd}, ln({half_statistic}) / 2 - {_LOG_GAMMA_THREE_HALVES}, 0D) - {half_statistic})"
    )
    next_state = (
        "named_struct('total', state.total + exp(state.log_term), "
        f"'log_term', state.log_term + ln({half_statistic} / (j + IF({is_odd}, 0.5D, 0D))))"
    )
    term_indices = f"slice(sequence(1, {dof}), 1, int({dof} DIV 2))"
    upper_tail = (
        f"aggregate({term_indices}, {initial_state}, (state, j) -> {next_state}).total"
    )
    return f"IF({dof} < 1 OR {statistic} <= 0, 1D, least(1D, {upper_tail}))"


def _erfc_sqrt(x: str) -> str:
    """Compute erfc(sqrt(x)) with a power series for small x and a continued fraction otherwise."""
    series = (
        f"aggregate(sequence(40, 1), 1D, (rest, k) -> 1 + rest * 2 * {x} / (2 * k + 1))"
    )
    continued_fraction = (
        f"aggregate(sequence(80, 1), sqrt({x}), (rest, k) -> sqrt({x}) + k / 2D / rest)"
    )
    return (
        f"IF({x} < 4, 1 - 2 * sqrt({x} / pi()) * exp(-{x}) * {series}, "
        f"exp(-{x}) / sqrt(pi()) / {continued_fraction})"
    )
