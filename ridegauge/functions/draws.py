"""Deterministic random draws derived only from a seed and a row key.

Unlike ``rand``, they do not change when rows are reordered or a failed task is retried.
"""

import math
from fractions import Fraction


def uniform_draw(key: str, seed: int | str) -> str:
    """Return a uniform draw from [0, 1), encoded as the 32 hex digits of its fractional part."""
    return f"md5(concat('{seed}:', string({key})))"


def is_below(draw: str, threshold: Fraction) -> str:
    """Check whether a draw is below ``threshold``. String comparison preserves all 128 bits of precision."""
    if threshold >= 1:
        return "true"
    return f"({draw} < '{math.ceil(threshold * 2**128):032x}')"


def bucket_index(draw: str, num_buckets: int) -> str:
    """Return the draw's 0-based index among ``num_buckets`` equal-width buckets of [0, 1)."""
    indicators = (
        f"int(NOT {is_below(draw, Fraction(boundary, num_buckets))})"
        for boundary in range(1, num_buckets)
    )
    return f"({' + '.join(indicators) or 0})"


def uniform(key: str, seed: int | str) -> str:
    """Return a uniform double strictly between 0 and 1."""
    return f"((shiftrightunsigned(xxhash64('{seed}', {key}), 12) + 0.5D) / {2**52}D)"


def standard_normal(key: str, seed: int) -> str:
    """Return a standard normal double using the Box-Muller transform."""
    radius = uniform(key, f"{seed}:radius")
    angle = uniform(key, f"{seed}:angle")
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"
