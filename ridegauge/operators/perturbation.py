"""Reproducible weather perturbations for testing drift monitoring."""

from ridegauge.functions.draws import standard_normal
from ridegauge.functions.literals import double
from ridegauge.functions.numbers import clip_to_unit_interval, finite_or_null
from ridegauge.settings import SyntheticDrift


def wind_noise(key: str, drift: SyntheticDrift) -> str:
    """Return a SQL expression for Gaussian wind speed noise, deterministic for a given row key and seed."""
    return f"{double(drift.wind_noise)} * {standard_normal(key, drift.seed)}"


def perturbed_weather(noise: str, drift: SyntheticDrift) -> dict[str, str]:
    """Return SQL for scaled temp and hum and noisy windspeed, clipped to [0, 1]. Missing readings stay missing."""
    return {
        "temp": clip_to_unit_interval(
            f"{finite_or_null('temp')} * {double(drift.temp_factor)}"
        ),
        "hum": clip_to_unit_interval(
            f"{finite_or_null('hum')} * {double(drift.hum_factor)}"
        ),
        "windspeed": clip_to_unit_interval(f"{finite_or_null('windspeed')} + {noise}"),
    }
