"""Column names and SQL expressions for the encoded features."""

from collections.abc import Sequence

from ridegauge.schema import NUMERIC

# SQL expression that converts each cyclic column to an angle in radians.
_ANGLES = {"hr": "2 * pi() * hr / 24", "mnth": "2 * pi() * (mnth - 1D) / 12"}


def numeric_inputs(cyclic: bool, columns: Sequence[str] = NUMERIC) -> dict[str, str]:
    """Return SQL expressions that derive the numeric inputs from the raw features, before imputation and scaling.

    The cyclic encoding puts hour 23 next to hour 0, and December next to January.
    """
    exprs = {}
    for name in columns:
        if cyclic and name in _ANGLES:
            exprs |= {
                f"{name}_{trig_fn}": f"{trig_fn}({_ANGLES[name]})"
                for trig_fn in ("sin", "cos")
            }
        else:
            exprs[name] = f"double({name})"
    return exprs


def numeric_name(column: str) -> str:
    """Return the encoded column name for a numeric input."""
    return f"num__{column}"


def indicator_name(column: str, value: int | str) -> str:
    """Return the one-hot column name for one value of a categorical feature."""
    return f"cat__{column}_{value}"
