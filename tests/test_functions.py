"""Tests for scalar SQL expressions on edge-case values."""

import hashlib
import math
from fractions import Fraction

import pytest

from ridegauge.frames import create_dataframe
from ridegauge.functions import draws, p_values, text
from ridegauge.functions.literals import quoted


def evaluate(spark, expression: str, data_type: str, values) -> list:
    df = create_dataframe(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_quoting_preserves_special_characters(spark):
    texts = ["it's", "\\", "\\'", "a\nb", "\\u0041 \\% %_", "${spark.master}", '"`--/*']
    assert list(spark.range(1).selectExpr(*map(quoted, texts)).first()) == texts


def test_uniform_draw_uses_full_md5_digest(spark):
    keys = range(-50, 250)
    expected_draws = [
        Fraction(int(hashlib.md5(f"42:{key}".encode()).hexdigest(), 16), 2**128)
        for key in keys
    ]
    draw_expr = draws.uniform_draw("x", 42)
    assert evaluate(spark, draws.bucket_index(draw_expr, 3), "bigint", keys) == [
        int(3 * u) for u in expected_draws
    ]
    threshold = expected_draws[0] + Fraction(1, 2**128)
    assert evaluate(spark, draws.is_below(draw_expr, threshold), "bigint", keys) == [
        u < threshold for u in expected_draws
    ]


@pytest.mark.parametrize("dof", [1, 2, 3, 6, 23, 400])
def test_chi_square_p_value_matches_closed_form(spark, dof):
    def expected_p_value(statistic: float) -> float:
        half, shape = statistic / 2, dof % 2 / 2
        log_terms = (
            (shape + j) * math.log(half) - half - math.lgamma(shape + j + 1)
            for j in range(dof // 2)
        )
        return dof % 2 * math.erfc(math.sqrt(half)) + sum(map(math.exp, log_terms))

    statistics = [1e-12, 0.5, 3.841, 7.999, 8.0, 35.17, 90.0, 420.0, 5e6]
    actual = evaluate(
        spark, p_values.chi_square_p_value("x", str(dof)), "double", statistics
    )
    assert actual == pytest.approx(
        [expected_p_value(statistic) for statistic in statistics], rel=1e-11, abs=0
    )


def test_p_values_at_tabulated_critical_values(spark):
    critical_values = [
        {"s": 3.841459, "dof": 1},
        {"s": 12.591587, "dof": 6},
        {"s": 35.172462, "dof": 23},
    ]
    p_value_expr = p_values.chi_square_p_value("x.s", "x.dof")
    assert evaluate(
        spark, p_value_expr, "struct<s double, dof int>", critical_values
    ) == pytest.approx([0.05] * 3, abs=1e-7)
    ks_p_values = evaluate(
        spark, p_values.ks_p_value("x"), "double", [0.0, 0.2, 1.3580986, 1.6276236]
    )
    assert ks_p_values == pytest.approx([1, 1, 0.05, 0.01], abs=1e-7)
