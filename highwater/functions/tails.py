"""Tail probabilities (p-values) of test statistics. Applied only to report rows, never to data rows."""

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from highwater.functions.sql import case_when, number, sum_exprs

MIN_P_VALUE = 1e-300
_MAX_TERMS = 10_000
_LARGE_SAMPLE_SIZE = 4e6


def kolmogorov_p_value(x: str) -> str:
    """Return the upper-tail probability of the limiting Kolmogorov distribution, using the faster-converging series."""
    small_x_series = sum_exprs(
        f"exp(-pow({2 * k - 1} * pi() / {x}, 2) / 8)" for k in range(1, 5)
    )
    large_x_series = sum_exprs(
        f"{2 * (-1) ** (k - 1)} * exp({-2 * k * k} * pow({x}, 2))" for k in range(1, 6)
    )
    cases = [
        (f"{x} = 0", "1D"),
        (f"{x} < 1", f"1 - sqrt(2 * pi()) / {x} * {small_x_series}"),
        (f"{large_x_series} < {number(MIN_P_VALUE)}", "0D"),
    ]
    return case_when(cases, large_x_series)


def f_p_value(statistic: str, between_dof: str, within_dof: str) -> Column:
    """Return the upper-tail probability of the F distribution."""
    return _apply_p_value_udf(_f_p_value, statistic, between_dof, within_dof)


def correlation_p_value(correlation: str, n: str) -> Column:
    """Return the two-sided p-value of a Pearson correlation over `n` pairs."""
    return _apply_p_value_udf(_correlation_p_value, correlation, n)


def chi_square_p_value(statistic: str, dof: str) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _apply_p_value_udf(_chi_square_p_value, statistic, dof)


def _apply_p_value_udf(p_value_fn: Callable[..., float], *arg_exprs: str) -> Column:
    @F.pandas_udf("double")
    def p_value_udf(batch: pd.DataFrame) -> pd.Series:
        non_null_rows = batch.dropna()
        p_values = pd.Series(
            [p_value_fn(*row) for row in non_null_rows.itertuples(index=False)],
            non_null_rows.index,
            float,
        )
        return p_values.mask(p_values < MIN_P_VALUE, 0.0).reindex(batch.index)

    return p_value_udf(
        F.expr(f"struct({', '.join(f'double({arg_expr})' for arg_expr in arg_exprs)})")
    )


def _f_p_value(statistic: float, between_dof: float, within_dof: float) -> float:
    scale = within_dof + between_dof * statistic
    return _incomplete_beta(
        within_dof / 2,
        between_dof / 2,
        within_dof / scale,
        between_dof * statistic / scale,
    )


def _correlation_p_value(correlation: float, n: float) -> float:
    return _incomplete_beta(
        (n - 2) / 2, 0.5, (1 - correlation) * (1 + correlation), correlation**2
    )


def _chi_square_p_value(statistic: float, dof: float) -> float:
    """Compute the upper tail by recurrence, starting from zero or one degree of freedom in steps of two."""
    if statistic <= 0:
        return 1.0
    half_stat, parity = statistic / 2, int(dof) % 2
    terms = (
        math.exp(k / 2 * math.log(half_stat) - half_stat - math.lgamma(k / 2 + 1))
        for k in range(parity, int(dof), 2)
    )
    return min(1.0, parity * math.erfc(math.sqrt(half_stat)) + sum(terms))


def _incomplete_beta(a: float, b: float, x: float, y: float) -> float:
    """Evaluate the regularized incomplete beta I_x(a, b) by continued fraction (DLMF 8.17.22); `y` is 1 - x."""
    if x <= 0 or y <= 0:
        return float(x > 0)
    if a > _LARGE_SAMPLE_SIZE * b:
        # The continued fraction loses precision here, while the chi-square limit has only O(1 / a^2) error.
        return _chi_square_p_value((2 * a + b - 1) * math.log1p(y / x), 2 * b)
    if y * (a + 1) < x * (b + 1):
        return 1 - _incomplete_beta(b, a, y, x)
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for term in range(1, _MAX_TERMS):
        m = term // 2
        coefficient = (
            (-(a + m) * (a + b + m) if term % 2 else m * (b - m))
            * x
            / ((a + term - 1) * (a + term))
        )
        lentz_c = 1 + coefficient / lentz_c or MIN_P_VALUE
        lentz_d = 1 / (1 + coefficient * lentz_d or MIN_P_VALUE)
        fraction *= lentz_c * lentz_d
        if term % 2 and abs(lentz_c * lentz_d - 1) < 1e-15:
            break
    log_x, log_y = (
        (math.log1p(-y), math.log(y)) if y < x else (math.log(x), math.log1p(-x))
    )
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * log_x + b * log_y - log_beta - math.log(a * fraction))
