"""An additive model with one P-spline per continuous feature (Eilers and Marx, 1996).

A single pass accumulates the normal equations, whose size depends only on the number of features. Predictions are
piecewise cubic Spark SQL expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from salelens.functions.syntax import double, double_array
from salelens.models.linear import LinearModel, Term, solve_symmetric
from salelens.operators.binning import column_ranges
from salelens.operators.moments import sum_over_blocks
from salelens.schemas import MODEL_INPUTS

N_SPLINES = 20
SMOOTHING = 0.6

# Linear features and their L2 penalty weights. A binary feature has one penalised coefficient per level. With an
# unpenalised intercept the two are equal and opposite, which is equivalent to one slope at half the weight.
_SLOPE_PENALTIES = {
    "n_stickers": 1.0,
    "fade_rank": 1.0,
    "is_stattrak": 0.5,
    "is_souvenir": 0.5,
}

# The four uniform cubic B-splines that overlap an interval (columns), as polynomials in 1, u, u^2 and u^3 (rows).
_CUBIC_PIECES = (
    np.array([[1, 4, 1, 0], [-3, 0, 3, 0], [3, -6, 3, 0], [-1, 3, -3, 1]]) / 6
)


@dataclass(frozen=True)
class Curve:
    """A cubic spline with uniform knots from `low` to `high`, extrapolated linearly outside that range."""

    feature: str
    low: float
    high: float
    coefficients: np.ndarray

    @property
    def value(self) -> str:
        """SQL expression that evaluates the spline on its feature column."""
        cubics = (
            np.lib.stride_tricks.sliding_window_view(self.coefficients, 4)
            @ _CUBIC_PIECES.T
        )
        # Extrapolate by adding each boundary tangent as an extra piece on an unbounded interval.
        left_tangent = [cubics[0, 0] - cubics[0, 1], cubics[0, 1], 0, 0]
        right_tangent = [cubics[-1].sum(), cubics[-1] @ np.arange(4), 0, 0]
        pieces = np.vstack([left_tangent, cubics, right_tangent])
        knot_spacing = (self.high - self.low) / len(cubics)
        position = f"((double({self.feature}) - {double(self.low)}) / {double(knot_spacing)} + 1D)"
        piece_index = f"int(least(greatest({position}, 0D), {len(pieces) - 1}D))"
        u = f"({position} - {piece_index})"
        a, b, c, d = (
            f"get({double_array(column)}, {piece_index})" for column in pieces.T
        )
        return f"({a} + {u} * ({b} + {u} * ({c} + {u} * {d})))"


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model plus spline terms."""

    linear: LinearModel
    curves: tuple[Curve, ...]

    @property
    def prediction(self) -> str:
        """SQL expression over the feature columns for the prediction in log space."""
        return f"({' + '.join([self.linear.prediction, *(curve.value for curve in self.curves)])})"


def fit_additive(
    train: DataFrame,
    target: str,
    n_splines: int = N_SPLINES,
    smoothing: float = SMOOTHING,
) -> AdditiveModel | None:
    """Fit by penalised least squares on all rows, excluding constant features. Return None if `train` is empty."""
    ranges = column_ranges(train, MODEL_INPUTS)
    if not ranges:
        return None
    widths = {name: high - low for name, (low, high) in ranges.items() if low < high}
    linear_cols = [name for name in widths if name in _SLOPE_PENALTIES]
    spline_cols = [name for name in widths if name not in _SLOPE_PENALTIES]
    # Parameter order: the intercept, one slope per linear feature, then each spline's coefficients.
    offsets = [1 + len(linear_cols) + n_splines * i for i in range(len(spline_cols))]
    n_params = 1 + len(linear_cols) + n_splines * len(spline_cols)

    scaled_exprs = [
        f"(double({n}) - {double(ranges[n][0])}) / {double(widths[n])}"
        for n in (*linear_cols, *spline_cols)
    ]
    normal_equations = sum_over_blocks(
        train,
        [*scaled_exprs, target],
        _make_normal_equations_task(offsets, n_splines, n_params),
        (n_params, n_params + 1),
    )

    penalty = np.zeros((n_params, n_params))
    for i, name in enumerate(linear_cols, start=1):
        penalty[i, i] = _SLOPE_PENALTIES[name] / widths[name] ** 2
    second_differences = np.diff(np.eye(n_splines), 2, axis=0)
    for offset in offsets:
        penalty[offset : offset + n_splines, offset : offset + n_splines] = (
            second_differences.T @ second_differences
        )

    solution = solve_symmetric(
        normal_equations[:, :-1] + smoothing * penalty, normal_equations[:, -1]
    )
    linear_terms = (
        Term(name, ranges[name][0], widths[name], slope)
        for name, slope in zip(linear_cols, solution[1:])
    )
    curves = (
        Curve(name, *ranges[name], solution[offset : offset + n_splines])
        for name, offset in zip(spline_cols, offsets)
    )
    return AdditiveModel(LinearModel(solution[0], tuple(linear_terms)), tuple(curves))


def _make_normal_equations_task(
    offsets: list[int], n_splines: int, n_params: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a task function mapping a block of (features in 0..1, target) to [B'B, B'y], for basis matrix B."""
    pieces, n_intervals = _CUBIC_PIECES, n_splines - 3

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        n_linear = block.shape[1] - 1 - len(offsets)
        basis = np.zeros((len(block), n_params + 1))
        basis[:, 0] = 1
        basis[:, 1 : 1 + n_linear] = block[:, :n_linear]
        basis[:, -1] = block[:, -1]
        for offset, position in zip(offsets, block[:, n_linear:-1].T * n_intervals):
            interval = np.minimum(position.astype(int), n_intervals - 1)
            basis_values = np.vander(position - interval, 4, increasing=True) @ pieces
            np.put_along_axis(
                basis, offset + interval[:, None] + np.arange(4), basis_values, axis=1
            )
        return (basis.T @ basis)[:-1]

    return aggregate_block
