"""Gamma regression with a log link, for the untransformed price ratio.

MLlib's solver takes fixed steps, which converge slowly or not at all on heavy-tailed features such as sticker values.
The loss is convex, so Newton's method with step halving is guaranteed to converge, and needs only a few passes.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from salelens.models.linear import LinearModel, fit_ridge, solve_symmetric
from salelens.operators.moments import sum_over_blocks
from salelens.schemas import MODEL_INPUTS


def fit_gamma(
    train: DataFrame, ratio: str, tolerance: float = 1e-7, max_passes: int = 100
) -> LinearModel | None:
    """Fit a model whose prediction ln(m) minimises the sum of ratio / m + ln(m). Return None if `train` is empty.

    Converges once a step changes no standardised weight by more than `tolerance`. Each pass rescans the training data.
    """
    initial_model = fit_ridge(train, f"ln({ratio})")
    if initial_model is None:
        return None
    _, means, stds, weights = map(np.array, zip(*initial_model.terms))

    def compute_loss_and_step(params: np.ndarray) -> tuple[float, np.ndarray | None]:
        def aggregate_block(block: np.ndarray) -> np.ndarray:
            design = np.column_stack(
                [np.ones(len(block)), (block[:, :-1] - means) / stds]
            )
            log_mean = design @ params
            with np.errstate(over="ignore", invalid="ignore"):
                y_over_mean = block[:, -1] * np.exp(-log_mean)
                hessian = (design.T * y_over_mean) @ design
                return np.concatenate(
                    [
                        [np.sum(y_over_mean + log_mean)],
                        design.T @ (y_over_mean - 1),
                        hessian.ravel(),
                    ]
                )

        n_params = len(params)
        sums = sum_over_blocks(
            train,
            [*MODEL_INPUTS, ratio],
            aggregate_block,
            (1 + n_params + n_params * n_params,),
        )
        if not np.isfinite(sums).all():
            return math.inf, None
        return sums[0], solve_symmetric(
            sums[1 + n_params :].reshape(n_params, n_params), sums[1 : 1 + n_params]
        )

    # The first step moves from the intercept-only model to the least-squares fit of the log ratio.
    params = np.append(initial_model.intercept, np.zeros_like(weights))
    step, loss = np.append(0.0, weights), math.inf
    for _ in range(max_passes):
        new_loss, new_step = compute_loss_and_step(params + step)
        if new_step is None or (
            new_loss > loss and not math.isclose(new_loss, loss, rel_tol=1e-12)
        ):
            step = step / 2
            continue
        params, step, loss = params + step, new_step, new_loss
        if np.abs(step).max() <= tolerance:
            intercept, *fitted_weights = (params + step).tolist()
            return LinearModel(
                intercept,
                tuple(
                    term._replace(weight=w)
                    for term, w in zip(initial_model.terms, fitted_weights)
                ),
            )
    raise ArithmeticError(
        f"The gamma regression did not converge in {max_passes} passes."
    )
