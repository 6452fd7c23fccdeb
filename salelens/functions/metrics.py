"""Error metrics for log-space predictions. The aggregate expressions work with any `groupBy`."""


def root_mean_square(value: str) -> str:
    """Return an aggregate expression for the root mean square."""
    return f"sqrt(avg(({value}) * ({value})))"


def rmse_log(actual: str = "actual", prediction: str = "prediction") -> str:
    """Return an aggregate expression for the root mean squared error in log space."""
    return root_mean_square(f"{actual} - {prediction}")


def percentage_error(actual: str = "actual", prediction: str = "prediction") -> str:
    """Compute the predicted price ratio's absolute error as a fraction of the actual ratio. Its median is the MdAPE."""
    return f"try_divide(abs(exp({actual}) - exp({prediction})), exp({actual}))"


def lift(rmse: str, baseline_rmse: str) -> str:
    """Compute the relative RMSE reduction over the baseline, or NULL if the baseline RMSE is zero."""
    return f"try_divide({baseline_rmse} - {rmse}, {baseline_rmse})"
