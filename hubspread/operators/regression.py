"""Linear regression: ordinary least squares over a whole table, and Huber regression per series."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop

from hubspread.functions.statistics import varies

# Terms whose correlation matrix has an eigenvalue below this are collinear.
_COLLINEARITY_TOLERANCE = 1e-10

# A robust fit stops once its loss is provably within this relative tolerance of the minimum.
_LOSS_TOLERANCE = 1e-6
MAX_ITERATIONS = 100_000


def least_squares(df: DataFrame, target: str, terms: Sequence[str]) -> DataFrame:
    """Regress `target` on `terms` with an intercept, dropping rows where any of them is missing.

    Returns `term`, `coefficient`, `rows` and `r_squared`. If the solution is not unique the estimates are null,
    whereas MLlib would pick one. The moments are computed in a single aggregation, and only they are sent to Python.
    """
    columns = [*terms, target]
    covariances = [
        covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
    ]
    moments = df.dropna(subset=columns).agg(
        count("*").alias("rows"),
        array(*map(avg, columns)).alias("means"),
        array(*map(varies, columns)).alias("varying"),
        array(*covariances).alias("covariances"),
    )
    schema = "term string, coefficient double, rows bigint, r_squared double"
    return moments.mapInPandas(partial(_fit_from_moments, terms=list(terms)), schema)


def _fit_from_moments(
    batches: Iterator[pd.DataFrame], terms: list[str]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for moments in batch.itertuples():
            coefficients, r_squared = None, None
            if moments.rows > len(terms) and moments.varying[:-1].all():
                coefficients, r_squared = _solve_normal_equations(
                    moments.means, moments.covariances, moments.varying[-1]
                )
            yield pd.DataFrame(
                {
                    "term": ["intercept", *terms],
                    "coefficient": coefficients,
                    "rows": moments.rows,
                    "r_squared": r_squared,
                }
            )


def _solve_normal_equations(
    means: np.ndarray, upper_triangle: np.ndarray, target_varies: bool
) -> tuple[list[float] | None, float | None]:
    """Solve the normal equations with the last variable as the target, using correlations for numerical stability."""
    covariance = np.empty((len(means), len(means)))
    upper_idx = np.triu_indices(len(means))
    covariance[upper_idx] = covariance.T[upper_idx] = upper_triangle
    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None, None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    r_squared = (
        slopes @ covariance[:-1, -1] / covariance[-1, -1] if target_varies else None
    )
    return [means[-1] - slopes @ means[:-1], *slopes], r_squared


def fit_robust_lines(
    hourly: DataFrame, key: str, x: str, y: str, threshold: float, min_rows: int
) -> DataFrame:
    """Regress `y` on `x` for each key using Huber loss, which is linear in residuals beyond `threshold`.

    Returns `key`, `rows`, `intercept`, `slope` and `mean_loss` for keys with at least `min_rows` rows and a
    non-constant `x`. Pass at most one row per key and hour: each group then holds two numbers per hour (140 kB
    per year), so it can be fitted within one task instead of in dozens of full table scans.
    """

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        xs, ys = group[x].to_numpy(), group[y].to_numpy()
        if len(group) < min_rows or np.allclose(xs, xs[0], rtol=1e-12, atol=0):
            return pd.DataFrame()
        return pd.DataFrame(
            [(group[key].iloc[0], len(group), *_fit_huber_line(xs, ys, threshold))]
        )

    key_type = hourly.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, rows bigint, intercept double, slope double, mean_loss double"
    return (
        hourly.select(key, x, y).dropna().groupBy(key).applyInPandas(fit_group, schema)
    )


def _fit_huber_line(
    x: np.ndarray, y: np.ndarray, threshold: float
) -> tuple[float, float, float]:
    """Return intercept, slope and mean loss, using iteratively reweighted least squares until the duality gap closes.

    Also stops if an iteration fails to reduce the loss, which only happens at the limit of floating-point precision.
    """
    centred = x - x.mean()
    weights, previous_loss = np.ones_like(x), np.inf
    for _ in range(MAX_ITERATIONS):
        x_mean = np.average(x, weights=weights)
        y_mean = np.average(y, weights=weights)
        weighted_dx = weights * (x - x_mean)
        slope = (weighted_dx * (y - y_mean)).sum() / (weighted_dx * (x - x_mean)).sum()
        residuals = y - y_mean - slope * (x - x_mean)
        gradient = residuals.clip(-threshold, threshold)
        loss = np.mean(gradient * (residuals - gradient / 2))

        # Make the gradient dual feasible (within the threshold, orthogonal to both terms) to lower-bound the loss.
        gradient = (
            gradient
            - gradient.mean()
            - centred * (centred * gradient).sum() / (centred * centred).sum()
        )
        gradient *= threshold / max(threshold, np.abs(gradient).max())
        duality_gap = loss - np.mean(gradient * (residuals - gradient / 2))
        if (
            not duality_gap > _LOSS_TOLERANCE * (loss + _LOSS_TOLERANCE)
            or loss >= previous_loss
        ):
            return y_mean - slope * x_mean, slope, loss
        weights = threshold / np.maximum(np.abs(residuals), threshold)
        previous_loss = loss
    raise ArithmeticError(f"A robust fit did not converge in {MAX_ITERATIONS} steps")
