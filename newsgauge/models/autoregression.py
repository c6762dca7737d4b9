"""Per-country linear time-series models: partial autocorrelation and ARMA(1,1)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from newsgauge.functions.measures import TOLERANCE
from newsgauge.models.per_series import apply_per_series
from newsgauge.operators.series import SERIES_KEY, drop_short_series

# Keep coefficients inside the unit circle so that the process is stationary and invertible.
_COEFFICIENT_LIMIT = 0.99
_GRID_POINTS = 199
_ARMA_COLUMNS = ("mu", "phi", "theta", "fitted_diff")


def _partial_autocorrelation(values: np.ndarray, lag: int) -> float | None:
    """Return the highest-lag coefficient of an AR(``lag``) regression with intercept, or None if singular."""
    windows = np.lib.stride_tricks.sliding_window_view(values, lag + 1)
    centred = windows - windows.mean(axis=0)
    coefficients, _, rank, singular_values = np.linalg.lstsq(
        centred[:, :-1], centred[:, -1]
    )
    return (
        float(coefficients[0])
        if rank == lag and singular_values[-1] > TOLERANCE
        else None
    )


def partial_autocorrelation(
    df: DataFrame, date_col: str, value_col: str, max_lag: int
) -> DataFrame:
    """Compute each series' partial autocorrelation by least squares, or null where the solution is not unique.

    Nulls are dropped and the remaining values are treated as consecutive. A series is skipped unless
    its ``max_lag`` regression has more equations than unknowns.
    """

    def compute_pacf(series: pa.Table) -> pa.Table:
        values = series[value_col].to_numpy()
        lags = range(1, max_lag + 1)
        return pa.table(
            {
                SERIES_KEY: pa.repeat(series[SERIES_KEY][0], max_lag),
                "lag_no": pa.array(lags, pa.int32()),
                "point_count": np.full(max_lag, len(values), np.int64),
                "partial_autocorrelation": pa.array(
                    [_partial_autocorrelation(values, lag) for lag in lags],
                    pa.float64(),
                ),
            }
        )

    valid_df = drop_short_series(
        df.select(SERIES_KEY, date_col, value_col).dropna(subset=value_col),
        2 * max_lag + 1,
    )
    schema = f"{SERIES_KEY} string, lag_no int, point_count bigint, partial_autocorrelation double"
    return apply_per_series(valid_df, date_col, compute_pacf, schema)


def _grid_search_arma(
    values: np.ndarray, phis: np.ndarray, thetas: np.ndarray
) -> tuple[float, float, float, np.ndarray]:
    """Return the mu, phi and theta that minimise squared one-step errors over the grid, and the residuals.

    For a fixed theta the residuals are (a - phi * b) - mu * (c - phi * d), where a to d are the values,
    the lagged values, a constant and the lagged constant, each passed through the moving-average filter.
    Their inner products therefore give the optimal mu and the loss for every phi in closed form.
    """
    ones = np.ones(len(values))
    signals = np.column_stack(
        [values, np.append(0, values[:-1]), ones, np.append(0, ones[:-1])]
    )
    filtered = np.repeat(signals[:, None, :], len(thetas), axis=1)
    for step in range(1, len(values)):
        filtered[step] -= thetas[:, None] * filtered[step - 1]
    products = np.einsum("nti,ntj->ijt", filtered, filtered)[..., None]

    def compute_moment(i: int, j: int) -> np.ndarray:
        return (
            products[i, j]
            - phis * (products[i + 1, j] + products[i, j + 1])
            + phis**2 * products[i + 1, j + 1]
        )

    mus = compute_moment(0, 2) / compute_moment(2, 2)
    theta_idx, phi_idx = np.unravel_index(
        (compute_moment(0, 0) - mus * compute_moment(0, 2)).argmin(), mus.shape
    )
    mu, phi = mus[theta_idx, phi_idx], phis[phi_idx]
    return mu, phi, thetas[theta_idx], filtered[:, theta_idx] @ [1, -phi, -mu, mu * phi]


def fit_arma(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Fit ARMA(1,1) per series and add ``mu``, ``phi``, ``theta`` and ``fitted_diff``. Values must be non-null.

    Uses conditional least squares. That loss often has several local minima, so a coarse grid search
    over the full coefficient range is followed by a fine search around the best point.
    """

    def build_grid(centre: float, radius: float) -> np.ndarray:
        return np.linspace(centre - radius, centre + radius, _GRID_POINTS).clip(
            -_COEFFICIENT_LIMIT, _COEFFICIENT_LIMIT
        )

    def fit_series(series: pa.Table) -> pa.Table:
        values = series[value_col].to_numpy()
        coarse_grid = build_grid(0, _COEFFICIENT_LIMIT)
        _, phi, theta, _ = _grid_search_arma(values, coarse_grid, coarse_grid)
        grid_step = coarse_grid[1] - coarse_grid[0]
        mu, phi, theta, residuals = _grid_search_arma(
            values, build_grid(phi, grid_step), build_grid(theta, grid_step)
        )
        for name, column in zip(_ARMA_COLUMNS, (mu, phi, theta, values - residuals)):
            series = series.append_column(name, [np.full(len(values), column)])
        return series

    schema = StructType(df.schema.fields.copy())
    for name in _ARMA_COLUMNS:
        schema.add(name, "double")
    return apply_per_series(df, date_col, fit_series, schema)
