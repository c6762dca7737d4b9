"""Tests for grid search: cross-validation folds, country and model selection, and test set leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from newsgauge.models.grids import BoostingGrid, ForestGrid
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.plans.events.features import FEATURES, goldstein_features
from newsgauge.plans.events.model_selection import (
    boosting_grid_search,
    forest_grid_search,
    tune_boosting,
    tune_forest,
)
from newsgauge.settings import SEED
from tests.support import assert_rows, group_by_country, get_test_data_dir, rows_of

SMALL_FOREST_GRID = ForestGrid((5, 10), (0, 2), (10, 30), (4,), ("all", "sqrt"))
SMALL_BOOSTING_GRID = BoostingGrid((3, 6), (2,), (10, 30), (60, 100), (80,), (0, 3))


@pytest.fixture(scope="module")
def features(spark, given):
    return checkpoint_frame(goldstein_features(spark, given))


def test_cross_validation_matches_manual_unshuffled_kfold(features):
    country, country_pdf = min(
        group_by_country(features, "event_date").items(),
        key=lambda item: (-len(item[1]), item[0]),
    )
    train_pdf = country_pdf[country_pdf.split == "train"]
    x = train_pdf[list(FEATURES)].to_numpy().round(9)
    y = train_pdf.goldstein_wa.to_numpy().round(9)
    errors_by_params = {}
    for val_idx in np.array_split(np.arange(len(y)), 5):
        for subgrid in SMALL_FOREST_GRID.parts():
            for params, y_pred in subgrid.predictions(
                np.delete(x, val_idx, 0), np.delete(y, val_idx), x[val_idx], SEED
            ):
                residuals = y_pred - y[val_idx]
                errors_by_params.setdefault(params, []).append(
                    [(residuals**2).mean(), abs(residuals).mean()]
                )
    search = tune_forest(features, SMALL_FOREST_GRID)
    expected = [
        (country, *params, *np.mean(fold_errors, axis=0).tolist())
        for params, fold_errors in errors_by_params.items()
    ]
    assert_rows(search.settings.drop("best_by_mse", "best_by_mae"), expected)
    best_params = rows_of(
        search.settings.where("best_by_mse OR best_by_mae").select(*ForestGrid._fields)
    )
    expected_best_models = [
        (*params, len(country_pdf) - len(train_pdf)) for params in best_params
    ]
    assert_rows(
        search.winners.select(*ForestGrid._fields, "rows"), expected_best_models
    )


def test_model_selection_is_independent_of_test_set(features):
    corrupted_df = features.withColumn(
        "goldstein_wa", expr("IF(split = 'test', 99, goldstein_wa)")
    ).repartition(3)
    baseline_search, corrupted_search = (
        tune_boosting(df, SMALL_BOOSTING_GRID) for df in (features, corrupted_df)
    )
    assert rows_of(baseline_search.settings) == rows_of(corrupted_search.settings)
    assert (
        baseline_search.winners.first()["mae"] < corrupted_search.winners.first()["mae"]
    )


def test_search_returns_empty_results_with_too_few_training_rows(features):
    search = tune_forest(
        features.where("country = 'QV' AND split = 'train'").limit(4),
        SMALL_FOREST_GRID,
        country="QV",
    )
    assert search.settings.count() == search.winners.count() == 0


def assert_report_matches_best_models(
    report_path: str, best_params_pdf: pd.DataFrame
) -> None:
    report_pdf = pd.read_parquet(report_path)
    assert (
        len(report_pdf)
        == len(report_pdf.merge(best_params_pdf))
        == len(best_params_pdf)
    )
    assert (
        np.allclose(report_pdf.rmse**2, report_pdf.mse)
        and (report_pdf.mae <= report_pdf.rmse).all()
        and (report_pdf.r2 <= 1).all()
    )


def test_full_forest_grid_search_selects_best_models(spark, given, tmp_path):
    results_pdf = (
        forest_grid_search(spark, given, report_path=f"{tmp_path}/report")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(results_pdf.drop_duplicates(list(ForestGrid._fields)))
        == len(results_pdf)
        == 1260
    )
    assert (results_pdf.cv_mae**2 <= results_pdf.cv_mse).all()
    assert list(results_pdf.cv_mse[results_pdf.best_by_mse]) == [
        results_pdf.cv_mse.min()
    ]
    assert list(results_pdf.cv_mae[results_pdf.best_by_mae]) == [
        results_pdf.cv_mae.min()
    ]
    assert_report_matches_best_models(
        f"{tmp_path}/report",
        results_pdf[results_pdf.best_by_mse | results_pdf.best_by_mae][
            list(ForestGrid._fields)
        ],
    )


def test_full_boosting_grid_search_selects_best_model(spark, tmp_path):
    results_pdf = (
        boosting_grid_search(
            spark, get_test_data_dir("sf0.001"), report_path=f"{tmp_path}/report"
        )
        .toArrow()
        .to_pandas()
    )
    assert (
        len(results_pdf.drop_duplicates(list(BoostingGrid._fields)))
        == len(results_pdf)
        == 1728
    )
    assert np.isfinite(results_pdf.cv_mae).all()
    assert list(results_pdf.cv_mae[results_pdf.best]) == [results_pdf.cv_mae.min()]
    assert_report_matches_best_models(
        f"{tmp_path}/report", results_pdf[results_pdf.best][list(BoostingGrid._fields)]
    )
