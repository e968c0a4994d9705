"""Tests that sketches stay within their error bounds and that model fits converge to the optimum."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fleetwear.learning.baseline import fit_odds_ratios
from fleetwear.learning.queries import logistic_failure_baseline
from fleetwear.reliability.lifetimes import fit_weibull
from fleetwear.reliability.queries import component_lifetimes, component_weibull_fit
from fleetwear.schemas import DATASET, LABELS, NUMERIC_PREDICTORS
from tests.samples import make_separable_dataset


@pytest.fixture(params=["data_dir", "unruly_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def log_likelihood(
    days: np.ndarray, failed: np.ndarray, shape: float, scale: float
) -> float:
    log_hazard = np.log(shape / scale) + (shape - 1) * np.log(days / scale)
    return log_hazard[failed].sum() - ((days / scale) ** shape).sum()


def assert_maximizes_likelihood(lifetimes: pd.DataFrame, fit) -> None:
    days = lifetimes.life_days.to_numpy()
    failed = (lifetimes.outcome == "failed").to_numpy()
    assert (fit.failed_lives, fit.censored_lives) == (failed.sum(), (~failed).sum())
    fitted_log_likelihood = log_likelihood(
        days, failed, fit.weibull_shape, fit.weibull_scale
    )
    for shape_factor, scale_factor in [
        (1.00001, 1),
        (0.99999, 1),
        (1, 1.00001),
        (1, 0.99999),
    ]:
        assert (
            log_likelihood(
                days,
                failed,
                fit.weibull_shape * shape_factor,
                fit.weibull_scale * scale_factor,
            )
            < fitted_log_likelihood
        )


def test_weibull_fit_maximizes_likelihood(spark, folder):
    lifetimes = component_lifetimes(spark, folder).toPandas().dropna()
    for fit in component_weibull_fit(spark, folder).collect():
        assert_maximizes_likelihood(lifetimes[lifetimes.comp == fit.comp], fit)


def test_weibull_fit_handles_extreme_lifetimes_and_insufficient_data(table):
    rows = [("comp1", "failed", days) for days in (300.0, 300.5, 301.0)]
    rows += [
        ("comp2", "failed", 1e-5),
        ("comp2", "failed", 2.0),
        ("comp2", "replaced", 9000.0),
    ]
    rows += [
        ("comp3", "failed", 5.0),
        ("comp3", "failed", 5.0),
        ("comp3", "replaced", 7.0),
        ("comp3", "open", None),
    ]
    lifetimes_df = table(rows, "comp string, outcome string, life_days double")
    high_shape_fit, low_shape_fit, *unfitted = fit_weibull(lifetimes_df).collect()
    for fit in (high_shape_fit, low_shape_fit):
        assert_maximizes_likelihood(
            lifetimes_df.where(lifetimes_df.comp == fit.comp).toPandas(), fit
        )
    assert list(map(tuple, unfitted)) == [
        ("comp3", 2, 1, None, None),
        ("comp4", 0, 0, None, None),
    ]


def test_logistic_baseline_matches_newton_method(spark, folder):
    train_pdf = pd.read_parquet(f"{folder}/training_set.parquet")
    train_pdf = train_pdf[
        (train_pdf.datetime < "2015-09-06 01:00") & train_pdf.failure.isin(LABELS)
    ]
    predictors = train_pdf[NUMERIC_PREDICTORS].astype(float)
    x = (
        ((predictors - predictors.mean()) / predictors.std())
        .fillna(0)
        .assign(intercept=1.0)
    )
    y = (train_pdf.failure != "none").to_numpy()
    weights = np.zeros(27)
    ridge = np.diag([0.01] * 26 + [0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x.to_numpy() @ weights))
        hessian = x.T.to_numpy() * (p * (1 - p)) @ x.to_numpy() / len(y) + ridge
        weights -= np.linalg.solve(
            hessian, x.T.to_numpy() @ (p - y) / len(y) + ridge @ weights
        )
    assert dict(logistic_failure_baseline(spark, folder).collect()) == approx(
        dict(zip(x, np.exp(weights))), rel=1e-6
    )


def test_logistic_baseline_returns_nulls_for_single_class(table):
    no_failures_df = table(make_separable_dataset(30), DATASET).where(
        "failure = 'none'"
    )
    assert dict(fit_odds_ratios(no_failures_df, ["age"]).collect()) == {
        "age": None,
        "intercept": None,
    }
