"""NumPy reference implementations of the linear models and their metrics, computed on collected rows."""

from __future__ import annotations

import numpy as np

from granary.models.features import RISK_FEATURES, YIELD_FEATURES


def table(df):
    return df.toPandas().set_index(["area_code", "year"], drop=False).sort_index()


def standardised(pdf, train_pdf, features):
    """Return a design matrix with a leading intercept column, imputed and standardised using training statistics."""
    medians = train_pdf[list(features)].astype(float).median().fillna(0)
    x, x_train = (
        frame[list(features)].astype(float).fillna(medians).to_numpy()
        for frame in (pdf, train_pdf)
    )
    return np.c_[
        np.ones(len(x)),
        (x - x_train.mean(axis=0))
        / np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1),
    ]


def make_penalty_matrix(features):
    return np.diag([0.0] + [1.0] * len(features))


def reference_ridge_predictions(examples_pdf, scoring_pdf):
    train_pdf = examples_pdf[examples_pdf.split == "train"]
    x = standardised(train_pdf, train_pdf, YIELD_FEATURES)
    return standardised(scoring_pdf, train_pdf, YIELD_FEATURES) @ np.linalg.solve(
        x.T @ x + make_penalty_matrix(YIELD_FEATURES), x.T @ train_pdf.target
    )


def reference_logistic_predictions(examples_pdf, scoring_pdf):
    train_pdf = examples_pdf[examples_pdf.split == "train"]
    x = standardised(train_pdf, train_pdf, RISK_FEATURES)
    y = train_pdf.label.to_numpy()
    weights = 0.5 * len(y) / (2 * np.bincount(y)[y])
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (x.T * (weights * p * (1 - p))) @ x + make_penalty_matrix(
            RISK_FEATURES
        )
        coefficients -= np.linalg.solve(
            hessian,
            x.T @ (weights * (p - y))
            + make_penalty_matrix(RISK_FEATURES) @ coefficients,
        )
    return 1 / (
        1 + np.exp(-standardised(scoring_pdf, train_pdf, RISK_FEATURES) @ coefficients)
    )


def reference_auc(scored_pdf):
    positive_scores, negative_scores = (
        scored_pdf.prediction[scored_pdf.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
