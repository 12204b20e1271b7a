"""Classifier chain: one logistic model per category, using earlier probabilities as features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from coppice.llm.adam import Adam

N_STEPS = 300
SPARSE_PENALTY = 0.7
DENSE_PENALTY = 0.01


class Features(NamedTuple):
    """Features for a batch of rows: a sparse matrix in COO format and a narrow dense matrix."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    def entries(self, mask: np.ndarray) -> "Features":
        return Features(
            self.rows[mask], self.columns[mask], self.values[mask], self.dense
        )

    def plus(self, column: np.ndarray) -> "Features":
        return self._replace(dense=np.column_stack([self.dense, column]))


class ChainClassifier(NamedTuple):
    """One category's model. The last dense weights apply to earlier categories' probabilities."""

    sparse: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        sparse_terms = self.sparse[features.columns] * features.values
        margins = (
            np.bincount(features.rows, sparse_terms, len(features.dense)) + self.bias
        )
        return (1 + np.tanh((margins + features.dense @ self.dense) / 2)) / 2


def fit_chain(
    features: Features, labels: np.ndarray, feature_masks: np.ndarray, folds: np.ndarray
) -> list[ChainClassifier]:
    """Fit the models in order on `labels[category, row]`, which is 0, 1 or NaN for unknown.

    `feature_masks[category, column]` selects the sparse features that each model may use. Later
    models are trained on out-of-fold probabilities to avoid label leakage, so their weights
    reflect how reliable those probabilities are on unseen rows.
    """
    models = []
    for targets, mask in zip(labels, feature_masks):
        masked_features = features.entries(mask[features.columns])
        models.append(fit_logistic_regression(masked_features, targets, len(mask)))
        if len(models) < len(labels):
            features = features.plus(
                predict_out_of_fold(masked_features, targets, len(mask), folds)
            )
    return models


def predict_chain(models: Sequence[ChainClassifier], features: Features) -> np.ndarray:
    """Return predicted probabilities, indexed by `[row, category]`."""
    for model in models:
        features = features.plus(model.probabilities(features))
    return features.dense[:, -len(models) :]


def predict_out_of_fold(
    features: Features, labels: np.ndarray, n_columns: int, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model trained without the labels of its fold."""
    predictions = np.zeros(len(labels))
    for fold in np.unique(folds):
        model = fit_logistic_regression(
            features, np.where(folds == fold, np.nan, labels), n_columns
        )
        predictions[folds == fold] = model.probabilities(features)[folds == fold]
    return predictions


def fit_logistic_regression(
    features: Features, labels: np.ndarray, n_columns: int
) -> ChainClassifier:
    """Fit a logistic regression model. With no positive labels, it always predicts 0.

    Sparse weights are non-negative, so benign filler text cannot cancel out positive evidence.
    An L1 penalty keeps most of them at zero, so noise does not accumulate in long texts.
    """
    model = ChainClassifier(
        np.zeros(n_columns), np.zeros(features.dense.shape[1]), np.array([-np.inf])
    )
    if not (labels == 1).any():
        return model
    model.bias[:] = np.log((labels == 1).sum() / ((labels == 0).sum() + 0.5))
    optimizer = Adam(model, N_STEPS, rate=0.5)
    for _ in range(N_STEPS):
        errors = np.nan_to_num(model.probabilities(features) - labels)
        sparse_grad = np.bincount(
            features.columns, errors[features.rows] * features.values, n_columns
        )
        dense_grad = errors @ features.dense + DENSE_PENALTY * model.dense
        optimizer.step([sparse_grad + SPARSE_PENALTY, dense_grad, errors.sum()])
        np.maximum(model.sparse, 0, out=model.sparse)
    return model
