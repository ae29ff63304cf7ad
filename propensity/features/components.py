"""PCA whitening for groups of correlated features.

Spark computes the covariance matrix in one pass. Its size depends only on the number of features,
so it is decomposed on the driver. The projection is a plain column expression.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from propensity.features.scaling import ScaleModel, Standardizer
from propensity.features.stage import Stage
from propensity.functions.literals import double, quoted
from propensity.operators.columns import with_sql_columns

# Eigenvalues below this fraction of the largest are rounding error and are treated as zero.
_EIGENVALUE_TOLERANCE = 1e-13


@dataclass(eq=False)
class ComponentModel(Model, Stage):
    """Replaces the features with component columns ``<name>@0``, ``<name>@1`` and so on.

    On the training data, the components are uncorrelated with zero mean and unit variance. A
    zero-variance component has no ``weights`` and is null.
    """

    name: str
    scale: ScaleModel
    means: list[float]
    weights: list[list[float] | None]

    @property
    def outputs(self) -> list[str]:
        return [f"{self.name}@{index}" for index in range(len(self.weights))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.scale.features
        centred_exprs = [
            f"({quoted(name)} - {double(mean)})"
            for name, mean in zip(features, self.means)
        ]
        component_exprs = {
            output_col: " + ".join(
                f"{double(w)} * {x}" for w, x in zip(weights or [None], centred_exprs)
            )
            for output_col, weights in zip(self.outputs, self.weights)
        }
        return with_sql_columns(
            _scale_and_fill_zeros(dataset, self.scale), component_exprs
        ).drop(*features)


@dataclass(eq=False)
class WhitenedPca(Estimator, Stage):
    """Fits ``components`` principal components, selecting the number automatically by default.

    With ``standardize``, the result is scale-invariant and missing values are imputed with the mean.
    Otherwise they are filled with 0. Each component's largest-magnitude loading is positive.
    """

    features: Sequence[str]
    name: str
    components: int | None = None
    standardize: bool = False

    def _fit(self, dataset: DataFrame) -> ComponentModel:
        features = list(self.features)
        if not features or not 1 <= (
            1 if self.components is None else self.components
        ) <= len(features):
            raise ValueError(
                f"Cannot make {self.components} components of {len(features)} features"
            )
        if self.standardize:
            scale_model = Standardizer(features).fit(dataset)
        else:
            scale_model = ScaleModel(
                features, dict.fromkeys(features, 0), dict.fromkeys(features, 1), {}
            )
        row_count, means, covariance = _compute_covariance(
            _scale_and_fill_zeros(dataset, scale_model), features
        )

        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        variances, directions = eigenvalues[::-1], eigenvectors.T[::-1]
        variances = np.where(
            variances > _EIGENVALUE_TOLERANCE * variances[0], variances, 0.0
        )
        num_components = self.components or select_num_components(variances, row_count)
        weights = [
            (
                (
                    direction * np.sign(max(direction, key=abs)) / math.sqrt(variance)
                ).tolist()
                if variance
                else None
            )
            for variance, direction in zip(variances[:num_components], directions)
        ]
        return ComponentModel(self.name, scale_model, means, weights)


def _scale_and_fill_zeros(df: DataFrame, scale_model: ScaleModel) -> DataFrame:
    fill_exprs = {name: f"nvl({quoted(name)}, 0D)" for name in scale_model.features}
    return with_sql_columns(scale_model.transform(df), fill_exprs)


def _compute_covariance(
    df: DataFrame, features: list[str]
) -> tuple[int, list[float], np.ndarray]:
    columns = [quoted(name) for name in features]
    pairs = itertools.combinations_with_replacement(columns, 2)
    row_count, means, upper_triangle = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'nvl(avg({column}), 0D)' for column in columns)}) AS means",
        f"array({', '.join(f'nvl(covar_samp({a}, {b}), 0D)' for a, b in pairs)}) AS upper",
    ).first()
    matrix = np.zeros((len(features), len(features)))
    matrix[np.triu_indices(len(features))] = upper_triangle
    if not np.isfinite(matrix).all():
        raise OverflowError(
            "The features are too large for their covariance to fit in a double"
        )
    return row_count, means, matrix + np.triu(matrix, 1).T


def select_num_components(variances: np.ndarray, row_count: int) -> int:
    """Return the number of components that maximizes model evidence, given descending eigenvalues.

    Ties resolve to the fewest components. Components with a zero eigenvalue are never selected.
    """
    rank = int(np.count_nonzero(variances))
    candidates = range(1, min(rank, len(variances) - 1) + 1)
    return max(
        candidates, key=lambda k: _log_evidence(variances, row_count, k), default=rank
    )


def _log_evidence(variances: np.ndarray, row_count: int, num_components: int) -> float:
    """Compute the log of equation 30 in Minka (2000), 'Automatic choice of dimensionality for PCA'."""
    num_features = len(variances)
    floor = np.finfo(float).eps * variances[0]
    noise_variance = max(variances[num_components:].mean(), floor)
    fitted_variances = np.append(
        variances[:num_components],
        np.full(num_features - num_components, noise_variance),
    )

    half_dims = (num_features - np.arange(num_components)) / 2
    log_prior = sum(
        math.lgamma(half_dim) - half_dim * math.log(math.pi) - math.log(2)
        for half_dim in half_dims
    )
    log_likelihood = -row_count / 2 * np.log(fitted_variances).sum()
    i, j = np.triu_indices(num_components, 1, num_features)
    gaps = np.maximum(variances[i] - variances[j], floor)
    inverse_gaps = (
        np.maximum(fitted_variances[i] - fitted_variances[j], floor)
        / fitted_variances[i]
        / fitted_variances[j]
    )
    log_det_hessian = np.log(row_count * gaps * inverse_gaps).sum()
    log_volume = (len(gaps) + num_components) / 2 * math.log(
        2 * math.pi
    ) - num_components / 2 * math.log(row_count)
    return float(log_prior + log_likelihood + log_volume - log_det_hessian / 2)
