"""Principal component analysis (PCA). Spark aggregates the small covariance matrix, and the driver decomposes it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, double_sql, is_finite, quoted
from pointshoal.operators.features import feature_covariance
from pointshoal.operators.relational import create_literal_df

_MODEL_SCHEMA = (
    "features array<string>, n_rows long, means array<double>, scales array<double>, "
    "components array<array<double>>, variances array<double>"
)


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model.

    ``components`` are unit vectors sorted by descending variance, signed so that the largest loading is positive.
    """

    features: list[str]
    n_rows: int
    means: list[float]
    scales: list[float]
    components: list[list[float]]
    variances: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], standardize: bool = False
    ) -> Projection:
        """Fit in a single pass on the rows whose features are all finite."""
        return cls.from_covariance(
            feature_covariance(df, features), features, standardize
        )

    @classmethod
    def from_covariance(
        cls,
        covariance_df: DataFrame,
        features: Sequence[str],
        standardize: bool = False,
    ) -> Projection:
        """Fit on the output of ``feature_covariance``, such as the table maintained by the covariance stream."""
        if len(features) < 2:
            raise ValueError("a projection to the plane needs at least two features")
        stats_by_pair = {
            (row.feature_a, row.feature_b): row
            for row in covariance_df.fillna(0.0).collect()
        }
        covariance = np.array(
            [[stats_by_pair[a, b].covariance for b in features] for a in features]
        )
        scales = np.ones(len(features))
        if standardize:
            std_devs = np.sqrt(np.diag(covariance))
            scales = np.divide(
                1.0, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0
            )
        variances, eigenvectors = np.linalg.eigh(covariance * np.outer(scales, scales))
        components = eigenvectors.T[::-1]
        largest_loadings = np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
        return cls(
            features=list(features),
            n_rows=stats_by_pair[features[0], features[0]].n_rows,
            means=[stats_by_pair[name, name].mean_a for name in features],
            scales=scales.tolist(),
            components=(components * np.sign(largest_loadings)).tolist(),
            variances=np.maximum(variances[::-1], 0.0).tolist(),
        )

    def _score_sql(self, component: Sequence[float]) -> str:
        return " + ".join(
            f"({quoted(name)} - {double_sql(mean)}) * {double_sql(scale * loading)}"
            for name, mean, scale, loading in zip(
                self.features, self.means, self.scales, component
            )
        )

    def project(self, df: DataFrame, residual: bool = False) -> DataFrame:
        """Keep rows with all-finite features, adding scores ``x, y`` and optionally the ``residual`` distance to the plane."""
        score_exprs = [self._score_sql(component) for component in self.components]
        new_cols = {name: F.expr(score) for name, score in zip(XY, score_exprs)}
        if residual:
            new_cols["residual"] = F.sqrt(
                F.expr(
                    " + ".join(
                        ["0D", *(f"power({score}, 2)" for score in score_exprs[2:])]
                    )
                )
            )
        return df.filter(is_finite(*self.features)).withColumns(new_cols)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return ``component, feature, loading, explained_variance, variance_share``; empty if total variance is 0."""
        total_variance = sum(self.variances)
        rows = [
            (component_number, feature, loading, variance, variance / total_variance)
            for component_number, (component, variance) in enumerate(
                zip(self.components, self.variances), start=1
            )
            for feature, loading in zip(self.features, component)
            if total_variance > 0
        ]
        schema = "component int, feature string, loading double, explained_variance double, variance_share double"
        return create_literal_df(spark, schema, rows)

    def save(self, spark: SparkSession, path: str) -> None:
        create_literal_df(spark, _MODEL_SCHEMA, [astuple(self)]).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())


def project_2d(
    df: DataFrame, features: Sequence[str], standardize: bool = False
) -> DataFrame:
    """Fit PCA on the rows with all-finite features and add their scores on the first two components as ``x, y``."""
    return Projection.fit(df, features, standardize).project(df)
