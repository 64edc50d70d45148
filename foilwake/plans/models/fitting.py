"""Fit small models on large datasets.

The models have few features, so rows are first binned on a fine grid and counted in a single pass.
MLlib then iterates over a weighted table whose size is independent of the input size. A fitted
model is a plain column expression, so it can score both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, exp, lit, rint

from foilwake.functions.columns import ColumnOrName, as_column
from foilwake.session import materialize


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of features plus an intercept."""

    weights: Sequence[float]
    intercept: float = 0.0

    def of(self, features: Sequence[ColumnOrName]) -> Column:
        """Return the linear score for each row."""
        terms = (
            as_column(feature) * weight
            for feature, weight in zip(features, self.weights)
        )
        return sum(terms, lit(self.intercept))

    def probability(self, features: Sequence[ColumnOrName]) -> Column:
        """Convert the linear score from log-odds to a probability."""
        return 1 / (1 + exp(-self.of(features)))


def aggregate_to_grid(
    df: DataFrame,
    bin_widths: Mapping[str, float],
    *group_keys: str,
    **aggregates: Column,
) -> DataFrame:
    """Round values to the nearest multiple of their bin width and count the rows per bin as ``weight``."""
    bin_columns = [
        (rint(col(name) / width) * width).alias(name)
        for name, width in bin_widths.items()
    ]
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    binned_df = df.groupBy(*bin_columns, *group_keys).agg(
        count("*").alias("weight"), *agg_exprs
    )
    return materialize(binned_df.sortWithinPartitions(*bin_widths, *group_keys))


def fit_logistic(
    binned_df: DataFrame,
    features: Sequence[ColumnOrName],
    ridge: float,
    intercept: bool = True,
) -> LinearModel:
    """Fit a weighted logistic regression on ``label``. Empty input gives a model that always predicts 0.5."""
    if binned_df.isEmpty():
        return LinearModel(())
    estimator = LogisticRegression(
        weightCol="weight", regParam=ridge, fitIntercept=intercept, tol=1e-4
    )
    model = estimator.fit(_assemble_features(binned_df, features))
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


def fit_linear(
    binned_df: DataFrame, features: Sequence[ColumnOrName], ridge: float
) -> LinearModel:
    """Fit a weighted least-squares regression on ``label`` in one pass. The input must not be empty."""
    model = LinearRegression(weightCol="weight", regParam=ridge, solver="normal").fit(
        _assemble_features(binned_df, features)
    )
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


def fit_kmeans_centroids(
    binned_df: DataFrame, features: Sequence[str], num_clusters: int
) -> list[list[float]]:
    """Return ``num_clusters`` k-means centroids, or the bins themselves if there are at most that many."""
    first_rows = binned_df.select(*features).take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return [list(row) for row in first_rows]
    # MLlib fails if initialization finds too few candidates, so run one init step per centroid.
    estimator = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        weightCol="weight",
        tol=0.01,
        maxIter=100,
        seed=1,
    )
    return [
        centroid.tolist()
        for centroid in estimator.fit(
            _assemble_features(binned_df, features)
        ).clusterCenters()
    ]


def _assemble_features(df: DataFrame, features: Sequence[ColumnOrName]) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*features)))
