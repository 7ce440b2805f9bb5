"""Linear models that are trained in one aggregation, stored as a small table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.numbers import FLOAT_TOLERANCE

_INTERCEPT = "constante"
# The ridge penalty shrinks weights toward zero. Its strength is a pseudo-count per weight plus a fraction of the rows.
_PRIOR_ROWS_PER_WEIGHT = 4
_RIDGE_SHARE = 1e-3

# Floating-point sums depend on row order. Rounding keeps results reproducible across runs.
_WEIGHT_DECIMALS = 8
_PREDICTION_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear correction to a baseline prediction, with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self, baseline: Column) -> Column:
        """Return the baseline plus the predicted residual."""
        terms = [
            F.col(feature) * weight for feature, weight in sorted(self.weights.items())
        ]
        return F.round(sum(terms, baseline + self.intercept), _PREDICTION_DECIMALS)

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with ``termino`` and ``peso`` columns."""
        coefficients = {_INTERCEPT: self.intercept, **self.weights}
        coefficient_map = F.map_from_arrays(
            F.lit(list(coefficients)), F.lit(list(coefficients.values()))
        )
        return spark.range(1, numPartitions=1).select(
            F.explode(coefficient_map).alias("termino", "peso")
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> "LinearModel":
        """Load a model from the output of `to_rows`."""
        coefficients = dict(df.collect())
        return cls(coefficients.pop(_INTERCEPT), coefficients)


def fit_residual_model(
    df: DataFrame, features: Sequence[str], residual: Column
) -> LinearModel:
    """Fit a ridge regression of a baseline's ``residual`` on non-null features, using the normal equations.

    Regularization is stronger with fewer rows, so a model trained on little data stays close to the baseline.
    """
    terms = [F.lit(1.0), *map(F.col, features)]
    sum_exprs = (
        F.coalesce(F.sum(left * right), F.lit(0.0))
        for left in terms
        for right in (*terms, residual)
    )
    sums = np.array(df.agg(F.array(*sum_exprs)).first()[0]).reshape(len(terms), -1)
    gram = sums[:, :-1]
    moments = sums[:, -1]
    count = max(sums[0, 0], 1)
    penalty = (
        np.diag(gram) * (_RIDGE_SHARE + _PRIOR_ROWS_PER_WEIGHT * len(terms) / count)
        + FLOAT_TOLERANCE * count
    )
    intercept, *weights = (
        np.linalg.solve(gram + np.diag(penalty), moments)
        .round(_WEIGHT_DECIMALS)
        .tolist()
    )
    return LinearModel(intercept, dict(zip(features, weights)))


def compute_error_metrics(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Return the row count (``filas``), ``rmse`` and ``mae`` for each prediction column (``metodo``)."""
    metrics = [
        F.struct(
            F.lit(prediction_col).alias("metodo"),
            F.count("*").alias("filas"),
            F.sqrt(F.avg((F.col(prediction_col) - F.col(label_col)) ** 2)).alias(
                "rmse"
            ),
            F.avg(F.abs(F.col(prediction_col) - F.col(label_col))).alias("mae"),
        )
        for prediction_col in prediction_cols
    ]
    return df.agg(F.array(*metrics).alias("scores")).select(F.inline("scores"))
