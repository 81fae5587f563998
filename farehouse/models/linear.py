"""Linear and logistic regression models, fitted with MLlib and evaluated as column expressions."""

import math
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.sources.scratch import cached

Features = dict[str, Column]


@dataclass(frozen=True)
class LinearModel:
    """A fitted model's intercept and its weights, keyed by feature name."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def value(self, features: Features) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        return sum(
            (weight * features[name] for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self, features: Features) -> Column:
        """Convert :meth:`value` from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value(features)))


def fit_linear(
    df: DataFrame, features: Features, label: Column, reg_param: float = 1e-3
) -> LinearModel:
    """Fit a ridge regression using the normal equations. If the input is empty, the model predicts zero."""
    with cached(_to_training_examples(df, features, label, F.lit(1))) as examples:
        low, high = examples.agg(F.min("label"), F.max("label")).first()
        return (
            LinearModel(low or 0.0)
            if low == high
            else _fit(examples, features, "gaussian", reg_param)
        )


def fit_logistic(
    df: DataFrame,
    features: Features,
    label: Column,
    reg_param: float = 1e-3,
    times: str | None = None,
) -> LinearModel:
    """Fit an L2-regularised logistic regression. ``times`` names an optional frequency weight column.

    Unless both classes are present, the model predicts the smoothed base rate.
    """
    with cached(
        _to_training_examples(df, features, label, F.col(times) if times else F.lit(1))
    ) as examples:
        class_counts = dict(examples.groupBy("label").sum("weight").collect())
        if len(class_counts) < 2:
            return LinearModel(
                math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
            )
        return _fit(examples, features, "binomial", reg_param)


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, replacing null with zero."""
    return F.greatest(
        F.least(F.coalesce(value, F.lit(0.0)), F.lit(limit)), F.lit(-limit)
    )


def _to_training_examples(
    df: DataFrame, features: Features, label: Column, weight: Column
) -> DataFrame:
    vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features.values()))
    )
    return df.select(vector, label.cast("double"), weight.cast("double")).toDF(
        "features", "label", "weight"
    )


def _fit(
    examples: DataFrame, features: Features, family: str, reg_param: float
) -> LinearModel:
    # With few features, Newton's method needs far fewer passes over the data than gradient descent.
    model = GeneralizedLinearRegression(
        family=family, regParam=reg_param, weightCol="weight", tol=1e-2
    ).fit(examples)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
