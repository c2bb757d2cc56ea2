"""Linear models that are fitted by Spark ML and applied as plain column expressions."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    zeroifnull,
)

from measurelake.storage.workspace import checkpoint_reliably

# A small ridge penalty keeps coefficients bounded when features are collinear or separable.
_REG_PARAM = 1e-4


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, treating null as 0."""
    return greatest(least(zeroifnull(value), lit(limit)), lit(-limit))


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a no-intercept linear model and return its prediction, or 0 if ``target`` is empty or constant."""
    training_df = _build_training_set(df, features, target)
    if not training_df.agg(F.min("label") < F.max("label")).first()[0]:
        return lit(0.0)
    model = LinearRegression(
        solver="normal", fitIntercept=False, regParam=_REG_PARAM
    ).fit(training_df)
    return _linear_predictor(features, model)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true.

    Falls back to the Laplace-smoothed positive rate if either class has no training examples.
    """
    training_df = _build_training_set(df, features, label)
    total_count, positive_count = training_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-3).fit(
        training_df
    )
    return 1 / (1 + F.pow(math.e, -_linear_predictor(features, model)))


def _build_training_set(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return checkpoint_reliably(
        df.select(vector.alias("features"), label.cast("double").alias("label"))
    )


def _linear_predictor(features: Sequence[Column], model) -> Column:
    terms = (
        f.cast("double") * float(w)
        for f, w in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
