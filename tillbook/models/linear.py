"""Linear models fitted by MLlib and returned as column expressions.

Scoring with an expression stays inside whole-stage code generation and needs no feature vectors.
Features must not be null. Training data is scanned more than once, so it should be materialized.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light regularisation keeps the fit stable with correlated features or separable classes.
_L2_PENALTY = 1e-4


def logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_probability(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression and return the predicted probability of the boolean ``label``.

    Falls back to the smoothed positive rate if fewer than two classes are present.
    """
    train_df = _prepare_training_data(df, features, label, weight)
    class_totals = dict(train_df.groupBy("label").sum("weight").collect())
    if len(class_totals) < 2:
        return F.lit(
            (class_totals.get(1.0, 0.0) + 1) / (sum(class_totals.values()) + 2)
        )
    model = LogisticRegression(regParam=_L2_PENALTY, weightCol="weight", tol=1e-4).fit(
        train_df
    )
    return sigmoid(_linear_predictor(model, features))


def fit_mean(df: DataFrame, features: Sequence[Column], target: Column) -> Column:
    """Fit a linear regression and return the predicted ``target``.

    Falls back to a constant if the target does not vary, or to 0 if the input is empty.
    """
    train_df = _prepare_training_data(df, features, target)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    return _linear_predictor(
        LinearRegression(regParam=_L2_PENALTY).fit(train_df), features
    )


def _prepare_training_data(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> DataFrame:
    return df.select(
        array_to_vector(F.array(*[col.cast("double") for col in features])).alias(
            "features"
        ),
        label.cast("double").alias("label"),
        (F.lit(1) if weight is None else weight).cast("double").alias("weight"),
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
