"""Logistic regression fitted with MLlib and applied as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

L2_PENALTY = 1e-3
# Coefficients are rounded because further digits depend on partition summation order.
_DECIMALS = 5


def fit_probability(
    training: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model and return the probability of boolean ``label_col`` as a column expression.

    Falls back to the smoothed positive rate unless the training data contains both classes.
    """
    num_rows, num_positives = training.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    examples = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training)
    # With so few features, Newton's method needs about five passes; gradient descent needs fifty.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=L2_PENALTY, tol=1e-3
    ).fit(examples.selectExpr("features", f"double({label_col}) AS label"))
    log_odds = F.lit(round(model.intercept, _DECIMALS))
    for name, weight in zip(feature_cols, model.coefficients.toArray().tolist()):
        log_odds += F.col(name) * round(weight, _DECIMALS)
    return 1 / (1 + F.exp(-log_odds))
