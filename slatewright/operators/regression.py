"""Linear regression that predicts actual FP from the `features` array."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit(training_df: DataFrame) -> LinearRegressionModel:
    """Fit least squares with an intercept, using the normal equations to avoid iterative passes."""
    vectors = training_df.select(
        array_to_vector("features").alias("features"), "actual"
    )
    return LinearRegression(labelCol="actual", solver="normal").fit(vectors)


def prediction_expr(model: LinearRegressionModel) -> Column:
    """Return the prediction as a column expression, rounded to millionths for lineup optimization.

    Weights are rounded to single precision to remove the floating-point noise caused by the order
    of distributed sums, so refitting on the same rows gives the same predictions.
    """
    intercept, *weights = np.float32([model.intercept, *model.coefficients]).tolist()
    terms = (f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights))
    return F.expr(f"rint(({intercept!r}D + {' + '.join(terms)}) * 1e6) / 1e6")
