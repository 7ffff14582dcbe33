"""Logistic regression on a table of named features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit

REGULARIZATION = 0.002
MAX_ITERATIONS = 50
TOLERANCE = 1e-5


def fit_logits(
    examples: DataFrame, features: Sequence[str], label: Column, family: str
) -> list[Column]:
    """Fit labels 0, 1, ... and return the model as plain expressions over the feature columns.

    The ``binomial`` family gives the log-odds of label 1, and ``multinomial`` one score per label. At least two
    labels must occur. Expressions score inside generated code, which the model's own ``transform`` would not.
    """
    vector = array_to_vector(array(*features))
    regression = LogisticRegression(
        family=family, regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = regression.fit(
        examples.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    return [
        sum(
            (float(weight) * col(name) for weight, name in zip(weights, features)),
            lit(float(intercept)),
        )
        for weights, intercept in zip(
            model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
    ]


def ramp(value: Column, start: float, end: float) -> Column:
    """Rise from 0 at ``start`` to 1 at ``end`` and stay flat outside; 0 for null.

    A few ramps let a linear model follow a curve, and no outlier can pull it far.
    """
    return least(greatest((value - start) / (end - start), lit(0.0)), lit(1.0))
