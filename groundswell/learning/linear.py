"""Linear models that are applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_linear(
    estimator: Estimator, examples: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit the estimator to ``label`` and return the intercept plus the weighted sum of the feature columns."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            examples
        )
    )
    terms = (
        f"{name} * {float(weight)!r}D"
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return expr(" + ".join(terms)) + model.intercept
