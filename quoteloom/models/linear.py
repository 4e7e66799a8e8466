"""Fit Spark ML linear models and apply them as column expressions."""

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def fit_linear(
    estimator: Estimator, training_df: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit ``estimator`` and return ``intercept + weights * features`` as a Column, so scoring runs in generated code."""
    feature_cols = {
        f"feature_{index}": feature for index, feature in enumerate(features)
    }
    examples = training_df.withColumns({**feature_cols, "label": label})
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            examples
        )
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, lit(model.intercept))
