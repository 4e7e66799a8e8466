"""Prevent Spark from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns like ``withColumns``, using a generator so predicate pushdown cannot duplicate the expressions."""
    values_struct = struct(*(value.alias(name) for name, value in values.items()))
    return df.select(
        *(name for name in df.columns if name not in values),
        inline(array(values_struct))
    )
