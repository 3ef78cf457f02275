"""Logistic regression on a small set of numeric features."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 100


def with_predicted_probability(
    df: DataFrame,
    output_col: str,
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit a model of the boolean ``label_col`` and add its predicted probability to ``df``.

    Iteratively reweighted least squares needs only a few passes over ``training_df``, which should
    be materialized. If either class is missing from it, every row gets the smoothed base rate.
    """
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return df.withColumn(output_col, F.lit((positive_count + 1) / (row_count + 2)))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=0.1 / row_count**0.5,
        tol=1e-3,
        maxIter=_MAX_ITERATIONS,
        predictionCol=output_col,
    )
    model = estimator.fit(
        assembler.transform(training_df).withColumn(
            "label", F.col(label_col).cast("int")
        )
    )
    if model.summary.numIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The model of {label_col} has not converged in {_MAX_ITERATIONS} passes"
        )
    return model.transform(assembler.transform(df)).drop("features")
