"""Star ratings predicted from the words of a review."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_word_weights(tokenized: DataFrame, vocabulary: list[str], penalty: float = 1.0) -> PipelineModel | None:
    """A linear model of the rating ``y`` from the words of ``tokenized(tokens, n_distinct, y)``.

    A word's value in a review is its number of occurrences over the review's distinct tokens.
    The weights make the squared errors plus ``penalty`` times the squared weights as small as can
    be; the intercept is free. The normal equations are summed over all reviews, so memory depends
    on the bounded ``vocabulary`` alone. Without reviews there is no model.
    """
    n, spread = tokenized.agg(F.count("*"), F.stddev_pop("y")).first()
    if not n or not vocabulary:
        return None
    words = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="occurrences")
    shares = Interaction(inputCols=["per_token", "occurrences"], outputCol="features")
    prepared = PipelineModel([words, shares])
    # The library divides the squared errors by the number of rows and the penalty by the spread of y.
    line = LinearRegression(labelCol="y", solver="normal", regParam=penalty * spread / n, standardization=False)
    return PipelineModel([prepared, line.fit(prepared.transform(_per_token(tokenized)))])


def _per_token(tokenized: DataFrame) -> DataFrame:
    return tokenized.withColumn("per_token", 1 / F.col("n_distinct"))


def predict_from_words(tokenized: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``tokenized`` with ``predicted``, neither rounded nor clipped; NULL without a model."""
    if model is None:
        return tokenized.withColumn("predicted", F.lit(None).cast("double"))
    scored = model.transform(_per_token(tokenized))
    return scored.select(*tokenized.columns, F.col("prediction").alias("predicted"))
