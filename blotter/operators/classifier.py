"""A binary classifier over text tokens, built on MLlib's logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, greatest, least, lit

from blotter.workspace import checkpoint

_HASH_BUCKETS = 1 << 16
_MAX_ITERATIONS = 25
_MIN_PROBABILITY = 1e-6


def value_token(name: str) -> Column:
    """Encode a column's value as a single ``name=value`` token. Null gets its own token."""
    return concat_ws("=", lit(name), col(name).cast("string"))


@dataclass(frozen=True)
class TokenClassifier:
    """A classifier that uses feature hashing, so the model has a fixed size and accepts unseen tokens."""

    tokens: Column
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        input_cols: Sequence[str],
        tokens: Column,
        label_col: str,
        shrinkage: float,
    ) -> TokenClassifier:
        """Fit a model that predicts the boolean ``label_col`` from ``tokens``, a string array built from ``input_cols``.

        Duplicate examples are aggregated into one weighted row, so iterations do not scan the whole table.
        ``shrinkage`` is the L2 penalty on the summed loss: it regularizes rare tokens and matters less as data grows.
        """
        counts = train_df.groupBy(
            *input_cols, col(label_col).cast("double").alias("_label")
        ).count()
        # One empty example per class keeps the fit well defined when a class is missing or the input is empty.
        placeholders = train_df.sparkSession.range(0, 2, numPartitions=1).select(
            array().cast("array<string>"), col("id").cast("double"), lit(1)
        )
        weighted_df = checkpoint(
            counts.select(tokens.alias("_tokens"), "_label", "count").union(
                placeholders
            )
        )
        estimator = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="count",
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
            regParam=shrinkage / weighted_df.agg(F.sum("count")).first()[0],
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return cls(tokens, estimator.fit(_hash_tokens(weighted_df)))

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the positive-class probability as column ``name``, clipped to lie strictly between 0 and 1."""
        scored_df = self.model.transform(
            _hash_tokens(df.withColumn("_tokens", self.tokens))
        )
        probability = vector_to_array(col("_probabilities"))[1]
        clipped = least(
            greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
        )
        return scored_df.select(*df.columns, clipped.alias(name))


def _hash_tokens(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="_tokens",
        outputCol="_features",
        numFeatures=_HASH_BUCKETS,
        binary=True,
    ).transform(df)
