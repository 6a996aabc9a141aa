"""A sentiment classifier trained on human labels, as a successor to the keyword rule."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.functions.sentiment import SENTIMENTS
from newsweir.functions.text import text_words
from newsweir.functions.vectors import largest_position
from newsweir.storage import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 1 << 15

_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(SENTIMENTS)}}


@dataclass(frozen=True)
class SentimentClassifier:
    """Multinomial logistic regression on binary bag-of-words features."""

    model: LogisticRegressionModel

    @classmethod
    def fit(cls, labeled_texts: DataFrame) -> Self | None:
        """Train on rows with ``text`` and a valid ``sentiment``. Return None if there are none."""
        sentiment = F.col("sentiment")
        valid_df = labeled_texts.filter(
            F.col("text").isNotNull() & sentiment.isin(*SENTIMENTS)
        )
        label = (F.array_position(F.lit(list(SENTIMENTS)), sentiment) - 1).cast(
            "double"
        )
        train_df = materialize(
            _with_features(valid_df).select(
                "features", label.alias("label", metadata=_LABEL_METADATA)
            )
        )
        if train_df.isEmpty():
            return None
        # Few words carry sentiment, so use L1 regularization to zero out the other coefficients.
        estimator = LogisticRegression(
            family="multinomial", regParam=0.02, elasticNetParam=1.0, maxIter=20
        )
        return cls(estimator.fit(train_df))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved classifier."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to a directory that does not exist yet."""
        self.model.save(path)

    def label(self, texts: DataFrame) -> DataFrame:
        """Add the most likely sentiment as ``predicted`` and its probability as ``confidence``."""
        predictions = self.model.transform(_with_features(texts))
        probabilities = vector_to_array("probability")
        return predictions.select(
            *texts.columns,
            F.get(F.lit(list(SENTIMENTS)), largest_position(probabilities)).alias(
                "predicted"
            ),
            F.array_max(probabilities).alias("confidence"),
        )


def _with_features(texts: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hasher.transform(texts.withColumn("words", text_words(F.col("text"))))
