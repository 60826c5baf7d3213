"""Sentiment models trained with MLlib that can be used as the scorer in any job."""

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    element_at,
    get,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from tonewatch.functions.text import tokenize, truncate_text
from tonewatch.operators.relational import collect_if_small, with_computed
from tonewatch.scoring.lexicon import NEGATORS
from tonewatch.scoring.verdict import MODEL_WINDOW_CHARS
from tonewatch.sources import files
from tonewatch.workspace import cached

# Tokens are hashed into this many features, so the model's size does not grow with the corpus.
NUM_FEATURES = 1 << 16
MAX_LABELS = 100

_MODEL_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_predicted",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw",
}


class TrainedScorer:
    """A linear bag-of-words classifier. A token that follows a negator is a separate feature."""

    def __init__(self, pipeline: PipelineModel, labels: Sequence[str]):
        self.pipeline = pipeline
        self.labels = list(labels)

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        label: str,
        classifier: Estimator,
        num_features: int = NUM_FEATURES,
    ) -> "TrainedScorer":
        """Fit an MLlib classifier on ``text`` (truncated as at inference) to predict ``label``."""
        hashing_tf = HashingTF(
            inputCol="_words",
            outputCol="_features",
            numFeatures=num_features,
            binary=True,
        )
        labelled = examples.filter(isnotnull(label)).select(
            label, truncate_text("text", MODEL_WINDOW_CHARS).alias("text")
        )
        vectors = hashing_tf.transform(_with_words(labelled, "text")).select(
            label, "_features"
        )
        with cached(vectors):
            label_rows = collect_if_small(vectors.select(label).distinct(), MAX_LABELS)
            if not label_rows:
                raise ValueError(
                    f"Training needs texts with 1 to {MAX_LABELS} different labels"
                )
            labels = sorted(row[label] for row in label_rows)
            label_index = array_position(lit(labels), col(label)) - 1
            training_df = vectors.withColumn("_label", label_index.cast("double"))
            param_map = {
                classifier.getParam(name): value
                for name, value in _MODEL_COLUMNS.items()
            }
            model = classifier.fit(training_df, param_map)
        return cls(PipelineModel([hashing_tf, model]), labels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedScorer":
        labels = json.loads(files.read_text(spark, f"{path}/labels.json"))
        return cls(PipelineModel.load(f"{path}/pipeline"), labels)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.pipeline.save(f"{path}/pipeline")
        files.write_text(spark, f"{path}/labels.json", json.dumps(self.labels))

    def with_probabilities(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``probabilities``, an array in the order of ``labels``."""
        predicted = self.pipeline.transform(_with_words(df, text))
        probs = F.slice(vector_to_array(col("_probability")), 1, len(self.labels))
        return with_computed(predicted, probabilities=probs).select(
            *df.columns, "probabilities"
        )

    def predict(self, df: DataFrame, text: str) -> DataFrame:
        score = array_max("probabilities")
        label_position = array_position("probabilities", score).cast("int")
        prediction = struct(
            element_at(lit(self.labels), label_position).alias("label"),
            score.alias("score"),
            lit(None).cast("string").alias("error"),
        )
        return self.with_probabilities(df, text).select(
            *df.columns, prediction.alias("prediction")
        )


def _with_words(df: DataFrame, text: str) -> DataFrame:
    def mark_negation(token, idx):
        is_negated = get("_tokens", idx - 1).isin(*NEGATORS)
        return when(is_negated, concat(lit("not "), token)).otherwise(token)

    tokenized = with_computed(df, _tokens=tokenize(text))
    return tokenized.withColumn("_words", transform("_tokens", mark_negation))
