"""Load the scorers and lookup tables used by plans from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.scoring.lexicon import LexiconScorer
from tonewatch.scoring.model import ModelScorer
from tonewatch.scoring.transformer import onnx_scorer
from tonewatch.scoring.word_vectors import word_vector_scorer
from tonewatch.sources.tables import read_table


def lexicon(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer(read_table(spark, data_dir, "tone_lexicon"))


def classifier(spark: SparkSession, data_dir: str) -> ModelScorer:
    return word_vector_scorer(read_table(spark, data_dir, "classifier_weights"))


def load_transformer_scorer(spark: SparkSession, data_dir: str) -> ModelScorer:
    return onnx_scorer(read_table(spark, data_dir, "transformer_files"))


def read_default_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_topics").filter("is_default")
