"""Tests for sentiment classification rules and scorers."""

import math
import uuid

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.support import make_df, physical_plan, rows
from tonewatch import schemas
from tonewatch.scoring.lexicon import LexiconScorer
from tonewatch.scoring.model import ModelScorer
from tonewatch.scoring.verdict import classify_text, score_sentiment
from tonewatch.scoring.word_vectors import word_vector_scorer

LEXICON_CASES = [
    ("I LOVE it, great work", "positive", 7 / 9),
    ("Bad release.", "negative", 2 / 3),
    ("It is fine.", "neutral", 0.6),
    ("Release notes follow.", "neutral", 0.5),
    ("Not good at all.", "negative", 2 / 3),
    ("Never bad, always great.", "positive", 0.75),
    ("not so good, good's goodness", "positive", 2 / 3),
    ("not not bad", "positive", 2 / 3),
    (None, "neutral", 0.0),
    ("\t\u00a0\x1c", "neutral", 0.0),
    (" " * 512 + "love", "neutral", 0.5),
    ("😊" * 508 + "goodness", "positive", 2 / 3),
]


def texts(spark, *values):
    records = [{"place": i, "text": value} for i, value in enumerate(values)]
    return make_df(spark, "place int, text string", *records)


def collect_predictions(df, scorer, **options):
    scored_df = score_sentiment(df, scorer, **options)
    return [row[1:] for row in rows(scored_df, "place", "sentiment", "confidence")]


def make_echo_scorer():
    """Return a stub scorer whose model parses "<label> <score>" and raises on malformed text."""

    def predict(batch):
        return [(value.split()[0], float(value.split()[1])) for value in batch]

    return ModelScorer(lambda: predict)


@pytest.mark.parametrize("more_terms", [0, 50_000])
def test_lexicon_predictions(spark, lexicon_table, more_terms):
    unused_terms_df = spark.range(more_terms).selectExpr("concat('term', id)", "1")
    scorer = LexiconScorer(lexicon_table.union(unused_terms_df))
    df = texts(spark, *[text for text, *_ in LEXICON_CASES])
    assert collect_predictions(df, scorer) == [case[1:] for case in LEXICON_CASES]


def test_lexicon_terms_need_no_escaping(spark):
    terms = [("can't", -2), ("été", 3), ("\\'${x}", 1)]
    scorer = LexiconScorer(spark.createDataFrame(terms, schemas.LEXICON))
    assert [
        label for label, _ in collect_predictions(texts(spark, "Can't", "ÉTÉ"), scorer)
    ] == ["negative", "positive"]


def test_empty_lexicon_predicts_neutral(spark):
    scorer = LexiconScorer(make_df(spark, schemas.LEXICON))
    assert collect_predictions(texts(spark, "love"), scorer) == [("neutral", 0.5)]


def test_max_chars_none_disables_truncation(spark, lexicon):
    df = texts(spark, "x " * 5000 + "awful")
    assert collect_predictions(df, lexicon, max_chars=None) == [("negative", 5 / 7)]


def test_label_is_accepted_only_above_confidence_threshold(spark):
    df = texts(
        spark, "POSITIVE 0.99", "Negative 0.6000001", "POSITIVE 0.6", "LABEL_1 0.99"
    )
    assert collect_predictions(df, make_echo_scorer()) == [
        ("positive", 0.99),
        ("negative", 0.6000001),
        ("neutral", 0.6),
        ("neutral", 0.99),
    ]
    assert collect_predictions(df, make_echo_scorer(), threshold=0.7)[1] == (
        "neutral",
        0.6000001,
    )


def test_nan_score_is_classified_as_neutral(spark):
    [(sentiment, confidence)] = collect_predictions(
        texts(spark, "POSITIVE nan"), make_echo_scorer()
    )
    assert sentiment == "neutral" and math.isnan(confidence)


def test_scoring_errors_are_isolated_per_row(spark):
    values = [f"POSITIVE 0.9 {n}" if n % 7 else f"unreadable-{n}" for n in range(50)]
    df = texts(spark, *values, None, " ").coalesce(1)
    expected = [("positive", 0.9) if n % 7 else ("error", 0.0) for n in range(50)]
    assert collect_predictions(df, make_echo_scorer()) == [
        *expected,
        ("neutral", 0.0),
        ("neutral", 0.0),
    ]


def test_model_load_error_fails_job(spark):
    def load_model():
        raise FileNotFoundError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        collect_predictions(texts(spark, "anything"), ModelScorer(load_model))


def test_model_is_loaded_once_per_worker_not_per_task(spark):
    def load_model():
        instance_id = uuid.uuid4().hex
        return lambda batch: [(instance_id, 1.0)] * len(batch)

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    df = spark.range(num_tasks, numPartitions=num_tasks).select(
        col("id").cast("string").alias("text")
    )
    instances_df = (
        classify_text(df, ModelScorer(load_model)).select("prediction.label").distinct()
    )
    assert instances_df.count() <= num_tasks // 2


def test_filtering_on_sentiment_does_not_score_twice(spark, lexicon):
    df = spark.range(10).select(col("id").cast("string").alias("text"))
    model_plan = physical_plan(
        score_sentiment(df, make_echo_scorer()).filter("sentiment = 'positive'")
    )
    lexicon_plan = physical_plan(
        score_sentiment(df, lexicon).filter("sentiment = 'positive'")
    )
    assert model_plan.count(") ArrowEvalPython") == 1
    assert lexicon_plan.count("regexp_extract_all") == 1
    assert "Python" not in lexicon_plan and "Exchange" not in lexicon_plan


def test_word_vector_model(spark):
    weights_df = make_df(
        spark,
        schemas.MODEL_WEIGHTS,
        {"name": "up", "layer": "token", "weights": [0.5, 0.0]},
        {"name": "down", "layer": "token", "weights": [-0.5, 0.25]},
        {"name": "POSITIVE", "layer": "class", "weights": [1.0, 0.0]},
        {"name": "NEGATIVE", "layer": "class", "weights": [-1.0, 0.0]},
        bias=0.0,
    )
    df = texts(spark, "Up, up!", "unknown words", "down " + "x " * 127, "x " * 129)
    predictions = classify_text(df, word_vector_scorer(weights_df))
    assert [
        row[1:]
        for row in rows(predictions, "place", "prediction.label", "prediction.score")
    ] == [
        ("POSITIVE", pytest.approx(1 / (1 + math.exp(-2 * math.tanh(1))))),
        ("NEGATIVE", 0.5),
        ("NEGATIVE", pytest.approx(1 / (1 + math.exp(-2 * math.tanh(0.5))))),
        (None, None),
    ]
