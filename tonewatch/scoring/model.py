"""Runs any Python text classifier on the executors, a batch of texts at a time."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tonewatch.scoring.verdict import PREDICTION_SCHEMA

# Texts in, one (label, score) out for each. A model reports a text that it cannot score either
# by putting an exception in that text's place, or by raising for the whole batch.
ModelOutput = tuple[str, float] | Exception
Model = Callable[[list[str]], Sequence[ModelOutput]]

_ARROW_PREDICTION_TYPE = pa.struct(
    {"label": pa.string(), "score": pa.float64(), "error": pa.string()}
)


class ModelScorer:
    """Scores with the model that ``load`` returns.

    ``load`` is called once in each Python worker and the model is kept for later tasks and
    micro-batches. If it raises, the job fails: that is a broken deployment, not a bad message.
    Only the text column crosses into Python, as Arrow batches.
    """

    def __init__(self, load: Callable[[], Model], batch_size: int = 1024):
        self.load = load
        self.batch_size = batch_size
        self._udf = None

    def predict(self, df: DataFrame, text: str) -> DataFrame:
        if self._udf is None:
            self._udf = self._build_udf(df.sparkSession.sparkContext)
        return df.withColumn("prediction", self._udf(text))

    def _build_udf(self, context):
        # A worker keeps a broadcast value between tasks, so the loaded model is kept inside it.
        holder = context.broadcast({"load": cloudpickle.dumps(self.load)})
        batch_size = self.batch_size

        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kept = holder.value
            if "model" not in kept:
                kept["model"] = cloudpickle.loads(kept["load"])()
            for texts in batches:
                yield _predict(kept["model"], texts.to_pylist(), batch_size)

        # Marked nondeterministic only so that the optimizer never plans a second evaluation.
        return arrow_udf(classify, PREDICTION_SCHEMA).asNondeterministic()


def _predict(model: Model, texts: list[str | None], batch_size: int) -> pa.Array:
    """One prediction per text. Nulls skip the model, and equal texts are scored once."""
    wanted = sorted(set(texts) - {None}, key=len)
    predictions = {None: (None, None, None)}
    for start in range(0, len(wanted), batch_size):
        batch = wanted[start : start + batch_size]
        predictions.update(zip(batch, _isolate_failures(model, batch)))
    return pa.array([predictions[text] for text in texts], _ARROW_PREDICTION_TYPE)


def _isolate_failures(model: Model, texts: list[str]) -> list[tuple]:
    """Halve a batch on which the model raises until the texts at fault stand alone."""
    try:
        return [
            _as_prediction(answer)
            for _, answer in zip(texts, model(texts), strict=True)
        ]
    except MemoryError:
        raise
    except Exception as failure:
        if len(texts) == 1:
            return [_as_prediction(failure)]
    middle = len(texts) // 2
    return _isolate_failures(model, texts[:middle]) + _isolate_failures(
        model, texts[middle:]
    )


def _as_prediction(answer: ModelOutput) -> tuple:
    if isinstance(answer, Exception):
        return None, None, f"{type(answer).__name__}: {answer}"
    label, score = answer
    return str(label), float(score), None
