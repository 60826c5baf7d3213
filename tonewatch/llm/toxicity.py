"""Toxicity scoring with a bag-of-subwords classifier (based on Joulin et al., 2017).

A text is represented by the mean embedding of its words' character n-grams and scored by a linear
softmax layer. The embeddings and that layer are trained jointly. A misspelt insult shares most
n-grams with the spelling seen in training, so it gets a similar score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit

from tonewatch.llm.columns import sanitize_utf8, make_arrow_udf, with_struct_fields
from tonewatch.llm.ngrams import NgramHasher
from tonewatch.llm.sampling import balanced_sample
from tonewatch.workspace import materialize

_HASHER = NgramHasher(shortest=3, longest=6, bits=20, also_in_words="0123456789")

# Smoothing term added to the subword count when averaging, so that a single spurious match does
# not dominate the score of a short text.
_PADDING = 400

_TRAINING_TASKS = 8
_MIN_EVIDENCE = 12.0
_TRAINING_STEPS = 1500
_BATCH_ROWS = 128

Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the selected ``subwords`` (hash buckets) and a two-class softmax layer."""

    subwords: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    dimensions: int = 8,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_rows`` of the ``labels`` (doc_id, toxic 0 or 1).

    The sample is class-balanced, then reweighted to the true class proportions. Every subword
    whose frequency differs significantly between the classes gets an embedding; the others are
    treated as zero vectors. Null labels and labels without a document yield no training examples,
    and an id with both labels is toxic. Without usable training data, every text scores the
    smoothed fraction of toxic labels, or 0 if there are no labels at all.
    """
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & isnotnull("doc_id")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    sampled_labels, label_counts = balanced_sample(valid_labels, "doc_id", max_rows)
    texts = docs.select("doc_id", coalesce(sanitize_utf8(), lit("")).alias("text"))
    sample = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "label", "text")
        .repartition(_TRAINING_TASKS),
        "toxicity-sample",
    )

    doc_freqs = np.zeros((2, _HASHER.size))
    partition_counts = sample.coalesce(_TRAINING_TASKS).mapInArrow(
        _count_subwords, "counts binary"
    )
    for row in partition_counts.collect():
        doc_freqs += np.frombuffer(row.counts, np.int32).reshape(2, -1)
    subwords, abs_log_ratios = _select_informative_subwords(doc_freqs)

    featurize = make_arrow_udf(
        docs.sparkSession, _SubwordVectorizer(subwords), "binary"
    )
    rows = sorted(sample.select("doc_id", "label", featurize("text")).collect())
    bags = [_unpack_bag(packed) for _, _, packed in rows]
    toxic_prior = (
        (label_counts.get(1, 0) + 0.01) / (sum(label_counts.values()) + 0.02)
        if label_counts
        else 0.0
    )
    targets = np.array([label for _, label, _ in rows], int)
    return ToxicityModel(
        subwords, *_fit(bags, targets, toxic_prior, abs_log_ratios, dimensions)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full ``text``, and ``predicted`` (1 if >= ``threshold``).

    A null or empty text maps to the zero vector, so its score depends only on the bias. Rows are
    scored independently, without a shuffle, so duplicates are preserved and empty input produces
    empty output.
    """
    # The logits are linear in the mean embedding, so project each vector once, not once per use.
    subword_logits = np.zeros(_HASHER.size, np.float32)
    subword_logits[model.subwords] = model.vectors @ (
        model.output[:, 1] - model.output[:, 0]
    )
    bias = float(model.bias[1] - model.bias[0])

    def predict(text: str | None) -> tuple[float, int]:
        total, count = 0.0, _PADDING
        for buckets in _HASHER.buckets(text or ""):
            total += float(subword_logits.take(buckets).sum())
            count += len(buckets)
        score = float(np.exp(-np.logaddexp(0, -bias - total / count)))
        return score, int(score >= threshold)

    prediction = make_arrow_udf(
        docs.sparkSession, predict, "score double, predicted int"
    )(sanitize_utf8())
    return with_struct_fields(docs, prediction, ["score", "predicted"])


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each subword's document frequency per class within a partition."""
    doc_freqs = np.zeros((2, _HASHER.size), np.int32)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            doc_freqs[label, _HASHER.counts(text.as_py())[0]] += 1
    yield pa.record_batch({"counts": [doc_freqs.tobytes()]})


def _select_informative_subwords(
    doc_freqs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return subwords that pass the likelihood-ratio test, and their absolute log rate ratios."""
    class_totals = doc_freqs.sum(axis=1, keepdims=True) + 1
    expected = doc_freqs.sum(axis=0) * class_totals / class_totals.sum()
    g_statistic = 2 * (
        doc_freqs * np.log(doc_freqs.clip(1e-9) / expected.clip(1e-9))
    ).sum(axis=0)
    [selected] = np.nonzero(g_statistic >= _MIN_EVIDENCE)
    rates = (
        doc_freqs[:, selected] + 2 * class_totals / class_totals.sum()
    ) / class_totals
    return selected, np.abs(np.log(rates[1] / rates[0]))


class _SubwordVectorizer:
    """Encodes a text as a packed sparse vector of the selected subwords' averaging weights."""

    def __init__(self, subwords: np.ndarray):
        self.places = np.full(_HASHER.size, len(subwords), np.int32)
        self.places[subwords] = np.arange(len(subwords))
        self.size = len(subwords)

    def __call__(self, text: str) -> bytes:
        counts = np.zeros(self.size + 1)
        for buckets in _HASHER.buckets(text):
            counts += np.bincount(self.places.take(buckets), minlength=self.size + 1)
        [indices] = np.nonzero(counts[:-1])
        weights = counts[indices] / (counts.sum() + _PADDING)
        return weights.astype("<f4").tobytes() + indices.astype("<i4").tobytes()


def _unpack_bag(packed: bytes) -> Bag:
    middle = len(packed) // 2
    return np.frombuffer(packed, "<i4", offset=middle), np.frombuffer(
        packed, "<f4", middle // 4
    )


def _fit(
    bags: list[Bag],
    targets: np.ndarray,
    toxic_prior: float,
    abs_log_ratios: np.ndarray,
    dimensions: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, output weights and bias with Adam on the weighted cross-entropy loss."""
    rng = np.random.default_rng(0)
    prior = np.array([1 - toxic_prior, toxic_prior]).clip(1e-12)
    vectors = np.zeros((len(abs_log_ratios), dimensions))
    output = rng.normal(0, 0.3, (dimensions, 2))
    bias = np.log(prior)
    if len(set(targets)) < 2:
        return vectors, output, bias

    # Averaging weights are tiny, so scale them up; the most informative should learn fastest.
    scale = (300 * abs_log_ratios**2).astype(np.float32)
    sample_weights = (prior / np.bincount(targets))[targets]
    batches = rng.choice(
        len(bags),
        (_TRAINING_STEPS, _BATCH_ROWS),
        p=sample_weights / sample_weights.sum(),
    )
    parameters = vectors, output, bias
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step, batch in enumerate(batches, start=1):
        # A batch is sparse, holding only its texts' subwords, so project the embeddings first.
        indices = np.concatenate([bags[i][0] for i in batch], dtype=np.intp)
        weights = np.concatenate([bags[i][1] for i in batch]) * scale[indices]
        rows = np.repeat(np.arange(_BATCH_ROWS), [len(bags[i][0]) for i in batch])
        logit_terms = [
            weights * subword_logits[indices] for subword_logits in (vectors @ output).T
        ]
        logits = (
            np.stack(
                [np.bincount(rows, terms, _BATCH_ROWS) for terms in logit_terms], axis=1
            )
            + bias
        )
        errors = np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:]))
        errors[np.arange(_BATCH_ROWS), targets[batch]] -= 1
        errors /= _BATCH_ROWS
        # The two classes' errors are equal and opposite, so only one needs to be aggregated.
        subword_grads = np.outer(
            np.bincount(indices, weights * errors[:, 1][rows], len(vectors)), [-1, 1]
        )
        weight_decay = 1 / len(bags)
        gradients = (
            subword_grads @ output.T + weight_decay * vectors,
            vectors.T @ subword_grads + weight_decay * output,
            errors.sum(axis=0),
        )
        learning_rate = 0.01 * min(1, 2 - 2 * step / (_TRAINING_STEPS + 1))
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return vectors * scale[:, None], output, bias
