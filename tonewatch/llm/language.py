"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1, and one logistic classifier over character n-grams
predicts each bit. Loss-weighted decoding selects the language whose codeword has the lowest loss,
weighting each bit by its classifier's accuracy on that language (Escalera, Pujol and
Radeva, 2008). This makes predictions robust to a few misclassified bits.
"""

import math
import random
import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tonewatch.llm.columns import sanitize_utf8, make_arrow_udf, with_struct_fields
from tonewatch.llm.ngrams import NgramHasher
from tonewatch.llm.sampling import balanced_sample

UNDETERMINED = "und"

_HASHER = NgramHasher(shortest=2, longest=4, bits=16)
_EXCERPT_WORDS = (2, 4, 8, 24)
_EPOCHS = 3
_LEARNING_RATE = 0.3

Example = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` and ``trust`` (the per-bit reliability weights) have shape (languages, bits).
    ``weights`` has shape (n-gram buckets, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each bit classifier's margin, which scales with the square root of text length."""
        weight_sum = np.zeros(self.weights.shape[1])
        ngram_count = 0
        for buckets in _HASHER.buckets(text):
            weight_sum += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            ngram_count += len(buckets)
        return weight_sum / math.sqrt(ngram_count or 1)

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the lowest-loss language, its probability, and its lead over the runner-up."""
        losses = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)
        probs = np.exp(losses.min() - losses)
        probs /= probs.sum()
        best_idx = int(losses.argmin())
        runner_up = np.delete(probs, best_idx).max(initial=0)
        return (
            self.languages[best_idx],
            float(probs[best_idx]),
            float(probs[best_idx] - runner_up),
        )


def train_language_model(docs: DataFrame, max_rows: int = 4000) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``max_rows`` documents.

    The sample is deduplicated and balanced across languages. Each full text is augmented with a
    few short excerpts to improve accuracy on short inputs. Rows with no ``lang`` or no letters
    are skipped; if no rows remain, the model is empty.
    """
    labelled_df = docs.select(sanitize_utf8().alias("text"), col("lang").alias("label"))
    sample_df, _ = balanced_sample(labelled_df, "text", max_rows)
    featurize = make_arrow_udf(docs.sparkSession, _pack_examples, "array<binary>")
    rows = (
        sample_df.repartition(8)
        .select("label", featurize("text").alias("examples"))
        .collect()
    )
    packed = sorted(
        (row.label, bytes(example)) for row in rows for example in row.examples
    )

    languages = tuple(sorted({language for language, _ in packed}))
    lang_to_idx = {language: idx for idx, language in enumerate(languages)}
    examples = [
        (lang_to_idx[language], *_unpack_example(example))
        for language, example in packed
    ]
    codebook = codewords(len(languages))
    weights = _fit_bit_classifiers(examples, codebook)
    return LanguageModel(
        languages,
        codebook,
        weights,
        _compute_bit_reliability(examples, codebook, weights),
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Classify the full ``text`` and add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``.
    Ties are broken by language name. If the text is null or has no letters, or the model is empty,
    the prediction is ``und`` with score 0 and is not ambiguous. Rows are scored independently,
    without a shuffle. All rows are preserved, including duplicates; empty input gives empty output.
    """

    def predict(text: str | None) -> tuple[str, float, bool]:
        if not model.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, False
        language, score, lead = model.decode(model.margins(text))
        return language, score, lead < min_lead

    schema = "lang_pred string, score double, ambiguous boolean"
    prediction = make_arrow_udf(docs.sparkSession, predict, schema)(sanitize_utf8())
    return with_struct_fields(docs, prediction, ["lang_pred", "score", "ambiguous"])


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous, preserving the input columns.

    An empty model cannot classify anything, so in that case warn and keep all texts with a letter.
    """
    if not model.languages:
        warnings.warn(
            "No language was learnt; only texts without a letter go.", stacklevel=2
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = filter_identified_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    ).select("row.*")


def codewords(num_languages: int) -> np.ndarray:
    """Build a codebook with one well-separated row of +1 and -1 per language.

    Up to six languages use an exhaustive code with one bit per binary split. Larger sets use the
    random candidate of ``10 log2(num_languages)`` bits with the largest minimum Hamming distance.
    """
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    bits = math.ceil(10 * math.log2(num_languages))
    balanced_splits = np.resize(
        [1.0, -1.0], (bits, num_languages + 1 - num_languages % 2)
    )[:, :num_languages]
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=1).T for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T - 2 * bits * np.eye(num_languages)).max(),
    )


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _pack_examples(text: str | None) -> list[bytes]:
    """Serialize the sparse feature vectors of a text and its excerpts as values, then buckets."""
    if not _has_letter(text):
        return []
    rng = random.Random(len(text))
    starts = [rng.randrange(len(text)) for _ in _EXCERPT_WORDS]
    excerpts = [
        " ".join(text[start : start + 20 * num_words].split()[1 : num_words + 1])
        for start, num_words in zip(starts, _EXCERPT_WORDS)
    ]
    examples = []
    for passage in filter(_has_letter, [text, *excerpts]):
        buckets, counts = _HASHER.counts(passage)
        values = counts / math.sqrt(counts.sum() or 1)
        examples.append(
            values.astype("<f2").tobytes() + buckets.astype("<u2").tobytes()
        )
    return examples


def _unpack_example(example: bytes) -> tuple[np.ndarray, np.ndarray]:
    middle = len(example) // 2
    return np.frombuffer(example, "<u2", offset=middle), np.frombuffer(
        example, "<f2", middle // 2
    )


def _fit_bit_classifiers(examples: list[Example], codebook: np.ndarray) -> np.ndarray:
    """Fit the logistic regressions for all bits together using AdaGrad."""
    weights = np.zeros((_HASHER.size, codebook.shape[1]), np.float32)
    grad_sq_sum = np.full(_HASHER.size, 1e-2, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS if codebook.size else 0):
        for idx in rng.permutation(len(examples)):
            lang_idx, buckets, values = examples[idx]
            values = values.astype(np.float32)
            targets = codebook[lang_idx]
            residuals = targets * np.exp(
                -np.logaddexp(0, targets * (values @ weights[buckets]))
            )
            if np.abs(residuals).max() > 1e-3:
                grad_sq_sum[buckets] += values**2 * np.mean(residuals**2)
                steps = _LEARNING_RATE * values / np.sqrt(grad_sq_sum[buckets])
                weights[buckets] += np.outer(steps, residuals)
    return weights


def _compute_bit_reliability(
    examples: list[Example], codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit's accuracy per language, normalised so that each language's row sums to 2.

    This scale makes the losses comparable to those of a single binary classifier.
    """
    num_correct = np.ones(codebook.shape)
    for lang_idx, buckets, values in examples:
        num_correct[lang_idx] += (
            codebook[lang_idx] * (values.astype(np.float32) @ weights[buckets]) > 0
        )
    return 2 * num_correct / num_correct.sum(axis=1, keepdims=True).clip(1)
