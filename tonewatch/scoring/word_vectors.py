"""A small word-vector classifier loaded from a table of weights."""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tonewatch.operators.relational import collect_if_small
from tonewatch.scoring.model import ModelOutput, ModelScorer

MAX_TOKENS = 128

# The weights are copied to every Python worker. Larger models belong in a file that the workers
# load themselves; see ``transformer``.
MAX_WEIGHT_ROWS = 1_000_000

# Python ``re`` equivalent of ``functions.text.TOKEN_PATTERN``.
_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:'[^\W_]+)*")


@dataclass(frozen=True)
class WordVectorModel:
    """Computes softmax(class weights · tanh(sum of token vectors) + biases)."""

    token_rows: dict[str, int]
    vectors: np.ndarray
    labels: list[str]
    class_weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def from_table(cls, weights: DataFrame) -> "WordVectorModel":
        """Load a ``schemas.MODEL_WEIGHTS`` table. Prediction ties are broken by class name."""
        rows = collect_if_small(weights, MAX_WEIGHT_ROWS)
        if rows is None:
            raise ValueError(
                f"The model has more than {MAX_WEIGHT_ROWS} rows of weights"
            )
        tokens = [row for row in rows if row.layer == "token"]
        classes = sorted(
            (row for row in rows if row.layer == "class"), key=lambda row: row.name
        )
        if len(classes) < 2:
            raise ValueError("The model needs at least two classes")
        class_weights = np.array([row.weights for row in classes], dtype=float)
        padding = [0.0] * class_weights.shape[1]
        return cls(
            token_rows={row.name: idx for idx, row in enumerate(tokens, start=1)},
            vectors=np.array([padding, *(row.weights for row in tokens)], dtype=float),
            labels=[row.name for row in classes],
            class_weights=class_weights,
            biases=np.array([row.bias for row in classes], dtype=float),
        )

    def __call__(self, texts: list[str]) -> list[ModelOutput]:
        offsets, token_ids, lengths = [], [], []
        for text in texts:
            tokens = _TOKEN_PATTERN.findall(text.lower())
            lengths.append(len(tokens))
            offsets.append(len(token_ids))
            token_ids.append(0)
            token_ids.extend(filter(None, map(self.token_rows.get, tokens)))
        hidden = np.tanh(np.add.reduceat(self.vectors[token_ids], offsets))
        # Sum per text, since a matrix product's floating-point rounding varies with the batch.
        logits = (hidden[:, None, :] * self.class_weights).sum(axis=2) + self.biases
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (
                (self.labels[class_idx], score)
                if length <= MAX_TOKENS
                else ValueError(f"{length} tokens, but the model takes {MAX_TOKENS}")
            )
            for class_idx, score, length in zip(
                logits.argmax(axis=1), scores.tolist(), lengths
            )
        ]


def word_vector_scorer(weights: DataFrame) -> ModelScorer:
    """Create a scorer from a ``schemas.MODEL_WEIGHTS`` table."""
    model = WordVectorModel.from_table(weights)
    return ModelScorer(lambda: model)
