"""Scorers for pre-trained transformers. Their libraries are needed on the executors only."""

import json
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewatch.scoring.model import ModelOutput, Model, ModelScorer

# A public English sentiment model with the labels NEGATIVE and POSITIVE.
DEFAULT_MODEL = "distilbert-base-uncased-finetuned-sst-2-english"

# Texts are sorted by length before batching, so a small batch needs little padding.
BATCH_SIZE = 32

# Required files for a sequence classifier exported to ONNX.
ONNX_FILES = ("model.onnx", "tokenizer.json", "config.json")


def onnx_scorer(model_files: DataFrame) -> ModelScorer:
    """Create a scorer for an ONNX classifier from rows of ``file_name`` and ``content``.

    The three ``ONNX_FILES`` are broadcast, so executors need no local copy. A text that exceeds
    the model's maximum sequence length gets an error without failing the rest of its batch.
    """
    files_df = model_files.filter(col("file_name").isin(*ONNX_FILES)).dropDuplicates(
        ["file_name"]
    )
    contents = {row.file_name: bytes(row.content) for row in files_df.collect()}
    if missing := set(ONNX_FILES) - set(contents):
        raise FileNotFoundError(f"The model lacks {', '.join(sorted(missing))}")
    return ModelScorer(partial(_load_onnx, contents), BATCH_SIZE)


def read_model_files(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read a model directory in the format expected by ``onnx_scorer``."""
    return spark.read.load(model_dir, "binaryFile").select(
        "_metadata.file_name", "content"
    )


def hub_scorer(model: str = DEFAULT_MODEL) -> ModelScorer:
    """Create a scorer from a ``transformers`` model name or directory."""
    return ModelScorer(partial(_load_pipeline, model), BATCH_SIZE)


def _load_onnx(contents: Mapping[str, bytes]) -> Model:
    import onnxruntime
    from tokenizers import Tokenizer

    config = json.loads(contents["config.json"])
    max_length = config.get("max_position_embeddings", float("inf"))
    tokenizer = Tokenizer.from_str(contents["tokenizer.json"].decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(contents["model.onnx"], options)
    input_names = [model_input.name for model_input in session.get_inputs()]

    def run_inference(encodings: list) -> list[ModelOutput]:
        for enc in encodings:
            enc.pad(max(map(len, encodings)), pad_id=config.get("pad_token_id", 0))
        inputs = {
            "input_ids": [enc.ids for enc in encodings],
            "attention_mask": [enc.attention_mask for enc in encodings],
            "token_type_ids": [enc.type_ids for enc in encodings],
        }
        input_feed = {
            name: np.array(inputs[name], dtype=np.int64) for name in input_names
        }
        logits = session.run(None, input_feed)[0].astype(float)
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        labels = [
            config["id2label"][str(class_idx)] for class_idx in logits.argmax(axis=1)
        ]
        return list(zip(labels, scores))

    def classify(texts: list[str]) -> list[ModelOutput]:
        encodings = [tokenizer.encode(text) for text in texts]
        valid_encodings = [enc for enc in encodings if len(enc) <= max_length]
        outputs = iter(run_inference(valid_encodings) if valid_encodings else [])
        length_error = ValueError(f"more than {max_length} pieces")
        return [
            next(outputs) if len(enc) <= max_length else length_error
            for enc in encodings
        ]

    return classify


def _load_pipeline(model: str) -> Model:
    import transformers

    classifier = transformers.pipeline("text-classification", model=model, device="cpu")

    def classify(texts: list[str]) -> list[ModelOutput]:
        return [
            (pred["label"], pred["score"])
            for pred in classifier(texts, batch_size=len(texts))
        ]

    return classify
