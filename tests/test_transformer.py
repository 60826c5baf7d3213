"""Tests for the ONNX scorer, using a tiny exported model with known outputs."""

import json
import math
import struct

import pytest

from tests.support import make_df, rows
from tonewatch.scoring.transformer import read_model_files, onnx_scorer
from tonewatch.scoring.verdict import score_sentiment

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

# Synthetic test data. A text's logits are the sum of its tokens' rows; "crash" has no row.
VOCABULARY = {"[PAD]": 0, "[UNK]": 1, "good": 2, "bad": 3, "crash": 4}
LOGITS = [[0.0, 0.0], [0.0, 0.0], [0.0, 1.0], [2.0, 0.0]]

FLOAT, INT64 = 1, 7


def encode_varint(number: int) -> bytes:
    low_bits, high_bits = number & 0x7F, number >> 7
    return (
        bytes([low_bits | 0x80]) + encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as protobuf, avoiding a dependency on ONNX tooling."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_tiny_onnx_model() -> bytes:
    def encode_value_info(name: str, dtype: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, dtype)))))
        )

    logit_bytes = struct.pack("<8f", *[value for row in LOGITS for value in row])
    keepdims_attr = encode_protobuf((1, "keepdims"), (3, 0), (20, 2))
    graph = encode_protobuf(
        (
            1,
            encode_protobuf((1, "table"), (1, "input_ids"), (2, "rows"), (4, "Gather")),
        ),
        (
            1,
            encode_protobuf(
                (1, "rows"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "tiny"),
        (
            5,
            encode_protobuf((1, 4), (1, 2), (2, FLOAT), (8, "table"), (9, logit_bytes)),
        ),
        (
            5,
            encode_protobuf((1, 1), (2, INT64), (8, "axes"), (9, struct.pack("<q", 1))),
        ),
        (11, encode_value_info("input_ids", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_scorer_labels_texts_and_isolates_failures(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(VOCABULARY, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_tiny_onnx_model())
    config = {"id2label": {0: "NEGATIVE", 1: "POSITIVE"}, "max_position_embeddings": 5}
    (tmp_path / "config.json").write_text(json.dumps(config))

    texts = [
        "good",
        "bad, so very bad",
        "good crash",
        "plain",
        " ",
        "x" * 512 + " good",
        "good " * 6,
    ]
    df = make_df(
        spark, "n int, text string", *[{"n": n, "text": t} for n, t in enumerate(texts)]
    )
    scored_df = score_sentiment(
        df.coalesce(1), onnx_scorer(read_model_files(spark, str(tmp_path)))
    )
    assert rows(scored_df, "n", "sentiment", "confidence") == [
        (0, "positive", pytest.approx(1 / (1 + math.exp(-1)))),
        (1, "negative", pytest.approx(1 / (1 + math.exp(-4)))),
        (2, "error", 0.0),
        (3, "neutral", 0.5),
        (4, "neutral", 0.0),
        (5, "neutral", 0.5),
        (6, "error", 0.0),
    ]
