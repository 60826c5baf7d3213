"""Tests for streaming Viterbi against full-lattice search and SentencePiece, plus round trips."""

import math

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import docs, generate_text, with_conflicting_columns
from tests.support import make_df, rows
from tonewatch.llm import pieces
from tonewatch.llm.pieces import PieceModel, decode_pieces, encode_pieces

MODEL = PieceModel()
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_proto=MODEL.proto)

# Synthetic unigram model with the same vocabulary and Zipfian log probabilities.
UNIGRAM_MODEL = PieceModel()
UNIGRAM_MODEL.scores = {
    piece: (token_id, round(-math.log(5 * token_id) * 2**20) / 2**20)
    for piece, (token_id, _) in MODEL.scores.items()
}
SCORES = dict(UNIGRAM_MODEL.scores.values())

TEXT_FRAGMENTS = st.lists(
    st.sampled_from(
        ["the", "r", "e", "in", "ation", " ", " " * 20, "=", "=" * 40, "é"]
    ),
    max_size=80,
)


def best_score(text: str) -> float:
    prefix_scores = [0.0]
    for end in range(1, len(text) + 1):
        candidates = [
            (start, UNIGRAM_MODEL.scores.get(text[start:end]))
            for start in range(max(end - 16, 0), end)
        ]
        prefix_scores.append(
            max(prefix_scores[start] + piece[1] for start, piece in candidates if piece)
        )
    return prefix_scores[-1]


@settings(deadline=None)
@given(TEXT_FRAGMENTS)
def test_streaming_viterbi_finds_optimal_path(fragments):
    text = "".join(fragments)
    token_ids = UNIGRAM_MODEL.encode(text).tolist()
    assert token_ids == list(UNIGRAM_MODEL.stream(text and f" {text}"))
    assert math.isclose(
        sum(map(SCORES.get, token_ids)), best_score(text and f" {text}")
    )


@settings(deadline=None, max_examples=300)
@given(
    TEXT_FRAGMENTS.map("".join)
    | st.text(st.characters(codec="utf-8", exclude_characters="▁"))
)
def test_bpe_token_ids_match_sentencepiece(text):
    assert MODEL.encode(text).tolist() == REFERENCE_PROCESSOR.encode(text)
    assert list(MODEL.stream(text and f" {text}")) == REFERENCE_PROCESSOR.encode(text)


def test_full_caches_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pieces, "_CACHED_WORDS", 5)
    monkeypatch.setattr(pieces, "_CACHED_PAIRS", 5)
    text = (
        f"{generate_text(1, 300, 'bb')}\n{generate_text(2, 300, 'cc').replace(' ', '')}"
    )
    assert PieceModel().encode(text).tolist() == REFERENCE_PROCESSOR.encode(text)


@settings(deadline=None)
@given(st.text() | st.text(" \n\t▁a😊\x00<s>"))
def test_arbitrary_text_round_trips(text):
    assert MODEL.decode(MODEL.encode(text).tolist()) == text


def test_token_ids_are_compatible_with_sentencepiece():
    text = "Hello world,  naïve 🦜\n\tend"
    assert (
        REFERENCE_PROCESSOR.decode(MODEL.encode(text).tolist())
        == text
        == MODEL.decode(REFERENCE_PROCESSOR.encode(text))
    )
    ascii_text = "This is a simple sentence about the weather."
    assert MODEL.encode(ascii_text).tolist() == REFERENCE_PROCESSOR.encode(ascii_text)


@pytest.mark.parametrize("model", [MODEL, UNIGRAM_MODEL], ids=["bpe", "unigram"])
def test_stream_buffer_is_bounded_for_text_without_spaces(monkeypatch, model):
    buffer_sizes = []
    original_meeting_point = pieces._meeting_point

    def record_buffer_size(steps: list, window: int) -> int:
        buffer_sizes.append(len(steps))
        return original_meeting_point(steps, window)

    monkeypatch.setattr(pieces, "_meeting_point", record_buffer_size)
    text = generate_text(1, 5000).replace(" ", "")
    assert model.decode(list(model.stream(text))) == text
    assert len(buffer_sizes) > 1000 and max(buffer_sizes) < 100


def test_edge_cases_round_trip_through_spark(spark):
    docs_df = docs(
        spark,
        None,
        "",
        " ",
        generate_text(1, 30_000),
        {"doc_id": None, "text": "x"},
        "x",
        "x",
    )
    encoded_df = encode_pieces(
        with_conflicting_columns(docs_df, "ids", "round_trip"), MODEL, verify=True
    )
    assert rows(encoded_df.filter("doc_id < 3"), "doc_id", "ids") == [
        (1, None),
        (2, []),
    ]
    assert encoded_df.filter("round_trip").count() == 7
    decoded_df = decode_pieces(encoded_df.drop("text"), MODEL)
    assert rows(decoded_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    assert rows(encode_pieces(docs(spark), MODEL)) == []


@pytest.mark.parametrize("id", [None, -5, 10**6])
def test_out_of_vocabulary_id_decodes_to_unknown_token(spark, id):
    encoded_df = make_df(
        spark, "ids array<int>", {"ids": [1, *REFERENCE_PROCESSOR.encode("a"), id, 2]}
    )
    assert rows(decode_pieces(encoded_df, MODEL), "text") == [("a ⁇ ",)]
