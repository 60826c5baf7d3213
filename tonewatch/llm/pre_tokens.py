"""Two-stage token counting: split text into pre-tokens, then count the pieces in each.

No piece spans two pre-tokens, so a text's token count is the sum of its pre-tokens' piece counts.
"""

import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tonewatch.llm.units import text_bytes, build_unit_lists

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"

# A private-use character that appears in no piece. Wrapping a pre-token in it stops the model from
# adding a leading space or stripping a trailing one.
_SENTINEL_CHAR = "\U0010fffd"


class PieceCounter(Protocol):
    def pre_tokens(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into pre-tokens."""

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the path of the default model in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to find {DEFAULT_MODEL}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)


def load_counter(path: str | None = None) -> PieceCounter:
    """Load a token counter from a Hugging Face ``.json`` or SentencePiece ``.model`` file.

    The counter holds the full vocabulary, so executors do not need access to the file.
    """
    tokenizer_path = resolve_tokenizer_path(path)
    if tokenizer_path.suffix == ".json":
        return JsonCounter(tokenizer_path.read_text(encoding="utf-8"))
    return SentencePieceCounter(tokenizer_path.read_bytes())


class SentencePieceCounter:
    """Token counter for SentencePiece models.

    SentencePiece has no pre-tokenizer, so split points are derived from the vocabulary: text is
    split between two characters whose adjoining bytes are never adjacent in a piece. This separates
    words, most punctuation and digits without affecting the model's merges.
    """

    def __init__(self, proto: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(
                "The model needs byte fallback, or unknown text merges across cuts."
            )
        self._fence_pieces = len(model.encode(_SENTINEL_CHAR + _SENTINEL_CHAR))

        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = (
            False  # Never split before a UTF-8 continuation byte.
        )
        for token_id in range(len(model)):
            if not (
                model.is_byte(token_id)
                or model.is_control(token_id)
                or model.is_unknown(token_id)
            ):
                piece_bytes = list(
                    model.id_to_piece(token_id).replace(_SPACE_MARK, " ").encode()
                )
                self._apart[piece_bytes[:-1], piece_bytes[1:]] = False

    def pre_tokens(self, texts: pa.Array) -> pa.LargeListArray:
        normalised = (self._model.normalize(text.as_py()) for text in texts)
        unescaped = pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalised], pa.large_string()
        )
        data, offsets = text_bytes(unescaped)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return build_unit_lists(data, boundaries, np.searchsorted(boundaries, offsets))

    def pieces(self, pre_token: str) -> int:
        return (
            len(self._model.encode(_SENTINEL_CHAR + pre_token + _SENTINEL_CHAR))
            - self._fence_pieces
        )


class JsonCounter:
    """Token counter that uses a Hugging Face tokenizer's own normaliser and pre-tokenizer.

    A special token in the text counts as one token and is represented by an empty pre-token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None:
            raise ValueError("The tokenizer has no pre-tokenizer.")
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "Special tokens that depend on their surroundings are not supported."
            )
        self._raw_specials = _compile_alternation(
            [token.content for token in added_tokens if not token.normalized]
        )
        self._normal_specials = _compile_alternation(
            [
                self._normalise(token.content)
                for token in added_tokens
                if token.normalized
            ]
        )

    def pre_tokens(self, texts: pa.Array) -> pa.LargeListArray:
        list_type = pa.large_list(pa.large_string())
        return pa.concat_arrays(
            [pa.array([list(self._cut(text.as_py()))], list_type) for text in texts]
        )

    def pieces(self, pre_token: str) -> int:
        return len(self._tokenizer.model.tokenize(pre_token)) if pre_token else 1

    def _cut(self, text: str) -> Iterator[str]:
        segments = [
            segment
            for raw_segment in self._raw_specials.split(text)
            for segment in self._normal_specials.split(self._normalise(raw_segment))
        ]
        yield from [""] * (len(segments) - 1)
        for segment in filter(None, segments):
            splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(segment)
            yield from (pre_token for pre_token, _ in splits if pre_token)

    def _normalise(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)


def _compile_alternation(strings: list[str]) -> re.Pattern:
    longest_first = sorted(strings, key=len, reverse=True)
    return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
