"""SentencePiece encoding (streaming Viterbi) and decoding.

The encoder makes a single left-to-right pass. An upcoming piece can start at most one maximum piece
length back, so only the best paths to boundaries in that window stay active. Once they all converge
on one boundary, the token ids up to it are final and are emitted.

A unigram model scores a path by its pieces' log probabilities. A BPE model scores transitions
instead: one piece may follow another only if applying BPE to their concatenation yields exactly
that pair. Each boundary has exactly one path with only valid transitions, and it matches the result
of applying BPE to the whole text (Berglund and van der Merwe, 2023). Both model types therefore
produce their standard token ids.
"""

import math
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from operator import add, itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, transform

from tonewatch.llm.columns import sanitize_utf8, make_arrow_udf, with_struct_fields
from tonewatch.llm.pre_tokens import resolve_tokenizer_path

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_WORD_PATTERN = re.compile(r" *[^ \n]+|\n| +")
_CACHED_WORDS = 690_000
_CACHED_WORD_CHARS = 40
_CACHED_PAIRS = 690_000

# The last piece of a path: (length, score, token id or None if unknown, text).
Step = tuple[int, float, int | None, str]
_START_STEP = 0, 0.0, None, ""


class PieceModel:
    """An in-memory SentencePiece model. Executors do not need access to the model file.

    ``path`` defaults to a file in ``TOKENIZER_DIR``. If the model has byte fallback and no
    normalisation, every text round-trips exactly, including a literal U+2581.
    """

    def __init__(self, path: str | None = None):
        self.proto = resolve_tokenizer_path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"proto": self.proto}

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the best segmentation, or an empty array for empty text."""
        text = self._normalise(text)
        if not self._words_stand_alone:
            return np.fromiter(self.stream(text), np.int32)
        # All paths converge at word boundaries, so token ids can be cached per word.
        chunks, start = [], 0
        while start < len(text):
            match = _WORD_PATTERN.search(text, start + (1 << 16))
            end = match.end() if match else len(text)
            chunks.append(
                b"".join(
                    map(
                        self._known.__getitem__, _WORD_PATTERN.findall(text, start, end)
                    )
                )
            )
            start = end
        return np.frombuffer(b"".join(chunks), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids. Control ids are skipped; unknown ids and invalid bytes become placeholders."""
        ids = np.asarray(ids, np.int64)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        parts = self._surfaces.take(ids)
        joined = memoryview(parts.buffers()[2])[: parts.total_values_length]
        return str(joined, "utf-8", "replace").removeprefix(self._prefix)

    def stream(self, text: str) -> Iterator[int]:
        """Yield the token ids of normalised text once later input can no longer change them."""
        start, buffered = 0, self._longest
        while (end := start + buffered + max(buffered, 2 * self._longest)) < len(text):
            window = text[start:end]
            steps = self._best_steps(window)
            boundary = _meeting_point(steps, self._longest)
            yield from self._trace(steps, boundary)
            start = start + boundary
            buffered = len(window) - boundary
        yield from self.finish(text[start:])

    def finish(self, rest: str) -> list[int]:
        """Encode a short remainder of text that starts at a boundary shared by all paths."""
        return self._trace(self._best_steps(rest), len(rest))

    def _best_steps(self, window: str) -> list[Step]:
        """Return the last step of the best path from the window start to each boundary."""
        matches = self._automaton.iter(window)
        if not self._characters.issuperset(window):
            unknown_matches = [
                (index, (1, self._unknown_score, None, character))
                for index, character in enumerate(window)
                if character not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))
        if self._is_bpe:
            return _bpe_steps(matches, len(window), self._may_follow)
        return _viterbi_steps(matches, len(window))

    def _trace(self, steps: list[Step], boundary: int) -> list[int]:
        ids = []
        while boundary:
            length, _, token_id, piece = steps[boundary]
            boundary -= length
            if token_id is not None:
                ids.append(token_id)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()[::-1]]
            else:
                ids.append(self._processor.unk_id())
        return ids[::-1]

    def _normalise(self, text: str) -> str:
        if self._keeps_text:
            return text and self._prefix + text
        return self._processor.normalize(text).replace(_SPACE_MARK, " ")

    @cached_property
    def scores(self) -> dict[str, tuple[int, float]]:
        """Map each non-special piece, with U+2581 replaced by a space, to its id and score."""
        model = self._processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_checks)
        ]
        # Quantise scores so that sums are exact and tie-breaking is independent of text position.
        scores = [round(model.get_score(token_id) * 2**20) / 2**20 for token_id in ids]
        pieces = [
            model.id_to_piece(token_id).replace(_SPACE_MARK, " ") for token_id in ids
        ]
        return dict(zip(pieces, zip(ids, scores)))

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, (token_id, score) in self.scores.items():
            automaton.add_word(piece, (len(piece), score, token_id, piece))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _is_bpe(self) -> bool:
        """Detect a BPE model by its scores, which are integer merge ranks."""
        return all(score.is_integer() for _, score in self.scores.values())

    @cached_property
    def _may_follow(self) -> dict[tuple[str, str], bool]:
        return _BpePairCache(
            {piece: score for piece, (_, score) in self.scores.items()}
        )

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.scores))

    @cached_property
    def _unknown_score(self) -> float:
        return min(score for _, score in self.scores.values()) - _UNKNOWN_PENALTY

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self._processor.is_byte, ids)) else []

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        surfaces = [b""] * len(self._processor)
        surfaces[self._processor.unk_id()] = " ⁇ ".encode()
        for piece, (token_id, _) in self.scores.items():
            surfaces[token_id] = piece.encode()
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte])
        return pa.array(surfaces, pa.binary())

    @cached_property
    def _prefix(self) -> str:
        return " " if self._processor.normalize("a").startswith(_SPACE_MARK) else ""

    @cached_property
    def _keeps_text(self) -> bool:
        probe = " A  ﬁ\té \n "
        return (
            self._processor.normalize(probe).replace(_SPACE_MARK, " ")
            == self._prefix + probe
        )

    @cached_property
    def _words_stand_alone(self) -> bool:
        return all(_WORD_PATTERN.fullmatch(piece) for piece in self.scores)

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return _WordCache(self)


class _WordCache(dict):
    """Cache of packed token ids for short words. Cleared when full."""

    def __init__(self, model: PieceModel):
        self.model = model

    def __missing__(self, word: str) -> bytes:
        if len(word) > _CACHED_WORD_CHARS:
            return array("i", self.model.stream(word)).tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        ids = self[word] = array("i", self.model.finish(word)).tobytes()
        return ids


class _BpePairCache(dict):
    """Cache of whether two pieces can be adjacent in BPE output. Cleared when full."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _CACHED_PAIRS:
            self.clear()
        is_valid = self[pair] = self._merged("".join(pair)) == [
            piece for piece in pair if piece
        ]
        return is_valid

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while True:
            ranks = [
                self.ranks.get(bigram, -math.inf)
                for bigram in map(add, symbols, symbols[1:])
            ]
            if (best_rank := max(ranks, default=-math.inf)) == -math.inf:
                return symbols
            index = ranks.index(best_rank)
            symbols[index] += symbols.pop(index + 1)


def _viterbi_steps(matches: Iterable[tuple[int, Step]], size: int) -> list[Step]:
    best_scores = [0.0] + [-math.inf] * size
    steps = [_START_STEP] * (size + 1)
    for end, step in matches:
        end += 1
        score = best_scores[end - step[0]] + step[1]
        if score > best_scores[end]:
            best_scores[end] = score
            steps[end] = step
    return steps


def _bpe_steps(
    matches: Iterable[tuple[int, Step]], size: int, valid_transitions: dict
) -> list[Step]:
    steps = [_START_STEP] * (size + 1)
    resolved_end = -1
    for end, step in matches:
        if (
            end != resolved_end
            and valid_transitions[steps[end + 1 - step[0]][3], step[3]]
        ):
            steps[end + 1], resolved_end = step, end
    return steps


def _meeting_point(steps: list[Step], window: int) -> int:
    """Return the latest boundary shared by the best paths to the last ``window`` boundaries."""
    frontier = set(range(max(len(steps) - window, 0), len(steps)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - steps[latest][0])
    return frontier.pop()


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add token ``ids`` for each full ``text``, plus a ``round_trip`` check if ``verify`` is set.

    Null text gives null ``ids`` and empty text gives an empty array; both pass the check. Ties go
    to the segmentation with the longer last piece, or to the leftmost merge. Rows are encoded
    independently, without a shuffle, so duplicates are preserved and empty input produces empty
    output.
    """

    def encode(text: str | None) -> tuple[np.ndarray | None, bool | None]:
        if text is None:
            return None, True
        ids = model.encode(text)
        return ids, model.decode(ids) == text if verify else None

    encoded = make_arrow_udf(
        docs.sparkSession, encode, "ids array<int>, round_trip boolean"
    )(sanitize_utf8())
    return with_struct_fields(
        docs, encoded, ["ids", "round_trip"] if verify else ["ids"]
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. Null arrays give null; null ids count as unknown."""

    def decode(ids: list[int] | None) -> str | None:
        return None if ids is None else model.decode(ids)

    ids = transform("ids", lambda token_id: coalesce(token_id, lit(-1)))
    return encoded.withColumn(
        "text", make_arrow_udf(encoded.sparkSession, decode, "string")(ids)
    )
