"""Hashed character n-gram features for the text classifiers."""

import string
from collections.abc import Iterator

import numpy as np

_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_CHARS = 1 << 17


class NgramHasher:
    """Hash each lower-cased word's n-grams, including boundary markers, into ``2**bits`` buckets.

    All ASCII characters except letters and those in ``also_in_words`` are word separators.
    """

    def __init__(self, shortest: int, longest: int, bits: int, also_in_words: str = ""):
        self.shortest = shortest
        self.longest = longest
        self.bits = bits
        self.size = 1 << bits
        word_chars = string.ascii_lowercase + also_in_words
        self._separates = np.array(
            [chr(code) not in word_chars for code in range(128)] + [False]
        )

    def buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bucket index of every n-gram in the text, in chunks of bounded size."""
        start = 0
        while start < len(text):
            end = start + _WINDOW_CHARS
            if end < len(text):
                end = text.rfind(" ", start, end) + 1 or end
            yield self._hash(text[start:end])
            start = end

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bucket indices of a text and their counts."""
        unique_buckets = np.empty(0, np.uint32)
        counts = np.empty(0)
        for buckets in self.buckets(text):
            unique_buckets, inverse = np.unique(
                np.concatenate([unique_buckets, buckets]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, np.ones(len(buckets))])
            )
        return unique_buckets, counts

    def _hash(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        in_word = ~self._separates.take(code_points, mode="clip")
        code_points = np.where(in_word, code_points, _SPACE)
        hashes = code_points * _MULTIPLIER
        valid = in_word
        ngram_hashes = []
        for length in range(1, self.longest + 1):
            if length > 1:
                hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
                # Boundary markers may only appear as the first or last character of an n-gram.
                valid = (
                    in_word[:-1] | in_word[1:]
                    if length == 2
                    else valid[:-1] & in_word[length - 2 : -1]
                )
            if length >= self.shortest:
                ngram_hashes.append(hashes[valid])
        return np.concatenate(ngram_hashes) >> np.uint32(32 - self.bits)
