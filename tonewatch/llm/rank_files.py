"""Token counting for byte-level vocabularies stored as tiktoken rank files."""

import base64
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken


class RankCounter:
    """Token counter for ``token_counts.count_tokens``. Executors do not need access to the file.

    A rank file contains neither special tokens nor the pre-tokenization regex, so pass the
    ``pattern`` used in training. Text that the pattern does not match produces no tokens.
    """

    def __init__(self, path: str, pattern: str):
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self._pattern = regex.compile(pattern)
        # Encode each pre-token whole, since the pattern could split it again out of context.
        self._merges = tiktoken.Encoding(
            Path(path).name,
            pat_str=r"[\s\S]+",
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def pre_tokens(self, texts: pa.Array) -> pa.LargeListArray:
        list_type = pa.large_list(pa.large_string())
        return pa.concat_arrays(
            [pa.array([self._cut(text.as_py())], list_type) for text in texts]
        )

    def pieces(self, pre_token: str) -> int:
        return len(self._merges.encode_ordinary(pre_token))

    def _cut(self, text: str) -> list[str]:
        return [match[0] for match in self._pattern.finditer(text)]
