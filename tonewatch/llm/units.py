"""Vectorized helpers for counting words or other text units in batches within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tonewatch.llm.columns import sanitize_utf8

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


class UnitFrequencies(NamedTuple):
    """Sparse unit counts, sorted by unit index and then by text index.

    ``units[unit[i]]`` occurs ``count[i]`` times in the text at index ``text[i]``.
    """

    units: pa.Array
    unit: np.ndarray
    text: np.ndarray
    count: np.ndarray


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(sanitize_utf8(), lit("")).alias("text")


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of roughly ``block_bytes``.

    Texts are never split, so the last row of a block may push it over the limit.
    """
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_unit_lists(
    data: np.ndarray, byte_offsets: np.ndarray, list_offsets: np.ndarray
) -> pa.LargeListArray:
    """Split UTF-8 bytes at ``byte_offsets`` and group the strings into lists by ``list_offsets``."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int64)), pa.py_buffer(data)]
    units = pa.Array.from_buffers(pa.large_string(), len(byte_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(list_offsets, units)


def count_unit_frequencies(unit_lists: pa.LargeListArray) -> UnitFrequencies:
    """Count the occurrences of each unit in each text, given one list of units per text."""
    encoded = unit_lists.flatten().dictionary_encode()
    keys = encoded.indices.to_numpy().astype(np.int64) * len(unit_lists)
    keys += unit_lists.value_parent_indices().to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    return UnitFrequencies(
        encoded.dictionary.cast(pa.string()), *np.divmod(keys, len(unit_lists)), counts
    )


def run_offsets(sorted_ids: np.ndarray, num_ids: int) -> np.ndarray:
    """Return the start offset of each ID in ``range(num_ids)``, plus the final end offset."""
    return np.searchsorted(sorted_ids, np.arange(num_ids + 1)).astype(np.int32)
