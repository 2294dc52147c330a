"""Array representations of text batches, for operators that use NumPy inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of this many bytes.
SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order: word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``rows[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` that cover all rows. An oversized text gets its own slice."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace; nulls yield no words. The encoding lets costly work run once per distinct word."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_nonempty)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        row_indices.to_numpy(),
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a column's data buffer and its row offsets. The column must not contain nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )
