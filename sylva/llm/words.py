"""Hashes of words and word shingles, computed on the UTF-8 bytes of a whole Arrow column.

A word is a maximal run of characters other than separators, by default space,
tab, line feed, vertical tab, form feed and carriage return; the letters A-Z
count as a-z.
Texts are hashed in slices of a few megabytes, so the temporary arrays stay
small however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE_SPACE = np.isin(np.arange(256), (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D))
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_BYTE_CODES = _byte_codes()


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's texts in order, as ``(bytes, offsets)`` of consecutive rows; null counts as empty."""
    if not len(column):
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer if data_buffer is not None else b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_starts(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, and where each text's words begin in that list (one entry more than texts)."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray,
    offsets: np.ndarray,
    separators: np.ndarray = WHITE_SPACE,
    prefixes: tuple[int | None, ...] = (None,),
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin in that list.

    ``prefixes`` asks for several hashes of a word (as rows of the first
    result): of its first so many bytes, or of all for None.
    """
    starts, word_offsets = word_starts(data, offsets, separators)
    if not len(starts):
        return np.zeros((len(prefixes), 0), np.uint64).squeeze(axis=0 if len(prefixes) == 1 else ()), word_offsets
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER))
    position = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    codes = np.where(separators, np.uint64(0), _BYTE_CODES)
    terms = codes[data[starts[0] :]] * powers[position]
    hashes = []
    for prefix in prefixes:
        kept = terms if prefix is None else np.where(position < prefix, terms, np.uint64(0))
        hashes.append(mix(np.add.reduceat(kept, starts - starts[0])))
    return (np.stack(hashes) if len(hashes) > 1 else hashes[0]), word_offsets


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words, an empty text and null have none.
    """
    for data, offsets in text_slices(column):
        hashes, word_offsets = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width if len(rolled) else 0):
            rolled = rolled * _MULTIPLIER + hashes[k : k + len(rolled)]
        rolled = mix(rolled)
        for begin, end in zip(word_offsets[:-1], word_offsets[1:], strict=True):
            if end - begin >= width:
                yield np.unique(rolled[begin : end - width + 1])
            elif end > begin:
                powers = np.cumprod(np.full(end - begin, _MULTIPLIER))
                yield mix((hashes[begin:end] * powers).sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.zeros(0, np.uint64)
