"""Texts of Arrow batches as numpy byte arrays, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_ODD = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one), in place where possible."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _letters() -> np.ndarray:
    """A hash value for each byte: capital and small ASCII letters alike, zero between words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(SPACES)] = 0
    return values


LETTERS = _letters()


def pieces(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``max_bytes`` of text each.

    Yields (first row, row after the last, bytes, offsets); row i of a run has the bytes from
    offsets[i] to offsets[i + 1]. A single longer text is a run of its own; nulls are empty.
    """
    column = pa.array([], pa.string()) if len(column) == 0 else column.fill_null("")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, capitals as small letters, and where each text's words begin.

    Words are runs of bytes other than SPACES. Text i has words[at[i]:at[i + 1]].
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = LETTERS[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    here = np.arange(len(data))
    place = here - np.maximum.accumulate(np.where(begins, here, 0))
    powers = np.cumprod(np.full(int(place.max()) + 1, _ODD, np.uint64))
    words = mix(np.add.reduceat(values * powers[place], starts))
    return words, np.searchsorted(starts, offsets)
