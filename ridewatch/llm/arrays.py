"""Vectorised text arithmetic on Arrow string columns.

The functions here work on many documents at once: a block of texts is one array
of UTF-8 bytes plus the offset at which each text starts.  Hashes are 64-bit and
the same on every machine, so tasks agree without talking to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 20)) * _STEP)


BYTE_CODES = seeds(256, 1)
_BASE = seeds(1, 2)[0] | np.uint64(1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _power_table(base: np.uint64, key: str, n: int) -> np.ndarray:
    table = _powers.get(key)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 4 * BLOCK_BYTES:
            _powers[key] = table
    return table


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, width, len(column) + 1, column.offset * np.dtype(width).itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a column into runs of whole texts of about ``size`` bytes: (first row, last row + 1, bytes, offsets)."""
    data, offsets = column_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        stop = min(stop, n)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes: their starts, their ends, and the index of each text's first word (with a last end).

    ``in_word`` is a table of 256 booleans.  A run never crosses two texts.
    """
    inside = in_word[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after[: len(data)] = inside
    before[offsets] = False
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * _power_table(_BASE, "up", len(data) + 1)[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, "down", len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words of each text, in order, with the offsets of each text's runs.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    total = int(out_offsets[-1])
    at = np.arange(total) + np.repeat(offsets[:-1] - out_offsets[:-1], runs)
    end = np.repeat(offsets[1:], runs)
    out = np.zeros(total, np.uint64)
    with np.errstate(over="ignore"):
        for j, factor in enumerate(seeds(k, 3) | np.uint64(1)):
            place = at + j
            if j == 0:
                out += words[place] * factor
            else:
                inside = place < end
                out += np.where(inside, words[np.where(inside, place, 0)], np.uint64(0)) * factor
        return mix(out), out_offsets


def table_of(pattern_bytes) -> np.ndarray:
    """A table of 256 booleans, true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Any byte but a space or one of the control characters 9 to 13.
NOT_SPACE = ~table_of([32, *range(9, 14)])
#: Digits, lower-case ASCII letters and every byte of a character beyond ASCII.
ALPHANUMERIC = table_of([*range(48, 58), *range(97, 123), *range(128, 256)])
