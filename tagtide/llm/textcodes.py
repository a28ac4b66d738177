"""Words and word n-grams of whole texts as 64-bit codes, for a batch of texts at a time.

The functions work on the UTF-8 bytes of an Arrow string column with numpy, so
a task never builds a Python object per word.  Equal words always get equal
codes; different ones collide with the odds of random 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.  Numpy's arrays take some thirty times as many.
SLICE_BYTES = 500_000

_BYTES = np.arange(256)
#: Bytes that are no white space: everything but tab to carriage return and space.
NOT_SPACE = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
#: Bytes of letters: A-Z, a-z and every byte of a character beyond ASCII.
LETTERS = ((_BYTES | 32 >= 97) & (_BYTES | 32 <= 122)) | (_BYTES >= 128)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that sums of them behave as random."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODES = mixed(_LOWER.astype(np.uint64) + np.uint64(1))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, ``n`` at least."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return found, at - at[0]


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no part holds more than ``SLICE_BYTES`` of text, but for single rows."""
    column = batch.column(text)
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def words(data: np.ndarray, at: np.ndarray, inside: np.ndarray = NOT_SPACE, heads: tuple[int, ...] = ()):
    """Words, that is maximal runs of the bytes in ``inside``, with A-Z lower-cased.

    Returns each word's code, the index of its first word for each text (one
    entry more than there are texts), and each word's start and end byte.  With
    ``heads`` the codes have a row for the words and one for their first bytes
    of each of these lengths.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return np.empty((1 + len(heads), 0) if heads else 0, np.uint64), np.zeros(len(at), np.int64), none, none
    held = inside[data]
    first, last = held.copy(), held.copy()
    first[1:] &= ~held[:-1]
    last[:-1] &= ~held[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[edges] = held[edges]
    last[edges - 1] = held[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[:len(data)], out=sums[1:])
    codes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    if heads:
        codes = np.stack([codes, *(mixed((sums[np.minimum(starts + n, ends)] - sums[starts]) * inverse[starts] + np.uint64(n))
                                   for n in heads)])
    return codes, np.searchsorted(starts, at), starts, ends


def ngrams(codes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``n`` words, and the index of each text's first run.

    A text with fewer words has one run of all its words; one without words has none.
    """
    total = len(codes)
    position = np.arange(total)
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    out = np.zeros(total, np.uint64)
    for k in range(n):
        factor = mixed(np.array([k + 1], np.uint64))[0] | np.uint64(1)
        later = np.minimum(position + k, max(total - 1, 0))
        out += np.where(position + k < end, codes[later] * factor if total else codes, np.uint64(0))
    whole = (position + n <= end) | (position == np.repeat(first[:-1], counts))
    return mixed(out[whole]), np.concatenate([[0], np.cumsum(whole)])[first]
