"""Splitting Arrow text columns into words and hashing them, vectorised over bytes.

Words are compared by 64-bit hashes of their bytes, with A-Z lower-cased. A column is
worked through in pieces of about a megabyte, so memory beside the column itself stays
at a few bytes per word, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Unicode white space, for the body of a character class.
UNICODE_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

PIECE = 1 << 20
SLICE_ROWS = 1_000

_BASE = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def _letters(separators: list[tuple[int, int]]) -> np.ndarray:
    """Per byte value: whether it belongs to a word."""
    inside = np.ones(256, bool)
    for first, last in separators:
        inside[first:last + 1] = False
    inside[ord("A"):ord("Z") + 1] = inside[ord("a"):ord("z") + 1]
    return inside


#: Words are runs of anything but ASCII white space.
NON_SPACE = _letters([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of letters and digits; every non-ASCII character counts as a letter.
ALPHANUMERIC = _letters([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()
_EXACT_CODES = mix(np.arange(1001, 1257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``SLICE_ROWS`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def sliced_by_size(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``size`` bytes each; a larger row is a part of its own."""
    for batch in batches:
        per_row = max(batch.nbytes // max(batch.num_rows, 1), 1)
        rows = max(size // per_row, 1)
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            # Rows differ in length: halve a part until it fits.
            waiting = [part]
            while waiting:
                part = waiting.pop()
                if part.num_rows > 1 and part.nbytes > 2 * size:
                    half = part.num_rows // 2
                    waiting += [part.slice(half), part.slice(0, half)]
                else:
                    yield part


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and where each row's bytes begin and end.

    Null rows have no bytes.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if offsets is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8),
            bounds.astype(np.int64))


def _piece_end(data: np.ndarray, at: int, end: int, inside: np.ndarray) -> int:
    """The end of the piece that begins at ``at``: never within a word."""
    stop = min(at + PIECE, end)
    while stop < end and inside[data[stop]]:
        gaps = np.flatnonzero(~inside[data[stop:min(stop + PIECE, end)]])
        stop = stop + int(gaps[0]) if len(gaps) else min(stop + PIECE, end)
    return stop


def word_hashes(column: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, in order, and where each row's words begin.

    ``inside`` says which bytes belong to words. The second array has one entry more than
    the column has rows: row ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """
    data, offsets = text_bytes(column)
    hashes, begins = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = _piece_end(data, at, end, inside)
        piece = data[at:stop]
        word = inside[piece]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        rows = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, stop)] - at
        first[rows], last[rows - 1] = word[rows], word[rows - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        hashes.append(RollingHash(piece, fold=True).spans(first, last + 1))
        begins.append(first + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word.

    Runs are not aware of rows; use only those that begin ``size`` words before a row's end.
    """
    count = max(len(hashes) - size + 1, 0)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total *= _WORD_STEP
        total += hashes[k:k + count]
    return mix(total)


def run_starts(bounds: np.ndarray, size: int, total: int) -> np.ndarray:
    """For every word: whether ``size`` words of its row begin there."""
    inside = np.zeros(total + 1, np.int32)
    counts = np.diff(bounds)
    rows = np.flatnonzero(counts >= size)
    np.add.at(inside, bounds[rows], 1)
    np.add.at(inside, bounds[rows + 1] - size + 1, -1)
    return np.cumsum(inside[:total]).astype(bool)


def character_grams(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of every run of ``size`` characters of a text column, piece by piece.

    Texts with fewer characters have none. A-Z are lower-cased.
    """
    data, offsets = text_bytes(column)
    end = int(offsets[-1])
    for at in range(int(offsets[0]), end, PIECE):
        # The piece reaches far enough to finish the runs that begin in it.
        piece = data[at:min(at + PIECE + 4 * size, end)]
        begins = np.append(np.flatnonzero((piece & 0xC0) != 0x80), len(piece))
        first = begins[:-size][begins[:-size] < PIECE]
        last = begins[size:size + len(first)]
        row = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(first, offsets - at)))
        whole = last + at <= offsets[row + 1]
        first, last, row = first[whole], last[whole], row[whole]
        yield row, RollingHash(piece, fold=True).spans(first, last)


class RollingHash:
    """Hashes of any byte ranges of a piece; ``fold`` treats A-Z as a-z."""

    def __init__(self, piece: np.ndarray, fold: bool = False):
        codes = _CODES if fold else _EXACT_CODES
        self.powers, self.inverses = _powers(max(PIECE + 4096, 1 << (max(len(piece), 1) - 1).bit_length()))
        self.sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * self.powers[:len(piece)], out=self.sums[1:])

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The hash of each range from ``first`` up to but not including ``last``."""
        return mix((self.sums[last] - self.sums[first]) * self.inverses[first])
