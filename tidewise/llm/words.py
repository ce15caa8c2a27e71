"""Vectorised reading of text columns inside Spark's Arrow tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Words and word shingles are
compared by 64-bit hashes, computed over whole texts in windows of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a single longer word widens its own window.
WINDOW_BYTES = 1 << 16

#: Bytes of text that a task works on at a time; a single longer text is a slice of its own.
SLICE_BYTES = 1 << 20

#: The bytes between words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slices(batch: pa.RecordBatch, text: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of an Arrow batch in order, cut so that what is made of their texts fits in memory."""
    bounds = text_bytes(text)[1]
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """The values scrambled so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column, and where each row's text starts and ends in them.

    A null row is an empty text.
    """
    column = column.cast(pa.large_string()) if column.null_count == 0 else column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(
    raw: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE, longest: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, in text order, and the word positions at which each row starts and ends.

    ``space`` marks the bytes that separate words.  With ``longest``, only that
    many bytes of each word count, so words that begin alike are equal.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    forward = back = np.zeros(0, np.uint64)
    at = 0
    while at < len(raw):
        end = min(at + WINDOW_BYTES, len(raw))
        while end < len(raw):  # the window ends where a word or a row ends
            cut = np.flatnonzero(space[raw[at:end]])
            row = bounds[np.searchsorted(bounds, end, "right") - 1]
            last = max(row, at + cut[-1] + 1 if len(cut) else at)
            if last > at:
                end = last
                break
            end = min(2 * end - at, len(raw))
        part = raw[at:end]
        if len(part) > len(forward):
            forward, back = powers(_STEP, len(part)), powers(_STEP_BACK, len(part))
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~space[part]
        first = inside[1:-1] & ~inside[:-2]
        final = inside[1:-1] & ~inside[2:]
        rows = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end, "right")] - at
        opened = rows[rows < len(part)]
        first[opened] = inside[1:-1][opened]
        closed = rows[rows > 0] - 1
        final[closed] = inside[1:-1][closed]
        begin, stop = np.flatnonzero(first), np.flatnonzero(final)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * forward[: len(part)], out=total[1:])
        stop = stop + 1 if longest is None else np.minimum(stop + 1, begin + longest)
        hashes.append(mixed((total[stop] - total[begin]) * back[begin]))
        starts.append(begin + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, ascending, and where each row starts and ends in them.

    A shingle is a run of ``size`` words.  A shorter text is one shingle of all
    its words; a text without words, or null, has none.  Texts are read in slices
    of bounded size.
    """
    batch = pa.record_batch([column], ["text"])
    found = [slice_sets(part.column(0), size) for part in slices(batch, column)]
    sizes = [np.diff(bounds) for _, bounds in found]
    values = np.concatenate([np.zeros(0, np.uint64), *(values for values, _ in found)])
    return values, np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])


def slice_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`shingle_sets` returns, for one slice of texts."""
    words, bounds = word_hashes(*text_bytes(column))
    starts, counts = bounds[:-1], np.diff(bounds)
    weights = powers(_STEP, size + 1)[1:]

    def combined(first: np.ndarray, width: int) -> np.ndarray:
        total = np.full(len(first), width, np.uint64)
        for k in range(width):
            total = (total ^ words[first + k]) * weights[k]
            total ^= total >> np.uint64(29)
        return mixed(total)

    left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words from here to the end of the row
    whole = np.flatnonzero(left >= size)
    values = np.zeros(len(words), np.uint64)
    values[whole] = combined(whole, size)
    used = left >= size
    for width in range(1, size):
        short = starts[counts == width]
        values[short] = combined(short, width)
        used[short] = True
    values = values[used]
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
