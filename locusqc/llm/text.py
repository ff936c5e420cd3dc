"""Vectorised text helpers for Arrow batches: slices of bounded size, words, rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, so that a task's memory
#: doesn't depend on the batch size. A longer text is a slice of its own.
SLICE_BYTES = 1 << 20
#: Units that are hashed at a time; longer texts are hashed piece by piece. Each unit takes some 35 bytes
#: meanwhile, much of which a Python worker keeps.
PIECE = 1 << 17

BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_rng = np.random.Generator(np.random.PCG64(20_240_601))
#: A random number for each byte value, the units of byte hashes.
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def slices(column: pa.Array, size: int = SLICE_BYTES, rows: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows holding about ``size`` bytes; null is empty.

    A slice has ``rows`` rows at most, for work whose memory goes by the number of texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), first + (rows or len(column)), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def is_space(data: np.ndarray) -> np.ndarray:
    """True at a space and at the characters 9 to 13."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of several texts, and per text the number of words before it."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    name = "inverse" if inverse else "base"
    if len(_powers.get(name, ())) < n:
        base = pow(BASE, -1, 1 << 64) if inverse else BASE
        row = np.full(max(n, 1 << 16), base & _MASK, np.uint64)
        row[0] = 1
        _powers[name] = np.cumprod(row, dtype=np.uint64)
    return _powers[name][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_sums(units: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums of 64-bit units, for `span_hashes`."""
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers(len(units)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of units; equal spans have equal hashes wherever they start."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def rolling_hashes(units: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k consecutive units."""
    n = len(units) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if k > PIECE:
        sums = prefix_sums(units)
        return mixed((sums[k:] - sums[:-k]) * powers(n, inverse=True))
    out = np.empty(n, np.uint64)
    for at in range(0, n, PIECE):
        sums = prefix_sums(units[at : at + PIECE + k - 1])
        out[at : at + PIECE] = mixed((sums[k:] - sums[:-k]) * powers(len(sums) - k, inverse=True))
    return out


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word's bytes."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        end = int(np.searchsorted(ends, base + PIECE, "right"))
        if end <= first:  # a word longer than a piece
            end = first + 1
            out[first] = _long_hash(data[base : ends[first]])
        else:
            sums = prefix_sums(BYTE_CODES[data[base : ends[end - 1]]])
            out[first:end] = span_hashes(sums, starts[first:end] - base, ends[first:end] - base)
        first = end
    return out


def _long_hash(data: np.ndarray) -> np.uint64:
    """The hash that `span_hashes` gives to all of ``data``, worked out piece by piece."""
    total = 0
    for at in range(0, len(data), PIECE):
        codes = BYTE_CODES[data[at : at + PIECE]]
        total += int((codes * powers(len(codes))).sum(dtype=np.uint64)) * pow(BASE, at, 1 << 64)
    return mixed(np.array([total & _MASK], np.uint64))[0]


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive numbers."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def run_bounds(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]
