"""Words of Arrow text columns as arrays of 64-bit hashes.

The operators look at hundreds of words per document.  Working on the bytes of a
whole column at once, instead of on Python strings, keeps that cheap.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLOCK = 1 << 18
SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each bit depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_EXACT_BYTES = mix64(np.arange(1, 257, dtype=np.uint64))
_FOLDED_BYTES = _EXACT_BYTES[_LOWER]


class Spans(NamedTuple):
    """Pieces of the texts of a column: byte positions, hashes, and where each text's pieces begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def strings(self, which: np.ndarray) -> list[bytes]:
        raw = self.data
        return [raw[a:b].tobytes() for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column and the position where each text begins, NULL as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def in_slices(function: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply a function to neighbouring rows of at most SLICE bytes at a time and join the results.

    The arrays made from a text take many times its size; slices keep a task's
    memory the same however many and long the texts of a batch are.  Only a
    single longer text makes a larger slice.
    """
    sizes = sum(pc.fill_null(pc.binary_length(c) if not pa.types.is_list(c.type) else pc.list_value_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    number = np.cumsum(sizes) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(sizes)]
    parts = [function(*(c.slice(a, b - a) for c in columns)) for a, b in zip(cuts[:-1], cuts[1:])]
    joined = pa.concat_arrays(parts)
    del parts
    pa.default_memory_pool().release_unused()
    return joined


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; ``codes`` gives the value of each byte.

    A span's hash is a polynomial in its bytes, taken from running sums over
    blocks of the data, so that the work is the same for long and short spans.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(starts, starts[first] + _BLOCK)), first + 1)
        low, high = int(starts[first]), int(ends[last - 1])
        powers = np.full(high - low, _BASE)
        powers[:1] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * powers, out=sums[1:])
        back = np.full(int(starts[last - 1]) - low + 1, _INVERSE)
        back[:1] = 1
        np.multiply.accumulate(back, out=back)
        at = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[at]) * back[at]
        first = last
    return mix64(out ^ (ends - starts).astype(np.uint64))


def words(texts: pa.Array) -> Spans:
    """Words of each text, hashed with A-Z in lower case."""
    data, offsets = column_bytes(texts)
    solid = ~_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[begins] = solid[begins]
    starts = np.flatnonzero(opens)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = solid
    closes[1:-1] &= ~solid[1:] | opens[1:]
    ends = np.flatnonzero(closes)
    return Spans(data, starts, ends, span_hashes(data, starts, ends, _FOLDED_BYTES), np.searchsorted(starts, offsets))


def cut_texts(texts: pa.Array, cuts: np.ndarray) -> Spans:
    """Texts cut between neighbouring bytes a and b where ``cuts[a, b]``; hashes tell case apart."""
    data, offsets = column_bytes(texts)
    opens = np.zeros(len(data), bool)
    opens[1:] = cuts[data[:-1], data[1:]]
    opens[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return Spans(data, starts, ends, span_hashes(data, starts, ends, _EXACT_BYTES), np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words of one text; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        out = out * _BASE + hashes[k : len(hashes) - size + 1 + k]
    return mix64(out + np.uint64(size))


def gather(values: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``values[starts[c]:starts[c + 1]]`` for each code.

    Returns the joined values and the length of each slice.
    """
    lengths = starts[codes + 1] - starts[codes]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[codes] - (ends - lengths), lengths) + np.arange(total)], lengths


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds
