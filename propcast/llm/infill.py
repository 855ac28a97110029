"""Fill-in-the-middle training texts: a middle part moves to the end, behind markers.

A text is cut at two drawn places between words.  All texts of a batch are
rearranged at once: the cuts give every part the distance that it moves, a running
sum spreads these distances over the bytes, and one indexed write puts each byte
into its place.  Reading the same places back restores the texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from propcast.llm.texts import column_bytes, in_slices

FORMS = ("plain", "psm", "spm")
_PLAIN, _PSM, _SPM = range(3)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_DIGIT = np.zeros(256, np.int64)
_DIGIT[list(b"0123456789abcdef")] = np.arange(16)


class Markers(NamedTuple):
    """What stands before the prefix, the suffix and the middle.

    No marker may begin with what another or itself ends with, so that they are
    found again whatever text surrounds them.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Shares(NamedTuple):
    """Percent of all texts that are rearranged, and of these the percent with the suffix first."""

    moved: int = 50
    suffix_first: int = 80


def draws(key: Column, seed: int = 42) -> Column:
    """Digest of seed and key from which a row's cuts and form are drawn; reruns agree."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)


def _numbers(digests: pa.Array) -> np.ndarray:
    """The first four 32-bit numbers of each digest, one row per digest."""
    data, _ = column_bytes(digests)
    return _DIGIT[data.reshape(-1, 64)[:, :32]].reshape(-1, 4, 8) @ (1 << np.arange(28, -1, -4))


def _cut_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units end, and the entry at which each text begins; a unit is a word with the space before it, or last space."""
    solid = ~_SPACE[data]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = True
    points = np.append(0, np.flatnonzero(last) + 1)
    return points, np.searchsorted(points, offsets, "right") - 1


def _found(data: np.ndarray, marker: str) -> np.ndarray:
    """Positions at which a marker begins."""
    raw = marker.encode()
    at = np.flatnonzero(data[: max(len(data) - len(raw) + 1, 0)] == raw[0])
    for k, byte in enumerate(raw[1:], 1):
        at = at[data[at + k] == byte]
    return at


def _layout(form: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin of prefix, middle and suffix in each rearranged text, one row each, and the texts' sizes.

    ``sizes`` has the same rows; ``marks`` holds the markers' sizes in that order.
    """
    prefix, middle, suffix = sizes
    of_prefix, of_middle, of_suffix = marks
    psm = [of_prefix, of_prefix + prefix + of_suffix + suffix + of_middle, of_prefix + prefix + of_suffix]
    spm = [of_suffix + suffix + of_prefix, of_suffix + suffix + of_prefix + prefix + of_middle, of_suffix]
    plain = [0, prefix, prefix + middle]
    begins = np.array([np.choose(form, choice) for choice in zip(plain, psm, spm)])
    return begins, sizes.sum(0) + np.where(form == _PLAIN, 0, marks.sum())


def _places(begins: np.ndarray, moved: np.ndarray, total: int) -> np.ndarray:
    """New place of each of ``total`` bytes, given where the parts begin before and after the move."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, begins.T.ravel(), np.diff((moved - begins).T.ravel(), prepend=0))
    return np.arange(total) + np.cumsum(change[:-1])


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


_RESULT = pa.struct([("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def rearrange(texts: pa.Array, digests: pa.Array, markers: Markers = Markers(), shares: Shares = Shares()) -> pa.Array:
    """The column function behind :func:`rearranged`."""
    data, offsets = column_bytes(texts)
    points, first = _cut_points(data, offsets)
    units = np.diff(first)
    one, two, moves, order = _numbers(digests).T
    cuts = np.sort([one % (units + 1), two % (units + 1)], axis=0)
    begins = np.array([offsets[:-1], *points[first[:-1] + cuts]])
    sizes = np.diff(begins, axis=0, append=offsets[None, 1:])
    stays = (units == 0) | (moves % 100 >= shares.moved)
    for marker in markers:
        stays[np.searchsorted(offsets, _inside(_found(data, marker), offsets, len(marker.encode())), "right") - 1] = True
    form = np.where(stays, _PLAIN, np.where(order % 100 < shares.suffix_first, _SPM, _PSM))
    raw = [np.frombuffer(m.encode(), np.uint8) for m in (markers.prefix, markers.middle, markers.suffix)]
    local, lengths = _layout(form, sizes, np.array([len(m) for m in raw]))
    ends = np.append(0, np.cumsum(lengths))
    moved = local + ends[:-1]
    out = np.empty(ends[-1], np.uint8)
    out[_places(begins, moved, len(data))] = data
    for marker, begin in zip(raw, moved[:, form != _PLAIN]):
        out[begin[:, None] - len(marker) + np.arange(len(marker))] = marker
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    prefix, middle = chars[begins[1:]] - chars[begins[:-1]]
    columns = [pa.array(units, pa.int64()), pa.array(np.array(FORMS)[form], pa.string())]
    columns += [pa.array(c, pa.int64(), mask=form == _PLAIN) for c in (prefix, middle)]
    return pa.StructArray.from_arrays([*columns, _strings(out, ends)], fields=list(_RESULT))


def _inside(at: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Those positions whose ``size`` bytes lie in one text."""
    return at[at + size <= offsets[np.searchsorted(offsets, at, "right")]] if len(at) else at


def restore(outputs: pa.Array, forms: pa.Array, markers: Markers = Markers()) -> pa.Array:
    """The column function behind :func:`restored`."""
    data, ends = column_bytes(outputs)
    form = np.array([FORMS.index(f) for f in forms.to_pylist()], np.int64)
    marks = np.array([len(m.encode()) for m in (markers.prefix, markers.middle, markers.suffix)])
    at = []
    for marker in (markers.prefix, markers.middle, markers.suffix):
        found = np.append(_found(data, marker), len(data))
        at.append(found[np.searchsorted(found, ends[:-1])])
    of_prefix, of_middle, of_suffix = at
    middle = ends[1:] - of_middle - marks[1]
    prefix = np.where(form == _PSM, of_suffix, of_middle) - of_prefix - marks[0]
    suffix = np.where(form == _PSM, of_middle, of_prefix) - of_suffix - marks[2]
    whole = np.array([np.diff(ends), 0 * ends[1:], 0 * ends[1:]])
    sizes = np.where(form == _PLAIN, whole, [prefix, middle, suffix])
    local, _ = _layout(form, sizes, marks)
    offsets = np.append(0, np.cumsum(sizes.sum(0)))
    begins = offsets[:-1] + np.array([0 * sizes[0], sizes[0], sizes[0] + sizes[1]])
    return _strings(data[_places(begins, local + ends[:-1], offsets[-1])], offsets)


def rearranged(text: Column, draw: Column, markers: Markers = Markers(), shares: Shares = Shares()) -> Column:
    """A text with its middle part at the end: struct of ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, which leaves the text as it is.  Texts that hold a marker stay plain,
    and so do NULL and empty ones, whose output is "".  ``draw`` comes from :func:`draws`.
    """

    @arrow_udf(from_arrow_type(_RESULT))
    def moved(texts: pa.Array, digests: pa.Array) -> pa.Array:
        return in_slices(lambda t, d: rearrange(t, d, markers, shares), texts, digests)

    return moved(text, draw)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text from which :func:`rearranged` made this output in this form."""

    @arrow_udf("string")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return in_slices(lambda o, f: restore(o, f, markers), outputs, forms)

    return back(output, form)
