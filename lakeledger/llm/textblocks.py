"""Vectorised access to the UTF-8 bytes of many texts at once, for use inside Arrow tasks.

A task receives record batches. ``text_blocks`` cuts them into blocks of about 128 KB
(always whole texts), so the arrays derived from a block stay in the processor's cache and
memory does not depend on the batch size. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 17

#: Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_LOWER = bytes(range(256)).lower()
_BYTE_SHIFT = np.uint64(0x2545F4914F6CDD1D)
_STEP = 0x9E3779B97F4A7C15 | 5
_STEP_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class TextBlock:
    """Consecutive texts: rows ``first .. first + len(offsets) - 1`` of their batch."""

    first: int
    data: np.ndarray      # uint8, the texts' bytes without separators
    offsets: np.ndarray   # int64, text i spans data[offsets[i]:offsets[i + 1]]

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte spans, and ``bounds[i]:bounds[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, target: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(
        0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + target, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z become a-z; every other byte stays."""
    return look_up(data, _LOWER)


def look_up(data: np.ndarray, table: bytes) -> np.ndarray:
    """``table[b]`` for every byte; ``bytes.translate`` is faster than array indexing."""
    return np.frombuffer(data.tobytes().translate(table), dtype=np.uint8)


NOT_SPACE = bytes(b not in SPACES for b in range(256))


def find_words(data: np.ndarray, offsets: np.ndarray, inside: bytes = NOT_SPACE) -> Words:
    """Maximal runs of bytes whose entry in ``inside`` is 1; runs never cross texts."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    member = look_up(data, inside).view(bool)
    begins = member.copy()
    begins[1:] &= ~member[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = member[edges]
    finishes = member.copy()
    finishes[:-1] &= ~member[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    finishes[last] = member[last]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = max(size, BLOCK_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans that depend on their content alone."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    values = data.astype(np.uint64)
    values += _BYTE_SHIFT
    values *= _power_table(_STEP, len(data))[:len(data)]
    np.cumsum(values, out=sums[1:])
    back = _power_table(_STEP_BACK, len(data) + 1)
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * back[starts] + lengths)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive hashes, order included."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_STEP) + hashes[i:i + count]
    return mix(total)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each ``bounds[i]:bounds[i + 1]`` (zero where empty)."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.result_type(
        values.dtype, np.int64) if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def extended(rows: DataFrame, columns: str) -> StructType:
    """Schema of ``rows`` with further columns, given as a DDL list, at the end."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(columns).fields])
