"""Word and shingle hashes of Arrow text columns, computed with numpy over whole byte buffers.

Both kinds of word are decided byte by byte (all separators are ASCII), so the
hashes need no Python string per word. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A batch is cut into runs of rows with about this much text; one longer text is a run of its own.
RUN_BYTES = 2_000_000

BYTES = np.arange(256)
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)
# Words are runs of anything but ASCII white space.
SPACED = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
# Words are runs of ASCII letters and digits and of all other characters outside ASCII.
ALPHANUMERIC = (
    ((BYTES >= 0x30) & (BYTES <= 0x39))
    | ((BYTES >= 0x41) & (BYTES <= 0x5A))
    | ((BYTES >= 0x61) & (BYTES <= 0x7A))
    | (BYTES >= 0x80)
)

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
WORD_FACTORS = _random.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93), (32, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


@dataclass
class Words:
    """The words of a run of texts: hash and row of each, and where each row's words begin."""

    hashes: np.ndarray
    row: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every ``size`` consecutive words of a row, and the position of its first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += self.hashes[k : k + n] * WORD_FACTORS[k]
        at = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        return mix(total[at]), at


def hash_words(texts: pa.Array, is_word: np.ndarray, longest: int | None = None) -> Words:
    """Words of the texts with A to Z in lower case; a null text has none.

    With ``longest``, only that many of a word's first bytes count for its hash.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]
    offsets = offsets - first
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    bounds = np.searchsorted(starts, offsets)
    if longest:
        ends = np.minimum(ends, starts + longest)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds)


def runs(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of bounded text, so that a task's memory does not follow the batch size."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        first, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > RUN_BYTES:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < len(batch):
            yield batch.slice(first)
