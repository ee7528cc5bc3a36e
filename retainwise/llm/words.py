"""Word positions and word hashes of whole Arrow text columns, computed with NumPy.

Texts are handled as UTF-8 bytes.  Both word patterns used in this package can
be decided byte by byte, because every byte of a non-ASCII character is 0x80 or
higher.  A word's hash is the difference of two prefix sums, so that the cost is
a few array operations per block of text, whatever the number of words.  Hashes
depend only on the word's bytes and are the same on every machine.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are tokenised in blocks of about this many bytes; one longer text forms
# a block of its own.
BLOCK_BYTES = 1 << 19

_codes = np.arange(256)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)

# [^\x20\x09-\x0D]+ : anything but ASCII white space
NON_SPACE = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
# [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ on lower-cased text: digits, a-z and non-ASCII characters
ALPHANUMERIC = (((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A))
                | (_codes >= 0x80))

_BYTE_VALUES = np.random.default_rng(20240917).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        if len(table) == 1:
            gc.collect()   # the tables of a reused worker's earlier tasks are only in reference cycles
        size = 1 << (size - 1).bit_length()
        base = _BASE if kind == "up" else _BASE_INVERSE
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.multiply.accumulate(steps)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a block of texts, in text order."""

    data: np.ndarray      # lower-cased bytes of the block
    starts: np.ndarray    # first byte of each word within `data`
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # 64-bit hash of each word
    first: np.ndarray     # text i holds the words first[i] : first[i + 1]
    sums: np.ndarray      # prefix sums that hashes are taken from
    rows: slice           # the texts' rows in the column

    def word(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its n + 1 offsets; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of rows holding about `size` bytes each, at least one row."""
    row, count = 0, len(offsets) - 1
    while row < count:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), count)
        yield slice(row, end)
        row = end


def tokenize(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray) -> Iterator[Words]:
    """Lower-case A-Z and split every text of the column into words, block by block."""
    data, offsets = text_buffers(column)
    for rows in blocks(offsets):
        bounds = offsets[rows.start:rows.stop + 1]
        block = LOWER[data[bounds[0]:bounds[-1]]]
        bounds = bounds - bounds[0]
        inside = word_bytes[block]
        before = np.empty(len(block) + 1, bool)
        before[0] = False
        before[1:] = inside
        before[bounds] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.empty(len(block) + 1, bool)
        after[:-1] = inside
        after[bounds] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _power("up", len(block) + 1)[:len(block)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power("down", len(block) + 1)[starts])
        yield Words(block, starts, ends, hashes, np.searchsorted(starts, bounds), sums, rows)


def prefix_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the first `size` bytes of each word, or of the whole word if shorter."""
    ends = np.minimum(words.ends, words.starts + size)
    return mix((words.sums[ends] - words.sums[words.starts]) * _power("down", len(words.sums))[words.starts])


def hash_word(word: str) -> int:
    """The hash that `tokenize` gives to a word."""
    found = next(tokenize(pa.array([word]), np.ones(256, bool)))
    return int(found.hashes[0])


_STEPS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 2**64) for k in range(64)], np.uint64)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive words; len(hashes) - length + 1 values."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total += hashes[k:k + count] * _STEPS[k]
    return mix(total)
