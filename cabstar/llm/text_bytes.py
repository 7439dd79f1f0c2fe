"""Hashing the parts of many texts at once, over their UTF-8 bytes in NumPy."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes; a longer text is handled alone.
BYTES_AT_ONCE = 1 << 19
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: A random number for each byte.
ALL_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: The same, where white space counts as nothing.
BYTE_VALUES = ALL_BYTE_VALUES.copy()
BYTE_VALUES[:33] = 0
#: The same without ASCII punctuation and case.
_LETTER_VALUES = BYTE_VALUES.copy()
_LETTER_VALUES[[ord(c) for c in string.punctuation]] = 0
_LETTER_VALUES[65:91] = _LETTER_VALUES[97:123]


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number, and of its inverse, modulo 2**64."""
    up = np.full(1 << bits, _ODD)
    down = np.full(1 << bits, np.uint64(pow(int(_ODD), -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of ``values``, wherever it lies."""
    up, down = _powers(max(16, int(len(values)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])])
    run = (total[end] - total[begin]) * down[begin]
    run = (run ^ (run >> np.uint64(32))) * _MIX
    return run ^ (run >> np.uint64(29))


def runs(inside: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts and ends; none reaches into the next text.

    The texts start at ``texts[:-1]``."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts] = True
    edge[1:-1] |= ~inside[:-1] | ~inside[1:]
    return np.flatnonzero(inside & edge[:-1]), np.flatnonzero(inside & edge[1:]) + 1


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words start in ``data``, whose texts start at ``texts[:-1]``.

    Each text that isn't empty starts a word, even with white space."""
    space = data <= 32
    begins = ~space
    begins[1:] &= space[:-1]
    begins[texts[:-1][texts[:-1] < texts[1:]]] = True
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, without those that are only punctuation, and each text's first word."""
    begin = word_starts(data, texts)
    hashes = run_hashes(_LETTER_VALUES[data], begin, np.append(begin[1:], len(data)).astype(np.int64)[:len(begin)])
    kept = hashes != 0
    return hashes[kept], np.searchsorted(begin[kept], texts)


def groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in groups of about BYTES_AT_ONCE: how many, their bytes, and where each starts."""
    raw = texts.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data, begin = np.frombuffer(raw.buffers()[2] or b"", np.uint8), 0
    while begin < len(raw):
        end = int(np.searchsorted(offsets, offsets[begin] + BYTES_AT_ONCE, side="right")) - 1
        end = min(max(begin + 1, end), len(raw))
        yield end - begin, data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]
        begin = end
