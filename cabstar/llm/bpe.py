"""Byte-level BPE encoding and decoding as a tree reduction.

Encoded texts form a monoid.  A text is halved until its pieces are short, the
pieces are encoded alone, and neighbours are joined again.  A join re-encodes
only a window around the seam, which grows until both of its ends lie where
white space follows a visible character.  The split pattern always starts a new
match there and never looks back across it, so tokens outside the window are
those of the whole text.  Decoding concatenates up the same kind of tree.

Null texts encode as empty ones.  Empty texts give no ids.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: How a text is cut before merging; no merge crosses a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
LEAF_IDS = 4096
FIRST_WINDOW = 32


class TreeCoder:
    """Encodes and decodes single texts with one vocabulary of ranked tokens."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self._tokens = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                         special_tokens={})
        self._leaf_chars = leaf_chars

    def _leaf(self, text: str) -> np.ndarray:
        return self._tokens.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if len(text) <= self._leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        return self._join(text[:middle], text[middle:],
                          self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, left: str, right: str, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        tail, head = _last_start(left), _first_start(right)
        kept_left = len(left_ids) - len(self._leaf(left[tail:])) if tail else 0
        kept_right = len(self._leaf(right[:head])) if head < len(right) else len(right_ids)
        seam = self._leaf(left[tail:] + right[:head])
        return np.concatenate([left_ids[:kept_left], seam, right_ids[kept_right:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= LEAF_IDS:
            return self._tokens.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _starts_match(text: str, at: int) -> bool:
    return text[at] in " \n" and not text[at - 1].isspace()


def _last_start(text: str) -> int:
    """The last place where a match surely starts, searched in growing windows; else 0."""
    window, end = FIRST_WINDOW, len(text)
    while end > 1:
        begin = max(1, len(text) - window)
        for at in range(end - 1, begin - 1, -1):
            if _starts_match(text, at):
                return at
        window, end = 2 * window, begin
    return 0


def _first_start(text: str) -> int:
    """The first place where a match surely starts, searched in growing windows; else the end."""
    window, begin = FIRST_WINDOW, 1
    while begin < len(text):
        end = min(len(text), window)
        for at in range(begin, end):
            if _starts_match(text, at):
                return at
        window, begin = 2 * window, max(begin, end)
    return len(text)


@lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> TreeCoder:
    return TreeCoder(rank_file)


def _vocabulary(spark: SparkSession, rank_path: str):
    """The rank file sent once to each executor; vocabularies take about a megabyte."""
    with open(rank_path, "rb") as source:
        return spark.sparkContext.broadcast(source.read())


def encoder(spark: SparkSession, rank_path: str):
    """A column function from texts to ``array<int>`` token ids."""
    vocabulary = _vocabulary(spark, rank_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary.value)
        ids = [coder.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.empty(0, np.uint32), *ids]).view(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return encode


def decoder(spark: SparkSession, rank_path: str):
    """A column function from ``array<int>`` token ids to the bytes they stand for."""
    vocabulary = _vocabulary(spark, rank_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(vocabulary.value)
        return pa.array([None if row is None else coder.decode(row) for row in id_rows(ids)],
                        pa.binary())

    return decode


def id_rows(ids: pa.ListArray):
    """Each row of a list column as a NumPy array, null for null rows."""
    ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
    valid = ids.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(ids)):
        yield flat[ends[i]:ends[i + 1]] if valid[i] else None


@F.arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """Hex SHA-256 of ids written as little-endian unsigned 32-bit integers."""
    import hashlib

    return pa.array([None if row is None else hashlib.sha256(row.astype("<u4").tobytes()).hexdigest()
                     for row in id_rows(ids)], pa.string())


def token_count(ids: Column) -> Column:
    return F.size(ids).cast("long")
