"""Toxicity by compression distance.

Two Zstandard dictionaries are trained: one on ordinary text, and one on the words
that stand in many more different contexts in toxic texts than in ordinary ones.  A
text is cut into short overlapping windows, each compressed twice: with the ordinary
dictionary, and with the toxic one before it.  The bytes that the toxic dictionary
saves are the window's gain.  How many windows reach each gain is calibrated on
labelled texts into a score from 0 to 1.

Windows are compressed where the text lies; nothing but the model is shared.  Null
and empty texts have no windows and get the score of a text without any gain.
Repeated rows are scored alike, and other columns are kept.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_BYTES, STEP_BYTES = 32, 16
#: Windows compressed in one call, which bounds the memory that a long text takes.
WINDOWS_AT_ONCE = 1 << 16
MOST_GAIN = 8
#: About how many labelled texts, drawn evenly by a hash of their id, a model is fitted on.
TRAINING_ROWS = 12_000
#: Characters of each training text that may enter the ordinary dictionary, and their total.
SAMPLE_CHARS, SAMPLE_TEXTS = 8_000, 3_000
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 4_096
#: A toxic word has this many times the contexts it has in ordinary text, and this many per toxic text.
LEAST_RATIO, LEAST_CONTEXTS = 8.0, 0.02
#: Words are also counted by their first letters, which endings leave alone.
STEM_CHARS = 5
LEVEL = 3


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; samples too few to train on are themselves the dictionary."""
    if sum(map(len, samples)) > 2 * size and len(samples) > 8:
        try:
            return zstandard.train_dictionary(size, samples, k=16 if size < 8192 else 64, d=6).as_bytes()
        except zstandard.ZstdError:
            pass
    return b"".join(samples)[-size:]


@dataclass(frozen=True)
class Dictionaries:
    ordinary: bytes
    toxic: bytes

    def _compressor(self, before: bytes) -> zstandard.ZstdCompressor:
        content = before + b" " * 8 + self.ordinary
        parameters = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=WINDOW_BYTES, dict_size=ORDINARY_BYTES + TOXIC_BYTES, write_content_size=0,
            write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(dict_data=shared, compression_params=parameters)

    def gain_counter(self):
        """A function from a text to its number of windows, and how many gain 1, 2, ... bytes or more."""
        with_toxic, without = self._compressor(self.toxic), self._compressor(b"\0" * len(self.toxic))

        def lengths(compressor: zstandard.ZstdCompressor, data: bytes, windows: np.ndarray) -> np.ndarray:
            packed = compressor.multi_compress_to_buffer(
                zstandard.BufferWithSegments(data, windows.tobytes()), threads=1)
            return np.fromiter(map(len, packed), np.int64, len(packed))

        def count(text: str | None) -> np.ndarray:
            data = (text or "").lower().encode()
            starts = np.arange(0, max(len(data) - (WINDOW_BYTES - STEP_BYTES), min(1, len(data))), STEP_BYTES)
            counts = np.zeros(MOST_GAIN + 1, np.int64)
            for begin in range(0, len(starts), WINDOWS_AT_ONCE):
                at = starts[begin:begin + WINDOWS_AT_ONCE]
                windows = np.stack([at, np.minimum(WINDOW_BYTES, len(data) - at)], 1).astype(np.uint64)
                gains = lengths(without, data, windows) - lengths(with_toxic, data, windows)
                counts += np.bincount(np.clip(gains, 0, MOST_GAIN), minlength=MOST_GAIN + 1)
            return counts[::-1].cumsum()[::-1]

        return count


@dataclass(frozen=True)
class Model:
    """Dictionaries, and the weights of a logistic regression on a text's gains."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def score(self, texts: Column) -> Column:
        """Each text's toxicity from 0 to 1."""
        dictionaries, weights = self.dictionaries, self.weights

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count = dictionaries.gain_counter()
            for batch in batches:
                gains = np.array([count(text.as_py()) for text in batch]).reshape(-1, MOST_GAIN + 1)
                yield pa.array(_probability(_features(gains) @ weights))

        return scored(texts)


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _features(gains: np.ndarray) -> np.ndarray:
    windows, reached = np.maximum(gains[:, :1], 1), gains[:, 1:]
    return np.hstack([np.ones((len(gains), 1)), np.log(windows), np.log1p(reached),
                      np.log1p(1000 * reached / windows)])


def _regression(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    scale = np.maximum(features.std(0), 1e-9)
    scale[0] = 1
    scaled, weights = features / scale, np.zeros(features.shape[1])
    for _ in range(steps):
        p = _probability(scaled @ weights)
        curvature = (scaled * (p * (1 - p))[:, None]).T @ scaled + np.eye(len(weights))
        weights += np.linalg.solve(curvature, scaled.T @ (labels - p) - weights)
    return weights / scale


def _toxic_words(labelled: DataFrame) -> list[tuple[str, int]]:
    """Words and stems with far more contexts in toxic texts than in ordinary ones, and how many.

    A context is the word before.  Copies of one text add none, so they don't count anew."""
    words = F.split(F.lower("text"), r"\s+")
    pairs = labelled.select("toxic", F.explode(F.arrays_zip(
        words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("pair"))
    pieces = F.explode(F.array(F.col("pair.word"), F.substring("pair.word", 1, STEM_CHARS))).alias("word")
    contexts = (pairs.select("toxic", pieces, "pair.before").where("word <> ''").distinct()
                .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")))
    texts = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")).first()
    if not texts.toxic:
        return []
    rate = (F.col("ordinary") + 1) / max(1, texts.ordinary)
    chosen = contexts.where((F.col("toxic") >= max(2, LEAST_CONTEXTS * texts.toxic))
                            & (F.col("toxic") / texts.toxic >= LEAST_RATIO * rate))
    # At most one word in LEAST_CONTEXTS' share of the sample's words can qualify, so the list stays short.
    return sorted((row.word, row.toxic) for row in chosen.select("word", "toxic").collect())


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """A model learnt from ``labels`` (doc_id and toxic, 0 or 1) and the ``documents`` they name.

    About TRAINING_ROWS labels are used.  Without any, no text is toxic."""
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    total = labels.count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * TRAINING_ROWS / max(total, 1)
    chosen = F.broadcast(labels.where(drawn))
    labelled = (documents.join(chosen, "doc_id").select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text"))
                .checkpoint())
    ordinary = (labelled.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS)
                .select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect())
    pieces = [row.text[i:i + 2000].lower().encode() for row in ordinary for i in range(0, len(row.text), 2000)]
    words = [f" {word} ".encode() for word, contexts in _toxic_words(labelled) for _ in range(contexts)]
    random.Random(0).shuffle(words)
    dictionaries = Dictionaries(_dictionary(pieces, ORDINARY_BYTES), _dictionary(
        [b"".join(words[i:i + 8]) for i in range(0, len(words), 4)], TOXIC_BYTES))

    @F.arrow_udf("array<long>")
    def gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = dictionaries.gain_counter()
        for batch in batches:
            yield pa.array([count(text.as_py()).tolist() for text in batch], pa.list_(pa.int64()))

    rows = labelled.select("toxic", gains("text").alias("gains")).collect()
    if not rows:
        return Model(dictionaries, np.array([-30.0] + [0.0] * (2 * MOST_GAIN + 1)))
    seen = np.array([row.gains for row in rows], float).reshape(-1, MOST_GAIN + 1)
    return Model(dictionaries, _regression(_features(seen), np.array([row.toxic for row in rows], float)))
