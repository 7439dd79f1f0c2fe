"""Removing passages that an earlier document already holds, by winnowing.

Every LEAST_WORDS words in a row have a hash.  Of WINDOW_WORDS neighbouring hashes the smallest
is kept as a mark, and so is one at each line's start.  Texts that share LEAST_WORDS +
WINDOW_WORDS - 1 words in a row thus share a mark, wherever the passage was pasted; of shorter
passages, those of whole lines and some others are found from LEAST_WORDS words on.
As a mark covers a passage of full length,
the first text that holds its hash holds all of that passage, and no other text need be
compared.  Marked passages that touch are joined, extended word by word at both ends against
their first texts, and deleted from every text but those.  If the first text holds only part
of a longer passage that later texts share, under WINDOW_WORDS words may stay at an end.

First is the smallest doc_id.  Null ids come before all others, rows that share an id and
a text are one document, and within a text the first passage stays: what is deleted begins
LEAST_WORDS words after it or later, also where few words repeat over and over.  Null texts stay null,
and texts under LEAST_WORDS words stay as they are.  A copy of a whole text becomes empty.
White space between words makes no difference.  All other columns are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cabstar.llm import bit_table
from cabstar.llm.text_bytes import BYTE_VALUES, groups, run_hashes, word_starts

LEAST_WORDS = 32
WINDOW_WORDS = 9
#: Bytes of each word's hash that are kept to extend passages.
HASH_BYTES = 3


def _words(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of UTF-8 ``data`` starts, its hash, and each text's first word.  The texts
    start at ``texts[:-1]``; the first and the last array have one entry more for the end."""
    start = np.append(word_starts(data, texts), texts[-1])
    return start, run_hashes(BYTE_VALUES[data], start[:-1], start[1:]), np.searchsorted(start, texts)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The bytes kept of each hash, one row a word."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]


def _slide(best: Callable, values: np.ndarray) -> np.ndarray:
    """The best of every WINDOW_WORDS neighbouring values."""
    count = len(values) - WINDOW_WORDS + 1
    out = values[:count]
    for i in range(1, WINDOW_WORDS):
        out = best(out, values[i:count + i])
    return out


def find_marks(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words at which marks start, their hashes, and each text's first word."""
    start, hashes, first = _words(data, texts)
    ends = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + LEAST_WORDS <= ends)
    grams = run_hashes(hashes, at, at + LEAST_WORDS)
    # The last words of each text start no passage, so that no window reaches into two texts.
    edge = WINDOW_WORDS - 1
    order = np.full(len(hashes) + 2 * edge, np.uint64(2**64 - 1))
    order[at + edge] = grams >> np.uint64(1)
    least = _slide(np.maximum, _slide(np.minimum, order))
    kept = (least[at] == order[at + edge]) | (data[start[at] - 1] == 10) | np.isin(at, first)
    return at[kept], grams[kept].view(np.int64), first


def _mark_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for count, data, starts in groups(batch.column(2)):
            at, keys, first = find_marks(data, starts)
            text = np.searchsorted(first, at, side="right") - 1
            rows = pa.array(text + done)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(keys),
                 pa.array(at - first[text], pa.int32())], names=["place", "row", "key", "at"])
            done += count


def _hash_words(wanted: Broadcast):
    """The short hashes of the words of each text in the bit table ``wanted``."""
    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.flatnonzero(bit_table.holds(wanted.value, np.asarray(batch.column(0)).view(np.uint64)))
            batch, done = batch.take(pa.array(rows)), 0
            for count, data, starts in groups(batch.column(1)):
                _, hashes, first = _words(data, starts)
                short = _short(hashes).tobytes()
                held = [short[HASH_BYTES * a:HASH_BYTES * b] for a, b in zip(first.tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, count), pa.array(held, pa.binary())], names=["first_row", "words"])
                done += count
    return batches_of


def _same(own: np.ndarray, source: np.ndarray) -> int:
    """How many words are the same from the start on."""
    count = min(len(own), len(source))
    differs = np.flatnonzero((own[:count] != source[:count]).any(axis=1))
    return int(differs[0]) if len(differs) else count


def _shorten(text: str, ends: list[dict]) -> str:
    """``text`` without the passages whose first and last marks are ``ends``."""
    data = text.encode()
    start, hashes, _ = _words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    own, kept, done, begin = _short(hashes), [], 0, 0
    for end in sorted(ends, key=lambda e: (e["at"], not e["opens"])):
        before, after = (np.frombuffer(end[k], np.uint8).reshape(-1, HASH_BYTES) for k in ("before", "after"))
        if end["opens"]:
            begin = end["at"] - _same(own[:end["at"]][::-1], before[::-1])
        if end["closes"]:
            stop = end["at"] + LEAST_WORDS
            stop += _same(own[stop:], after)
            kept.append(data[done:max(done, start[begin])])
            done = start[stop]
    return b"".join([*kept, data[done:]]).decode()


@F.arrow_udf(StringType())
def _without_repeats(texts: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.array([_shorten(text.as_py(), found.as_py()) if found.is_valid else None
                     for text, found in zip(texts, ends)], pa.string())


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without passages that an earlier text holds, in their own columns."""
    row, place = F.xxhash64("doc_id", "text"), F.coalesce("doc_id", F.lit(-2**63))
    texts = documents.where("text is not null").select(place.alias("place"), row.alias("row"), "text")
    marks = texts.mapInArrow(_mark_texts, "place long, row long, key long, at int")
    holders = Window.partitionBy("key").orderBy("place", "row", "at").rowsBetween(Window.unboundedPreceding, 0)
    repeated = (marks.select("row", "at", F.first("row").over(holders).alias("first_row"),
                             F.first("at").over(holders).alias("first_at"))
                .where((F.col("row") != F.col("first_row")) | (F.col("at") >= F.col("first_at") + LEAST_WORDS)))
    # Of marks whose passages touch, only the first and the last are needed.
    beside = Window.partitionBy("row").orderBy("at", "first_row", "first_at")
    ends = (repeated.withColumn("opens", F.coalesce(F.col("at") - F.lag("at").over(beside) > LEAST_WORDS, F.lit(True)))
            .withColumn("closes", F.coalesce(F.lead("at").over(beside) - F.col("at") > LEAST_WORDS, F.lit(True)))
            .where("opens or closes").checkpoint())
    # Words are only fetched from texts that a passage is compared with.
    wanted = bit_table.add(bit_table.empty(), ends.select(F.col("first_row").alias("key")))
    sources = (texts.select("row", "text")
               .mapInArrow(_hash_words(documents.sparkSession.sparkContext.broadcast(wanted)), "first_row long, words binary")
               .dropDuplicates(["first_row"]))
    reach = F.least("first_at", F.lit(WINDOW_WORDS - 1))
    before = F.substring("words", HASH_BYTES * (F.col("first_at") - reach) + 1, HASH_BYTES * reach)
    after = F.substring("words", HASH_BYTES * (F.col("first_at") + LEAST_WORDS) + 1, F.lit(HASH_BYTES * (WINDOW_WORDS - 1)))
    # The added columns' names must not meet those of the documents.
    found = (ends.join(sources, "first_row")
             .select(F.col("row").alias("_repeats_row"),
                     F.struct("at", "opens", "closes", before.alias("before"), after.alias("after")).alias("end"))
             .groupBy("_repeats_row").agg(F.collect_list("end").alias("_repeats")))
    joined = documents.withColumn("_repeats_row", row).join(found, "_repeats_row", "left")
    shorter = _without_repeats(F.when(F.col("_repeats").isNotNull(), F.col("text")), "_repeats")
    return joined.withColumn("text", F.coalesce(shorter, "text")).select(*documents.columns)
