"""Mining collocations: phrases whose words stand together more often than apart.

Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and the pieces into
words.  A phrase is a run of 2 to LONGEST words of one piece; each language is mined on its own.

Counting every phrase would keep a counter for nearly every position of the corpus.  Instead,
phrases are dealt by hash, and each partition keeps a Misra-Gries summary: whenever it outgrows
its capacity, the same amount is taken from all counters, and those at zero go.  Such a summary
never takes ``least`` from a counter as long as its capacity exceeds the partition's occurrences
divided by ``least``, so every phrase with that many occurrences survives.  Lengths are mined one
after another, as a phrase can only be frequent if its parts are.  A last pass over the texts
counts the survivors exactly, by their words.

Survivors are handed to the next pass as a bit table of fixed size.  A bit may stand for several
phrases, which costs some needless counting and changes no result.

Null texts are empty and a null language is ``und``.  Repeated rows count as often as they stand.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.llm import bit_table
from cabstar.llm.text_bytes import ALL_BYTE_VALUES, groups, run_hashes, runs

LONGEST = 4
#: Lengths that are mined in one pass.
PASSES = ((1,), (2,), (3, 4))
LEAST = 30
#: A longer phrase with this percentage of a phrase's occurrences replaces it.
MOST_INSIDE_PERCENT = 80
SCORE_SCALE = 2_000_000
#: Counters of one summary, of 12 bytes each.
CAPACITY = 1 << 20
#: Occurrences that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 22
SPELLED_AT_ONCE = 1 << 19
#: Bits of a phrase's hash that are mined.  Phrases that share them survive together.
KEY_BITS = 40

_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP[[32, 9]] = True
_GAP |= _BREAK


class Words:
    """The words of texts in UTF-8 ``data`` and the pieces they stand in."""

    def __init__(self, data: np.ndarray, texts: np.ndarray, salts: np.ndarray):
        self.data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
        self.begin, self.end = runs(~_GAP[data], texts)
        self.text = np.searchsorted(texts, self.begin, side="right") - 1
        cuts = _BREAK[data].astype(np.int64)
        cuts[texts[texts < len(data)]] += 1
        self.piece = np.cumsum(cuts)[self.begin]
        self._hashes = run_hashes(ALL_BYTE_VALUES[self.data], self.begin, self.end)
        self._salts = salts

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each phrase of so many words, and its hash within its language."""
        at = np.arange(max(0, len(self.begin) - length + 1))
        at = at[self.piece[at] == self.piece[at + length - 1]]
        keys = run_hashes(self._hashes, at, at + length) ^ self._salts[self.text[at]]
        return at, (keys ^ keys >> np.uint64(31)) * np.uint64(0x9E6C63D0876A9A47)

    def survivors(self, length: int, sieve: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of :meth:`phrases` whose runs of ``parts`` words are all in the sieve."""
        at, keys = self.phrases(length)
        part, part_keys = self.phrases(parts)
        lacks = np.ones(len(self.begin) + 1, np.int64)
        lacks[part] = ~_in_sieve(sieve, part_keys)
        missing = np.concatenate([[0], np.cumsum(lacks)])
        whole = missing[at + length - parts + 1] == missing[at]
        return at[whole], keys[whole]

    def spell(self, at: int, length: int) -> bytes:
        return b" ".join(self.data[self.begin[at]:self.end[at + length - 1]].tobytes().split())


def _in_sieve(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return bit_table.holds(sieve, keys >> np.uint64(64 - KEY_BITS))


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], first) if len(keys) else counts[:0]


class Summary:
    """A mergeable Misra-Gries summary that keeps every key with ``least`` occurrences."""

    def __init__(self, least: int, capacity: int):
        self.least, self.capacity, self.taken = least, capacity, 0
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self._new, self._size = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((keys, counts))
        self._size += len(keys)
        if self._size > self.capacity:
            self._merge()

    def _merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self._new)
        self.keys, self.counts = _add_up(np.concatenate(keys), np.concatenate(counts))
        self._new, self._size = [], 0
        while len(self.keys) > self.capacity:
            cut = -np.partition(-self.counts, self.capacity)[self.capacity]
            if self.taken + cut >= self.least:
                # The capacity was not over the occurrences divided by ``least``.
                self.capacity *= 2
                continue
            self.taken += int(cut)
            kept = self.counts > cut
            self.keys, self.counts = self.keys[kept], self.counts[kept] - cut

    def survivors(self) -> np.ndarray:
        """The keys that may have ``least`` occurrences, with all that do."""
        self._merge()
        return self.keys[self.counts + self.taken >= self.least]


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, small ones in few bytes."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)


def _tally(lengths: tuple[int, ...], sieve: Broadcast, partitions: int):
    """How often each task's texts hold each phrase whose parts are in the sieve: for each partition,
    the steps between the phrases' sorted hashes, then their counts."""
    bounds = np.array([(i << KEY_BITS) // partitions for i in range(partitions + 1)], np.uint64)

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
        places = np.searchsorted(keys, bounds)
        held = np.flatnonzero(np.diff(places))
        packed = [_pack(np.concatenate([np.diff(keys[a:b], prepend=np.uint64(0)), counts[a:b].astype(np.uint64)]))
                  for a, b in zip(places[held], places[held + 1])]
        return pa.RecordBatch.from_arrays([pa.array(held), pa.array(packed, pa.binary())], names=["part", "counts"])

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            done, salts = 0, np.asarray(batch.column(1)).view(np.uint64)
            for count, data, texts in groups(batch.column(0)):
                words = Words(data, texts, salts[done:done + count])
                for length in lengths:
                    keys = (words.phrases(1) if length == 1
                            else words.survivors(length, sieve.value, min(lengths) - 1))[1]
                    waiting.append(keys >> np.uint64(64 - KEY_BITS))
                    size += len(keys)
                done += count
                if size > COUNTED_AT_ONCE:
                    yield counted(waiting)
                    waiting, size = [], 0
        yield counted(waiting)
    return batches_of


def _summarise(least: int):
    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = defaultdict(lambda: Summary(least, CAPACITY))
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                steps, counts = np.split(_unpack(packed.as_py()), 2)
                summaries[part].add(np.cumsum(steps), counts)
        for summary in summaries.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.survivors())], names=["key"])
    return batches_of


def _spell(sieve: Broadcast, partitions: int):
    """The occurrences of every phrase in the sieve, packed for each language and partition; the
    empty phrase counts all words."""
    def counted(found: Counter) -> pa.RecordBatch:
        parts = defaultdict(list)
        for lang, phrase in sorted(found):
            parts[lang, zlib.crc32(phrase) % partitions].append(phrase)
        rows = [(lang, part, zstandard.compress(b"\n".join(own)), _pack(np.array([found[lang, p] for p in own])))
                for (lang, part), own in parts.items()]
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
            names=["lang", "part", "phrases", "counts"])

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            done, salts, langs = 0, np.asarray(batch.column(1)).view(np.uint64), batch.column(2).to_pylist()
            for count, data, texts in groups(batch.column(0)):
                words = Words(data, texts, salts[done:done + count])
                for i, total in enumerate(np.bincount(words.text, minlength=count).tolist()):
                    found[langs[done + i], b""] += total
                for length in range(1, LONGEST + 1):
                    at, keys = words.phrases(length)
                    held = _in_sieve(sieve.value, keys)
                    _, first, often = np.unique(keys[held], return_index=True, return_counts=True)
                    first = at[held][first]
                    for place, text, n in zip(first.tolist(), words.text[first].tolist(), often.tolist()):
                        found[langs[done + text], words.spell(place, length)] += n
                done += count
                if len(found) > SPELLED_AT_ONCE:
                    yield counted(found)
                    found = Counter()
        yield counted(found)
    return batches_of


def _add_phrases(least: int):
    """The phrases of each partition with their occurrences in all texts, which meet there."""
    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)
        for batch in batches:
            for lang, _, packed, counts in zip(*batch.columns):
                own = found[lang.as_py()]
                for phrase, n in zip(zstandard.decompress(packed.as_py()).split(b"\n"), _unpack(counts.as_py()).tolist()):
                    own[phrase] += n
        for lang, counts in found.items():
            kept = [(phrase, n) for phrase, n in counts.items() if n >= least or not phrase]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(kept)), pa.array([p for p, _ in kept], pa.binary()).cast(pa.string()),
                 pa.array([n for _, n in kept], pa.int64())], names=["lang", "phrase", "n"])
    return batches_of


def count_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` and its occurrences ``n``, for each phrase of 1 to LONGEST words with at
    least ``least`` of them; the empty phrase has the count of all words."""
    spark = documents.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.where("text is not null").select("text", F.xxhash64(lang).alias("salt"), lang.alias("lang"))
    # Half of a summary's greatest mass for each partition; a word takes two bytes or more.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (CAPACITY * least // 2))
    sieve = bit_table.empty()
    for lengths in PASSES:
        tallied = texts.select("text", "salt").mapInArrow(
            _tally(lengths, spark.sparkContext.broadcast(sieve), partitions), "part long, counts binary")
        sieve = bit_table.add(sieve, tallied.repartition(partitions, "part").mapInArrow(_summarise(least), "key long"))
    return (texts.mapInArrow(_spell(spark.sparkContext.broadcast(sieve), partitions),
                             "lang string, part int, phrases binary, counts binary")
            .repartition(partitions, "part").mapInArrow(_add_phrases(least), "lang string, phrase string, n long"))


def _words_of(phrase: str, begin, length) -> F.Column:
    return F.array_join(F.slice(F.split(phrase, " "), begin, length), " ")


def mine_phrases(documents: DataFrame, least: int = LEAST, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language, by the score of their weakest cut.

    Cut in two, a phrase with ``a`` occurrences scores ``a`` against those of its parts, ``l`` and
    ``r``: SCORE_SCALE * a / (l + r), rounded down.  Phrases that mostly stand inside a longer one
    are left out.  ``n`` counts all words of the language.  Ties go to the more frequent phrase,
    then to the smaller text."""
    counted = count_phrases(documents, least).checkpoint()
    known = counted.where("phrase <> ''").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    phrases = (counted.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), F.col("n").alias("a"))
               .where("words > 1"))

    place, length = F.col("place"), F.col("length")
    inside = (phrases.where("words > 2")
              .select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
              .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - length + 1)).alias("place"))
              .groupBy("lang", _words_of("phrase", place, length).alias("phrase")).agg(F.max("a").alias("longer")))
    phrases = (phrases.join(inside, ["lang", "phrase"], "left")
               .where(F.col("longer").isNull() | (100 * F.col("longer") < MOST_INSIDE_PERCENT * F.col("a"))))

    cut = F.col("cut")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"),
                          F.col("words"))
    for name, part in (("l", _words_of("phrase", F.lit(1), cut)), ("r", _words_of("phrase", cut + 1, F.col("words") - cut))):
        cuts = cuts.withColumn("part", part).join(known.withColumnRenamed("part_n", name), ["lang", "part"]).drop("part")
    # The product may need more than 64 bits.
    score = F.expr(f"cast({SCORE_SCALE} as decimal(18, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("weakest"))
              .groupBy("lang", "phrase", "a").agg(F.min("weakest").alias("weakest")))

    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    totals = counted.where("phrase = ''").select("lang", "n")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))
