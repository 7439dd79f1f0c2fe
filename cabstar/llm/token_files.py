"""Token ids in files of 64-bit words, by Simple-8b coding.

The top four bits of a word select how many ids of which width fill the other 60.
Selector 15 is an escape: the next word holds one id in full.  Ids are packed in
blocks of ``BLOCK_IDS``, and a file lists where each block starts, so any range is
decoded without what comes before it, with a few NumPy operations per selector.

Layout: the packed words; the first word of each block; doc_id and number of ids of
each document; three counts and a closing mark.

A null text counts as empty: its document holds the end id alone.  Documents without an id
come first and are stored under NO_ID, the smallest number there is; rows that share an id
follow each other in any order.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cabstar.llm.shared_files import one_task_each, open_for_reading, write_new

NO_ID = -2**63
#: How many ids a word holds, and their width in bits, by selector.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
           (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 15
BLOCK_IDS = 1024
FILE_END = b"S8BWORDS"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
END_ID = 0
#: Ids that are packed or unpacked in one step, a multiple of BLOCK_IDS.
PACKED_AT_ONCE = 1 << 18
FILE_WORDS = 1 << 24
#: Byte-level vocabularies write bytes without a visible Latin-1 character as U+0100 and up.
VISIBLE = {byte: 256 + i for i, byte in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
VISIBLE_NEWLINE = chr(VISIBLE[ord("\n")])
#: Latin letters and a mark after them.
SIMPLE_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([,.]?)")
SPACE_AFTER_SPACE = re.compile(r"\s ")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids`` and the first word of each block.

    Each word takes as many ids as fit.  All blocks advance together, one word at
    a time."""
    ids = np.asarray(ids, np.uint64)
    n, starts = len(ids), np.arange(0, len(ids), BLOCK_IDS)
    most = LAYOUTS[0][0]
    # Widths by block, with columns too wide for any word at the end of each.
    widths = np.full((len(starts), BLOCK_IDS + most), 255, np.uint8)
    flat = np.full(len(starts) * BLOCK_IDS, 255, np.uint8)
    flat[:n] = np.frexp(ids.astype(np.float64))[1]
    widths[:, :BLOCK_IDS] = flat.reshape(-1, BLOCK_IDS)
    select = np.full((len(starts), BLOCK_IDS), ESCAPE, np.uint8)
    widest, reach = widths, 1
    for selector in range(len(LAYOUTS) - 1, -1, -1):
        count, width = LAYOUTS[selector]
        while reach < count:
            step = min(reach, count - reach)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        select[widest[:, :BLOCK_IDS] <= width] = selector
    select = select.reshape(-1)[:n]
    take = np.array([count for count, _ in LAYOUTS] + [0, 1])[select]
    chosen, at, ends = np.zeros(n, bool), starts.copy(), np.minimum(starts + BLOCK_IDS, n)
    while len(at):
        chosen[at] = True
        at = at + take[at]
        at, ends = at[at < ends], ends[at < ends]
    first = np.flatnonzero(chosen)
    escaped = select[first] == ESCAPE
    target = np.arange(len(first)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(first) + int(escaped.sum()), np.uint64)
    for selector, (count, width) in enumerate(LAYOUTS):
        mine = select[first] == selector
        word = np.full(int(mine.sum()), selector << 60, np.uint64)
        for k in range(count):
            word |= ids[first[mine] + k] << np.uint64(k * width)
        words[target[mine]] = word
    words[target[escaped]] = np.uint64(ESCAPE << 60)
    words[target[escaped] + 1] = ids[first[escaped]]
    return words, target[np.searchsorted(first, starts)]


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that ``words``, read from the start of a block, hold."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    if (selectors == ESCAPE).any():
        plain = np.ones(len(words), bool)
        for at in np.flatnonzero(selectors == ESCAPE):
            if plain[at]:
                plain[at + 1] = False
        heads = np.flatnonzero(plain)
    else:
        heads = np.arange(len(words))
    counts = np.array([count for count, _ in LAYOUTS] + [0, 1])[selectors[heads]]
    place = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for selector, (count, width) in enumerate(LAYOUTS):
        mine = selectors[heads] == selector
        word, to = words[heads[mine]], place[mine]
        for k in range(count):
            ids[to + k] = (word >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    mine = selectors[heads] == ESCAPE
    ids[place[mine]] = words[heads[mine] + 1]
    return ids


class WordwiseEncoder:
    """The tokenizer's ids of whole texts, merging each distinct word once.

    Its split pattern always starts a new match at a space after a visible
    character, so a text's ids are those of its words, each with the space before
    it.  Texts with more white space before a space are encoded at once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        self._marks = dict(zip(",.", self._encode([",", "."])), **{"": b""})

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words with the space before each.  A word of letters, with
        or without a comma or stop, is merged without the library's alignment work."""
        simple = [m for m in map(SIMPLE_WORD.fullmatch, words) if m]
        visible = " " + "\n ".join([m[1] for m in simple])
        visible = visible.encode().decode("latin-1").translate(VISIBLE).split(VISIBLE_NEWLINE)
        merge, marks, known = self._tokenizer.model.tokenize, self._marks, self._known
        for m, letters in zip(simple, visible):
            known[m[0]] = array("I", [t.id for t in merge(letters)]).tobytes() + marks[m[2]]
        rest = [word for word in words if word not in known]
        known.update(zip(rest, self._encode([" " + word for word in rest])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        texts = texts.fill_null("")
        at_once = np.array([bool(SPACE_AFTER_SPACE.search(t.as_py())) for t in texts], bool)
        parts = pc.split_pattern(pc.if_else(pa.array(at_once), "", texts), " ")
        starts = parts.offsets.to_numpy()
        words = parts.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        starts, distinct = starts - starts[0], words.dictionary.to_pylist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        self._learn([word for word in distinct if word not in self._known])
        # A text's first word has no space before it, so it is looked up apart.
        first = pc.if_else(pa.array(at_once), texts, pc.list_element(parts, 0)).to_pylist()
        ids = [self._known[word] for word in distinct] + self._encode(first)
        which = words.indices.to_numpy().copy()
        which[starts[:-1]] = len(distinct) + np.arange(len(texts))
        lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        table = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32),
                                         np.frombuffer(b"".join(ids), "<u4"))
        counts = np.add.reduceat(lengths[which], starts[:-1], dtype=np.int64) if len(texts) else lengths
        return table.take(pa.array(which)).flatten().to_numpy(), counts


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordwiseEncoder:
    """One encoder for all tasks of a Python worker, which share the words it remembers."""
    return WordwiseEncoder(tokenizer_json)


class _File:
    """One file of packed ids while documents are added to it."""

    def __init__(self) -> None:
        self._waiting, self._waiting_ids = [], 0
        self._words, self._blocks = [], []
        self._doc_ids, self._lengths, self.n_words = [], [], 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self._waiting.append(ids)
        self._waiting_ids += len(ids)
        if self._waiting_ids >= PACKED_AT_ONCE:
            self._pack(self._waiting_ids // BLOCK_IDS * BLOCK_IDS)

    def _pack(self, count: int) -> None:
        ids = np.concatenate([np.empty(0, np.uint32), *self._waiting])
        for begin in range(0, count, PACKED_AT_ONCE):
            words, blocks = pack(ids[begin:min(begin + PACKED_AT_ONCE, count)])
            self._words.append(words.tobytes())
            self._blocks.append(blocks + self.n_words)
            self.n_words += len(words)
        self._waiting, self._waiting_ids = [ids[count:].copy()], len(ids) - count

    def finish(self, folder: str) -> tuple[str, int]:
        """Write the file; returns its name and how many ids it holds."""
        self._pack(self._waiting_ids)
        blocks, doc_ids, lengths = (np.concatenate([np.empty(0, np.int64), *column]).astype(np.int64)
                                    for column in (self._blocks, self._doc_ids, self._lengths))
        end = struct.pack("<QQQ8s", self.n_words, len(blocks), len(doc_ids), FILE_END)
        tail = [blocks.tobytes(), doc_ids.tobytes(), lengths.tobytes(), end]
        return write_new(folder, ".s8b", [*self._words, *tail]), int(lengths.sum())


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str) -> list[tuple[str, int]]:
    """Encode every text, append the end id, and write all ids in ascending doc_id
    order; returns each file with the number of ids in the files before it.

    ``tokenizer_path`` names a tokenizer file for the tokenizers library.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer = documents.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, current, written = _encoder(tokenizer.value), None, []
        for batch in batches:
            current = current or _File()
            ids, lengths = encoder.encode(batch.column(1))
            current.add(batch.column(0).fill_null(NO_ID).to_numpy(), np.insert(ids, np.cumsum(lengths), END_ID), lengths + 1)
            if current.n_words >= FILE_WORDS:
                written.append(current.finish(folder))
                current = None
        if current:
            written.append(current.finish(folder))
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "place": i, "path": path, "n": n} for i, (path, n) in enumerate(written)],
            pa.schema([("part", pa.int32()), ("place", pa.int32()), ("path", pa.string()), ("n", pa.int64())]))

    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    files, before = [], 0
    for row in sorted(ordered.mapInArrow(write, "part int, place int, path string, n long").collect()):
        files.append((row.path, before))
        before += row.n
    return files


class TokenFile:
    """An open file of packed ids."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        n_words, n_blocks, n_docs, mark = struct.unpack("<QQQ8s", file.read_at(32, file.size() - 32))
        if mark != FILE_END:
            raise ValueError("not a complete token file")
        table = np.frombuffer(file.read_at(8 * (n_blocks + 2 * n_docs), 8 * n_words), np.int64)
        self._blocks = np.append(table[:n_blocks], n_words)
        self.doc_ids, lengths = table[n_blocks:n_blocks + n_docs], table[n_blocks + n_docs:]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])

    def ids(self, begin: int, end: int) -> np.ndarray:
        """The ids from place ``begin`` up to ``end``, reading only the blocks that hold them."""
        if begin == end:
            return np.empty(0, np.uint64)
        first, last = begin // BLOCK_IDS, (end - 1) // BLOCK_IDS + 1
        at, to = int(self._blocks[first]), int(self._blocks[last])
        words = np.frombuffer(self._file.read_at(8 * (to - at), 8 * at), np.uint64)
        return unpack(words)[begin - first * BLOCK_IDS:end - first * BLOCK_IDS]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """Each document of the files: doc_id, the place of its first id among all ids,
    the number of its ids, and the ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, before in (row for batch in batches for row in zip(*map(pa.Array.to_pylist, batch.columns))):
            with open_for_reading(path) as source:
                tokens = TokenFile(source)
                starts, begin = tokens.starts, 0
                while begin < len(tokens.doc_ids):
                    end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + PACKED_AT_ONCE)) - 1)
                    end = min(end, len(tokens.doc_ids))
                    ids = tokens.ids(int(starts[begin]), int(starts[end])).astype("<u4").tobytes()
                    cuts = 4 * (starts[begin:end + 1] - starts[begin])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tokens.doc_ids[begin:end], mask=tokens.doc_ids[begin:end] == NO_ID), pa.array(starts[begin:end] + before),
                         pa.array(np.diff(starts[begin:end + 1])),
                         pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    begin = end

    return one_task_each(spark, files, "path string, before long").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
