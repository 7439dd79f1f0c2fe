"""Finding benchmark items inside documents, also when some of their words were changed.

Words are compared without case and punctuation.  A random walk embeds a window of words
so that a small edit distance becomes a small Hamming distance: at each step it writes the
word it stands on, and a random bit of that word and step says whether it moves on.  Equal
rests bring two walks together again after an edit.  Words written at a few sampled steps
form a key.  Windows start at chosen words of each item, and at the same words in
documents, and RUNS independent walks and samples make it unlikely that a near copy is
missed.  Windows with equal keys are verified by the exact edit distance of the whole item.

Items are sent to the executors in blocks of bounded size; each block reads every whole
text.  Null and empty texts hold no item, items without words are never found, repeated
items are each found, and null items are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.llm.text_bytes import groups, word_hashes

#: An item counts as found if at most this share of its words was changed, added or left out.
MOST_EDITS = 0.2
RUNS = 4
#: The steps of a walk at which it is sampled, by the least words an item has from the window's
#: start on.  A walk moves on by one word at most, so it stays inside the item.
SAMPLED = {16: (0, 5, 10, 15), 4: (0, 1, 3), 1: (0,)}
#: Each stretch of so many words of an item has a window's start.
WORDS_A_START = 5
SHORT_ITEM = 15
ITEMS_AT_ONCE = 20_000
FOUND = "array<struct<item_id:long,word:int,edits:int>>"


def edit_distance(item: np.ndarray, region: np.ndarray) -> int:
    """The fewest words to change, add or leave out so that ``item`` lies somewhere in ``region``."""
    place = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item, 1):
        change = np.concatenate([[i], np.minimum(row[:-1] + (region != word), row[1:] + 1)])
        row = np.minimum.accumulate(change - place) + place
    return int(row.min())


@dataclass(frozen=True)
class Items:
    """A block of items with the keys of their windows, ready to be looked up."""

    ids: list[int]
    words: np.ndarray
    first: np.ndarray
    vocabulary: np.ndarray
    starts: np.ndarray
    held: np.ndarray
    tables: dict[int, list[tuple[np.ndarray, np.ndarray]]]

    @staticmethod
    def of(rows: list[tuple[int, str]]) -> Items:
        texts = [text.encode() for _, text in rows]
        words, first = word_hashes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
        vocabulary, symbols, counts = np.unique(words, return_inverse=True, return_counts=True)
        symbols = symbols + 1
        # The rarest word of each stretch starts a window, and every word of a short item does: with few
        # windows, a single changed word could spoil them all.
        places = []
        for a, b in zip(first.tolist(), first[1:].tolist()):
            places += range(a, b) if b - a < SHORT_ITEM else [
                int(begin + np.argmin(counts[symbols[begin:begin + WORDS_A_START] - 1]))
                for begin in range(a, b - WORDS_A_START + 1, WORDS_A_START)]
        places = np.array(places, np.int64)
        starts = np.zeros(len(vocabulary) + 1, bool)
        starts[symbols[places]] = True
        left = first[np.searchsorted(first, places, side="right")] - places
        held = np.unique(np.repeat(np.arange(len(rows)), np.diff(first)) * len(starts) + symbols)
        items = Items([i for i, _ in rows], symbols, first, vocabulary, starts, held, {})
        longest = np.array([next(least for least in SAMPLED if n >= least) for n in left], np.int64)
        for least in SAMPLED:
            mine = places[longest == least]
            if len(mine):
                items.tables[least] = [(keys[order], mine[order]) for keys in items.keys(symbols, mine, least)
                                       for order in [np.argsort(keys, kind="stable")]]
        return items

    def keys(self, symbols: np.ndarray, windows: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each run, the sampled words of the walks from all ``windows``."""
        symbols = np.append(symbols, 0)
        for run in range(RUNS):
            random = np.random.default_rng((run, least))
            bits = random.integers(0, 2**63, len(self.vocabulary) + 1, np.uint64)
            at, key = windows.copy(), np.zeros(len(windows), np.uint64)
            for step in range(SAMPLED[least][-1] + 1):
                word = symbols[np.minimum(at, len(symbols) - 1)]
                if step in SAMPLED[least]:
                    key = (key ^ word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                at += ((bits[word] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
            yield key

    def search(self, data: np.ndarray, texts: np.ndarray) -> list[dict[int, tuple[int, int]]]:
        """For each text, the items it holds: the word where each was found, and its edits."""
        words, first = word_hashes(data, texts)
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts[1:]]
        if not len(words) or not len(self.vocabulary):
            return found
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == words, at + 1, 0)
        windows = np.flatnonzero(self.starts[symbols])
        pairs = [np.empty((0, 2), np.int64)]
        for least, tables in self.tables.items():
            for (known, places), keys in zip(tables, self.keys(symbols, windows, least)):
                low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, side="right")
                hit = np.flatnonzero(high > low)
                count = (high - low)[hit]
                entry = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
                pairs.append(np.stack([np.repeat(windows[hit], count), places[entry]], 1))
        window, place = np.concatenate(pairs).T
        item = np.searchsorted(self.first, place, side="right") - 1
        text = np.searchsorted(first, window, side="right") - 1
        start = window - place + self.first[item]
        for text, item, start, begin, end in self._likely(
                symbols, first, np.unique(np.stack([text, item, start], 1), axis=0)).tolist():
            if found[text].get(item, (0, 1))[1] == 0:
                continue
            own = self.words[self.first[item]:self.first[item + 1]]
            edits = edit_distance(own, symbols[begin:end])
            if edits <= int(MOST_EDITS * len(own)) and edits < found[text].get(item, (0, edits + 1))[1]:
                found[text][item] = (max(start - int(first[text]), 0), edits)
        return found

    def _likely(self, symbols: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """``pairs`` of text, item and start whose region has enough of the item's words, with the region.

        Each word of the item that the region lacks takes an edit, so no near copy is left out."""
        text, item, start = pairs.T
        length = self.first[item + 1] - self.first[item]
        slack = (MOST_EDITS * length).astype(np.int64)
        begin, end = np.maximum(first[text], start - slack), np.minimum(first[text + 1], start + length + slack)
        if not len(pairs):
            return np.empty((0, 5), np.int64)
        size = end - begin
        offset = np.cumsum(size) - size
        words = symbols[np.repeat(begin - offset, size) + np.arange(size.sum())]
        codes = np.repeat(item, size) * len(self.starts) + words
        at = np.minimum(np.searchsorted(self.held, codes), len(self.held) - 1)
        enough = np.add.reduceat(self.held[at] == codes, offset, dtype=np.int64) >= length - slack
        return np.column_stack([pairs, begin, end])[enough]


def _searcher(items: Broadcast):
    """A column function from texts to the items of one block that each holds."""
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = items.value
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int32()), ("edits", pa.int32())]))
        for batch in batches:
            yield pa.array([[(known.ids[item], *place) for item, place in sorted(text.items())]
                            for _, data, starts in groups(batch.fill_null(""))
                            for text in known.search(data, starts)], kind)

    return search


def find_items(texts: Column, benchmark: DataFrame) -> Column:
    """The items of ``benchmark`` (item_id, text) that each text holds: ``item_id``, the
    ``word`` where it was found, and its ``edits``."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = benchmark.sparkSession.sparkContext.broadcast(Items.of([tuple(row) for row in rows]))
        found.append(_searcher(shared)(texts))
    return F.concat(*found)
