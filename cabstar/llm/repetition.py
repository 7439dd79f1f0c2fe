"""Quality rules for documents, by how much of a text lies in repeated passages.

A word is a run of characters other than ASCII white space.  For each of several lengths,
rolling hashes find the runs of so many words that stand twice or more in a text, and the
characters of all words inside such runs are added up, first occurrences included.  The same is
done for whole lines.  A text is repetitive if one of these shares is over its limit; the limits
fall with the length, as longer runs repeat more rarely by chance.

Null texts have no words.  Texts with fewer than LEAST_WORDS words fail.  Every row is judged
on its own, so repeated rows and rows without an id get the same verdict as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cabstar.llm.text_bytes import ALL_BYTE_VALUES, groups, run_hashes, runs

LEAST_WORDS = 10
#: The greatest share of a text's words inside repeated runs of SHORTEST_RUN words.
MOST_REPEATED_WORDS = 0.2
SHORTEST_RUN = 5
#: The greatest share of a text's characters inside repeated runs, by their number of words.
MOST_REPEATED_CHARS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: The greatest share of a text's characters inside lines that stand twice or more.
MOST_LINE_CHARS = 0.3
#: Symbols of markup and tables, and the most of them for each word.
SYMBOLS = "#*$%&|<>"
MOST_SYMBOLS = 0.25

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars")
SHARES = tuple(f"run_chars_{n}" for n in MOST_REPEATED_CHARS)
_MEASURES = [*COUNTS, *SHARES]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _copies(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, how often its own text holds it, and whether it is the first there."""
    mixed = (hashes ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA24BAED4963EE407)) * np.uint64(0x9FB21C651E98DF25)
    _, first, place, count = np.unique(mixed, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(mixed), bool)
    is_first[first] = True
    return count[place], is_first


def measure(data: np.ndarray, texts: np.ndarray) -> dict[str, np.ndarray]:
    """Each measure of every text in UTF-8 ``data``; the texts start at ``texts[:-1]``."""
    values, space = ALL_BYTE_VALUES[data], (data == 32) | (data >= 9) & (data <= 13)
    begin, end = runs(~space, texts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    size, words = chars[end] - chars[begin], run_hashes(values, begin, end)
    first = np.searchsorted(begin, texts)
    text = np.repeat(np.arange(len(texts) - 1), np.diff(first))
    out = {"n_words": np.diff(first), "word_chars": _sums(size, first),
           "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), texts)}

    line, line_end = runs(data != 10, texts)
    inside = np.searchsorted(begin, np.stack([line, line_end]))
    held = inside[0] < inside[1]
    inside, line_text = inside[:, held], text[inside[0, held]]
    count, is_first = _copies(run_hashes(values, line[held], line_end[held]), line_text)
    out["n_dup_lines"] = np.bincount(line_text[~is_first], minlength=len(texts) - 1)
    line_size = np.diff(np.concatenate([[0], np.cumsum(size)])[inside], axis=0)[0]
    out["line_chars"] = np.bincount(line_text, line_size * (count > 1), len(texts) - 1).astype(np.int64)

    # A run repeats only if the shorter one at its start does, so each length leaves fewer to hash.
    start, text_end = np.arange(len(words)), first[1:][text]
    for n in MOST_REPEATED_CHARS:
        start = start[start + n <= text_end[start]]
        start = start[_copies(run_hashes(words, start, start + n), text[start])[0] > 1]
        steps = np.zeros(len(words) + 1, np.int64)
        steps[start] += 1
        steps[start + n] -= 1
        covered = np.cumsum(steps[:-1]) > 0
        out[f"run_chars_{n}"] = _sums(size * covered, first)
        if n == SHORTEST_RUN:
            out["n_repeat_words"] = _sums(covered, first)
    return out


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _MEASURES]))
def _measure_texts(texts: pa.Array) -> pa.Array:
    found = [measure(data, starts) for _, data, starts in groups(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([f[name] for f in found] or [np.empty(0)]), pa.int64()) for name in _MEASURES],
        names=_MEASURES)


def repetition(text: Column) -> Column:
    """A struct of the text's counts (COUNTS) and of its characters in repeated runs (SHARES)."""
    return _measure_texts(F.coalesce(text, F.lit("")))


def is_short_or_repeated(measured: Column) -> Column:
    """Whether a text has too few words, or too many of them in repeated runs."""
    percent = round(100 * MOST_REPEATED_WORDS)
    return ((measured["n_words"] < LEAST_WORDS)
            | (100 * measured["n_repeat_words"] > percent * measured["n_words"]))


def is_kept(measured: Column) -> Column:
    """Whether a text with the measures of :func:`repetition` passes every rule."""
    passes = ~is_short_or_repeated(measured) & (measured["n_symbols"] <= MOST_SYMBOLS * measured["n_words"])
    for name, most in [("line_chars", MOST_LINE_CHARS), *zip(SHARES, MOST_REPEATED_CHARS.values())]:
        passes &= measured[name] <= most * measured["word_chars"]
    return passes
