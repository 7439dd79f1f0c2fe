"""Document fingerprints that add up: a homomorphic hash of a text's passages.

Each passage (a line, or a sentence of a longer line) is hashed to a wide vector
of small numbers, and a document's fingerprint is their sum modulo a power of
two.  The order of passages doesn't matter, so rearranged texts agree, and a
passage is inserted or deleted by adding or subtracting its vector.  The vectors
are random signs, so the angle between two fingerprints estimates how much of
two texts is shared.

A null text counts as empty.  Repeated passages count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSAGE_END = r"\n|(?<=[.!?]) "
SEEDS = (11, 23)
#: Each 64-bit word of a fingerprint holds two counters of 30 bits, more than a text has passages.
COUNTER_BITS, PLACES = 30, (0, 30)
#: Up to MOST_NARROW passages are first added up in four counters of half the width, in half the time.
NARROW_BITS, NARROW_PLACES = 15, (0, 15, 30, 45)
MOST_NARROW = (1 << NARROW_BITS) - 1
_ONES = sum(1 << place for place in NARROW_PLACES)
_EVERY_OTHER = sum(MOST_NARROW << place for place in PLACES)
_WORD = (1 << 60) - 1
WORDS = 2 * len(SEEDS) * NARROW_BITS


def _word_sum(a: Column, b: Column) -> Column:
    return (a + b).bitwiseAND(F.lit(_WORD))


def _passage_vector(passage: Column) -> Column:
    """How many passages, a plain hash, and the bits of each seed's hash spread over counters."""
    hashes = F.array(*[F.xxhash64(F.lit(seed), passage) for seed in SEEDS])
    shifts = F.array(*[F.lit(k) for k in range(NARROW_BITS)])
    spread = F.flatten(F.transform(hashes, lambda h: F.transform(
        shifts, lambda k: F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(_ONES)))))
    return F.concat(F.array(F.lit(1).cast("long"), hashes[0].bitwiseAND(F.lit(_WORD))), spread)


def _zero(words: int) -> Column:
    return F.array_repeat(F.lit(0).cast("long"), 2 + words)


def _widen(narrow: Column) -> Column:
    counters = F.slice(narrow, 3, WORDS // 2)
    return F.concat(F.slice(narrow, 1, 2), F.transform(counters, lambda w: w.bitwiseAND(F.lit(_EVERY_OTHER))), F.transform(
        counters, lambda w: F.call_function("shiftrightunsigned", w, F.lit(NARROW_BITS)).bitwiseAND(F.lit(_EVERY_OTHER))))


def vector(text: Column) -> Column:
    """The fingerprint of ``text`` as an array of words that can be added."""
    def add_part(passages: Column, total: Column, part: Column) -> Column:
        own = F.slice(passages, part * MOST_NARROW + 1, F.lit(MOST_NARROW))
        return insert(total, _widen(F.aggregate(own, _zero(WORDS // 2), lambda t, passage: insert(t, _passage_vector(passage)))))

    # The text is split once, whatever its number of parts.
    split = F.array(F.split(F.coalesce(text, F.lit("")), PASSAGE_END, -1))
    return F.transform(split, lambda passages: F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(passages) - 1) / MOST_NARROW).cast("int")), _zero(WORDS),
        lambda total, part: add_part(passages, total, part)))[0]


def insert(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of both."""
    return F.zip_with(a, b, _word_sum)


def delete(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the passages of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(_WORD)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal words."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda word: F.hex(word)), "-"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of passages in common, from 0 to 1; 1 for equal fingerprints."""
    def signs(fingerprint: Column) -> Column:
        words = F.slice(fingerprint, 3, WORDS)
        places = F.array(*[F.lit(place) for place in PLACES])
        return F.flatten(F.transform(words, lambda word: F.transform(places, lambda place: (
            2 * F.call_function("shiftrightunsigned", word, place).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1))
            - fingerprint[0]).cast("double"))))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = signs(a), signs(b)
    share = 2 * dot(x, y) / F.greatest(dot(x, x) + dot(y, y), F.lit(1.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))
