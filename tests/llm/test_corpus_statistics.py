"""Quality rules, phrase mining and whitening against plain versions of the same definitions.

All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstar.llm import phrases, repetition, whitening
from cabstar.llm.text_bytes import groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PARTS = ["a", "b", "é", "a b a b c ", "\n", " ", "\t", "\x0b", "\x01", "#", "日本", "one two three four five six\n"]


def plain_measures(text: str) -> dict[str, int]:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    out = {"n_words": len(words), "word_chars": sum(map(len, words)),
           "n_symbols": sum(c in repetition.SYMBOLS for c in text), "n_dup_lines": len(lines) - len(set(lines)),
           "line_chars": sum(len("".join(WORD.findall(x))) for x in lines if lines.count(x) > 1)}
    for n in repetition.MOST_REPEATED_CHARS:
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        often, inside = Counter(runs), set()
        for i, run in enumerate(runs):
            if often[run] > 1:
                inside.update(range(i, i + n))
        out[f"run_chars_{n}"] = sum(len(words[i]) for i in inside)
        if n == repetition.SHORTEST_RUN:
            out["n_repeat_words"] = len(inside)
    return out


def test_repetition_against_a_plain_version():
    pick = random.Random(1)
    texts = ["", "", " ", "\n\n", "a" * 50] + ["".join(pick.choices(PARTS, k=pick.randint(0, 90))) for _ in range(800)] + [""]
    found = [{name: int(column[i]) for name, column in repetition.measure(data, starts).items()}
             for count, data, starts in groups(pa.array(texts)) for i in range(count)]
    assert found == [plain_measures(text) for text in texts]


def test_quality_rules_on_odd_and_repetitive_texts(spark):
    pick = random.Random(2)
    plain = " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(300))
    texts = [(1, plain), (2, None), (3, ""), (4, "too short"), (5, "buy this now " * 40), (6, plain.replace(" ", " | ")),
             (7, f"{plain}\n" * 2), (None, plain), (1, plain)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    kept = rows.select("doc_id", repetition.is_kept(repetition.repetition(F.col("text"))).alias("kept")).collect()
    assert [(r.doc_id, r.kept) for r in kept] == [
        (1, True), (2, False), (3, False), (4, False), (5, False), (6, False), (7, False), (None, True), (1, True)]
    assert rows.limit(0).select(repetition.repetition(F.col("text"))).count() == 0


def plain_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        often, longer, scored = {p: a for p, a in count.items() if len(p) > 1 and a >= least}, Counter(), []
        for phrase, a in often.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    longer[phrase[i:i + n]] = max(longer[phrase[i:i + n]], a)
        for phrase, a in often.items():
            if 100 * longer[phrase] < 80 * a:
                score, k = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_against_plain_counts(spark):
    pick = random.Random(3)
    parts = ["new ", "york ", "New York ", "é ", "a\tb  ", "of the ", ". ", ",", "\n", " ", "zig zag zog "]
    rows = [("".join(pick.choices(parts, k=pick.randint(0, 40))), pick.choice(["en", "de", None])) for _ in range(500)]
    rows += [(None, "en"), ("", None), ("lone words only", "fr")]
    texts = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, n long, part long")
    assert sorted(map(tuple, phrases.mine_phrases(texts, top=60).collect())) == plain_phrases(rows, 30, 60)
    assert phrases.mine_phrases(texts.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [1, 100, 2000])
def test_summaries_keep_every_frequent_key(capacity):
    rng, least = np.random.default_rng(capacity), 30
    keys = np.concatenate([rng.integers(0, 10**6, 40000), np.repeat(np.arange(50), least), np.zeros(9000, np.int64)])
    rng.shuffle(keys)
    summary = phrases.Summary(least, capacity)
    for part in np.array_split(keys, 37):
        summary.add(*np.unique(part, return_counts=True))
    values, counts = np.unique(keys, return_counts=True)
    assert set(values[counts >= least]) <= set(summary.survivors())
    assert summary.taken < least
    if capacity > len(keys) / least:
        assert summary.capacity == capacity and len(summary.keys) <= capacity


def fitted(spark, vectors: list, components: int = 4):
    rows = spark.createDataFrame([(v,) for v in vectors], "v array<double>").select(whitening.whole_units("v").alias("units"))
    return rows, *whitening.fit(rows, components)


def test_whitening_against_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 9)) * np.arange(1, 10) - 5).tolist()
    rows, model, distinct = fitted(spark, vectors + vectors[:40])
    x = np.floor(np.array(vectors) * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == distinct.count() == 300
    assert np.allclose(np.abs((model.components * axes[:, :-5:-1].T).sum(1)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum(), rtol=1e-12)
    found = rows.select(model.of(F.col("units")).alias("w")).collect()
    assert len(found) == 340
    assert np.allclose(np.cov(np.array([r.w.whitened for r in found[:300]]).T, bias=True), np.eye(4), atol=1e-9)
    exact = x[0].astype(int).astype(object) * 300 - x.astype(int).sum(0)
    assert found[0].w.deviation == (exact**2).sum()
    assert whitening.identity_error(distinct.select(model.of(F.col("units"))["whitened"].alias("whitened")), 4) < 1e-9


def test_whitening_of_odd_vectors(spark):
    odd = [None, [], [None, 1.0, 2.0], [float("nan"), 1.0, 2.0], [float("inf"), 1.0, 2.0], [1.0]]
    rows, model, distinct = fitted(spark, [[1.0, 2.0, 3.0], [2.0, 2.0, 3.0], [2.0, 2.0, 3.0], [1.0, 3.0, 3.0], *odd])
    assert (model.n, len(model.explained), distinct.count()) == (3, 2, 3)
    assert fitted(spark, [[1.0, 2.0]] * 3)[1] is None
    assert fitted(spark, [])[1] is None
    # Equal spread in all directions: any axes at right angles will do.
    same = fitted(spark, [[float(i == j) * s for j in range(5)] for i in range(5) for s in (1, -1)])[1]
    assert np.allclose(same.components @ same.components.T, np.eye(4), atol=1e-12)
    huge = fitted(spark, [[1e17, 2.0], [-1e300, 2.0], [3.0, 1e12]])
    assert huge[0].select(huge[1].of(F.col("units"))["deviation"].alias("d")).where("d is null").count() == 3


def test_polynomials_of_small_matrices(spark):
    assert whitening.characteristic_polynomial(spark, np.array([[2, 1], [1, 2]], object)) == [1, -4, 3]
    assert whitening.characteristic_polynomial(spark, np.diag([5, 0, 3]).astype(object)) == [1, -8, 15, 0]
    roots = whitening.greatest_roots([1, -8, 15, 0], 3)
    assert [r >> whitening.ROOT_BITS for r in roots] == [5, 3]
