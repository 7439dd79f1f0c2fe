"""Every text operator against a brute-force version, a round trip or planted cases.

All texts, chat turns and credentials here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstar.llm import (bpe, chat, decontamination, jaccard_join, line_dedup, multiset_fingerprint,
                         secret_scan, token_files, toxicity, warc)

DOCUMENTS = "doc_id long, text string, row string, score int"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(n)]


def table(spark, texts):
    """Documents with two more columns, whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in texts], DOCUMENTS)


def test_bpe_equals_the_library_on_any_cut():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as source:
        coder = bpe.TreeCoder(source.read(), leaf_chars=7)
    for text in ["", " ", "a" * 100, "It's  a\n\n test, ÜBER 123  \t x" * 20, "日本語 😀 text " * 9, " " * 50]:
        ids = coder.encode(text)
        assert ids.tolist() == coder._tokens.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_chat_reads_back_and_masks_only_the_assistant(spark):
    texts = ["", "<|end|>\n", "\\<|and|>", "<\\|x|\\>", None, "|>\n<", "\\\\"]
    rows = [(1, i, "user" if i % 3 else "assistant", t) for i, t in enumerate(texts)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = out.select(chat.read_turns(F.col("formatted")).alias("turns"),
                     chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [(t.role, t.text) for t in got.turns] == [(r[2], r[3] or "") for r in rows]
    assert got.learned == "".join(r[3] or "" for r in rows if r[2] == "assistant")


def test_toxic_words_are_learnt_and_odd_texts_scored(spark):
    plain, bad = words(1, 400), ["zorgle", "blixnar", "quandrip"]
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(plain, k=60) + (pick.choices(bad, k=4) if i % 4 == 0 else [])
                         + pick.choices(plain, k=20))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    documents = table(spark, rows + [(1000, None), (1001, "")])
    scored = {r.doc_id: r.s for r in documents.select(
        "doc_id", toxicity.fit(documents, labels).score(F.col("text")).alias("s")).collect()}
    right = sum((scored[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 190
    assert scored[1000] == scored[1001] and 0 <= scored[1000] <= 1


def test_toxicity_without_labels(spark):
    documents = table(spark, [(1, "some text")])
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= documents.select(model.score(F.col("text"))).first()[0] <= 1


@pytest.mark.parametrize("count", [1, 1000, 5000])
def test_packed_ids_round_trip(count):
    ids = np.random.default_rng(count).integers(0, 2**np.random.default_rng(1).integers(1, 33, count), dtype=np.uint64)
    ids[0] = 2**63
    packed, blocks = token_files.pack(ids)
    assert (token_files.unpack(packed) == ids).all()
    assert (token_files.unpack(packed[blocks[-1]:]) == ids[(len(blocks) - 1) * token_files.BLOCK_IDS:]).all()


def test_token_files_equal_the_library(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [(5, "It's  a test, ÜBER 123"), (-3, None), (None, "no id"), (7, ""), (6, "日本語 <|endoftext|> " * 400), (6, "again"), (None, "")]
    files = token_files.write_token_files(table(spark, texts), path, f"file:{tmp_path}")
    got = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, -3, 5, 6, 6, 7]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == sorted(
        plain.encode(t or "", add_special_tokens=False).ids + [token_files.END_ID] for _, t in texts)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    empty = token_files.write_token_files(table(spark, []), path, f"file:{tmp_path}/empty")
    assert token_files.read_token_files(spark, empty).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = " ".join(words(3, 60)).capitalize() + "."
    own = [" ".join(words(seed, 70)) for seed in range(10, 14)]
    texts = [(3, f"{own[0]} {passage} {own[1]}"), (1, f"{own[2]}\n{passage}\n{own[3]}"),
             (5, None), (6, ""), (7, "short text"), (8, own[2]), (None, "no id")]
    out = line_dedup.remove_repeats(table(spark, texts))
    assert out.columns == ["doc_id", "text", "row", "score"]
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[1] == texts[1][1]
    assert passage[30:-30] not in got[3] and own[0] in got[3] and own[1][20:] in got[3]
    assert (got[5], got[6], got[7], got[None]) == (None, "", "short text", "no id")
    assert len(got[8]) < 60


def test_passages_pasted_at_any_word_are_deleted(spark):
    texts, kept = [], {}
    for i in range(200):
        source, before, after = words(1000 + i, 150), words(2000 + i, 60), words(3000 + i, 60)
        begin, length = i % 37, 50 + i % 12
        texts += [(i, " ".join(source)), (1000 + i, " ".join(before + source[begin:begin + length] + after))]
        kept |= {i: " ".join(source), 1000 + i: " ".join(before + after)}
    assert {r.doc_id: r.text for r in line_dedup.remove_repeats(table(spark, texts)).collect()} == kept


def test_a_common_sentence_does_not_hide_a_longer_passage(spark):
    common, texts, kept = words(4, 24), [(0, " ".join(words(5, 50) + words(4, 24) + words(6, 50)))], {}
    for i in range(1, 100):
        passage = words(1000 + i, 13 + i % 5) + common + words(2000 + i, 14)
        first, later = words(3000 + i, 60) + passage + words(4000 + i, 60), words(5000 + i, 60)
        texts += [(i, " ".join(first)), (1000 + i, " ".join(later + passage + later[::-1]))]
        kept |= {i: " ".join(first), 1000 + i: " ".join(later + later[::-1])}
    got = {r.doc_id: r.text for r in line_dedup.remove_repeats(table(spark, texts)).collect()}
    assert got == kept | {0: texts[0][1]}


def test_repeats_inside_one_text_stay_once(spark):
    passage, own = " ".join(words(7, 60)), [" ".join(words(seed, 50)) for seed in range(20, 24)]
    text = f"{own[0]} {passage} {own[1]} {passage} {own[2]} {passage} {own[3]}"
    out = line_dedup.remove_repeats(table(spark, [(1, text), (1, text)])).collect()
    assert [r.text for r in out] == [f"{own[0]} {passage} {own[1]} {own[2]} {own[3]}"] * 2


def test_a_copy_of_repetitive_words_remains(spark):
    refrain, own = " ".join(words(8, 6) * 20), [" ".join(words(seed, 50)) for seed in range(30, 34)]
    texts = [(1, f"{own[0]} {refrain} {own[1]}"), (2, f"{own[2]} {refrain} {own[3]}"), (3, refrain)]
    got = {r.doc_id: r.text.split() for r in line_dedup.remove_repeats(table(spark, texts)).collect()}
    assert got[1][:50 + line_dedup.LEAST_WORDS] == texts[0][1].split()[:50 + line_dedup.LEAST_WORDS]
    assert got[1][-50:] == own[1].split() and len(got[1]) < 150
    assert got[2] == f"{own[2]} {own[3]}".split() and len(got[3]) < 6


def test_shared_passages_against_a_plain_search(spark):
    """Whatever passage of 40 words an earlier text holds, no later one does afterwards."""
    pick, stock = random.Random(9), [words(600 + i, 200) for i in range(12)]
    texts = []
    for i in range(120):
        text = []
        for _ in range(pick.randint(1, 4)):
            source, begin = pick.choice(stock), pick.randint(0, 140)
            text += words(7000 + pick.randrange(10**6), pick.randint(5, 60)) + source[begin:begin + pick.randint(20, 60)]
        texts.append((i, " ".join(text)))
    got = {r.doc_id: r.text.split() for r in line_dedup.remove_repeats(table(spark, texts)).collect()}
    least, seen, left = line_dedup.LEAST_WORDS + line_dedup.WINDOW_WORDS - 1, set(), 0
    assert least == 40
    for i, text in texts:
        held = {tuple(got[i][j:j + least]) for j in range(len(got[i]) - least + 1)}
        left += bool(held & seen)
        seen |= held
    assert left == 0
    # No word of the input is lost altogether.
    assert {w for _, text in texts for w in text.split()} == {w for text in got.values() for w in text}


def test_repeats_in_an_empty_table(spark):
    assert line_dedup.remove_repeats(table(spark, [])).count() == 0


def test_changed_benchmark_items_are_found(spark):
    items = [(i, " ".join(words(100 + i, 30))) for i in range(20)] + [(90, ""), (91, None), (92, "!!")]
    pick, texts = random.Random(5), []
    for i, text in items[:20]:
        changed = text.split()
        for _ in range(i % 5):
            changed[pick.randrange(30)] = "other"
        texts.append((i, " ".join(words(200 + i, 40) + changed + words(300 + i, 40))))
    texts += [(50, " ".join(words(400, 300))), (51, None), (52, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = table(spark, texts).select("doc_id", F.inline(decontamination.find_items(F.col("text"), benchmark))).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert all(r.edits <= r.doc_id % 5 and r.word == 40 for r in found)


@pytest.mark.parametrize("length", [5, 8, 12])
def test_short_benchmark_items_with_a_changed_word_are_found(spark, length):
    pick, items, texts = random.Random(length), [], []
    for i in range(100):
        item = words(9000 + i, length)
        items.append((i, " ".join(item)))
        item[pick.randrange(length)] = "other"
        texts.append((i, " ".join(words(9500 + i, 30) + item + words(9800 + i, 30))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = table(spark, texts).select("doc_id", F.inline(decontamination.find_items(F.col("text"), benchmark))).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 95


def test_no_items_in_empty_tables(spark):
    items = spark.createDataFrame([(1, "some words of an item")], "item_id long, text string")
    for texts, benchmark in ((table(spark, []), items), (table(spark, [(1, "a text")]), items.limit(0))):
        assert texts.select(F.inline(decontamination.find_items(F.col("text"), benchmark))).count() == 0


def test_edit_distance_against_the_plain_recurrence():
    pick = random.Random(6)
    for _ in range(50):
        a, b = ([pick.randrange(4) for _ in range(pick.randint(1, 9))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.edit_distance(np.array(a), np.array(b)) == min(row)


def test_fingerprints_ignore_order_and_add_up(spark):
    a, b = "One line.\nAnother line.", "Another line.\nOne line."
    row = spark.createDataFrame([(a, b, a + "\nThird.", "Third.")], "a string, b string, c string, d string").select(
        *[multiset_fingerprint.vector(F.col(c)).alias(c) for c in "abcd"]).select(
        (F.col("a") == F.col("b")).alias("order"), (multiset_fingerprint.delete(F.col("c"), F.col("d")) == F.col("a")).alias("less"),
        (multiset_fingerprint.insert(F.col("a"), F.col("d")) == F.col("c")).alias("more")).first()
    assert tuple(row) == (True, True, True)


def test_likeness_of_short_and_of_very_long_texts(spark):
    def lines(name, n):
        return "\n".join(f"{name} {i}" for i in range(n))

    pairs = [(lines("a", 70000), lines("b", 70000), 0.0), (lines("a", 40000), lines("a", 40000)[::-1][:9] + lines("a", 40000), 1.0),
             (lines("a", 900), lines("a", 450) + "\n" + lines("b", 450), 0.5), (lines("a", 900), lines("b", 900), 0.0), (None, "", 1.0)]
    rows = spark.createDataFrame(pairs, "a string, b string, share double")
    got = rows.select("share", *[multiset_fingerprint.vector(F.col(c)).alias(c) for c in "ab"]).select(
        "share", multiset_fingerprint.likeness(F.col("a"), F.col("b")).alias("found")).collect()
    assert all(abs(r.found - r.share) < 0.3 for r in got), got


def test_secrets_and_their_places(spark):
    texts = [(1, "é password = 'abcdefgh1' AKIA" + "A" * 12), (2, "0" * 32), (3, None), (4, "token: short"), (2, "nothing")]
    found = secret_scan.scan_secrets(table(spark, texts)).select("doc_id", secret_scan.as_text(F.col("secrets"))).collect()
    assert sorted(map(tuple, found)) == [(1, "assign:2:23,access:25:41"), (2, ""), (2, "hex:0:32"), (3, ""), (4, "")]


def test_similarity_join_against_all_pairs(spark):
    pick, texts = random.Random(7), []
    for group in range(25):
        base = words(500 + group, 120)
        for _ in range(pick.randint(1, 5)):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(120)] = "edit"
            texts.append((len(texts), " ".join(copy)))
    texts += [(900, ""), (901, None), (902, "one two"), (903, "One, two!"), (904, "...")]
    sets = [set(grams.tolist()) for _, grams in jaccard_join.ngram_sets(pa.array([t for _, t in texts], pa.string()))]
    links = {i: 0 for i, _ in texts}
    for a, (i, _) in enumerate(texts):
        for b, (j, _) in enumerate(texts[:a]):
            if sets[a] and len(sets[a] & sets[b]) >= 0.5 * len(sets[a] | sets[b]):
                links[i] += 1
                links[j] += 1
    links |= {900: 1, 901: 1}
    got = {r.doc_id: r for r in jaccard_join.join_similar(table(spark, texts)).collect()}
    assert {i: r.n_links for i, r in got.items()} == links
    assert got[903].class_id == 902 and got[904].class_id == 904 and got[901].class_id == 900


def test_near_copies_of_texts_that_share_an_id(spark):
    one, other, third = words(41, 100), words(42, 100), words(43, 100)
    texts = [(1, one), (1, other), (2, one[:-1] + ["x"]), (3, other[:-1] + ["x"]), (None, third), (None, third[:-1] + ["x"]), (4, third[1:])]
    got = jaccard_join.join_similar(table(spark, [(i, " ".join(t)) for i, t in texts])).collect()
    assert sorted((r.doc_id or 0, r.n_links) for r in got) == [(0, 2), (0, 2), (1, 1), (1, 1), (2, 1), (3, 1), (4, 2)]


def test_large_group_of_near_copies(spark):
    """A group that no split divides keeps all its links."""
    base, pick, texts = words(44, 150), random.Random(45), []
    for i in range(300):
        copy = list(base)
        copy[pick.randrange(150)] = f"edit{i}"
        texts.append((i, " ".join(copy)))
    got = jaccard_join.join_similar(table(spark, texts + [(999, " ".join(words(46, 150)))])).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: 0 for i in range(300)} | {999: 999}
    assert sum(r.n_links for r in got) >= 0.95 * 300 * 299


def test_copies_with_several_changed_words_stay_in_their_group(spark):
    base, pick = words(47, 150), random.Random(48)
    texts = [(0, " ".join(base))]
    for i in range(1, 61):
        copy = list(base)
        for place in pick.sample(range(150), 6):
            copy[place] = f"edit{i}"
        texts.append((i, " ".join(copy)))
    got = jaccard_join.join_similar(table(spark, texts + [(999, " ".join(words(49, 150)))])).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: 0 for i in range(61)} | {999: 999}
    assert {r.doc_id: r.n_links for r in got}[0] == 60


def test_connected_groups(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, 50), (50, 70), (8, 8)]
    got = {tuple(r) for r in jaccard_join.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 1) for i in range(2, 31)} | {(100, 50), (70, 50)}


def test_archives_read_back(spark, tmp_path):
    pages = [(3, "http://a", "x" * 200), (1, None, "x" * 200), (2, "http://b", None), (4, "http://c", "tiny"), (5, "u", "tiny")]
    paths = warc.write_archives(warc.plan_records(
        spark.createDataFrame(pages, "page_id long, url string, html string")), f"file:{tmp_path}",
        dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc))
    got = {r.page_id: r for r in warc.read_archives(spark, paths).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: None, 5: None}
    assert got[3].payload_bytes == 200 and bytes(got[1].payload) == b"x" * 200
    holder = next(p for p in paths if _holds(p, 4))
    fields, payload = warc.read_record(holder, 4)
    assert payload == b"tiny" and fields["WARC-Date"] == "2024-05-01T12:00:00Z"


def test_archives_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    paths = warc.write_archives(warc.plan_records(pages), f"file:{tmp_path}")
    assert warc.read_archives(spark, paths).count() == 0


def _holds(path: str, page_id: int) -> bool:
    with warc.open_for_reading(path) as archive:
        return page_id in warc.seek_table(archive)[1]["page_id"]


def test_the_corpus_pipeline(spark, small):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, small)
    assert 0 < out.count() < spark.read.parquet(f"{small}/documents.parquet").count()
    assert out.where("not decodes").count() == 0
