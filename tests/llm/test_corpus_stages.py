"""Each stage of the corpus pipeline on planted documents, and the secret scan against plain expressions.

All texts, labels and credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabstar.llm import secret_scan

STAGE = dict(corpus_pipeline.STAGES)
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 9))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in texts], DOCUMENTS)


def texts_after(stage, spark, docs, folder=""):
    out = STAGE[stage](spark, docs, str(folder))
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


def test_toxic_documents_go(spark, tmp_path):
    plain, pick = prose(1, 300).split(), random.Random(2)
    bad = ["zorgle", "blixnar", "quandrip"]
    texts = [(i, " ".join(pick.choices(plain, k=60) + (pick.choices(bad, k=5) if i % 4 == 0 else []))) for i in range(500)]
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = texts_after("toxicity", spark, documents(spark, texts + [(900, None), (901, "")]), tmp_path)
    toxic = {i for i in range(500) if i % 4 == 0}
    assert len(toxic & kept.keys()) <= 6 and len(kept.keys() - toxic) >= 370
    assert all(kept[i] == t for i, t in texts if i in kept)


def test_a_repeated_passage_goes_from_the_later_document(spark):
    passage = prose(3, 70)
    texts = [(1, f"{prose(4, 30)}\n{passage}\n{prose(5, 30)}"), (2, f"{prose(6, 30)}\n{passage}\n{prose(7, 30)}"), (3, None), (4, "")]
    kept = texts_after("line dedup", spark, documents(spark, texts))
    assert kept.keys() == {1, 2, 3, 4} and kept[1] == texts[0][1]
    assert passage not in kept[2] and prose(6, 30) in kept[2] and prose(7, 30) in kept[2]


def test_one_document_of_each_group_stays(spark):
    text = prose(8, 200)
    changed = text.replace(text.split()[90], "changed")
    texts = [(5, text), (2, text), (9, changed), (3, prose(9, 200)), (7, prose(10, 200))]
    assert texts_after("n-gram Jaccard join", spark, documents(spark, texts)).keys() == {2, 3, 7}


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = prose(11, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    near = item.replace(item.split()[12], "other")
    texts = [(1, f"{prose(12, 50)} {item} {prose(13, 50)}"), (2, f"{prose(14, 50)} {near}"), (3, prose(15, 100)), (4, None)]
    assert texts_after("benchmark decontamination", spark, documents(spark, texts), tmp_path).keys() == {3, 4}


def test_the_last_stage_encodes_every_text(spark):
    out = STAGE["byte-level BPE"](spark, documents(spark, [(1, "a  ü 😀\n"), (1, "a  ü 😀\n"), (2, None), (3, "")]), "")
    assert sorted((r.doc_id, r.n_tokens > 0, r.decodes) for r in out.collect()) == [
        (1, True, True), (1, True, True), (2, False, True), (3, False, True)]


@pytest.mark.parametrize("stage", ["line dedup", "n-gram Jaccard join"])
def test_stages_without_documents(spark, stage):
    assert texts_after(stage, spark, documents(spark, [])) == {}


def test_secrets_against_plain_expressions(spark):
    pick = random.Random(16)
    parts = ["password", "Secret", "api_key", "APIKEY", "token", "=", ": ", "\"", "'", " ", "\n", "AKIA", "ABCDEFGH12345678", "é😀",
             "0123456789abcdef", "ghp_", "a1B2" * 9, "xoxb-", "-----BEGIN RSA PRIVATE KEY-----", "short", "x.y/z+w=="]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(300)]
    texts += ["word " * 40000 + "token=abcdefgh", "f" * 100000]
    found = secret_scan.scan_secrets(documents(spark, list(enumerate(texts))))
    got = {r[0]: r[1] for r in found.select("doc_id", secret_scan.as_text(F.col("secrets"))).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), rank, rule.kind, m.end()) for rank, rule in enumerate(secret_scan.RULES)
                       for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least)
        assert got[i] == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    assert secret_scan.scan_secrets(documents(spark, [])).count() == 0
