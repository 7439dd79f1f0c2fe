"""The operators applied to whole tables of a data folder.

Each function takes the session and the folder, or the rows to work on, and
returns one row per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import (bpe, chat, decontamination, jaccard_join, line_dedup, multiset_fingerprint,
                         phrases, repetition, secret_scan, token_files, toxicity, warc, whitening)
from cabstar.session import new_run_folder
from cabstar.sources.files import read_input

#: Kinds of secret that every scan reports, whatever other rules it has.
BASE_SECRETS = ("assign", "access", "hex")


def _tokenizer(file: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def encode_and_decode(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``documents`` with their ``token_ids`` and the bytes decoded from these."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers)
    spark = documents.sparkSession
    return (documents.withColumn("token_ids", bpe.encoder(spark, ranks)("text"))
            .withColumn("decoded", bpe.decoder(spark, ranks)("token_ids")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of its decoded bytes."""
    coded = encode_and_decode(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    return coded.select("doc_id", bpe.token_count(F.col("token_ids")).alias("n_tokens"),
                        bpe.ids_sha256("token_ids").alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's transcript, summed up by what is read back from it."""
    formatted = chat.format_conversations(turns)
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    turn_texts = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def _held_out(doc_id: str) -> Column:
    """A fifth of all ids, whose labels are never learnt from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def toxicity_of(documents: DataFrame, data_dir: str) -> Column:
    """The toxicity of each row's text, learnt from the folder's labels of ``documents``."""
    labels = read_input(documents.sparkSession, data_dir, "labels").where(~_held_out("doc_id"))
    return toxicity.fit(documents, labels).score(F.col("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, and whether its label was held out."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    scored = documents.select("doc_id", toxicity_of(documents, data_dir).alias("score"))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files; returns each document as read back."""
    files = token_files.write_token_files(
        read_input(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", None),
        new_run_folder(spark, "token-files"))
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    shorter = line_dedup.remove_repeats(read_input(spark, data_dir, "documents").select("doc_id", "text", "n_chars"))
    length = F.char_length("text").cast("long")
    return shorter.select("doc_id", "text", length.alias("n_chars"), (F.col("n_chars") - length).alias("removed_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item in each document that holds it: where it starts, and its changed words."""
    found = decontamination.find_items(F.col("text"), read_input(spark, data_dir, "benchmark"))
    return read_input(spark, data_dir, "documents").select("doc_id", F.inline(found))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and how many others are similar to it."""
    return jaccard_join.join_similar(read_input(spark, data_dir, "documents"))


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how alike these and the next document are.

    ``texts`` has doc_id, text, edited and ``next_text``; all texts are not null."""
    vectors = texts.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *[multiset_fingerprint.vector(F.col(c)).alias(f"{c}_vector") for c in ("text", "edited", "next_text")])
    own, edited, following = (F.col(f"{c}_vector") for c in ("text", "edited", "next_text"))
    return vectors.select(
        "doc_id", "n_chars", "edited_sha256",
        multiset_fingerprint.as_text(own).alias("fingerprint"),
        multiset_fingerprint.as_text(edited).alias("edited_fingerprint"),
        multiset_fingerprint.likeness(own, edited).alias("near_edited"),
        multiset_fingerprint.likeness(own, following).alias("near_next"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the places of all of them."""
    found = secret_scan.scan_secrets(read_input(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.as_text(base), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("secrets")).alias("spans"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives; returns each record as read back."""
    paths = warc.write_archives(warc.plan_records(read_input(spark, data_dir, "pages")),
                                new_run_folder(spark, "archives"))
    return warc.read_archives(spark, paths).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word counts and repetition, and whether the quality rules keep it."""
    measured = read_input(spark, data_dir, "documents").select(
        "doc_id", repetition.repetition(F.col("text")).alias("found"))
    counts = [F.col("found")[name].alias(name)
              for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return measured.select("doc_id", *counts, repetition.is_short_or_repeated(F.col("found")).alias("base_failed"),
                           repetition.is_kept(F.col("found")).alias("kept"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    found = phrases.mine_phrases(read_input(spark, data_dir, "documents").select("text", "lang"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """Each embedding's whitened value along each of the first components."""
    vectors = read_input(spark, data_dir, "embeddings").select("vec_id", whitening.whole_units("embedding").alias("units"))
    model, distinct = whitening.fit(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = whitening.identity_error(distinct.select(model.of(F.col("units"))["whitened"].alias("whitened")),
                                     len(model.explained))
    values = (vectors.where(F.size("units") == len(model.sums)).select("vec_id", model.of(F.col("units")).alias("found"))
              .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return values.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                         "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
