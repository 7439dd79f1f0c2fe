"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the session, the documents that the stage before has kept, and the data
folder.  ``run`` writes each stage's result to the shared work folder and reads it back, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import decontamination, jaccard_join, jobs, line_dedup
from cabstar.session import new_run_folder
from cabstar.sources.files import read_input

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return docs.where(jobs.toxicity_of(docs, sf_dir) < TOXIC)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    shorter = line_dedup.remove_repeats(docs)
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else shorter


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that share an id stay or go together, but exact repeats of a row are dropped."""
    leaders = (jaccard_join.join_similar(docs).where("doc_id <=> class_id").select(F.col("doc_id").alias("leader"))
               .distinct())
    return docs.join(leaders, docs["doc_id"].eqNullSafe(leaders["leader"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, nor a near copy of one."""
    found = decontamination.find_items(F.col("text"), read_input(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its very text."""
    coded = jobs.encode_and_decode(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.encode("text", "UTF-8")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the folder's documents."""
    docs, folder = read_input(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
