"""Near-duplicate documents by a chosen-path similarity join on word n-grams.

A text is the set of its runs of NGRAM_WORDS words, without case and punctuation.  Texts
with equal sets are one class and are joined once.  In each run a class samples a few of its
n-grams by a hash, so that similar sets sample the same ones, and goes to a bucket for each.
Buckets over SMALL_BUCKET classes are split again by the next sample, up to DEPTH times;
all others are compared by brute force on their exact sets.  A class takes SAMPLED paths at
each split, and two sets at the least similarity share one of these on average: fewer would
lose pairs from split to split, and with more a group of near copies, which no split divides,
would double each time.  RUNS independent runs find such a pair with a chance of 0.95 or
more in the deepest buckets, and of 0.999 in small ones.

A bucket that stays large, such as thousands of near copies, is dealt into blocks, and each
pair of blocks is compared on its own.  A bucket reports each class's number of similar
documents, counting a pair only in the first bucket it shares, and one edge to a class of
its group, so the output grows with the classes and not with the pairs.

Texts shorter than an n-gram are one n-gram.  Texts without words are alike if they are
equal; null counts as empty.  Rows that repeat an id, or have none, are each a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cabstar.llm.text_bytes import groups, run_hashes, word_hashes

NGRAM_WORDS = 5
#: Every changed word changes NGRAM_WORDS n-grams, so this finds copies with up to 8 % of their words changed.
LEAST_SIMILARITY = 0.5
RUNS, DEPTH = 8, 4
#: How many n-grams a class samples for each split, on average.
SAMPLED = (1 + LEAST_SIMILARITY) / (2 * LEAST_SIMILARITY)
SMALL_BUCKET = 128
BLOCK_CLASSES = 512
COLUMNS_AT_ONCE = 4096
_SEEDS = np.random.default_rng(9).integers(0, 2**63, (RUNS, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(texts: pa.Array) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """For each text, a hash of its set of n-grams, and the n-grams' hashes in order."""
    for count, data, starts in groups(texts.fill_null("")):
        words, first = word_hashes(data, starts)
        begin = np.arange(len(words))
        text_end = np.repeat(first[1:], np.diff(first))
        grams = run_hashes(words, begin, np.minimum(begin + NGRAM_WORDS, text_end)) if len(words) else words
        for i in range(count):
            a, b = int(first[i]), int(first[i + 1])
            if a == b:
                raw = data[starts[i]:starts[i + 1]].astype(np.uint64)
                yield run_hashes(raw + np.uint64(1), np.array([0]), np.array([len(raw)]))[0], grams[:0]
            else:
                own = np.unique(grams[a:max(a + 1, b - NGRAM_WORDS + 1)])
                yield run_hashes(own, np.array([0]), np.array([len(own)]))[0], own


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's class, and the n-grams that it samples for each run and split."""
    for batch in batches:
        classes, samples = [], []
        for key, grams in ngram_sets(batch.column(1)):
            most = np.uint64(min(2**64 - 1, int(SAMPLED / max(len(grams), 1) * 2**64)))
            classes.append(key)
            mixed = grams[:, None] * _SEEDS.ravel()
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            gram, draw = np.nonzero(mixed <= most)
            order = np.argsort(draw, kind="stable")
            ends = np.searchsorted(draw[order], np.arange(1, RUNS * DEPTH))
            samples.append(np.split(grams[gram[order]].astype(np.uint32).view(np.int32), ends) if len(grams) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.array(classes, np.uint64).view(np.int64)),
             pa.array(samples, pa.list_(pa.list_(pa.int32())))], names=["doc_id", "class", "samples"])


def _buckets(classes: DataFrame) -> DataFrame:
    """The buckets that hold more than one class: ``class``, ``bucket`` and its size ``n``."""
    runs = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run")
    level, done = classes.select("class", "samples", runs, F.lit(0).cast("long").alias("path")), []
    for depth in range(DEPTH):
        # Only classes in large buckets come this way twice, so few samples are shuffled.
        chosen = F.explode(F.get("samples", F.col("run") * DEPTH + depth)).alias("gram")
        level = (level.join(classes, "class") if depth else level).select("class", "run", "path", chosen)
        level = level.select("class", "run", F.xxhash64("path", "run", "gram", F.lit(depth)).alias("path"))
        sizes = level.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        level = level.join(sizes, "path").checkpoint()
        last = depth == DEPTH - 1
        done.append(level.where(F.lit(last) | (F.col("n") <= SMALL_BUCKET)).select("class", F.col("path").alias("bucket"), "n"))
        level = level.where(F.col("n") > SMALL_BUCKET).drop("n")
        if last or level.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


_FOUND = ArrayType(StructType([StructField(name, LongType()) for name in ("class", "root", "links")]))


def _shared(lists: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the lists share."""
    flat = np.concatenate(lists)
    values, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    row, often = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), count[column] > 1
    place = np.cumsum(count > 1) - 1
    row, column = row[often], place[column[often]]
    shared = np.zeros((len(lists), len(lists)), np.float32)
    for begin in range(0, int((count > 1).sum()), COLUMNS_AT_ONCE):
        mine = (column >= begin) & (column < begin + COLUMNS_AT_ONCE)
        held = np.zeros((len(lists), min(COLUMNS_AT_ONCE, int((count > 1).sum()) - begin)), np.float32)
        held[row[mine], column[mine] - begin] = 1
        shared += held @ held.T
    return shared


def _compare(members: pa.StructScalar) -> list[tuple[int, int, int]]:
    """Each class of a bucket that has similar ones: its smallest relative there, and how
    many documents are similar to it that no earlier bucket has counted."""
    rows = list({row["class"]: row for row in members.as_py()}.values())
    key, part, weight = (np.array([row[name] for row in rows]) for name in ("class", "part", "copies"))
    sets = [np.frombuffer(row["grams"], np.uint32) for row in rows]
    common, size = _shared(sets), np.array([len(s) for s in sets])
    similar = common >= LEAST_SIMILARITY * (size[:, None] + size - common) - 1e-3
    np.fill_diagonal(similar, False)
    if part.min() < part.max():
        similar &= part[:, None] != part
    if not similar.any():
        return []
    earlier = _shared([np.array(row["earlier"], np.int64) for row in rows]) > 0
    links = (similar & ~earlier) @ weight
    root, before = key.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(similar, root, np.iinfo(np.int64).max).min(1))
    found = similar.any(1)
    return list(zip(key[found].tolist(), root[found].tolist(), links[found].tolist()))


@F.arrow_udf(_FOUND)
def _compare_buckets(buckets: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("class", "root", "links")]))
    return pa.array([_compare(bucket) for bucket in buckets], kind)


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.array([key for key, _ in ngram_sets(batch.column(1))], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=["doc_id", "text", "class"])


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [own.astype(np.uint32) for _, own in ngram_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([np.unique(g).tobytes() for g in grams], pa.binary()), batch.column(2)],
            names=["class", "grams", "buckets"])


def components(edges: DataFrame) -> DataFrame:
    """The connected groups of ``edges`` (a, b): each ``node`` with the smallest node of its group.

    Every node's larger neighbours, then its smaller ones, are tied to the smallest it knows,
    until nothing changes."""
    state = None
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(least, "a")
        edges = (tied.select("a", F.col("m").alias("b")).union(tied.select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
        state = now


def join_similar(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``; ``class_id``, the smallest doc_id of its group of near
    duplicates; ``text_id``, the smallest of those with the same n-grams; and ``n_links``, how
    many other documents have a similarity of LEAST_SIMILARITY or more."""
    texts = documents.select("doc_id", "text")
    sampled = texts.mapInArrow(_sample, "doc_id long, class long, samples array<array<int>>").checkpoint()
    classes = sampled.groupBy("class").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    leaders = sampled.join(classes, "class").where("doc_id <=> text_id").dropDuplicates(["class"])
    found = _buckets(leaders.select("class", "samples").checkpoint())
    block = F.pmod(F.xxhash64("class", F.lit(1)), F.ceil(F.col("n") / BLOCK_CLASSES)).cast("int")
    held = (found.groupBy("class").agg(F.array_sort(F.collect_set(F.struct(
        "bucket", F.ceil(F.col("n") / BLOCK_CLASSES).cast("int").alias("blocks"), block.alias("part")))).alias("buckets"))
        .join(classes, "class"))
    # A text is fetched by its class and its id, as several texts may share an id, and many documents a class.
    own_id = F.coalesce("doc_id", F.lit(-2**63)).alias("own_id")
    wanted = held.select("class", F.coalesce("text_id", F.lit(-2**63)).alias("own_id"), F.struct("copies", "buckets").alias("buckets"))
    sets = (texts.mapInArrow(_classes, "doc_id long, text string, class long").select("class", own_id, "text")
            .join(wanted, ["class", "own_id"]).dropDuplicates(["class", "own_id"]).select("class", "text", "buckets")
            .mapInArrow(_gram_sets, "class long, grams binary, buckets struct<copies:long,"
                                    "buckets:array<struct<bucket:long,blocks:int,part:int>>>"))
    placed = (sets.select("class", "grams", "buckets.copies", F.transform("buckets.buckets", lambda b: b["bucket"]).alias("all"),
                          F.posexplode("buckets.buckets").alias("place", "at"))
              .select("at.bucket", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)).alias("other"), F.struct(
                  "class", "copies", "at.part", F.slice("all", F.lit(1), F.col("place")).alias("earlier"), "grams").alias("member")))
    compared = (placed.groupBy("bucket", F.least("other", "member.part").alias("low"),
                               F.greatest("other", "member.part").alias("high"))
                .agg(F.collect_list("member").alias("members")).where("size(members) > 1")
                .select(F.inline(_compare_buckets("members"))).checkpoint())
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    grouped = components(compared.select(F.col("class").alias("a"), F.col("root").alias("b")))
    grouped = (classes.join(grouped.withColumnRenamed("node", "class"), "class", "left")
               .join(links, "class", "left")
               .select("class", "text_id", "copies", F.coalesce("group", "class").alias("group"),
                       F.coalesce("links", F.lit(0)).alias("links")))
    first = grouped.groupBy("group").agg(F.min("text_id").alias("class_id"))
    named = grouped.join(first, "group").select("class", "class_id", "text_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return sampled.select("doc_id", "class").join(named, "class").select("doc_id", "class_id", "text_id", "n_links")
