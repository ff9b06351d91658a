"""Near-duplicate groups of whole texts by min-max hashing.

Each random permutation of a document's shingles gives two signature values,
its least and its greatest hash, so half the hash evaluations fill a signature.
Bands of signature values put similar documents into common buckets.

1. Documents with the same shingle set collapse into one class.
2. In every bucket, each class is compared with a few central ones: the least by
   id and by several hashes of it.  That needs a few pairs per member, not all
   pairs, and joins nearly every group, also large families of loosely alike texts.
3. What is left are buckets whose members are still in several components.
   There, a prefix filter over the shingles, rarest first, names the few pairs
   that can still be similar, and those are compared too.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcase.llm.components import components
from flowcase.llm.frames import cut, id_and_text, join_summary, map_texts
from flowcase.llm.words import GOLDEN, WordHashes, mix, shingles

#: Chance that a pair at the similarity limit meets in no bucket.
MISSED = 1e-7
#: Classes of a bucket that all its others are compared with.
CENTRES = 4
#: Slots that ids are hashed to, to leave out most texts that no other resembles; bounds a broadcast table.
SLOTS = 1 << 20
#: Shingles hashed under all permutations at a time.
BLOCK = 4096


def band_count(percent: int, rows_per_band: int) -> int:
    """Bands needed so that a pair at the limit is missed with chance ``MISSED`` at most."""
    met = (percent / 100) ** rows_per_band
    return 1 if met >= 1 else math.ceil(math.log(MISSED) / math.log1p(-met))


def min_max_signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Least and greatest value of the set under each permutation h -> factor * h."""
    low = high = None
    for start in range(0, len(hashes), BLOCK):
        permuted = factors[:, None] * hashes[None, start : start + BLOCK]
        least, most = permuted.min(axis=1), permuted.max(axis=1)
        low = least if low is None else np.minimum(low, least)
        high = most if high is None else np.maximum(high, most)
    return np.concatenate([low, high])


def _signed(docs: DataFrame, words: int, rows: int, bands: int) -> DataFrame:
    """(id, n, digest, buckets) per row: set size, digest of the set, bucket of each band."""
    random = np.random.default_rng(17)
    factors = random.integers(0, 2**63, (rows * bands + 1) // 2, np.uint64) * np.uint64(2) + np.uint64(1)
    order = random.permutation(2 * len(factors))[: rows * bands]

    def start():
        table = WordHashes()

        def sign(texts: list[str | None]) -> tuple[None, list[pa.Array]]:
            sets = [shingles(text, words, table) for text in texts]
            signatures = np.zeros((len(sets), 2 * len(factors)), np.uint64)
            for row, hashes in enumerate(sets):
                if len(hashes):
                    signatures[row] = min_max_signature(hashes, factors)
            values = signatures[:, order].reshape(len(sets), bands, rows)
            buckets = np.broadcast_to(np.arange(bands, dtype=np.uint64) * GOLDEN, values.shape[:2])
            for k in range(rows):
                buckets = mix(buckets ^ values[:, :, k])
            return None, [pa.array([len(s) for s in sets], pa.int64()),
                          pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                          pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64()))]

        return sign

    return map_texts(docs, "n long, digest binary, buckets array<long>", start)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, hashes) per row, the full shingle set."""
    def start():
        table = WordHashes()
        return lambda texts: (None, [pa.array([shingles(t, words, table).view(np.int64) for t in texts], pa.list_(pa.int64()))])

    return map_texts(docs, "hashes array<long>", start)


def _reaches(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether ``common`` shared shingles of sets of sizes a and b make the similarity."""
    return 100 * common >= percent * (a + b - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("hashes_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("hashes").alias("hashes_b")), "b")
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    return both.where(_reaches(common, F.size("hashes_a"), F.size("hashes_b"), percent)).select("a", "b")


def _placed(met: DataFrame, found: DataFrame) -> DataFrame:
    """(bucket, id, n, component) of all members of shared buckets."""
    return met.select("bucket", "id", "n").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _rest(met: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of mixed buckets that are in different components and may still be similar.

    With a set's shingles in a common order, rarest first, similar sets share
    one of their first few, and early enough to leave room for the others that
    they must share.
    """
    placed = _placed(met, found)
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.mode("component").alias("main"))
    still = join_summary(placed, mixed.where("first != last").select("bucket", "main"), "bucket").groupBy(
        "id", "n", "component").agg(F.max(F.col("component") != F.col("main")).alias("apart"))

    hashes = sets.join(still, "id").select("id", "n", "component", "apart", F.explode("hashes").alias("hash"))
    times = hashes.groupBy("hash").agg(F.count("*").alias("times"))
    # "left" counts the shingles from this one to the end of the order; those of one document only come first.
    order = Window.partitionBy("id").orderBy(F.desc("times"), F.desc("hash"))
    ranked = join_summary(hashes, times.where("times > 1"), "hash").withColumn("left", F.row_number().over(order)).withColumn(
        "rarer", F.collect_list("hash").over(order.rowsBetween(1, 8)))
    early = cut(ranked.where(100 * F.col("left") >= percent * F.col("n")).select(
        "hash", "id", "n", "component", "apart", "left", "rarer"))
    x, y = early.where("apart").alias("x"), early.alias("y")
    room = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    # A pair that shares one of the rarer shingles just before this one is found there.
    first = ~F.arrays_overlap("x.rarer", "y.rarer")
    return x.join(y, (F.col("x.hash") == F.col("y.hash")) & (F.col("x.component") != F.col("y.component")) & room & first).select(
        F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5,
                    percent: int = 80, rows_per_band: int = 5) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    share ``percent`` % of their union or more.  ``component_id`` is the least id
    that links reach, and ``kept`` marks the document that has it.

    Null texts and texts without words have no shingles, are linked with
    nothing and are kept.  Rows with the same id count as one document and stay
    together.  A row with a null id gets the component of the documents with
    the same shingles; without such documents its component is null and it is
    kept.  Other columns of ``docs`` are not read.
    """
    docs = id_and_text(docs, id_col, text_col)
    signed = cut(_signed(docs, shingle_words, rows_per_band, band_count(percent, rows_per_band)))
    classes = (signed.where("n > 0 and id is not null").groupBy("digest")
               .agg(F.min(F.struct("id", "n", "buckets")).alias("first")).select("digest", "first.*"))

    members = classes.select("id", "n", F.explode("buckets").alias("bucket"))
    # The orders are the same in all buckets, so a family that shares many buckets has the same centres in each.
    orders = ["id", *(F.xxhash64("id", F.lit(k)) for k in range(1, CENTRES))]
    centres = F.array_distinct(F.array(*(F.min_by(F.struct("id", "n"), order) for order in orders)))
    buckets = members.groupBy("bucket").agg(centres.alias("centres"), F.count("*").alias("size"))
    met = cut(join_summary(members, buckets.where("size > 1"), "bucket"))
    wanted, slot = met.select("id").distinct(), F.pmod(F.xxhash64("id"), F.lit(SLOTS)).alias("slot")
    likely = docs.select("*", slot).join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi").drop("slot")
    sets = cut(_shingle_sets(likely.join(wanted, "id", "left_semi"), shingle_words))

    stars = met.select("id", "n", F.explode("centres").alias("centre")).where(
        (F.col("id") != F.col("centre.id")) & _reaches(F.least("n", "centre.n"), F.col("n"), F.col("centre.n"), percent))
    links = _confirmed(stars.select(F.greatest("id", "centre.id").alias("a"), F.least("id", "centre.id").alias("b")).distinct(), sets, percent)
    found = components(links)
    more = cut(_confirmed(_rest(met, found, sets, percent), sets, percent))
    if not more.isEmpty():
        found = components(more.unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    named = classes.select("digest", "id").join(found, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return join_summary(signed, named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull()))
