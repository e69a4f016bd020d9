"""Near duplicates by a multi-index Hamming join over b-bit MinHash signatures.

A signature is 30 MinHash values of 16 bits, cut into 6 chunks of 5.  Two signatures that
differ in at most 11 values have a chunk with at most one difference (pigeonhole), so each
chunk is indexed once for each value that may be wrong: pairs within that distance always
meet in a bucket.  At the similarity threshold about 4.5 values differ on average, and one
chunk in six needs to be that good: about two pairs in 100,000 at the threshold never meet.

Pairs that meet are confirmed on their full shingle sets.  Documents with too many
shingles of their own cannot reach the threshold with anyone and leave first.  Buckets are never
expanded into all pairs: members are compared with one of them, and later rounds only compare
members that are not yet known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import read_table, staged
from subledger.llm.components import components
from subledger.llm.words import mixed, shingle_hashes, slabs, word_hashes

SHINGLE_WORDS = 5
CHUNKS, CHUNK_VALUES = 6, 5
_FACTORS = mixed(np.arange(1, 1 + CHUNKS * CHUNK_VALUES, dtype=np.uint64)) | np.uint64(1)
_SIGNED = "doc_id long, n_shingles long, print binary, keys array<long>"


def _signed(texts: list[str | None]) -> dict[str, list]:
    """Size and fingerprint of each text's shingle set, and the bucket keys of its signature."""
    shingles, first = shingle_hashes(*word_hashes(texts), SHINGLE_WORDS)
    sets = [np.unique(shingles[i:j]) for i, j in zip(first, first[1:])]
    prints = [np.array([mixed(s).sum(), mixed(s ^ _FACTORS[0]).sum()]).tobytes() if len(s) else None for s in sets]
    some = np.flatnonzero(np.diff(first))
    keys = [np.zeros(0, np.int64)] * len(texts)
    if len(some):
        values = mixed(np.stack([np.minimum.reduceat((shingles ^ f) * f, first[some]) for f in _FACTORS], axis=1))
        chunks = (values >> np.uint64(48)).reshape(-1, CHUNKS, CHUNK_VALUES)
        places = np.arange(CHUNKS * CHUNK_VALUES, dtype=np.uint64).reshape(CHUNKS, CHUNK_VALUES)
        # Leaving one value out of a chunk's sum gives the key under which that value may be wrong.
        weighed = mixed(chunks * _FACTORS[:CHUNK_VALUES] + places + np.uint64(1))
        left_out = mixed(weighed.sum(axis=2, keepdims=True) - weighed + places * _FACTORS[-1])
        for i, row in zip(some, left_out.reshape(len(some), -1).view(np.int64)):
            keys[i] = row
    return {"n_shingles": [len(s) for s in sets], "print": prints, "keys": keys}


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for i, j in slabs(texts):
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[i:j].tolist(), **_signed(texts[i:j])})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for i, j in slabs(texts):
            shingles, first = shingle_hashes(*word_hashes(texts[i:j]), SHINGLE_WORDS)
            sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(first, first[1:])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[i:j].tolist(), "shingles": sets})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))

    both = pairs.join(side("b"), "b").join(side("a"), "a")
    sizes = f"least(size(a_set), size(b_set)) * 100L >= greatest(size(a_set), size(b_set)) * {percent}L"
    shared = both.where(sizes).select("a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("shared"),
                                      (F.size("a_set") + F.size("b_set")).alias("total"))
    return shared.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def _linkable(sets: DataFrame, percent: int) -> DataFrame:
    """The documents (rep) that may have a link, with how many of their shingles no other such document has (own)."""
    for _ in range(2):  # those that leave first take shingles with them, which tells more about the rest
        own = (sets.select("doc_id", F.explode("shingles").alias("shingle"))
               .groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("doc_id").alias("doc_id"))
               .where("holders = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")))
        rest = staged(sets.select("doc_id", F.size("shingles").alias("n")).join(own, "doc_id", "left")
                      .select("doc_id", "n", F.coalesce("own", F.lit(0)).alias("own"))
                      .where(f"(n - own) * 100 >= n * {percent}").drop("n"), "near-linkable")
        sets = sets.join(rest, "doc_id", "left_semi")
    return rest.withColumnRenamed("doc_id", "rep")


def _labelled(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Buckets whose members are not all known to be connected, each member with the root of its component."""
    roots = components(links)
    labelled = staged(buckets.join(roots, buckets["rep"] == roots["id"], "left")
                      .select("key", "rep", "n_shingles", "own", "keys", F.coalesce("root", "rep").alias("root")), "near-labels")
    open_keys = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return labelled.join(open_keys.select("key"), "key")


def near_duplicates(docs: DataFrame, percent: int = 85, rounds: int = 2) -> DataFrame:
    """Group the documents (doc_id, text) that near-copies link, directly or through others.

    Two documents are linked when their sets of 5-word shingles share at least ``percent``
    per cent of their union.  Words are runs of anything but white space, A-Z lower-cased; a text of
    fewer words is one shingle, and one without words (or null) is linked with nothing.  Rows that
    repeat an id and text share their verdict; a row without an id is linked with nothing and
    has a null component.  Other columns are ignored.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable) and kept.
    """
    texts = docs.select("doc_id", "text")
    signed = staged(texts.mapInPandas(_signatures, _SIGNED), "near-signatures")
    some = signed.where("print is not null and doc_id is not null")
    # Documents with the same set are one representative from here on, however many they are.
    classes = staged(some.groupBy("print").agg(F.min("doc_id").alias("rep")), "near-classes")
    reps = some.join(classes, "print").where("doc_id = rep").dropDuplicates(["rep"])
    entries = staged(reps.select("rep", "n_shingles", F.explode("keys").alias("key")), "near-index")
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = staged(entries.join(shared, "key").select("key", "rep", "n_shingles"), "near-met")
    ids = met.select("rep").distinct()
    sets = staged(texts.join(ids, F.col("doc_id") == F.col("rep"), "left_semi").dropDuplicates(["doc_id"])
                  .mapInPandas(_shingle_sets, "doc_id long, shingles array<long>"), "near-sets")
    buckets = staged(met.join(_linkable(sets, percent), "rep").join(reps.select("rep", "keys"), "rep"), "near-buckets")

    links, open_buckets = None, buckets.withColumn("root", F.col("rep"))
    # Two sets share at most what neither has alone, and their union holds what either has alone.
    similar = f"least(n_shingles - own, n - u) * 100 >= greatest(n_shingles + u, n + own) * {percent}"

    def met_pairs(others: DataFrame) -> DataFrame:
        # Two documents may share many buckets, but meet in the first of them only.
        on = F.expr(f"key = k and root <> r and {similar} and key = array_intersect(keys, other_keys)[0]")
        return open_buckets.join(others.select(
            F.col("key").alias("k"), F.col("rep").alias("o"), F.col("root").alias("r"),
            F.col("n_shingles").alias("n"), F.col("own").alias("u"), F.col("keys").alias("other_keys")), on) \
            .select(F.least("rep", "o").alias("a"), F.greatest("rep", "o").alias("b")).distinct()

    for turn in range(rounds + 1):
        if turn < rounds:
            # One member of each bucket meets the others; another one in every round.
            chance = F.xxhash64("key", F.lit(turn)) if turn else F.lit(0)
            picked = open_buckets.groupBy("key").agg(F.min(F.col("rep").bitwiseXOR(chance)).alias("pick")) \
                .select("key", F.col("pick").bitwiseXOR(chance).alias("rep"))
            others = open_buckets.join(picked, ["key", "rep"])
        else:
            # What is still apart: members outside each bucket's largest component meet everyone in it.
            largest = open_buckets.groupBy("key").agg(F.mode("root").alias("largest"))
            others = open_buckets.join(largest, "key").where("root <> largest")
        found = _confirmed(staged(met_pairs(others), "near-pairs"), sets, percent)
        links = staged(found if links is None else links.union(found), "near-links")
        if turn < rounds:
            open_buckets = staged(_labelled(buckets, links), "near-open")
    roots = components(links)
    grouped = staged(classes.join(roots, classes["rep"] == roots["id"], "left")
                     .select("print", F.coalesce("root", "rep").alias("component")), "near-components")
    return signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("print")).alias("print")) \
        .join(grouped, "print", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.expr("doc_id <=> component_id"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its near-duplicate group and whether it is the one that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
