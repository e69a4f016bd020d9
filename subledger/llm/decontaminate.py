"""Benchmark decontamination: find passages of documents that repeat benchmark items.

Windows of an item's length are laid wherever a document shares a run of five words with
any item; a window without one has no similarity to check.  Each window gets a 64-bit
SimHash, cut into 4 blocks of 16 bits.  Fingerprints within 15 bits agree in a block up
to 3 bits (pigeonhole); items are indexed under every block up to 2 wrong bits and windows
looked up under every block up to 1, so all pairs within that radius meet.  Pairs that meet are confirmed by the
exact similarity of their shingles, each weighing as often as it occurs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import WHITE, read_table, staged, whole_text

SHINGLE_WORDS = 5
#: Most rows of benchmark shingles that are sent to every executor (16 bytes each); a larger benchmark is joined by shuffling.
MOST_BROADCAST = 1_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"[^{WHITE}]+"), F.lit(0))


def _shingles(words: str) -> Column:
    """Hashes of all runs of five words; none for a shorter text."""
    run = ", ".join(f"{words}[i + {j}]" for j in range(SHINGLE_WORDS))
    return F.expr(f"if(size({words}) < {SHINGLE_WORDS}, cast(array() as array<bigint>), "
                  f"transform(sequence(0, size({words}) - {SHINGLE_WORDS}), i -> xxhash64({run})))")


def _fingerprint(shingles: str) -> Column:
    """64-bit SimHash: each bit by the majority of the shingles' bits."""
    return F.expr(f"aggregate(sequence(0, 63), 0L, (print, b) -> print | shiftleft(if(2 * "
                  f"aggregate({shingles}, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1 as int)) > size({shingles}), 1L, 0L), b))")


def _blocks(fingerprint: str, wrong_bits: int) -> Column:
    """Every block of a fingerprint (number, 16 bits) with up to ``wrong_bits`` bits turned."""
    turned = [sum(1 << bit for bit in bits) for n in range(wrong_bits + 1) for bits in combinations(range(16), n)]
    return F.expr(f"flatten(transform(sequence(0, 3), b -> transform(array({', '.join(map(str, turned))}), "
                  f"m -> (b << 16) | ((cast(shiftrightunsigned({fingerprint}, 16 * b) & 65535 as int)) ^ m))))")


def _counted(shingles: str) -> Column:
    """Shingles told apart by their occurrence, so that set operations respect how often each occurs."""
    # The outer array holds the sorted shingles, so that they are sorted once and not for each of them.
    return F.expr(f"transform(array(array_sort({shingles})), s -> transform(s, (h, i) -> xxhash64(h, i - array_position(s, h))))[0]")


def leaked_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat a ``benchmark`` item (item_id, text).

    Returns doc_id, item_id, start (words before the passage), words (its length) and similarity,
    one row for each document and item: the most similar passage, the first of equal ones.  Case
    does not count.  Null, empty and very short texts (under five words) match nothing.  Rows that
    repeat an id and text count once.  Other columns are ignored.
    """
    items = staged(benchmark.select("item_id", _words(whole_text()).alias("words"))
                   .select("item_id", F.size("words").alias("length"), _shingles("words").alias("shingles"))
                   .where("size(shingles) > 0").withColumn("print", _fingerprint("shingles"))
                   .withColumn("item_counted", _counted("shingles")), "benchmark-items")
    known = staged(items.select("length", F.posexplode("shingles").alias("offset", "shingle")).distinct(), "benchmark-shingles")
    if known.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    texts = docs.select("doc_id", whole_text().alias("text"))
    runs = texts.select("doc_id", _words(F.col("text")).alias("words")) \
        .select("doc_id", F.posexplode(_shingles("words")).alias("at", "shingle"))
    # A shared run of words says where a window would have to start to line up with the item.
    windows = staged(runs.join(known, "shingle").select(
        "doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length").distinct(), "benchmark-windows")
    starts = windows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("windows"))
    cut = (texts.join(starts, "doc_id").withColumn("words", _words(F.col("text")))
           .withColumn("all_shingles", _shingles("words"))
           .select("doc_id", "all_shingles", F.explode("windows").alias("w")).select("doc_id", "w.*", F.expr(
               f"slice(all_shingles, w.start + 1, w.length - {SHINGLE_WORDS - 1})").alias("shingles"))
           .where("size(shingles) > 0").withColumn("print", _fingerprint("shingles"))
           .withColumn("counted", _counted("shingles")))
    cut = staged(cut.drop("shingles"), "benchmark-prints")
    index = items.select("item_id", F.explode(_blocks("print", 2)).alias("block"))
    looked_up = cut.select("doc_id", "start", "length", F.explode(_blocks("print", 1)).alias("block"))
    met = looked_up.join(index, "block").select("doc_id", "start", "length", "item_id").distinct()
    both = met.join(cut, ["doc_id", "start", "length"]).join(items.select("item_id", "item_counted"), "item_id")
    scored = both.withColumn("shared", F.size(F.array_intersect("counted", "item_counted"))).withColumn(
        "similarity", F.col("shared") / (F.size("counted") + F.size("item_counted") - F.col("shared")))
    best = scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"), "length")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), F.col("best.length").alias("words"),
                       F.col("best.similarity").alias("similarity"))


def find_leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and the place of the passage."""
    return leaked_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
