"""Near duplicates by SimHash, the candidates pruned by the pigeonring principle.

A 64-bit fingerprint is cut into segments that lie on a ring.  If two fingerprints differ in at most ``RADIUS`` bits,
then from some segment on every chain of consecutive segments holds at most its share of the differences: k segments
of m at most k / m of them.  A short chain must therefore be free of differences at its start and at further places,
and the bits at those places are an index key.  Fingerprints that meet under a key must keep
the budget of every longer chain from there before all their bits are compared.

Equal fingerprints are one class from the start.  Members of an index bucket are compared with one of them first; later
only members not yet known to be connected are compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import read_table, staged
from subledger.llm.components import components

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
SEGMENTS = 7


def _fingerprint(text: str | None) -> int:
    """Majority of the hashes of all word shingles, bit by bit, as a signed number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # lower-cases A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[min(SHINGLE_WORDS, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(last), 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:].tolist(), last[i:i + (1 << 16)])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [_fingerprint(t) for t in batch["text"]]})


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _mask(start: int, places: range | tuple[int, ...]) -> int:
    """The bits of the segments at these places of the ring, counted from ``start``."""
    bounds = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    at = [(start + p) % SEGMENTS for p in places]
    return _signed(sum((1 << bounds[i + 1]) - (1 << bounds[i]) for i in at))


def _budget(length: int) -> int:
    return length * RADIUS // SEGMENTS


#: Start segment and places free of differences, for every way in which a chain can keep its budgets.
CHAINS = [(start, (0, *rest)) for start in range(SEGMENTS)
          for rest in combinations(range(1, SEGMENTS), SEGMENTS - RADIUS - 1)
          if all(k - sum(p < k for p in (0, *rest)) <= _budget(k) for k in range(1, max((0, *rest)) + 2))]
#: Chain lengths that say more than the next longer one.
_LENGTHS = [k for k in range(1, SEGMENTS) if _budget(k) < _budget(k + 1)]


def _near(a: str, b: str) -> Column:
    """Whether two fingerprints that meet in column ``chain`` keep the budget of each longer chain, then of all bits."""
    kept = []
    for length in _LENGTHS:
        masks = ", ".join(f"{_mask(start, range(length))}L" for start, _ in CHAINS)
        kept.append(f"bit_count(({a} ^ {b}) & get(array({masks}), chain)) <= {_budget(length)}")
    return F.expr(" and ".join([*kept, f"bit_count({a} ^ {b}) <= {RADIUS}"]))


def _pairs(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def linked_fingerprints(classes: DataFrame, block: int = 1000) -> DataFrame:
    """Connected fingerprints (id, root), given distinct ones with their number of copies (fingerprint, copies).

    The links found are enough to connect all fingerprints within the radius of each other, not all pairs of them.
    Joins of index entries are merge joins: Spark sizes a side by the stored table it comes from, not by the many entries made of each
    row, and would broadcast them through the driver.
    """
    entries = classes.select("fingerprint", "copies", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(_mask(*chain))) for chain in CHAINS])).alias("chain", "bits"))
    shared = (entries.groupBy("chain", "bits")
              .agg(F.count(F.lit(1)).alias("members"), F.max(F.struct("copies", "fingerprint")).alias("most"))
              .where("members > 1").select("chain", "bits", F.col("most.fingerprint").alias("pick")))
    buckets = staged(entries.join(shared.hint("merge"), ["chain", "bits"])
                     .select("chain", "bits", "fingerprint", "pick"), "simhash-buckets")
    links = staged(buckets.where("fingerprint <> pick").where(_near("fingerprint", "pick"))
                   .select(*_pairs("fingerprint", "pick")).distinct(), "simhash-links")

    roots = components(links)
    labelled = staged(buckets.join(roots, buckets["fingerprint"] == roots["id"], "left")
                      .select("chain", "bits", "fingerprint", "pick", F.coalesce("root", "fingerprint").alias("root")), "simhash-labels")
    still_open = (labelled.groupBy("chain", "bits").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("members"),
        F.max(F.expr("if(fingerprint = pick, root, null)")).alias("main"))
        .where("low < high").select("chain", "bits", "main", F.ceil(F.col("members") / block).cast("int").alias("blocks")))
    members = staged(labelled.join(still_open.hint("merge"), ["chain", "bits"]).select(
        "chain", "bits", "fingerprint", "root", "main", "blocks",
        F.expr("cast(pmod(xxhash64(fingerprint), blocks) as int)").alias("own")), "simhash-open")
    # Of two linked members with different roots, one at least is outside the pick's component: that one meets the whole bucket,
    # block by block.
    every = F.explode(F.expr("sequence(0, blocks - 1)"))
    outside = members.where("root <> main").select("chain", "bits", F.col("fingerprint").alias("other"), F.col("root").alias("other_root"),
                                                   F.col("own").alias("i"), every.alias("j"))
    inside = members.select("chain", "bits", "fingerprint", "root", F.col("own").alias("j"), every.alias("i"))
    found = (outside.join(inside.hint("merge"), ["chain", "bits", "i", "j"])
             .where("root <> other_root").where(_near("fingerprint", "other"))
             .select(*_pairs("fingerprint", "other")).distinct())
    return components(staged(links.union(found), "simhash-links"))


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents (doc_id, text) whose fingerprints differ in few bits, directly or through others.

    A fingerprint is the majority, bit by bit, of the 64-bit hashes of all runs of four words, repeats
    included; a text of fewer words is one run.  Texts without words, null ones included, have fingerprint 0 and are
    linked like any other.  Rows that repeat an id stand for themselves.  A row without an id is linked with nothing and
    has a null component.  Other columns are ignored.

    Returns doc_id, fingerprint (16 hex digits) and component_id (smallest doc_id reachable).
    """
    prints = staged(docs.select("doc_id", "text").mapInPandas(_fingerprints, "doc_id long, fingerprint long"), "simhash-prints")
    classes = staged(prints.where("doc_id is not null").groupBy("fingerprint")
                     .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "simhash-classes")
    roots = linked_fingerprints(classes)
    rooted = staged(classes.join(roots, classes["fingerprint"] == roots["id"], "left")
                    .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "simhash-roots")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.expr("if(doc_id is null, null, component_id)").alias("component_id"))


def find_simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its fingerprint and the group of documents that near fingerprints link."""
    return simhash_duplicates(read_table(spark, data_dir, "documents"))
