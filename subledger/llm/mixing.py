"""Mixing sources to target weights: exact word quotas, dealt to output shards in permuted blocks.

Each source's documents fall into blocks by a hash.  A source's quota is a number of
words, made of whole passes over the source and one partial pass that ends inside one
block.  A tree of splits deals every source's blocks out among the shards: each node
halves its shards and draws, source by source, how many blocks go left from the
hypergeometric distribution, so the shards hold what a full shuffle of all blocks would
give them, without one.  Documents are shuffled only inside their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.llm.common import WHITE, read_table, staged, whole_text, word_count

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MAX_REPEATS = 3


def source_targets(sources: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    The targets share the sum of all sizes by weight; none exceeds ``max_repeats`` times
    its source, and what is cut off goes to the others by weight.  Sources are few (one
    row each), so the windows run over them in one task.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy("room", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    values = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources.withColumn("weight", F.get(values, (F.row_number().over(by_name) - 1) % len(weights)))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("room", F.col("cap") / F.col("weight")))
    # In order of room, sources fill up one after another; the level is what a unit of weight gets from the rest.
    level = ((F.sum("source_size").over(everything) - (F.sum("cap").over(by_room) - F.col("cap")))
             / (F.sum("weight").over(everything) - (F.sum("weight").over(by_room) - F.col("weight"))))
    filled = ranked.withColumn("level", level).withColumn("full", F.col("room") <= F.col("level")) \
        .withColumn("turn", F.row_number().over(by_room))
    rest = F.min_by("level", F.when(~F.col("full"), F.col("turn"))).over(everything)
    return filled.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * rest)) \
        .select("source", "source_size", "target")


def _drawn(seed: int) -> str:
    """SQL for the number of blocks of source ``q`` among ``s.picks`` drawn from ``s.left`` blocks.

    Walks the hypergeometric probabilities over all counts within twelve standard deviations
    of the mean, keeping one count with the right chance (weighted reservoir of one).
    """
    mean = "(cast(s.picks as double) * q.blocks / s.left)"
    spread = f"(12 * sqrt({mean} * (1 - cast(q.blocks as double) / s.left) + 1) + 2)"
    low = f"greatest(0, s.picks - (s.left - q.blocks), cast(floor({mean} - {spread}) as bigint))"
    high = f"least(q.blocks, s.picks, cast(ceil({mean} + {spread}) as bigint))"
    chance = f"(pmod(xxhash64({seed}, node, depth, q.source, k), 9007199254740992) + 0.5D) / 9007199254740992"
    ratio = ("(cast(q.blocks - k as double) * (s.picks - k)) / "
             "(cast(k + 1 as double) * greatest(s.left - q.blocks - s.picks + k + 1, 1))")
    return (f"aggregate(sequence({low}, {high}), named_struct('w', 1D, 'sum', 0D, 'pick', {low}), "
            f"(a, k) -> named_struct('w', a.w * {ratio}, 'sum', a.sum + a.w, "
            f"'pick', if({chance} * (a.sum + a.w) < a.w, k, a.pick))).pick")


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split block quotas (source, blocks) among ``shards`` by a hypergeometric splitting tree.

    Returns shard, source, blocks; every source's blocks add up to its quota, and shard
    totals differ by one block at most.
    """
    nodes = quotas.where("blocks > 0").agg(
        F.array_sort(F.collect_list(F.struct("source", "blocks"))).alias("held")) \
        .select(F.lit(0).cast("long").alias("node"), F.lit(shards).cast("long").alias("width"), "held")
    for depth in range(max(0, (shards - 1).bit_length())):
        total = "aggregate(held, 0L, (n, q) -> n + q.blocks)"
        # Shard i gets block numbers floor(i*total/width) to floor((i+1)*total/width).
        halves = (nodes.withColumn("total", F.expr(total)).withColumn("depth", F.lit(depth))
                  .withColumn("to_left", F.expr("cast(ceil(width / 2) as bigint)"))
                  .withColumn("picks", F.expr("if(width = 1, total, total * to_left div width)"))
                  .withColumn("lefts", F.expr(
                      "aggregate(held, named_struct('left', total, 'picks', picks, 'got', cast(array() as array<bigint>)), "
                      "(s, q) -> named_struct('left', s.left - q.blocks, 'picks', s.picks - {0}, "
                      "'got', concat(s.got, array({0}))), s -> s.got)".format(_drawn(seed)))))
        left = F.expr("filter(zip_with(held, lefts, (q, n) -> named_struct('source', q.source, 'blocks', n)), q -> q.blocks > 0)")
        right = F.expr("filter(zip_with(held, lefts, (q, n) -> named_struct('source', q.source, 'blocks', q.blocks - n)), q -> q.blocks > 0)")
        nodes = halves.select(F.explode(F.expr("if(width = 1, array(0), array(0, 1))")).alias("side"), "*") \
            .select(F.expr("node + side * to_left").alias("node"),
                    F.expr("if(side = 0, to_left, width - to_left)").alias("width"),
                    F.when(F.col("side") == 0, left).otherwise(right).alias("held"))
    return nodes.select(F.col("node").alias("shard"), F.inline("held"))


def mix(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = 50_000,
        shard_blocks: int = 32, seed: int = 7, keys: tuple[str, ...] = ()) -> DataFrame:
    """Deal the documents (doc_id, source, text) to training shards in the target mix.

    Returns a row for each time a document is taken: shard, position (its place in the
    shard, a random order), doc_id, source, size (its words), taken (words taken: all,
    but for the last document of a source's quota, which is cut where the quota ends),
    source_size and target.  A document that is not taken has one row with a null shard.
    A null text has no words.  Reruns give the same result.
    Rows that repeat an id count each time.  The columns ``keys`` are returned too, others are ignored.
    """
    sized = docs.select("doc_id", "source", *keys, word_count(whole_text()).alias("size"))
    sized = staged(sized, "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    plan = staged(targets.withColumn("quota", F.least(F.round("target").cast("long"), F.col("source_size") * max_repeats))
                  .withColumn("passes", F.expr("if(source_size = 0, 0L, quota div source_size)"))
                  .withColumn("rest", F.expr("quota - passes * source_size"))
                  .withColumn("block_count", F.expr(f"greatest(1L, source_size div {block_words})")), "mix-plan")

    def joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        """Join on keys of which the source may be null."""
        on = None
        for k in keys:
            on = left[k].eqNullSafe(right[k]) if on is None else on & left[k].eqNullSafe(right[k])
        return left.join(right, on, how).drop(*[right[k] for k in keys])

    def random(*cols: str) -> Column:
        return F.xxhash64(F.lit(seed), *cols)

    # A source's row is one of few: its plan is small enough for each task, whatever the input.
    placed = joined(sized, plan, ["source"]).withColumn("block", F.pmod(random("doc_id"), F.col("block_count")))
    blocks = (placed.groupBy("source", "block", "passes", "rest").agg(F.sum("size").alias("words"))
              .where("words > 0").withColumn("order", random("source", "block")))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("order", "block")) - F.col("words")
    blocks = blocks.withColumn("wanted", F.least(F.greatest(F.col("rest") - before, F.lit(0)), F.col("words")))
    # The last pass goes over blocks in their order until the quota is full.
    draws = staged(blocks.select(
        "source", "block", "order", "words",
        F.explode(F.expr("transform(sequence(0, cast(passes as int)), p -> named_struct('pass', p, "
                         "'wanted', if(p < passes, words, wanted)))")).alias("draw"))
        .select("source", "block", "order", "words", "draw.*").where("wanted > 0"), "mix-draws")
    total = draws.count()
    quotas = draws.groupBy("source").agg(F.count(F.lit(1)).alias("blocks"))
    dealt = deal_blocks(quotas, max(1, -(-total // shard_blocks)), seed)
    ends = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    runs = dealt.withColumn("to", ends).withColumn("from", F.col("to") - F.col("blocks"))
    places = runs.select("source", "shard", F.explode(F.expr("sequence(from, to - 1)")).alias("place"))
    numbered = draws.withColumn("place", F.row_number().over(Window.partitionBy("source").orderBy("pass", "order", "block")) - 1)
    homes = staged(joined(numbered, places, ["source", "place"])
                   .select("source", "block", "pass", "wanted", "words", "shard"), "mix-homes")
    # Within a block that is not wanted whole, documents are taken in random order until it is full.
    inner = Window.partitionBy("source", "block").orderBy(random("doc_id", "source"), "doc_id", random(*keys)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.select("doc_id", "source", *keys, "block", "size", "source_size", "target",
                           (F.sum("size").over(inner) - F.col("size")).alias("start"))
    homes = homes.select("source", "block", "pass", "wanted", "shard")
    taken = joined(ranked, homes, ["source", "block"], "left") \
        .withColumn("taken", F.greatest(F.least("size", F.coalesce(F.col("wanted") - F.col("start"), F.lit(0))), F.lit(0)))
    kept = taken.where("taken > 0 or coalesce(pass, 0) = 0").withColumn("shard", F.expr("if(taken > 0, shard, null)"))
    return kept.select("shard", random("doc_id", "pass", "shard").alias("position"), "doc_id", "source", "size",
                       "taken", "source_size", "target", *keys)


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs`` with shard and position, a row for each time a document is taken.

    Columns of ``docs`` with these two names are replaced, all others kept.

    Documents are taken whole, also the last one of a quota, so a source may exceed its quota by less than one document.
    """
    own = [c for c in docs.columns if c not in ("shard", "position")]
    # Ids may be null or repeat; the number of a stored row does not.
    rows = staged(docs.select(F.struct(*own).alias("doc"), F.monotonically_increasing_id().alias("mix_row")), "mix-rows")
    needed = rows.select("doc.doc_id", "doc.source", "doc.text", "mix_row")
    takes = mix(needed, keys=("mix_row",), **options).where("taken > 0").select("mix_row", "shard", "position")
    return rows.join(takes, "mix_row").select("doc.*", "shard", "position")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its words, its source's words and target, and how many of its words the mix takes."""
    return (mix(read_table(spark, data_dir, "documents"))
            .groupBy("doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken")))
