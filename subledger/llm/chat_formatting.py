"""Chat formatting: reply trees to training conversations, with a reversible template and a loss mask.

Messages point at the message they answer.  Self-joins that double their reach each
time find every message's distance from its root and the score of its branch; the best
leaves are chosen, and the same doubled pointers lead back up from each chosen leaf, so a
conversation of n turns takes about 2*log2(n) joins on message keys, none on a whole tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.llm.common import staged, whole_text

START, END = "<|im_start|>", "<|im_end|>\n"
KEY = ["conv_id", "message"]


def escaped(text: Column) -> Column:
    """Make control strings in a text harmless; ``unescaped`` gives the text back exactly."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def chain_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as messages, each answering the one before it.

    Rows of one conv_id follow turn, nulls last; rows that repeat a turn follow role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("message"), "role", "text") \
        .withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn("score", F.lit(1.0))


def _up(left: DataFrame, right: DataFrame, pointer: str, how: str) -> DataFrame:
    """Join ``right`` (columns prefixed r_) to the message that ``pointer`` names."""
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    return left.join(r, left["conv_id"].eqNullSafe(r["r_conv_id"]) & (left[pointer] == r["r_message"]), how)


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Root-to-leaf paths of reply trees (conv_id, message, parent, score), best first.

    A path's score is the sum of its messages' scores; the ``branches`` best leaves of
    each conv_id are chosen, ties going to the smallest message.  A parent that does not
    exist makes its message a root; messages that answer each other in a circle raise a ValueError.

    Returns conv_id, leaf, message, depth for every message on a chosen path.
    """
    here = messages.select("conv_id", "message").distinct()
    first = staged(_up(messages, here, "parent", "left").select(
        *KEY, F.col("r_message").alias("up"), F.col("score").alias("total"), F.lit(1).cast("long").alias("depth")), "chat-replies")
    jumps = [first]
    while not jumps[-1].where("up is not null").isEmpty():
        if len(jumps) > 62:
            raise ValueError("messages answer each other in a circle")
        last = jumps[-1]
        # Messages that have reached their root wait; only the rest of the longer branches goes on.
        further = _up(last.where("up is not null"), last, "up", "inner").select(
            *KEY, F.col("r_up").alias("up"), (F.col("total") + F.col("r_total")).alias("total"),
            (F.col("depth") + F.col("r_depth")).alias("depth"))
        jumps.append(staged(further.union(last.where("up is null")), "chat-replies"))
    whole = jumps.pop()
    answered = first.where("up is not null").select(F.col("conv_id").alias("a_conv"), F.col("up").alias("a_message")).distinct()
    leaves = whole.join(answered, F.col("conv_id").eqNullSafe(F.col("a_conv")) & (F.col("message") == F.col("a_message")), "left_anti")
    best = Window.partitionBy("conv_id").orderBy(F.desc("total"), "message")
    path = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches) \
        .select("conv_id", F.col("message").alias("leaf"), "message")
    for jump in reversed(jumps):
        path = _up(path, jump.where("up is not null").select(*KEY, "up"), "message", "left").select(
            "conv_id", "leaf", F.explode(F.array_compact(F.array("message", "r_up"))).alias("message"))
    return _up(path, whole.select(*KEY, "depth"), "message", "inner").select("conv_id", "leaf", "message", F.col("r_depth").alias("depth"))


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """Format each chosen path of the reply trees as one conversation.

    ``messages`` has conv_id, message, parent, role, text and score.  A null role or text
    counts as empty.  Returns conv_id, leaf, formatted and loss_spans: where in ``formatted``
    (code points, end exclusive) the texts of ``learned_role`` stand.
    """
    turn = _up(best_paths(messages, branches), messages.select(*KEY, "role", "text"), "message", "inner").select(
        "conv_id", "leaf", "depth", F.coalesce("r_role", F.lit("")).alias("role"), escaped(whole_text("r_text")).alias("body"))
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    turn = turn.withColumn("head", head).withColumn("piece", F.concat("head", "body", F.lit(END)))
    so_far = Window.partitionBy("conv_id", "leaf").orderBy("depth")
    turn = turn.withColumn("start", F.sum(F.char_length("piece")).over(so_far) - F.char_length("piece") + F.char_length("head"))
    span = F.when(F.col("role") == learned_role, F.struct("start", (F.col("start") + F.char_length("body")).alias("end")))
    return turn.groupBy("conv_id", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("depth", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    ).select("conv_id", "leaf", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "loss_spans")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest formatted conversations from the formatted text alone: its turns, and what lies under the loss mask."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = unescaped(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit("&#10;"), F.lit("\n")))
        return F.concat(role, F.lit("\n"), unescaped(F.substr(piece, F.char_length(head) + 2)), F.lit("\n"))

    pieces = F.split("formatted", r"<\|im_end\|>\n")
    learned = F.transform("loss_spans", lambda s: unescaped(F.substr(
        F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return (formatted.withColumn("pieces", F.slice(pieces, F.lit(1), F.size(pieces) - 1))
            .withColumn("loss", F.array_join(learned, ""))
            .select("conv_id", F.size("pieces").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("pieces", turn), ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format plain conversations (conv_id, turn, role, text) and digest the output: one row per conv_id."""
    return read_back(format_conversations(staged(chain_turns(turns), "chat-turns")))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored conversations, formatted for training: conv_id, leaf, formatted, loss_spans."""
    return format_conversations(staged(chain_turns(spark.read.parquet(f"{data_dir}/conversations.parquet")), "chat-turns"))
