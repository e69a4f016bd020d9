"""Line deduplication by windows of two neighbouring lines.

A line belongs to a passage that stood earlier exactly if a window of two lines around it did, so the repeated windows
together cover every repeated passage from its first line to its last, however short it is and wherever it stands.
Lines of white space only are no lines of their own: a window reaches over them.
Windows that occur more than once are found by hash, then compared byte by byte.  A run of repeated windows is a passage; short ones,
such as two answers of a questionnaire or closing braces, are ordinary text and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import read_table, staged, whole_text, word_count

#: Repeated passages of fewer words stay.
PASSAGE_WORDS = 20


def _windows(docs: DataFrame) -> DataFrame:
    """Windows of two lines: doc_id, number in the document, first and last line number, and the hash of the content."""
    return (docs.where("doc_id is not null").select("doc_id", F.split(whole_text(), "\n").alias("lines"))
            .withColumn("filled", F.expr(r"filter(sequence(0, size(lines) - 1), i -> lines[i] rlike '[^\\x20\\x09-\\x0D]')"))
            .where("size(filled) > 1")
            .select("doc_id", F.expr(
                "inline(transform(sequence(0, size(filled) - 2), n -> named_struct('n', n, 'first', filled[n], 'last', filled[n + 1], "
                "'hash', xxhash64(slice(lines, filled[n] + 1, filled[n + 1] - filled[n] + 1)))))")))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of two lines that already stand earlier: doc_id, first, last (line numbers from 0).

    The occurrence in the smallest doc_id, then the earliest in it, is the one that stays.  One that shares a line with
    it, as in three equal lines, is no repetition.
    """
    windows = staged(_windows(docs), "line-windows")
    often = staged(windows.groupBy("hash").agg(F.count(F.lit(1)).alias("count")).where("count > 1").select("hash"), "line-hashes")
    places = (windows.join(often, "hash", "left_semi").groupBy("doc_id")
              .agg(F.collect_set(F.struct("n", "first", "last", "hash")).alias("places")))
    found = staged(docs.select("doc_id", F.split(whole_text(), "\n").alias("lines")).join(places, "doc_id").select("doc_id", F.expr(
        "inline(transform(places, p -> named_struct('n', p.n, 'first', p.first, 'last', p.last, 'hash', p.hash, "
        "'content', array_join(slice(lines, p.first + 1, p.last - p.first + 1), '\n'))))"))
        .withColumn("place", F.expr("cast(cast(doc_id as decimal(38,0)) * 4294967296 + n as decimal(38,0))")), "line-found")
    # Bytes decide: equal hashes of different contents are different groups here.
    kept = found.groupBy("hash", "content").agg(F.min("place").alias("place"))
    kept = staged(kept.select("hash", F.explode(F.expr("array(place, cast(place + 1 as decimal(38,0)))")).alias("place")), "line-kept")
    return found.join(kept, ["place", "hash"], "left_anti").select("doc_id", "first", "last")


def without_repeated_lines(docs: DataFrame, least: int = PASSAGE_WORDS) -> DataFrame:
    """Delete from every document (doc_id, text) the passages of two or more lines and ``least`` or more words that repeat earlier ones.

    Returns one row per document: doc_id, text (the lines that stay), n_lines and n_removed.  A null text
    counts as empty.  A single line that repeats between other lines stays, and so do a document of one line, an empty one, and
    one without an id.  Every line stays where it stands first.  Rows that repeat an
    id and text lose the same lines.  Other columns are ignored.
    """
    windows = repeated_windows(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("windows"))
    # Windows that share a line are one passage, from where none reaches back to where none goes on.
    begins = "filter(windows, (w, i) -> i = 0 or windows[i - 1].last < w.first)"
    ends = "filter(windows, (w, i) -> i = size(windows) - 1 or w.last < windows[i + 1].first)"
    passages = windows.select("doc_id", F.expr(f"zip_with({begins}, {ends}, (b, e) -> named_struct('first', b.first, 'last', e.last))").alias("passages"))
    joined = docs.select("doc_id", F.split(whole_text(), "\n").alias("lines")).join(passages, "doc_id", "left").withColumn(
        "gone", F.filter("passages", lambda p: word_count(F.array_join(F.slice("lines", p["first"] + 1, p["last"] - p["first"] + 1), "\n")) >= least)) \
        .withColumn("gone", F.expr("if(size(gone) = 0, null, gone)"))
    # What stays lies before, between and after the sorted passages.
    stays = F.expr("if(gone is null, lines, flatten(transform(sequence(0, size(gone)), i -> slice(lines, coalesce(get(gone, i - 1).last, -1) + 2, "
                   "greatest(0, coalesce(get(gone, i).first, size(lines)) - coalesce(get(gone, i - 1).last, -1) - 1)))))")
    return joined.withColumn("stay", stays).select(
        "doc_id", F.array_join("stay", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("stay")).cast("long").alias("n_removed"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that other documents, or itself, have already shown."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))
