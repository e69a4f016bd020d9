"""Fill-in-the-middle training texts: documents cut in three at line borders, the middle moved to the end.

A document travels as pieces, runs of whole lines of bounded size, keyed by the row and the place in the output.  They are
repartitioned by row and sorted within the partitions, and a task streams them: no document is put together to be hashed.
To restore a text, the pieces of the output are keyed by their places in the original and sorted within the
partitions again, which moves nothing between machines.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import read_table

#: The marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class Rates:
    """How many documents are changed, and how many of those begin with the suffix, in per cent; ``seed`` decides which."""

    seed: int = 7
    changed: int = 100
    suffix_first: int = 50


def _layout(doc_id: int | None, text: str, rates: Rates) -> tuple[str, int, int, int]:
    """Form (plain, psm or spm), number of lines, and where prefix and middle end."""
    digest = hashlib.sha256(f"{rates.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    ends = [0, *(m.end() for m in re.finditer("\n", text))]
    if ends[-1] < len(text):
        ends.append(len(text))
    n = len(ends) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h[2] % 100 >= rates.changed:
        return "plain", n, 0, 0
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    return "spm" if h[3] % 100 < rates.suffix_first else "psm", n, ends[first], ends[second]


def _cut(text: str, start: int, end: int, size: int) -> Iterator[str]:
    """Runs of whole lines of at most ``size`` characters; only a longer line is cut itself."""
    while start < end:
        stop = min(start + size, end)
        if stop < end:
            stop = text.rfind("\n", start, stop) + 1 or stop
        yield text[start:stop]
        start = stop


class Record(NamedTuple):
    """A piece of an output, or the head of a document, which has part -1 and tells how it is laid out."""

    row: int
    part: int
    place: int
    piece: str | None = None
    doc_id: int | None = None
    form: str | None = None
    n: int | None = None
    prefix_chars: int | None = None
    middle_chars: int | None = None
    output_sha256: str | None = None


_LAYOUT = "doc_id long, form string, n long, prefix_chars long, middle_chars long, output_sha256 string"
_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: tuple[str, ...], types: list[pa.DataType], chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about so many characters, a row counting as at least a thousand."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += max(1000, *(len(v) for v in row if isinstance(v, str)), 0)
        if size >= chars:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _pieces(row: int, doc_id: int | None, text: str, rates: Rates, size: int) -> Iterator[Record]:
    """The head of a document, then its output in pieces; marks are pieces of their own."""
    form, n, a, b = _layout(doc_id, text, rates)
    yield Record(row, -1, 0, None, doc_id, form, n, *((None, None) if form == "plain" else (a, b - a)))
    parts = {"plain": [(None, 0, len(text))],
             "psm": [(PREFIX, 0, a), (SUFFIX, b, len(text)), (MIDDLE, a, b)],
             "spm": [(SUFFIX, b, len(text)), (PREFIX, 0, a), (MIDDLE, a, b)]}[form]
    for part, (mark, start, end) in enumerate(parts):
        for place, piece in enumerate(chain([mark] if mark else [], _cut(text, start, end, size))):
            yield Record(row, part, place, piece)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Record, Iterator[str]]]:
    """Sorted records, document by document: its head, and its pieces as a stream."""
    for _, group in groupby(map(Record._make, _rows(batches)), key=lambda record: record.row):
        yield next(group), (record.piece for record in group)


def assembled(docs: DataFrame, rates: Rates = Rates(), size: int = 1 << 14) -> DataFrame:
    """The outputs of all documents (doc_id, text) as pieces in order: each document's records follow one another."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for row, doc_id, text in _rows(batches) for record in _pieces(row, doc_id, text or "", rates, size))
        return _batches(records, Record._fields, _TYPES)

    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(cut, f"row long, part int, place int, piece string, {_LAYOUT}")
            .repartition("row").sortWithinPartitions("row", "part", "place"))


def fill_in_middle(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Rearranged texts of the documents (doc_id, text): doc_id, form and text.

    Form ``psm`` is prefix, suffix, middle, and ``spm`` suffix, prefix, middle, each after its mark.  Form ``plain`` is the text
    unchanged: an empty or null one, one that holds a mark itself, or one that ``rates`` leaves alone.  Each row stands for
    itself; a null doc_id counts as an empty one when places are drawn.  Other columns are ignored.  Rows are numbered where
    they are read, so ``docs`` should come from stored files, which a repeated task reads in the same order.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((head.doc_id, head.form, "".join(pieces)) for head, pieces in _documents(batches))
        return _batches(rows, ("doc_id", "form", "text"), [pa.int64(), pa.string(), pa.string()])

    return assembled(docs, rates).mapInArrow(texts, "doc_id long, form string, text string")


def _original_places(head: Record, pieces: Iterator[str]) -> Iterator[Record]:
    """Hash an output while it passes, and key its pieces by their places in the original, which its marks tell."""
    digest = hashlib.sha256()
    order, part = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}, 0
    for place, piece in enumerate(pieces):
        digest.update(piece.encode("utf-8", "surrogatepass"))
        if head.form != "plain" and piece in order:
            part = order[piece]
        else:
            yield Record(head.row, part, place, piece)
    yield head._replace(output_sha256=digest.hexdigest())


def digests(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """What ``fill_in_middle`` makes of each document, and what restoring it gives, as SHA-256 of the streamed pieces.

    Returns doc_id, n (lines), form, prefix_chars and middle_chars (null if plain), output_sha256 and restored_sha256.
    """
    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for head, pieces in _documents(batches) for record in _original_places(head, pieces))
        return _batches(records, Record._fields, _TYPES)

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for head, pieces in _documents(batches):
                digest = hashlib.sha256()
                for piece in pieces:
                    digest.update(piece.encode("utf-8", "surrogatepass"))
                yield *head[4:], digest.hexdigest()

        return _batches(rows(), (*Record._fields[4:], "restored_sha256"), [*_TYPES[4:], pa.string()])

    written = assembled(docs, rates)
    return (written.mapInArrow(outputs, written.schema).sortWithinPartitions("row", "part", "place")
            .mapInArrow(restored, f"{_LAYOUT}, restored_sha256 string")
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"))


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: how it is rearranged, and digests of the output and of the text restored from it."""
    return digests(read_table(spark, data_dir, "documents"))
