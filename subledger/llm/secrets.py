"""Secret scanning with a ledger of what has been scanned.

Texts are blobs named by their SHA-256.  The ledger records which blob was scanned by which
version of which rule, and what was found.  A scan reads each blob that still misses a
rule once, however many documents hold it; findings are joined back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import read_table, staged, whole_text
from subledger.session import shared_dir

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----")


def _found(rule: str, text: str) -> list[tuple[int, int]]:
    if rule == "assign":
        return [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if _ASSIGN_HINT.search(text) else []
    pattern, hint = {"access": (_ACCESS, "AKIA"), "hex": (_HEX, ""), "key_block": (_KEY_BLOCK, "-----BEGIN ")}[rule]
    return [m.span() for m in pattern.finditer(text)] if hint in text else []


#: Rules and their versions, in report order; raising a version has every blob scanned by that rule again.
RULES = {"assign": 1, "access": 1, "hex": 1, "key_block": 1}
BASE = ("assign", "access", "hex")
LEDGER = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [[{"rule": rule, "start": s, "end": e} for rule in rules for s, e in _found(rule.split("@")[0], text)]
                 for text, rules in zip(batch["text"], batch["rules"])]
        yield pd.DataFrame({"blob": batch["blob"], "rules": batch["rules"], "findings": found})


def _blob(text: str = "text") -> Column:
    return F.unhex(F.sha2(whole_text(text), 256))


def scan_new_blobs(docs: DataFrame, ledger: DataFrame, rules: dict[str, int] | None = None) -> DataFrame:
    """Ledger entries for the blobs of ``docs`` (text) that ``ledger`` lacks, under the rules it lacks for them."""
    names = F.array(*[F.lit(f"{r}@{v}") for r, v in (rules or RULES).items()])
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    blobs = docs.select(_blob().alias("blob"), whole_text().alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    due = blobs.join(seen, "blob", "left").withColumn(
        "rules", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))).where("size(rules) > 0")
    return due.select("blob", "text", "rules").mapInPandas(_scanned, LEDGER)


def scan_into_ledger(docs: DataFrame, ledger_path: str, rules: dict[str, int] | None = None) -> DataFrame:
    """Scan what is new in ``docs``, append it to the ledger folder and return the whole ledger.

    A ledger that does not exist yet begins empty.  A failed run leaves no entries, so its blobs are scanned next time.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    scan_new_blobs(docs, ledger, rules).write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER).parquet(ledger_path)


def findings_by_document(docs: DataFrame, ledger: DataFrame, rules: dict[str, int] | None = None) -> DataFrame:
    """Join the ledger's findings to every row of ``docs`` (doc_id, text): doc_id and findings (rule, start, end), by start.

    Only findings of the given rule versions count.  A null text counts as empty; rows that repeat an id are each returned.
    """
    names = list(rules or RULES)
    current = F.array(*[F.lit(f"{r}@{v}") for r, v in (rules or RULES).items()])
    order = F.array(*[F.lit(n) for n in names])
    found = staged(
        ledger.select("blob", F.filter("findings", lambda f: F.array_contains(current, f["rule"])).alias("findings"))
        .where("size(findings) > 0").groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("findings"))
        .select("blob", F.array_sort(F.transform("findings", lambda f: F.struct(
            f["start"].alias("start"), F.array_position(order, F.substring_index(f["rule"], "@", 1)).alias("place"),
            f["end"].alias("end"), F.substring_index(f["rule"], "@", 1).alias("rule")))).alias("findings")), "secret-findings")
    return docs.select("doc_id", _blob().alias("blob")).join(found, "blob", "left").select(
        "doc_id", F.coalesce("findings", F.expr("cast(array() as array<struct<start: int, place: bigint, end: int, rule: string>>)")).alias("findings"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest for the three base rules, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = findings_by_document(docs, scan_into_ledger(docs, shared_dir(spark, "secret-ledger")))

    def joined(items: str | Column) -> Column:
        return F.array_join(F.transform(items, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")

    def of(*rules: str) -> Column:
        return F.filter("findings", lambda f: f["rule"].isin(*rules))

    counts = [F.size(of(r)).cast("long").alias(f"n_{r}") for r in BASE]
    return found.select("doc_id", *counts, F.sha2(joined(of(*BASE)), 256).alias("base_sha256"), joined("findings").alias("spans"))
