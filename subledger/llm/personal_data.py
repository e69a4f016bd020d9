"""Personal data: candidate spans from generous patterns, judged by boosted trees.

Strict patterns give the base spans, which always count.  Generous ones propose further,
overlapping spans (numbers in unusual spacing, addresses written out); trees judge each by its format and
its surroundings, and those above a threshold that keeps nearly all judgements right are added.
The trees learn from a bounded sample of the corpus itself: confirmed spans, rewritten in their own surroundings the way
people also write them, against proposals that cannot be personal data, such as card numbers with a wrong check digit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.boosting import boost, boosted_chance
from subledger.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents whose proposals the trees learn from, at most.
TRAINING_DOCUMENTS = 5000
#: Share of added spans that the held-out part of the sample must confirm.
PRECISION = 0.98

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WRITTEN = re.compile(r"[A-Za-z0-9._%+-]{1,64}\s?(?:@|[\[(]at[\])])\s?[A-Za-z0-9-]{1,64}(?:(?:\.|\s\.\s|\s?[\[(]dot[\])]\s?)[A-Za-z0-9-]{1,64}){1,8}")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,30}")
#: Dates, spans of years, decimals and numbers with marked thousands.
_PLAIN = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}(?:\x20[0-9]{1,2})?|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}(?:\x20[0-9]{1,2})?"
                    r"|(?:19|20)[0-9]{2}\x20?[/-]\x20?(?:19|20)[0-9]{2}|[0-9]+\.[0-9]+|[0-9]{1,3}(?:[.\x20][0-9]{3})+")
_CUES = re.compile(r"mail|contact|phone|tel|call|fax|mobile|card|visa|account|address|host|server|\bip\b", re.I)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each @ back over everything that may stand before it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the strict patterns, by kind, then place."""
    spans = [("email", s, e) for s, e in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _impossible(kind: str, span: str, digits: str, before: str, after: str) -> bool:
    """Whether a proposal that no base span overlaps cannot be personal data, in whatever format."""
    if kind == "email":
        return not re.search(r"[A-Za-z]{2}$", span)
    if kind == "ip" or before[-1:].isalnum() or after.isalnum() or _PLAIN.fullmatch(span):
        return True
    if kind == "card":
        return len(digits) > 19 or not _luhn(digits) or digits[0] not in "3456"
    return len(digits) < 8


def rewritten(kind: str, span: str, form: int) -> str:
    """A confirmed span in one of the other formats people use; ``form`` picks it."""
    if kind == "email":
        name, domain = span.split("@", 1)
        return [f"{name} (at) {domain.replace('.', ' (dot) ')}", f"{name}[at]{domain.replace('.', '[dot]')}", f"{name} @ {domain}",
                f"{name} (at) {domain}"][form % 4]
    digits = _digits(span)
    if kind == "card":
        return ["  ", ".", " -", "/"][form % 4].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    groups = re.findall("[0-9]+", span)
    if len(groups) < 3:
        groups = [digits[:-7], digits[-7:-4], digits[-4:]]
    national = groups[1:] if sum(map(len, groups[1:])) >= 8 else groups
    return [" ".join(groups), "-".join(national), ".".join(national), f"({national[0]}) {'-'.join(national[1:])}", "00" + " ".join(groups),
            " ".join(national)][form % 6]


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int, bool, bool, list[float]]]:
    """Proposed spans: kind, start, end, whether a base span overlaps it, whether it cannot be personal data, and the
    features the trees judge by."""
    found = []
    if "@" in text or "(at)" in text or "[at]" in text:
        found += [("email", *m.span()) for m in _WRITTEN.finditer(text)]
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            digits = _digits(m[0])
            # With 00 for the plus, a phone number may be as long as a card's.
            abroad = digits.startswith("00") and len(digits) <= 17 and digits != m[0]
            found += [("ip" if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", m[0]) else "card" if len(digits) >= 13 and not abroad else "phone",
                       *m.span())]
    out = []
    for kind, start, end in found:
        span, digits = text[start:end], _digits(text[start:end])
        before, after = text[max(0, start - 30):start], text[end:end + 1]
        hit = any(s < end and start < e for _, s, e in known)
        out.append((kind, start, end, hit, not hit and _impossible(kind, span, digits, before, after), [
            KINDS.index(kind), len(span), len(digits), span.count("."), span.count("-"), span.count(" "), span.count("("),
            span.startswith("+"), len(digits) >= 13 and _luhn(digits), len(set(digits)), digits.startswith("0"),
            bool(_CUES.search(before)), before[-1:].isalnum(), after.isalnum(), bool(_DIGIT.search(before))]))
    return out


def examples(text: str) -> Iterator[tuple[float, list[float]]]:
    """What the trees learn from in a text: 1 and the features of each rewritten base span, 0 and those of impossible proposals."""
    known = base_spans(text)
    for *_, impossible, values in candidates(text, known):
        if impossible:
            yield 0.0, values
    for kind, start, end in known:
        if kind != "ip":
            before, other = text[max(0, start - 60):start], rewritten(kind, text[start:end], start)
            for found, s, e, _, impossible, values in candidates(before + other + text[end:end + 60], []):
                if found == kind and s < len(before) + len(other) and len(before) < e and not impossible:
                    yield 1.0, values


def learn_judge(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[list, float]:
    """Trees and threshold from at most ``most`` documents (doc_id, text), picked by hash.

    The threshold is the lowest at which a fifth of the sample, not learned from, confirms enough spans;
    if none does, nothing is ever added.
    """
    picked = docs.where("doc_id is not null").select(F.col("doc_id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(most)

    def proposed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(int(i), hit, [float(v) for v in values]) for i, t in zip(batch["doc_id"], batch["text"]) if t
                    for hit, values in examples(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "hit", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("doc_id", "text")
            .mapInPandas(proposed, "doc_id long, hit double, features array<double>").toPandas())
    if rows.empty:
        return [], 2.0
    rows = rows.assign(key=rows["features"].map(tuple)).sort_values(["doc_id", "key"])
    x, y = np.array(rows["features"].tolist(), float), rows["hit"].to_numpy()
    held = rows["doc_id"].to_numpy() % 5 == 0
    trees = boost(x[~held], y[~held])
    chance, hit = boosted_chance(trees, x[held]), y[held]
    cuts = [c for c in (0.5, *np.unique(chance)) if c >= 0.5 and (chance >= c).any() and hit[chance >= c].mean() >= PRECISION]
    return trees, float(min(cuts, default=2.0))


def personal_spans(docs: DataFrame, judge: tuple[list, float]) -> DataFrame:
    """All spans of personal data in ``docs`` (doc_id, text): doc_id, base and spans, both arrays of (kind, start, end).

    Places are code points, the end exclusive; both arrays go by kind, then start.  A null text has none.  Added spans do
    not overlap base spans.  Rows that repeat an id are each returned; other columns are ignored.
    """
    trees, threshold = judge

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [base_spans(t) if t else [] for t in batch["text"]]
            more = [(i, kind, s, e, values) for i, (t, known) in enumerate(zip(batch["text"], base)) if t
                    for kind, s, e, hit, impossible, values in candidates(t, known) if not hit and not impossible]
            every = [list(b) for b in base]
            if more:
                chance = boosted_chance(trees, np.array([m[-1] for m in more], float))
                for (i, *span, _), c in zip(more, chance):
                    if c >= threshold:
                        every[i].append(tuple(span))
            def rows(spans: list) -> list[dict]:
                return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:]))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": map(rows, base), "spans": map(rows, every)})

    span = "array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInPandas(found, f"doc_id long, base {span}, spans {span}")


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    out, end = [], 0
    for kind, s, e in sorted(spans, key=lambda x: x[1:]):
        if s >= end:
            out += [text[end:s], f"<{kind}>"]
            end = e
    return "".join(out) + text[end:]


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_spans(docs, learn_judge(docs))

    def joined(items: str):
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
