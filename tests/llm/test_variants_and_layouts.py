"""Fill-in-the-middle, SimHash groups and spelling variants against plain Python, over made-up rows and the odd tables."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from subledger.llm import fill_in_middle, simhash_dedup, spelling
from subledger.llm.common import staged

SCHEMA = "note string, doc_id long, text string, n long, form string, bits string"


def _frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([("x", d, t, 1, "y", "z") for d, t in rows], SCHEMA)


def _small_documents(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def _rearranged(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, len(p), len(m), out


ODD_TEXTS = [(1, None), (2, ""), (3, "\n"), (4, "one line"), (5, "a\n\nb\n"), (6, "holds <M> itself\nand more"), (None, "no id\nx\ny"),
             (7, "é\n" * 5), (7, "é\n" * 5), (7, "same id\nother text"), (8, "x" * 200_000 + "\n" + "y\n" * 70_000), (9, "ends in <\n<P"), (10, "\r\n a \n")]


def test_rearranged_texts(spark, sf0001):
    rows = ODD_TEXTS + _small_documents(spark, sf0001)
    docs = _frame(spark, rows).repartition(3)
    want = Counter()
    for doc_id, text in rows:
        n, form, p, m, out = _rearranged(doc_id, text)
        want[doc_id, n, form, p, m, hashlib.sha256(out.encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, fill_in_middle.digests(docs).collect())) == want
    assert Counter(map(tuple, fill_in_middle.fill_in_middle(docs).collect())) == Counter(
        (d, _rearranged(d, t)[1], _rearranged(d, t)[4]) for d, t in rows)
    assert fill_in_middle.digests(docs.limit(0)).count() == 0


def test_restoring_moves_no_text_again(spark):
    plan = fill_in_middle.digests(_frame(spark, ODD_TEXTS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 2


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(n, links):
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_fingerprints_and_groups(spark, sf0001):
    rows = [(i, t) for i, t in ODD_TEXTS if i != 8] + [(20 + i, t) for i, t in _small_documents(spark, sf0001)] + [(11, "One LINE"), (12, " \n ")]
    prints = [_plain_fingerprint(t) for _, t in rows]
    some = [i for i, (d, _) in enumerate(rows) if d is not None]
    roots = _roots(len(rows), [(a, b) for a, b in combinations(some, 2) if (prints[a] ^ prints[b]).bit_count() <= 4])
    want = Counter((d, f"{p:016x}", None if d is None else min(rows[j][0] for j in some if roots[j] == roots[i]))
                   for i, ((d, _), p) in enumerate(zip(rows, prints)))
    assert Counter(map(tuple, simhash_dedup.simhash_duplicates(_frame(spark, rows)).collect())) == want
    assert simhash_dedup.simhash_duplicates(_frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 3])
def test_every_link_within_the_radius_connects(spark, block):
    """Dense balls of fingerprints, chains of small steps and far ones; small blocks split the buckets."""
    draw = random.Random(5)
    prints = set()
    for _ in range(12):
        near = centre = draw.getrandbits(64)
        for _ in range(25):
            spread = centre if draw.random() < 0.6 else near
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                spread ^= 1 << bit
            prints.add(spread)
            near = spread
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    roots = _roots(len(prints), [(a, b) for a, b in combinations(range(len(prints)), 2)
                                 if ((prints[a] ^ prints[b]) & (2 ** 64 - 1)).bit_count() <= 4])
    classes = spark.createDataFrame([(p, 1 + i % 3) for i, p in enumerate(prints)], "fingerprint long, copies long")
    found = {r.id: r.root for r in simhash_dedup.linked_fingerprints(classes, block).collect()}
    assert [found.get(p, p) for p in prints] == [prints[r] for r in roots]


def test_index_entries_are_not_broadcast(spark):
    """The stored fingerprints are small enough to broadcast, their index entries are not."""
    draw = random.Random(6)
    prints = [draw.getrandbits(64) - (1 << 63) for _ in range(20_000)]
    prints += [p ^ 1 for p in prints[:50]]
    classes = spark.createDataFrame([(p, 1) for p in prints], "fingerprint long, copies long")
    stored = staged(classes, "test-fingerprints")
    spark.conf.set("spark.sql.maxBroadcastTableSize", 16 << 20)
    try:
        found = {r.id: r.root for r in simhash_dedup.linked_fingerprints(stored).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {max(p, p ^ 1): min(p, p ^ 1) for p in prints[:50]}


def _near(a, b):
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:])


def _plain_variants(rows, noise):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if noise and h % noise == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    by_length = {}
    for w in words:
        by_length.setdefault(len(w), []).append(w)
    near = {w: [v for k in (-1, 0, 1) for v in by_length.get(len(w) + k, []) if _near(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), form[w] and words[form[w]]))
    return out


def _made_up_words(draw):
    """Words of few letters, many of them one edit apart, some very long, with very different counts."""
    words = ["".join(draw.choice("abcÉé") for _ in range(draw.choice((6, 7, 7, 8, 8, 9, 15, 16)))) for _ in range(250)]
    words += [w[:3] + w[4:] for w in words[:60]] + ["ab" * 2000, "ab" * 2000 + "c", "tenfold", "tenfolds", "tenfoldss"]
    return [(i, " ".join(draw.choices(words, k=400)) + " tenfoldss tenfoldss" * (i == 0) + " tenfolds" * (2 * (i == 1)) + " TENFOLD," * 30)
            for i in range(12)]


@pytest.mark.parametrize("part", [100_000, 2])
def test_variants_of_made_up_words(spark, part):
    rows = _made_up_words(random.Random(3)) + [(None, "without an id, without an id"), (90, None), (91, ""), (92, "Ünïcode ÜNÏCODE")]
    found = [tuple(r) for r in spelling.spelling_variants(_frame(spark, rows), noise=5, part=part).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_variants(rows, 5)


def test_variants_in_documents(spark, sf0001):
    rows = _small_documents(spark, sf0001)
    found = spelling.find_spelling_variants(spark, sf0001).collect()
    assert {tuple(r) for r in found} == _plain_variants(rows, 31)
    assert spelling.spelling_variants(_frame(spark, rows).limit(0)).count() == 0
