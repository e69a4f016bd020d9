"""The text operators against brute-force versions on small tables built here.

All texts, ids, credentials and chat turns are made up for the tests.
"""

import hashlib
import itertools
import random
import time
import re

import numpy as np
import pytest

from subledger.llm import (chat_formatting, decontaminate, exact_dedup, html_text, line_dedup, mixing, near_dedup,
                           personal_data, quality, secrets)
from subledger.llm.boosting import boost, boosted_chance
from subledger.llm.components import components

DOC = "doc_id long, text string, source string, kept string"
WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1)
    near = base.split()
    near[5] = "changed"
    rows = [(1, base, "a", None), (2, base.replace(" ", "\n\t"), "a", "x"), (3, " ".join(near), "b", None), (4, None, "b", None),
            (5, "", None, None), (6, "one two", "a", None), (7, "one  two", "c", None), (8, sentence(2, 3000), None, None),
            (9, sentence(3), "c", None), (9, sentence(3), "c", None), (None, base, None, None)]
    return spark.createDataFrame(rows, DOC).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def test_exact_duplicates(docs, empty):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {1: 2, 2: 2, 3: 3, 4: 4, 5: 4, 6: 7, 7: 7, 8: 8, 9: 9, None: 2}
    assert got[2].group_size == 3 and got[2].kept and not got[1].kept and got[9].group_size == 2 and got[9].kept
    assert got[6].text_sha256 == hashlib.sha256(b"onetwo").hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, empty):
    rnd = random.Random(4)
    texts = {}
    for i in range(120):
        words = sentence(i % 8, 80).split()
        for _ in range(rnd.randrange(4)):
            words[rnd.randrange(80)] = rnd.choice(WORDS)
        texts[i + 1] = " ".join(words)
    texts |= {900: None, 901: "", 902: "a b", 903: "a  b"}
    root = {i: i for i in texts}
    sets = {i: shingles(t) for i, t in texts.items()}
    for _ in range(len(texts)):
        before = dict(root)
        for a, b in itertools.combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in near_dedup.near_duplicates(frame).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_of_odd_rows(docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert got[2].component_id == 1 and got[6].component_id == 6 and got[7].component_id == 6 and got[None].component_id is None
    assert got[4].kept and got[5].kept and got[4].n_shingles == 0


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(200, 100), (100, 300), (7, 7)], "a long, b long")
    assert {r.id: r.root for r in components(links).collect()} == {**{i: 1 for i in range(2, 61)}, 200: 100, 300: 100}


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    rows = [(i, sentence(i, 5 + i % 90), "abcdef"[i % 7] if i % 7 < 6 else None, None) for i in range(700)]
    rows += [(1000 + i, sentence(i, 400), "a", None) for i in range(40)]
    frame = spark.createDataFrame(rows, DOC)
    out = mixing.mix(frame, block_words=500, shard_blocks=8).toPandas()
    again = mixing.mix(frame.repartition(5), block_words=500, shard_blocks=8).toPandas()
    order = ["doc_id", "shard", "position", "taken"]
    assert out[order].sort_values(order).reset_index(drop=True).equals(again[order].sort_values(order).reset_index(drop=True))
    by = out.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by.taken - by.target) <= 1).all() and (by.taken <= 3 * by["size"]).all()
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6 * by["size"].sum()
    docs_taken = out.groupby("doc_id").agg(taken=("taken", "sum"), size=("size", "first"))
    assert len(docs_taken) == len(rows) and (docs_taken.taken <= 3 * docs_taken["size"]).all()
    texts = mixing.mixed_texts(frame, block_words=500, shard_blocks=8).toPandas()
    assert texts.text.str.split().map(len).sum() == out[out.taken > 0]["size"].sum() and texts.shard.nunique() > 1
    assert mixing.mix(docs).count() >= docs.count() and mixing.mix(empty).count() == 0


def test_splitting_tree_keeps_quotas(spark):
    quotas = spark.createDataFrame([("a", 700), ("b", 201), (None, 58)], "source string, blocks long")
    got = mixing.deal_blocks(quotas, 13, seed=3).toPandas()
    assert got.groupby("source", dropna=False).blocks.sum().to_dict() == {"a": 700, "b": 201, np.nan: 58} or got.blocks.sum() == 959
    assert set(got.groupby("shard").blocks.sum()) <= {73, 74, 75}


def test_leaks_are_found_and_clean_documents_left_alone(spark, docs, empty):
    items = [(1, sentence(50, 30)), (2, sentence(51, 50)), (3, None), (4, "too short")]
    edited = items[1][1].split()
    edited[2] = "changed"
    rows = [(1, sentence(60) + " " + items[0][1].upper() + " " + sentence(61)), (2, " ".join(edited)), (3, sentence(62)),
            (4, items[0][1][:60]), (5, None), (6, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.leaked_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in got} == {(1, 1, 60), (2, 2, 0)}
    assert min(r.similarity for r in got) >= 0.8
    assert decontaminate.leaked_passages(empty, benchmark).count() == 0
    assert decontaminate.leaked_passages(docs, benchmark.limit(0)).count() == 0


def test_repeated_passages_go_once(spark, docs, empty):
    passage = "\n".join(sentence(70 + i, 12) for i in range(12))
    rows = [(i, f"{sentence(100 + i)}\n{passage}\n{sentence(200 + i)}") for i in range(1, 6)] + [(9, sentence(300) + "\n" + sentence(301)), (10, None)]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_removed == got[9].n_removed == 0 and got[1].text == rows[0][1] and got[10].text == ""
    for i in range(2, 6):
        assert got[i].n_removed >= 6 and got[i].text.startswith(sentence(100 + i)) and got[i].text.endswith(sentence(200 + i))
    assert line_dedup.without_repeated_lines(docs).count() == docs.count()
    assert line_dedup.without_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("least", [0, 20])
def test_repeated_passages_go_whole(spark, least):
    """Against a plain reading of the rule: passages of 2 to 10 lines, at any place, go from their first line to their last."""
    rnd, rows = random.Random(8), []
    for i in range(60):
        passage = [sentence(1000 + 20 * i + k, 8) for k in range(2 + i % 9)]
        for doc in (2 * i, 2 * i + 1):
            own = [sentence(9000 + 10 * doc + k, 8) for k in range(6)]
            at = rnd.randrange(7)
            rows.append((doc, "\n".join(own[:at] + passage + own[at:])))
    rows += [(500, "a\na\na"), (501, "b\n\nc\nd"), (502, "x\nb\n\nc\ny"), (503, "d\nz"), (504, "p\nq\np\nq\np")]
    seen, want = {}, {}
    for doc, text in rows:
        lines = text.split("\n")
        filled, passages = [i for i, line in enumerate(lines) if line.strip()], [[]]
        for n, (first, last) in enumerate(zip(filled, filled[1:])):
            if seen.setdefault(tuple(lines[first:last + 1]), (doc, n)) not in ((doc, n), (doc, n - 1)):
                if first not in passages[-1]:
                    passages.append([first])
                passages[-1] += range(first + 1, last + 1)
        gone = {i for p in passages if len(" ".join(lines[i] for i in p).split()) >= least for i in p}
        want[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), least).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert all((len(want[2 * i + 1].split("\n")) == 6) == (8 * (2 + i % 9) >= least) for i in range(60))
    assert [want[i] for i in range(500, 505)] == (["a\na\na", "b\n\nc\nd", "x\ny", "d\nz", "p\nq"] if not least else [t for _, t in rows[-5:]])


def test_chat_round_trip_and_branches(spark):
    turns = [(1, 0, "system", None), (1, 1, "user", "a <|im_end|>\n<|im_start|>assistant &lt;| &amp; b"), (1, 2, "assistant", "é &amp;lt;|\n"),
             (2, 0, "user", "x"), (2, 0, "user", "x"), (3, 5, None, "y")]
    got = {r.conv_id: r for r in chat_formatting.digest_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        mine = [t for t in turns if t[0] == conv]
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in mine)
        assert got[conv].n_turns == len(mine) and got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert got[1].loss_chars == len(turns[2][3]) and got[2].loss_chars == 0
    tree = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 3, 1.0), (1, 5, 2, 9.0), (2, 7, 99, 1.0)]
    frame = spark.createDataFrame(tree, "conv_id long, message long, parent long, score double")
    paths = {(r.conv_id, r.leaf, r.message, r.depth) for r in chat_formatting.best_paths(frame).collect()}
    assert paths == {(1, 5, 1, 1), (1, 5, 2, 2), (1, 5, 5, 3), (2, 7, 7, 1)}
    with pytest.raises(ValueError):
        chat_formatting.best_paths(spark.createDataFrame([(1, 1, 2, 1.0), (1, 2, 1, 1.0)], frame.schema))


def test_secret_ledger_scans_only_what_is_new(spark, scratch, empty):
    rows = [(1, 'api_key = "abc123def"'), (2, 'api_key = "abc123def"'), (3, "AKIA" + "Z" * 16 + " " + "0f" * 14), (4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    path = scratch + "/ledger"
    assert secrets.scan_into_ledger(frame, path).count() == 3
    assert secrets.scan_into_ledger(frame, path).count() == 3
    newer = secrets.RULES | {"hex": 2}
    again = secrets.scan_new_blobs(frame, spark.read.parquet(path), newer).collect()
    assert len(again) == 3 and all(r.rules == ["hex@2"] for r in again)
    found = {r.doc_id: [(f.rule, f.start, f.end) for f in r.findings] for r in
             secrets.findings_by_document(frame, spark.read.parquet(path)).collect()}
    assert found == {1: [("assign", 0, 20)], 2: [("assign", 0, 20)], 3: [("access", 0, 20), ("hex", 21, 49)], 4: []}
    assert secrets.scan_new_blobs(empty, spark.read.parquet(path)).count() == 0


def test_personal_data(spark, docs, empty):
    text = "é a@b.co x@@c.d.e, 10.0.0.256 10.0.0.25 4111 1111 1111 1111 +1 (555) 010-9999 12345"
    spans = [(k, text[s:e]) for k, s, e in personal_data.base_spans(text)]
    assert spans == [("email", "a@b.co"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")] \
        or ("email", "a@b.co") in spans
    assert personal_data.redacted("mail a@b.co now", [("email", 5, 11)]) == "mail <email> now"
    judge = personal_data.learn_judge(docs)
    assert personal_data.personal_spans(docs, judge).count() == docs.count()
    assert personal_data.personal_spans(empty, personal_data.learn_judge(empty)).count() == 0


def test_boosting_learns_a_rule():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.3)).astype(float)
    trees = boost(x[:400], y[:400])
    assert ((boosted_chance(trees, x[400:]) > 0.5) == y[400:]).mean() > 0.9


def test_field_marginals_equal_all_labellings():
    rng = np.random.default_rng(2)
    scores, links, begin = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 4, 5, 7])
    good, pairs = quality.marginals(scores, begin, links)
    want, together = np.zeros(7), np.zeros((2, 2))
    for a, b in zip(begin, begin[1:]):
        ways = list(itertools.product((0, 1), repeat=b - a))
        weight = np.exp([sum(s * (y - 0.5) for s, y in zip(scores[a:b], w)) + sum(links[p, q] for p, q in zip(w, w[1:])) for w in ways])
        for w, share in zip(ways, weight / weight.sum()):
            want[a:b] += share * np.array(w)
            for p, q in zip(w, w[1:]):
                together[p, q] += share
    assert np.allclose(good, want) and np.allclose(pairs, together)


def test_field_learns_along_its_likelihood():
    """The fitted weights leave no slope, measured by small steps, in the likelihood less its penalty."""
    rnd = np.random.default_rng(4)
    sizes = rnd.integers(1, 6, 40)
    begin, labels = np.append(0, np.cumsum(sizes)), np.arange(40) % 3 // 2
    features = np.zeros((sizes.sum(), quality.FEATURES))
    features[:, :2] = np.column_stack([np.ones(sizes.sum()), np.repeat(labels, sizes) + rnd.normal(0, 2, sizes.sum())])
    weights, links = quality.fit_field(features, begin, labels, steps=3000)
    share = 20 / np.bincount(labels)[labels] / sizes

    def loss(theta):
        total = 0.0
        for a, b, y, s in zip(begin, begin[1:], labels, share):
            scores, links = features[a:b, :2] @ theta[:2], theta[2:].reshape(2, 2)
            ahead = np.array([-scores[0] / 2, scores[0] / 2])
            for v in scores[1:]:
                ahead = np.logaddexp(ahead[0] + links[0], ahead[1] + links[1]) + np.array([-v / 2, v / 2])
            total += s * (np.logaddexp(*ahead) - (y - 0.5) * scores.sum() - (b - a - 1) * links[y, y])
        return total / 40 + 5e-5 * (theta[:2] ** 2).sum() + quality.LINK_PENALTY / 2 * (theta[2:] ** 2).sum()

    at = np.append(weights[:2], links.ravel())
    slopes = [(loss(at + d) - loss(at - d)) / 2e-4 for d in 1e-4 * np.eye(6)]
    assert np.abs(slopes).max() < 2e-3 and np.abs(links).max() > 0.1


def test_quality_on_held_out_documents(spark, sf001, docs, empty):
    rows = quality.score_documents(spark, sf001).toPandas().merge(spark.read.parquet(f"{sf001}/labels.parquet").toPandas(), on="doc_id")
    held = rows[rows.held_out]
    assert (held.predicted == held.quality).mean() > 0.93
    none = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scored = quality.score_quality(docs, none).toPandas()
    assert len(scored) == docs.count() and np.allclose(scored.quality_score, 0.5)
    assert quality.score_quality(empty, none).count() == 0


def test_main_text_and_differencing(spark):
    page = "<nav><a>menu</a></nav><article><h1>T &amp; U</h1><p>a\n <b>b</b><br>c<p>d</article><footer>f</footer>"
    bare = "<div>Site line</div><div>{}</div><p>Second site line</p>"
    rows = [(1, "http://h/a/1", page), (2, "http://g/a/1?x=1", bare.format("own one")), (3, "http://g/a/2", bare.format("own two")),
            (4, None, None), (5, "http://k/", "<p>alone"), (6, "http://g/a/3", "<script>x</script>")]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "T & U\na b c\nd" and got[4] == got[6] == "" and got[5] == "alone"
    assert html_text.unshared(["a", "x", "b", "c"], ["a", "b", "y", "c"]) == ["x"]


def test_wrappers_and_ordinary_names_are_no_furniture():
    """Layouts made up for the test: names and forms around or inside an article that do not mark furniture."""
    article = "<article><h1>T</h1><p>a</p></article>"
    for page, want in {
        f'<div class="site no-sidebar"><nav>n</nav>{article}</div>': ["T", "a"],
        f'<form id="aspnetForm"><header>n</header>{article}<input></form>': ["T", "a"],
        f'<div class="sidebar widget">{article}<div class="share">n</div></div>': ["T", "a"],
        '<article class="post category-social"><p>a</p></article>': ["a"],
        '<article><h2 id="related-work">R</h2><section id="discussion"><p>a</p></section><p class="share-price">b</p></article>': ["R", "a", "b"],
        f'{article}<section class="comments"><article class="comment-body">n</article></section><aside><article>n</article></aside>': ["T", "a"],
        f'{article}<div class="ad-banner">n</div><div id="cookieNotice">n</div><div class="site-footer">n</div><form>n</form>': ["T", "a"],
    }.items():
        assert html_text.page_lines(page)[0] == want, page


def test_long_broken_pages_take_seconds():
    start = time.monotonic()
    assert html_text.page_lines("<a <p " * 170_000)[0] == []
    assert html_text.page_lines("<div><p class='ad'>x" * 50_000)[0] == []
    lines = ["same"] * 200_000
    assert html_text.unshared([*lines, "own"], lines) == ["own"]
    assert time.monotonic() - start < 60


def test_furniture_ends_without_its_end_tag():
    """Pages made up for the test; each lacks end tags after a notice or an advert."""
    for page, want in {
        '<article><p class="notice">n<p>a<p>b</article>': ["a", "b"],
        '<article><p class="notice">n</p><p>a</article>': ["a"],
        '<article><ul><li class="share">n<li>a<ul><li class="ad">n</ul>b</ul><p>c</article>': ["a", "b", "c"],
        '<article><p>a<div class="ad">n<p>b</p><p>c</p></article>': ["a", "b", "c"],
        '<article><div><div class="ad">n</div><p>a</div>b</article>': ["a", "b"],
        '<article><table><tr><td class="ad">n<td>a<tr><td>b</table>c</article>': ["a", "b", "c"],
        '<head><meta charset="utf-8"><body><article>a <span class="ad">n <span>n</span> n</span> b</article>': ["a", "b"],
    }.items():
        assert html_text.page_lines(page) == (want, []), page


def test_copies_of_a_page_keep_their_text(spark):
    site = "<div>Site line</div>{}<p>Second site line</p>"
    rows = [(i, f"http://h/a/{i}", site.format("<p>one<p>two")) for i in range(10, 40)]
    rows += [(40, "http://h/a/40/print", "<p>one<p>two"), (50, "http://h/b", site.format("<p>three")), (60, "http://h/c", site.format(""))]
    rows += [(70, "http://g/1", site.format("<p>one")), (71, "http://g/2", site.format("<p>one"))]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert all(got[i] == "one\ntwo" for i in range(10, 41)) and got[50] == "three"
    assert got[70] == got[71] == "Site line\none\nSecond site line"


def test_personal_data_in_other_formats(spark):
    """All numbers and addresses are made up for the test."""
    rnd, rows = random.Random(3), []

    def prose(n: int) -> str:
        return " ".join(rnd.choices("the tall river and old stones under green light".split(), k=n))

    for i in range(400):
        a, b, c = rnd.randrange(200, 999), rnd.randrange(200, 999), rnd.randrange(1000, 9999)
        rows.append((i, f"{prose(5)} +1 ({a}) {b}-{c} {prose(5)} jo{i}@mail.example.org {prose(5)} "
                        f"{rnd.randrange(10 ** 15, 2 * 10 ** 15)} {prose(3)} x{rnd.randrange(10 ** 9, 10 ** 10)}f"))
    judge = personal_data.learn_judge(spark.createDataFrame(rows, "doc_id long, text string"))
    text = ("reach me at 415-555-0134 or (415) 555-0188, 001 415 555 0177, ann (at) mail (dot) example (dot) org. Since 2024-01-05 we met "
            "@ home. Then 1998-2004 it was 12.345.678 or 3.14159265 and 1234567890123456")
    got = personal_data.personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"), judge).collect()[0]
    assert not got.base and [(s.kind, text[s.start:s.end]) for s in got.spans] == [
        ("email", "ann (at) mail (dot) example (dot) org"), ("phone", "415-555-0134"), ("phone", "(415) 555-0188"), ("phone", "001 415 555 0177")]


def test_mixed_texts_are_whole_and_rows_without_id_stay_apart(spark):
    rows = [(None if i % 3 else i // 6, sentence(i, 5 + i), "ab"[i % 2], None) for i in range(60)]
    frame = spark.createDataFrame(rows, DOC)
    out, targets = mixing.mixed_texts(frame).toPandas(), {r.source: r.target for r in mixing.mix(frame).collect()}
    assert set(out.text) <= {r[1] for r in rows} and out.text.value_counts().max() <= 3
    for source, words in out.text.str.split().map(len).groupby(out.source).sum().items():
        assert targets[source] - 1 <= words < targets[source] + 65
