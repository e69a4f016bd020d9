"""Spelling variants: rare words one edit away from a much more frequent one, found in a trie of letter counts.

One edit adds a letter, takes one away, or does both, so the letter counts of two such words differ by a surplus of one
and a deficit of one at most.  A trie arranges the words by how many letters of each group they have, one group after the other.
A search descends it depth first, and may go one letter above and one letter below its own counts.

Two words one edit apart also share their first or their last letters, about half of them.  These letters are the root of the
trie and decide which machine holds a branch.  Crowded branches are split into parts, each with a trie of its own.  All words that
visit a trie descend it together.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import read_table, staged

MIN_LENGTH, MIN_COUNT, TIMES = 7, 2, 10
#: One run in this many loses a letter before it is counted.
NOISE = 31
#: Letters are told apart by their code point modulo this number.
GROUPS = 19
#: The groups of common letters tell most words apart and come first.
ORDER = [*dict.fromkeys([ord(letter) % GROUPS for letter in "eiontasrulhdcmpgv"] + [*range(GROUPS)])]
_LONG_RUN = re.compile(f"[a-zÀ-ÿ]{{{MIN_LENGTH},}}")


def _counted(noise: int) -> Callable:
    """Words of whole texts and how often they occur, added up within each batch."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Counter = Counter()
            for doc_id, text in zip(batch["doc_id"].astype("Int64").tolist(), batch["text"]):
                if not text:
                    continue
                start = zlib.crc32(f"{'' if pd.isna(doc_id) else doc_id}:".encode())
                lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
                for run, times in Counter(_LONG_RUN.findall(lower)).items():
                    h = zlib.crc32(run.encode(), start)
                    if noise and h % noise == 0:
                        run = run[:h % len(run)] + run[h % len(run) + 1:]
                    if len(run) >= MIN_LENGTH:
                        words[run] += times
            yield pd.DataFrame({"word": list(words), "n": list(words.values())})
    return count


def _letters(words: list[str]) -> np.ndarray:
    """One row of letters per word, padded with zeros; every letter lies in Latin-1."""
    return np.array([w.encode("latin-1") for w in words]).view(np.uint8).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    group = np.where(letters > 0, letters % np.uint8(GROUPS), np.uint8(GROUPS))
    rows = np.arange(len(letters))[:, None] * (GROUPS + 1)
    return np.bincount((rows + group).ravel(), minlength=len(letters) * (GROUPS + 1)).reshape(len(letters), -1)[:, ORDER]


def _ends(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last eight letters of each word as numbers, the outermost letter counting most, and the length."""
    size = (letters > 0).sum(axis=1)
    place = np.arange(8)
    wide = np.pad(letters, ((0, 0), (0, 8)))
    last = np.take_along_axis(wide, np.maximum(size[:, None] - 1 - place, 0), axis=1)
    return tuple(np.ascontiguousarray(x).view(">u8").ravel().astype(np.uint64) for x in (wide[:, :8], last)) + (size,)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by exactly one letter put in, left out or replaced."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    size_a, size_b = (a > 0).sum(axis=1), (b > 0).sum(axis=1)
    differ = a != b
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    # Behind the first difference the rests agree, once the longer word, or both if equally long, has skipped a letter.
    place = np.arange(width - 1) + first[:, None]
    rest_a = np.take_along_axis(a, np.minimum(place + (size_a >= size_b)[:, None], width - 1), axis=1)
    rest_b = np.take_along_axis(b, np.minimum(place + (size_b >= size_a)[:, None], width - 1), axis=1)
    return (first < width) & (np.abs(size_a - size_b) <= 1) & (rest_a == rest_b).all(axis=1)


class Trie:
    """Words arranged by branch, then by the counts of one letter group after the other.

    A node is its number among those of its level, and a level holds the sorted keys (parent node, count).
    """

    def __init__(self, words: list[str], branches: np.ndarray):
        self.words, self.letters = words, _letters(words)
        self.head, self.tail, _ = _ends(self.letters)
        counts = _counts(self.letters)
        self.base = int(counts.max(initial=0)) + 4
        self.roots, node = np.unique(branches, return_inverse=True)
        self.levels = []
        for group in range(GROUPS):
            level, node = np.unique(node * self.base + counts[:, group] + 1, return_inverse=True)
            self.levels.append(level)
        self.by_leaf = np.argsort(node, kind="stable")
        self.begin = np.searchsorted(node[self.by_leaf], np.arange(len(self.levels[-1]) + 1))

    def _leaves(self, counts: np.ndarray, level: int, who: np.ndarray, node: np.ndarray, surplus: bool, deficit: bool) -> Iterator:
        """Leaves that the words ``who`` reach from ``node`` with what is left of their budget.

        A word takes its step down only after its step up: of two near words with different counts, one finds the other.
        """
        if level == GROUPS:
            yield who, node, surplus
            return
        keys = self.levels[level]
        own = node * self.base + counts[who, level] + 1
        for step, allowed in ((0, True), (1, surplus), (-1, deficit and not surplus)):
            if allowed:
                at = np.minimum(np.searchsorted(keys, own + step), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == own + step)
                if len(hit):
                    yield from self._leaves(counts, level + 1, who[hit], at[hit], surplus and step != 1, deficit and step != -1)

    def near(self, words: list[str], branches: np.ndarray, cells: int = 1 << 23) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions, in ``words`` and in the trie, of words one edit apart in the same branch, each pair from one side only."""
        letters = _letters(words)
        counts = np.minimum(_counts(letters), self.base - 3)
        head, tail, size = _ends(letters)
        # One edit leaves half of the other letters alone at one end.
        inner = np.uint64(1) << (8 * (8 - np.minimum(size // 2, 8))).astype(np.uint64)
        root = np.minimum(np.searchsorted(self.roots, branches), len(self.roots) - 1)
        who = np.flatnonzero(self.roots[root] == branches)
        at_once = max(1, cells // max(letters.shape[1], self.letters.shape[1]))
        for who, leaf, same_counts in self._leaves(counts, 0, who, root[who], True, True):
            held = self.begin[leaf + 1] - self.begin[leaf]
            ends = np.cumsum(held)
            for low in range(0, int(ends[-1]), at_once):
                pair = np.arange(low, min(low + at_once, int(ends[-1])))
                row = np.searchsorted(ends, pair, side="right")
                word = self.by_leaf[self.begin[leaf[row]] + pair - (ends[row] - held[row])]
                seeker = who[row]
                alike = ((head[seeker] ^ self.head[word]) < inner[seeker]) | ((tail[seeker] ^ self.tail[word]) < inner[seeker])
                seeker, word = seeker[alike], word[alike]
                good = _one_edit(letters[seeker], self.letters[word])
                seeker, word = seeker[good], word[good]
                if same_counts:  # both would find each other
                    once = np.array([words[i] < self.words[j] for i, j in zip(seeker, word)], bool)
                    seeker, word = seeker[once], word[once]
                yield seeker, word


def _searched(groups: pd.DataFrame) -> pd.DataFrame:
    """Per word of one group of branches: how many near words were found, and the most frequent of them."""
    held, seeking = groups[groups["holds"]], groups[~groups["holds"]]
    found = [(np.zeros(0, np.int64),) * 2]
    if len(held) and len(seeking):
        trie = Trie(held["word"].tolist(), held["branch"].to_numpy())
        found += trie.near(seeking["word"].tolist(), seeking["branch"].to_numpy())
    a, b = seeking.iloc[np.concatenate([f[0] for f in found])], held.iloc[np.concatenate([f[1] for f in found])]
    a, b = a.reset_index(drop=True), b.reset_index(drop=True)
    # Words that agree at both ends meet in two branches; the one for their beginnings counts.
    twice = ~a["first"].to_numpy(bool) & np.array([v[:k] == w[:k] for v, w, k in zip(a["word"], b["word"], a["letters"])], bool)
    a, b = a[~twice], b[~twice]
    both = pd.DataFrame({"word": pd.concat([a["word"], b["word"]]), "form": pd.concat([b["word"], a["word"]]),
                         "minus_n": -pd.concat([b["n"], a["n"]])}).sort_values(["word", "minus_n", "form"])
    best = both.drop_duplicates("word")
    return best.assign(n_near=both.groupby("word", sort=False).size().to_numpy())[["word", "n_near", "minus_n", "form"]]


def _branches(words: DataFrame, part: int) -> DataFrame:
    """Where each word is stored (holds) and where it searches: in the branch of its first letters and that of its last ones.

    Branches are kept apart by length, in powers of two, so that a very long word is never laid beside many short ones.
    """
    # Two words one edit apart, the longer of 2^b letters or more, share 2^(b-1) letters at one end.
    placed = (words.withColumn("size", F.char_length("word"))
              .withColumn("bits", F.explode(F.expr("array_distinct(transform(array(size - 1, size, size + 1), s -> length(bin(s))))")))
              .withColumn("letters", F.expr(f"greatest({MIN_LENGTH // 2}, cast(shiftleft(1L, bits - 2) as int))"))
              .withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
              .withColumn("branch", F.expr("xxhash64(bits, first, if(first, left(word, letters), right(word, letters)))"))
              .withColumn("at_home", F.expr("bits = length(bin(size))")))
    crowded = (placed.where("at_home").groupBy("branch").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")).where("parts > 1"))
    placed = (placed.join(crowded, "branch", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("own", F.expr("cast(pmod(xxhash64(word), parts) as int)")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))))
    columns = ["word", "n", "bits", "letters", "first"]
    return (placed.where("at_home").select(*columns, F.lit(True).alias("holds"), F.xxhash64("branch", "own", "other").alias("branch"))
            .union(placed.select(*columns, F.lit(False).alias("holds"), F.xxhash64("branch", "other", "own").alias("branch"))))


def _followed(forms: DataFrame) -> DataFrame:
    """The last word that each word leads to: (word, root), given (word, form).  Counts grow tenfold a step, so chains end soon."""
    chains = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        chains = staged(chains.select("word", "root").join(chains.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if chains.where("moved").isEmpty():
            return chains.select("word", "root")


def spelling_variants(docs: DataFrame, noise: int = 0, part: int = 100_000) -> DataFrame:
    """Group the words of the documents (doc_id, text) with the form that they are probably a variant of.

    Words are runs of letters (a to z, accented ones), A-Z lower-cased, of seven letters or more that occur twice or more.  Two words
    are near when one letter put in, left out or replaced turns one into the other.  A word's form is its most frequent
    near word, the first in code-point order of several, if that is ten times as frequent.  With ``noise``, about one
    of so many pairs of document and word loses a letter first, always the same one, so that rare misspellings are there to be
    found.  Null and empty texts have no words; a null doc_id counts as an empty one.  Rows that repeat count again.  Other
    columns are ignored.  A trie holds at most ``part`` words of a branch.

    Returns word, form, root (where following the forms ends; the word itself without one), n, n_near and form_n.
    """
    counted = docs.select("doc_id", "text").mapInPandas(_counted(noise), "word string, n long")
    words = staged(counted.groupBy("word").agg(F.sum("n").alias("n")).where(f"n >= {MIN_COUNT}"), "spelling-words")
    groups = 1 + words.count() // min(part, 10_000)
    near = (_branches(words, part).groupBy("bits", F.expr(f"pmod(branch, {groups})"))
            .applyInPandas(_searched, "word string, n_near long, minus_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best")))
    likely = f"-best.minus_n >= {TIMES} * n"
    judged = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr(f"if({likely}, best.form, null)").alias("form"), F.expr(f"if({likely}, -best.minus_n, null)").alias("form_n")), "spelling-forms")
    roots = _followed(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of all documents: the frequent word it is probably a variant of."""
    return spelling_variants(read_table(spark, data_dir, "documents"), noise=NOISE)
