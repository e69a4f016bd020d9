"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad; its own features and those of both neighbours speak for one or
the other, and neighbouring lines tend to agree.  A document's score is the mean chance of its
lines being good, weighted by their length.  The field learns from a bounded sample of
labelled documents; texts of any size are scored in the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import read_table
from subledger.llm.words import slabs, word_hashes

#: Labelled documents that the field learns from, at most.
TRAINING_DOCUMENTS = 3000
#: Documents with a lower score are rejected.
THRESHOLD = 0.3
#: Labels never change within a document, so without a penalty the links between neighbouring lines would grow for ever.
LINK_PENALTY = 0.02

#: Kinds of bytes told apart in a line; all others count as letters of other scripts.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", ".,;:?'\"()-", "!",
          "|", "#$%&*+/<=>@[\\]^_`{}~")
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[np.frombuffer(_chars.encode(), np.uint8)] = _i
_OWN = len(_KINDS) + 5
FEATURES = 3 * _OWN


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and where each text's lines begin (one entry more than texts)."""
    split = [(t or "").split("\n") for t in texts]
    begin = np.cumsum([0, *map(len, split)])
    lines = [line for ls in split for line in ls]
    raw = [line.encode("utf-8", "surrogatepass") for line in lines]
    length = np.array([len(r) for r in raw])
    kinds = np.bincount(np.repeat(np.arange(len(lines)) * (len(_KINDS) + 1), length) + _KIND[np.frombuffer(b"".join(raw), np.uint8)],
                        minlength=len(lines) * (len(_KINDS) + 1)).reshape(len(lines), -1)
    words, first = word_hashes(lines)
    again = np.append(0, np.cumsum(words == np.append(np.uint64(0), words[:-1])))
    n_words = np.diff(first)
    own = np.empty((len(lines), _OWN))
    own[:, :len(_KINDS) + 1] = kinds / np.maximum(length, 1)[:, None]
    own[:, -4] = np.log1p(length) / 5
    own[:, -3] = length / np.maximum(n_words, 1) / 10 * (n_words > 0)
    own[:, -2] = (again[first[1:]] - again[first[:-1]]) / np.maximum(n_words, 1)
    own[:, -1] = 1
    own = np.minimum(own, 5)
    around = np.zeros((len(lines), FEATURES))
    around[:, :_OWN] = own
    around[1:, _OWN:2 * _OWN] = own[:-1]
    around[begin[:-1], _OWN:2 * _OWN] = 0
    around[:-1, 2 * _OWN:] = own[1:]
    around[begin[1:] - 1, 2 * _OWN:] = 0
    return around, length, begin


def marginals(scores: np.ndarray, begin: np.ndarray, links: np.ndarray, share: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line being good, and expected counts of neighbouring states, by forward-backward.

    ``scores`` speak for good; ``links`` (2x2) for a state following another.  All texts advance together, a line a step.  Pairs of neighbours count as much as ``share`` says for the
    later line, if it is given.
    """
    sizes = np.diff(begin)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = begin[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    emit = np.exp(np.stack([-scores / 2, scores / 2], axis=1).clip(-30, 30))
    follow = np.exp(links)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t, n in enumerate(active):
        at = start[:n] + t
        a = emit[at] * (ahead[at - 1] @ follow if t else 1)
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        later = emit[at] * back[at]
        b = later @ follow.T
        both = ahead[at - 1][:, :, None] * follow * later[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        pairs += both.sum(axis=0) if share is None else np.tensordot(share[at], both, 1)
        back[at - 1] = b / b.sum(axis=1, keepdims=True)
    good = ahead * back
    return good[:, 1] / good.sum(axis=1), pairs


def fit_field(features: np.ndarray, begin: np.ndarray, labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights and links that make the labels likely, every line of a document carrying its label.

    Both labels weigh alike in total, and so do documents of one label, however long.  Without labelled documents all weights are 0 and every score is 0.5.
    """
    theta = np.zeros(FEATURES + 4)
    if not len(labels):
        return theta[:-4], theta[-4:].reshape(2, 2)
    sizes = np.diff(begin)
    wanted = np.repeat(labels, sizes).astype(float)
    share = np.repeat(len(labels) / 2 / np.bincount(labels, minlength=2)[labels] / sizes, sizes)
    first = np.zeros(len(share), bool)
    first[begin[:-1]] = True
    follows = np.where(first, 0, share)
    seen = np.diag([follows[wanted == label].sum() for label in (0, 1)])
    penalty = np.append(np.full(FEATURES, 1e-4), np.full(4, LINK_PENALTY))
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, pairs = marginals(features @ theta[:-4], begin, theta[-4:].reshape(2, 2), share)
        slope = np.append((share * (good - wanted)) @ features, (pairs - seen).ravel()) / len(labels) + penalty * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta -= 0.2 * (1 - (step - 1) / steps) * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on at most ``most`` documents (doc_id, text) with a label (doc_id, quality 0 or 1), picked by hash."""
    picked = labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), "quality") \
        .orderBy(F.xxhash64("id"), "id").limit(most)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for i, j in slabs(texts):
                features, _, begin = line_features(texts[i:j])
                # Long documents are learned from as several sequences, so that steps stay few.
                parts = [(q, features[a:min(a + 64, e)].astype(np.float32).tobytes())
                         for q, s, e in zip(batch["quality"].iloc[i:j], begin, begin[1:]) for a in range(s, e, 64)]
                yield pd.DataFrame(parts, columns=["quality", "features"])

    sample = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("text", "quality")
    rows = sample.mapInPandas(measured, "quality int, features binary").toPandas().sort_values(["quality", "features"])
    parts = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in rows["features"]]
    return fit_field(np.concatenate(parts).astype(float) if parts else np.zeros((0, FEATURES)),
                     np.cumsum([0, *map(len, parts)]), rows["quality"].to_numpy(int))


def quality_of(field: tuple[np.ndarray, np.ndarray]) -> Callable[[str], Column]:
    """A function that scores a text column: 0 to 1, higher is better; a null text counts as empty, as one empty line."""
    weights, links = field

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        texts, scores = text.tolist(), [np.zeros(0)]
        for i, j in slabs(texts):
            features, length, begin = line_features(texts[i:j])
            good, _ = marginals(features @ weights, begin, links)
            weight = length + 1
            scores.append(np.add.reduceat(good * weight, begin[:-1]) / np.add.reduceat(weight, begin[:-1]))
        return pd.Series(np.concatenate(scores))

    return scored


def score_quality(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``quality_score``, the quality of their ``text``, to ``docs``."""
    return docs.withColumn("quality_score", quality_of(field)("text"))


def _trained_on(labels: DataFrame) -> DataFrame:
    return labels.where("crc32(cast(doc_id as string)) % 5 <> 0")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = learn_quality(docs, _trained_on(read_table(spark, data_dir, "labels")))
    return score_quality(docs, field).select(
        "doc_id", F.expr("crc32(cast(doc_id as string)) % 5 = 0").alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
