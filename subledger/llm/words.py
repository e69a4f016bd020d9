"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Used inside Spark tasks: texts of a batch are joined into one byte array, so the cost is a
few array operations per byte, not a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slabs(texts: list[str | None], chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``chars`` characters, so that arrays stay small; a longer text is its own run."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, A-Z lower-cased; word i of text t is at first[t] + i, and first has one entry more than there are texts."""
    parts = [(t or "").encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    raw = _LOWER[np.frombuffer(b"".join(parts), np.uint8)]
    ink = np.flatnonzero(~_WHITE[raw])
    if not len(ink):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    begin = np.flatnonzero(np.diff(ink, prepend=-2) > 1)
    length = np.diff(np.append(begin, len(ink)))
    powers = np.cumprod(np.full(int(length.max()), _BASE))
    place = np.arange(len(ink)) - np.repeat(begin, length)
    value = np.add.reduceat((raw[ink].astype(np.uint64) + np.uint64(1)) * powers[place], begin)
    ends = np.cumsum([0, *map(len, parts)])
    return mixed(value ^ length.astype(np.uint64)), np.searchsorted(ink[begin], ends)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text; a shorter text has one run of all its words.

    Returns the hashes and where each text's begin, in the manner of ``word_hashes``.
    """
    count = np.diff(first)
    number = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.append(0, np.cumsum(number))
    at = np.repeat(first[:-1] - begin[:-1], number) + np.arange(begin[-1])
    last = np.repeat(first[1:], number)
    padded = np.append(words, np.zeros(width, np.uint64))
    out = np.zeros(len(at), np.uint64)
    for j in range(width):
        out = (out + np.where(at + j < last, padded[at + j], np.uint64(j + 1))) * _BASE
        out ^= out >> np.uint64(29)
    return mixed(out), begin
