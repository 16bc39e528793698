"""Finding benchmark items in documents, word for word or slightly changed.

An item leaks where a stretch of a document is within the allowed number of
word edits of it.  Windows of the item's size are embedded by the CGK random
walk, which turns edit distance into Hamming distance: at each step it writes
the current word and moves on or stays, as a random function of step and word
decides.  Repeated bit sampling over the walks is the locality-sensitive hash;
windows that collide with their item are aligned exactly.

Two bounds that lose nothing keep the windows few.  Of any ``edits + 1`` words
of an item one stands unchanged in a leak, so windows start from the longest
words; and a leak holds all but ``edits`` of the item's words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of scripts that set no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
SPACELESS = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
    "\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U0003ffff"
)
ANY_SPACELESS = re.compile(f"[{SPACELESS}]")
WORDS, WORDS_AND_LETTERS = re.compile(r"\w+"), re.compile(rf"[^\W{SPACELESS}]+|[{SPACELESS}]")
WALKS, SAMPLES = 48, 2
WINDOWS_AT_ONCE = 8192
MEMBER_BITS = 22
FEW = 10  # documents that may share a short item without its being ordinary wording
LEAKS = "array<struct<item_id: long, start_word: int, words: int, edits: int>>"


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text; in scripts without spaces each letter is one."""
    text = (text or "").lower()
    return (WORDS if text.isascii() or not ANY_SPACELESS.search(text) else WORDS_AND_LETTERS).findall(text)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A pseudo-random 64-bit number for each pair."""
    x = a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ b.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sampled_walks(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hash of each row's sampled symbols on each walk: an array of walks by rows.

    ``words``: word ids, a row per window, of which the first ``lengths`` count.
    A walk over n words takes about 2n steps, and is sampled within those.
    """
    rows, walk = np.arange(len(words)), np.arange(WALKS)[:, None]
    at, keys = np.zeros((WALKS, len(words)), np.int64), np.zeros((WALKS, len(words)), np.uint64)
    places = np.random.default_rng(7).random((WALKS, SAMPLES))
    picks = (places[:, :, None] * 2 * lengths).astype(np.int64)
    padded = np.concatenate([words, np.zeros((len(words), 1), words.dtype)], axis=1)
    for step in range(int(picks.max(initial=-1)) + 1):
        symbol = padded[rows, np.minimum(at, lengths)]
        for pick in range(SAMPLES):
            keys = np.where(picks[:, pick] == step, _mix(keys, symbol + 1 + pick), keys)
        at += (_mix(symbol + 1, walk * 1_000_003 + step) & np.uint64(1)).astype(np.int64)
    return keys


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least word edits between ``item`` and any stretch of ``text``, and where that stretch ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for n, word in enumerate(item, 1):
        best = np.concatenate([[n], np.minimum(row[1:] + 1, row[:-1] + (text != word))])
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """One block of benchmark items, prepared for the search."""

    def __init__(self, items: Iterable[tuple[int, str]], similarity: float, min_words: int):
        split = [(i, w) for i, t in items if (w := words_of(t))]
        self.ids = [i for i, _ in split]
        self.vocabulary: dict[str, int] = {}
        for _, words in split:
            for w in words:
                self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        self.lengths = np.array([len(w) for _, w in split], np.int64)
        self.edits = np.where(self.lengths < min_words, 0, np.floor((1 - similarity) * self.lengths + 1e-9)).astype(np.int64)
        self.words = np.zeros((len(split), int(self.lengths.max(initial=0))), np.int64)
        anchors, self.member = [], np.zeros(1 << MEMBER_BITS, bool)
        for n, (_, words) in enumerate(split):
            self.words[n, : len(words)] = [self.vocabulary[w] for w in words]
            rare = sorted(range(len(words)), key=lambda at: (-len(words[at]), at))[: self.edits[n] + 1]
            anchors += [(self.words[n, at], n, at) for at in rare]
        for n, length in enumerate(self.lengths):
            self.member[self._slot(np.int64(n), self.words[n, :length])] = True
        self.anchors = np.array(sorted(anchors), np.int64).reshape(-1, 3)
        self.first = np.searchsorted(self.anchors[:, 0], np.arange(len(self.vocabulary) + 2))
        self.keys = sampled_walks(self.words, self.lengths)

    @staticmethod
    def _slot(item: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (_mix(np.asarray(item), word) >> np.uint64(64 - MEMBER_BITS)).astype(np.int64)

    def _windows(self, text: np.ndarray) -> np.ndarray:
        """(item, start) of the windows that an anchor word points to, distinct."""
        counts = (self.first[1:] - self.first[:-1])[text]
        counts[text == 0] = 0
        at = np.repeat(np.arange(len(text)), counts)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = self.anchors[self.first[text[at]] + nth]
        span = len(text) + self.words.shape[1]
        item, start = np.divmod(np.unique(found[:, 1] * span + at - found[:, 2] + self.words.shape[1]), span)
        return np.stack([item, start - self.words.shape[1]], axis=1)

    def _collide(self, text: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The windows whose walks collide with their item's."""
        item, start = windows.T
        length, edits = self.lengths[item], self.edits[item]
        near = start[:, None] - edits[:, None] + np.arange(int((length + 2 * edits).max()))
        inside = (near >= 0) & (near < len(text)) & (near < (start + length + edits)[:, None])
        words = np.where(inside, text[np.clip(near, 0, len(text) - 1)], 0)
        shared = (self.member[self._slot(item[:, None], words)] & (words > 0)).sum(axis=1) >= length - edits
        windows, (item, start), length = windows[shared], windows[shared].T, length[shared]
        if not len(windows):
            return windows
        near = start[:, None] + np.arange(int(length.max()))
        words = np.where((near >= 0) & (near < len(text)), text[np.clip(near, 0, len(text) - 1)], 0)
        return windows[(sampled_walks(words, length) == self.keys[:, item]).any(axis=0)]

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, start_word, words, edits) of each item found: its closest stretch, the first of equals."""
        found = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found))
        if not ids.any():
            return []
        windows, best = self._windows(ids), {}
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            for item, start in self._collide(ids, windows[at : at + WINDOWS_AT_ONCE]):
                if item in best and best[item][0] == 0:  # windows come in order, so no later one is better
                    continue
                length, allowed = self.lengths[item], self.edits[item]
                low = max(0, start - allowed)
                stretch, words = ids[low : start + length + allowed], self.words[item, :length]
                edits, end = align(words, stretch)
                if edits <= allowed:
                    back = align(words[::-1], stretch[:end][::-1])[1]
                    hit = (edits, int(low + end - back), int(back))
                    best[item] = min(best.get(item, hit), hit)
        return [(self.ids[i], start, words, edits) for i, (edits, start, words) in sorted(best.items())]


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    rows = ((r[0], r[1]) for r in benchmark.select("item_id", "text").toLocalIterator())
    while block := list(islice(rows, size)):
        yield block


def _leaks_in(docs: DataFrame, items: list[tuple[int, str]], similarity: float, min_words: int) -> Column:
    """The leaks of one block of items in each text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((items, similarity, min_words))
    ready: list[ItemIndex] = []

    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        if not ready:
            ready.append(ItemIndex(*shared.value))
        return pd.Series([ready[0].search(t) for t in texts], dtype=object)

    return search("text")


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, min_words: int = 5, items_per_pass: int = 5000) -> DataFrame:
    """Where documents hold benchmark items.

    ``docs``: (doc_id, text, ...); ``benchmark``: (item_id, text, ...), read in
    blocks of ``items_per_pass``, each searched in one pass over the documents.
    Returns a row per document and item found: doc_id, item_id, start_word,
    words, edits.  Words are runs of letters, digits and underscores, in any
    case; in scripts that set no spaces each letter is a word.  Items of fewer
    than ``min_words`` words are found where they stand unchanged.  Null texts
    and items without words match nothing.
    """
    found = None
    for items in _blocks(benchmark, items_per_pass):
        part = docs.select("doc_id", F.explode(_leaks_in(docs, items, similarity, min_words)).alias("leak"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.select("doc_id", F.explode(F.lit(None).cast(LEAKS)).alias("leak"))
    return found.select("doc_id", "leak.*")


def _without_ordinary(docs: DataFrame, items: list[tuple[int, str]], similarity: float, min_words: int, ordinary: float) -> list[tuple[int, str]]:
    """``items`` without the short ones that are ordinary wording in ``docs``."""
    short = [(n, text) for n, (_, text) in enumerate(items) if 0 < len(words_of(text)) < min_words]
    if not short:
        return items
    found = docs.select(F.explode(_leaks_in(docs, short, similarity, min_words)).alias("leak")).groupBy("leak.item_id").count()
    common = {r.item_id for r in found.where(F.col("count") > max(FEW, ordinary * docs.count())).collect()}
    return [item for n, item in enumerate(items) if n not in common]


def drop_leaked(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, min_words: int = 5, items_per_pass: int = 5000, ordinary: float = 0.001
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    An item of fewer than ``min_words`` words that stands in more than ten
    documents and more than the share ``ordinary`` of them is ordinary wording,
    such as a single common word: it says nothing about a leak and drops none.
    """
    given = docs
    for items in _blocks(benchmark, items_per_pass):
        items = _without_ordinary(given, items, similarity, min_words, ordinary)
        docs = docs.where(F.size(_leaks_in(docs, items, similarity, min_words)) == 0)
    return docs
