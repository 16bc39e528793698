"""Scoring texts with a language model learned from the corpus.

A causal self-attention model of subwords tells from the context which kind of
subword comes next.  All training texts teach it, task by task, and all else is
counted in them.  Words that are frequent there stand as one symbol and share its
probability by their counts.  Of other words the context tells the first
subword; the rest is told by the word's count among those that begin alike, and,
as far as new words are to be expected there, by spelling on.  A small part of
each prediction is how often training had the word after the one before it, so
that context too is learned from all texts.
Words are lower-cased runs between white space; each text ends with one
end token, which is counted like a word.
"""

from __future__ import annotations

import base64
import operator
import os
import re
from collections.abc import Iterator
from itertools import chain, islice, repeat
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townstamp.llm.attention import WINDOW, Adam, Attention, classes_of, neighbours
from townstamp.llm.common import stored

#: How a .tiktoken vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for words in lines of their own, in much less time as it never looks ahead.
SPLIT_LINES = SPLIT.replace(r"|\s+(?!\S)", "")
END = b""  # no word is empty
WORDS_KEPT = 300_000  # besides those that are frequent
FREQUENT_SHARE = 1_000_000  # a word is frequent if it is at least so rare a part of all, so there are no more than that
FREQUENT_AT_LEAST = 5  # times; in small corpora too, rare words teach how words are spelled
FOLLOWING = 0.1  # the part of a prediction that comes from the word before
BLOCK_BYTES, BLOCKS_A_BUCKET = 3_000_000, 4  # of texts that are scored together, and of blocks whose counts fill one task
PORTION_BYTES = 3_000_000  # of texts that are split into words at once
ROUNDS, WINDOWS_A_STEP, RATE = 4, 256, 0.001  # of learning from all texts: how often what tasks have learned is averaged
KEY_BITS = 48  # of the hash of a word or pair
KEYS = 1 << KEY_BITS
ASKED_TYPES = "bucket long, block long, keys binary, n binary"
ASKED = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("n", pa.binary())])


def _stream(texts: pa.Array | pa.ChunkedArray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of the texts with their ends, which of them each token is, and how many tokens each text has."""
    lowered = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ended = pc.if_else(pc.equal(lowered, ""), "", pc.binary_join_element_wise(lowered, "", " "))  # so that an empty word comes last
    split = pc.ascii_split_whitespace(ended)
    if isinstance(split, pa.ChunkedArray):
        split = split.combine_chunks()
    words = split.flatten().dictionary_encode()
    return words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), pc.list_value_length(split).to_numpy().astype(np.int64)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The first column by some texts at a time, also where texts are long."""
    for batch in batches:
        texts = batch.column(0)
        size = max(1, len(texts) * PORTION_BYTES // max(PORTION_BYTES, texts.nbytes))
        yield from (texts.slice(at, size) for at in range(0, len(texts), size))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of ``texts`` (text): how often each word stands, and the end of a text, as the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _portions(batches):
            words, place, _ = _stream(some)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(np.bincount(place))], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Turns words into symbols: 3 times a subword's id, plus what it stands for.

    A frequent word is one symbol, that of its first subword (plus 0).  Other
    words are spelled, by subwords within them (plus 1) and at their ends (plus
    2).  These are kept when met, and forgotten together when there are too many.
    ``starts`` are the frequent words' symbols, if another vocabulary has found them.
    """

    def __init__(self, ranks: dict[bytes, int], frequent: dict[bytes, int], starts: np.ndarray | None = None):
        self.end = 3 * (max(ranks.values()) + 1)
        self.ranks, self.line_feed = ranks, ranks[b"\n"]
        self.coder = tiktoken.Encoding("lines", pat_str=SPLIT_LINES, mergeable_ranks=ranks, special_tokens={})
        whole = [w for w in frequent if w != END]
        if starts is None:
            ids, sizes = self.subwords(whole)
            starts = 3 * ids[np.cumsum(sizes) - sizes]
        self.starts, self.numbers = starts, dict(zip([END, *whole], range(len(whole) + 1)))
        self.symbols, self.begins = np.concatenate([[self.end], starts]), np.arange(len(whole) + 2)
        self.counts = np.array([frequent.get(END, 0), *map(frequent.get, whole)], np.int64)

    def subwords(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' subwords in one array, and how many each has."""
        text = b"\n".join(words).decode("utf-8", "replace")
        if re.search(r"[^\S\n]", text):  # some word holds a white space of another script
            coder = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
            each = [coder.encode_ordinary(w) for w in text.split("\n")]
            return np.array(list(chain.from_iterable(each)), np.int64), np.array([len(x) for x in each])
        ids = np.array(self.coder.encode_ordinary(text), np.int64)
        cuts = np.flatnonzero(ids == self.line_feed)
        sizes = np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        return np.delete(ids, cuts), sizes if words else sizes[:0]

    def learn(self, words: list[bytes]) -> None:
        """Spells words that are not frequent."""
        ids, sizes = self.subwords(words)
        symbols = 3 * ids + 1
        symbols[np.cumsum(sizes) - 1] += 1
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.symbols = np.concatenate([self.symbols, symbols])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The number of each of some different words."""
        if len(self.numbers) > len(self.counts) + WORDS_KEPT:
            self.numbers = dict(islice(self.numbers.items(), len(self.counts)))
            self.symbols, self.begins = self.symbols[: len(self.counts)], self.begins[: len(self.counts) + 1]
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(found < 0)):
            found[missing] = np.arange(len(missing)) + len(self.numbers)
            self.learn([words[i] for i in missing])
        return found

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of numbered words in one array, and how many each word has."""
        sizes = np.diff(self.begins)[numbers]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.symbols[np.repeat(self.begins[numbers], sizes) + within], sizes


def _hashes(words: list[bytes]) -> np.ndarray:
    """As Spark's xxhash64 gives them."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(42)), np.uint64, len(words)).view(np.int64)


def symbol_counts(counts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """How often each symbol spells the words of ``counts`` (word, n): a row per symbol, so no more than the vocabulary has.

    Returns (symbol, n, often, kinds): times in all, times first in a word, and different words that it begins.
    """
    shared = counts.sparkSession.sparkContext.broadcast(ranks)

    def spell(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Vocabulary(shared.value, {})
        for part in parts:
            ids, sizes = words.subwords([w.encode("utf-8", "replace") for w in part["word"]])
            first = np.cumsum(sizes) - sizes
            symbols = 3 * ids + 1
            symbols[first + sizes - 1] += 1
            begins = np.isin(np.arange(len(symbols)), first)
            n = np.repeat(part["n"].to_numpy(), sizes)
            found = pd.DataFrame({"symbol": symbols, "n": n, "often": n * begins, "kinds": begins.astype(np.int64)})
            yield found.groupby("symbol", as_index=False).sum()

    found = counts.where("word != ''").mapInPandas(spell, "symbol long, n long, often long, kinds long")
    return found.groupBy("symbol").agg(*[F.sum(c).alias(c) for c in ("n", "often", "kinds")])


def describe(ranks: dict[bytes, int], frequent: dict[bytes, int], spelled: pd.DataFrame, kinds: int = 5000) -> dict[str, Any]:
    """What the counts of all training texts tell of symbols; ``spelled``: the symbol counts of all words that are not frequent.

    The ``kinds`` most frequent symbols are known; others share three symbols.  ``symbol`` maps to these, ``known`` counts
    them.  ``often`` and ``new`` count words and different words by their first symbol.  The result holds plain values
    only, as it is sent to the executors.
    """
    words = Vocabulary(ranks, frequent)
    whole = np.bincount(words.symbols, words.counts, words.end + 1)
    n, often, new = (np.bincount(spelled["symbol"].astype(np.int64), spelled[c].astype(float), words.end + 1) for c in ("n", "often", "kinds"))
    count = whole + n
    count[words.end] = max(1, count[words.end])
    known = np.argsort(-count, kind="stable")[: min(kinds, int((count > 0).sum()))]
    symbol = np.arange(words.end + 1) % 3 + len(known)
    symbol[known] = np.arange(len(known))
    return {
        "ranks": ranks, "frequent": frequent, "starts": words.starts, "symbol": symbol.astype(np.uint16), "count": count, "known": np.bincount(symbol, count, len(known) + 3),
        "whole": whole, "often": often, "new": np.maximum(1, new),
    }


def classify(state: dict[str, Any], beside: np.ndarray, classes: int = 40) -> dict[str, Any]:
    """The class of each symbol by its neighbours, and its share of the class."""
    own = np.concatenate([classes_of(beside, state["known"], classes - 3)[:-3], classes - 3 + np.arange(3)])
    group, weight = own[state["symbol"]], state["count"] + 0.1
    return {"class": own, "group": group, "share": weight / np.bincount(group, weight, classes)[group]}


def encode(texts: pa.Array, words: Vocabulary, symbol: np.ndarray) -> np.ndarray:
    """The known symbols of some texts, end to end."""
    different, place, _ = _stream(texts)
    return symbol[words.spell(words.look_up(different)[place])[0]]


def train(texts: list[str], ranks: dict[bytes, int], frequent: dict[bytes, int], spelled: pd.DataFrame, kinds: int = 5000, classes: int = 40, steps: int = 1000) -> dict[str, Any]:
    """A model of texts that one task can hold."""
    state = describe(ranks, frequent, spelled, kinds)
    symbols = encode(pa.array(texts or [""], pa.string()), Vocabulary(ranks, frequent), state["symbol"])
    state |= classify(state, neighbours(symbols, len(state["known"])), classes)
    return state | {"weights": begin(symbols, state, steps)}


def begin(symbols: np.ndarray, state: dict[str, Any], steps: int = 1000) -> dict[str, np.ndarray]:
    """First weights of the attention model."""
    model = Attention.untrained(len(state["known"]), int(state["class"].max()) + 1)
    model.train(np.concatenate([symbols[-1:], symbols[:-1]]), state["class"][symbols], steps)
    return model.w


def neighbours_in_all(symbols: DataFrame, kinds: int) -> np.ndarray:
    """``neighbours`` of all ``symbols`` (symbols): the tasks' counts are added up by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(neighbours(np.frombuffer(s.as_buffer(), np.uint16), kinds) for batch in batches for s in batch.column(0))
        if np.ndim(total):
            met = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["cell", "n"])

    found = symbols.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["cell"].astype(np.int64), found["n"].astype(float), 2 * min(kinds, 256) * kinds)


def learn_from_all(symbols: DataFrame, weights: dict[str, np.ndarray], classes: np.ndarray) -> dict[str, np.ndarray]:
    """The weights after every one of ``symbols`` (symbols) was predicted once and has corrected them.

    In each round, every task goes on from the same weights with its share of
    the windows that are left, and Spark averages what the tasks have learned.
    """
    sizes = np.cumsum([w.size for w in weights.values()])
    for nth in range(ROUNDS):
        shared, rate = symbols.sparkSession.sparkContext.broadcast(weights), RATE * (1 - nth / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, read = Attention({n: w.copy() for n, w in shared.value.items()}), 0
            adam = Adam(model.w)
            for stream in (np.frombuffer(s.as_buffer(), np.uint16) for batch in batches for s in batch.column(0)):
                begins = np.random.default_rng(7).permutation(np.arange(0, len(stream), WINDOW))[nth::ROUNDS]
                for at in range(0, len(begins), WINDOWS_A_STEP):
                    places = np.minimum(begins[at : at + WINDOWS_A_STEP, None] + np.arange(WINDOW), len(stream) - 1)
                    adam.step(model.gradients(stream[places - 1], classes[stream[places]])[1], rate)  # the last symbol is an end, as before the first
                    read += len(places)
            if read:
                learned = np.concatenate([[1], *(w.ravel() for w in model.w.values())]) * read
                yield pa.RecordBatch.from_arrays([pa.array([learned.tobytes()])], ["learned"])

        learned = symbols.mapInArrow(learn, "learned binary").rdd.map(lambda row: np.frombuffer(row.learned))
        total = learned.treeAggregate(0.0, operator.add, operator.add)
        if np.ndim(total):
            parts = np.split((total[1:] / total[0]).astype(np.float32), sizes[:-1])
            weights = {n: part.reshape(w.shape) for part, (n, w) in zip(parts, weights.items())}
        shared.destroy()
    return weights


class LanguageModel:
    """A trained state at work."""

    def __init__(self, state: dict[str, Any]):
        self.state, self.attention = state, Attention(state["weights"])
        self.words = Vocabulary(state["ranks"], state["frequent"], state["starts"])

    def likely(self, numbers: np.ndarray, sizes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The log10 probability of each word, before what it follows counts.

        ``numbers`` are the words of texts of these ``sizes``, ``times`` how often training has each.  A word that is not
        frequent is weighed by its count against how many times such a word is expected by its spelling.
        """
        raw, lengths = self.words.spell(numbers)
        first, begins = np.cumsum(sizes) - sizes, np.cumsum(lengths) - lengths
        before = self.state["symbol"][np.concatenate([raw[:1], raw[:-1]])]
        before[begins[first]] = self.state["symbol"][self.words.end]  # a text follows an end
        likely = self.attention.score(before, self.state["group"][raw], np.add.reduceat(lengths, first))
        likely = likely * self.state["share"][raw]
        frequent = numbers < len(self.words.counts)
        counts = self.words.counts[np.where(frequent, numbers, 0)]
        logs, start = np.log(np.maximum(likely, 1e-30)), raw[begins]
        score, new = np.add.reduceat(logs, begins), self.state["new"][start]
        expected = score - logs[begins] + np.log(new)
        score += np.log(np.where(frequent, np.maximum(counts, 1) / np.maximum(self.state["whole"][start], 1), new / (self.state["often"][start] + new)))
        met = ~frequent & (times > 0)
        score[met] += np.logaddexp(np.log(times[met]) - expected[met], 0)
        return score / np.log(10)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A .tiktoken vocabulary; by default the one for many languages in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers by bytes of equal weight; small numbers then compress well in a shuffle."""
    return np.stack([(numbers >> at).astype(np.uint8) for at in range(0, 64, 8)]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(8, -1)
    numbers = parts[0].astype(np.int64)
    for at, part in enumerate(parts[1:], 1):
        if part.any():
            numbers |= part.astype(np.int64) << 8 * at
    return numbers


def _pairs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each word with the one before; a text follows an end."""
    before = np.concatenate([words[-1:], words[:-1]])
    before[np.cumsum(sizes) - sizes] = words[-1]
    return before * np.int64(0x1E3779B97F4A7C15) + words


def _key(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (64 - KEY_BITS) & KEYS - 1


def _counted(words: np.ndarray, place: np.ndarray, pairs: np.ndarray, teaches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of different words and all pairs, sorted, how often each stands where ``teaches`` holds, and which of them each word and pair has."""
    keys, which = np.unique(np.concatenate([_key(words), _key(pairs)]), return_inverse=True)
    n = np.bincount(which[: len(words)], np.bincount(place, teaches, len(words)), len(keys))
    return keys, (n + np.bincount(which[len(words) :], teaches, len(keys))).astype(np.int64), which


def _ask(texts: pa.Table, buckets: int) -> pa.Table:
    """What a block of texts holds, by the range of keys in which the counts of all blocks meet."""
    different, place, sizes = _stream(texts["text"])
    words = _hashes(different)
    keys, n, _ = _counted(words, place, _pairs(words[place], sizes), np.repeat(texts["teaches"].to_numpy(), sizes))
    cuts = np.searchsorted(keys, np.arange(buckets + 1) * -(-KEYS // buckets))
    rows = [(b, _pack(np.diff(keys[i:j], prepend=0)), _pack(n[i:j])) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
    block = texts["block"][0].as_py()
    return pa.Table.from_pylist([{"bucket": b, "block": block, "keys": k, "n": n} for b, k, n in rows], ASKED)


def _answer(asked: pa.Table) -> pa.Table:
    """For each block, which of its keys others count too, by their places in what it asked, and the sums."""
    keys = [np.cumsum(_unpack(k)) for k in asked["keys"].to_pylist()]
    own = np.concatenate([_unpack(n) for n in asked["n"].to_pylist()])
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    total = np.bincount(place, own)[place].astype(np.int64)
    rows, end = [], 0
    for block, size in zip(asked["block"].to_pylist(), map(len, keys)):
        here, end = slice(end, end + size), end + size
        more = np.flatnonzero(total[here] != own[here])
        rows.append({"bucket": asked["bucket"][0].as_py(), "block": block, "keys": _pack(np.diff(more, prepend=0)), "n": _pack(total[here][more])})
    return pa.Table.from_pylist(rows, ASKED)


def _score(model: LanguageModel, texts: pa.Table, answers: pa.Table, buckets: int) -> dict[str, np.ndarray]:
    """Sizes and scores of a block of texts, given what other blocks count of its words and pairs."""
    different, place, sizes = _stream(texts["text"])
    numbers = model.words.look_up(different)[place]
    words, first = _hashes(different), np.cumsum(sizes) - sizes
    keys, n, which = _counted(words, place, _pairs(words[place], sizes), np.repeat(texts["teaches"].to_numpy(), sizes))
    for bucket, places, totals in zip(*(answers[c].to_pylist() for c in ("bucket", "keys", "n"))):
        n[np.searchsorted(keys, bucket * -(-KEYS // buckets)) + np.cumsum(_unpack(places))] = _unpack(totals)

    times, together = n[which[: len(words)]][place], n[which[len(words) :]]
    before = np.concatenate([times[-1:], times[:-1]])
    before[first] = times[-1]  # a text follows an end

    # one time is taken off each pair's count, as a pair met once says little about other texts
    score, follows = model.likely(numbers, sizes, times) + np.log10(1 - FOLLOWING), np.flatnonzero(together > 1)
    share = (together[follows] - 1) / before[follows]
    score[follows] = np.logaddexp(score[follows] * np.log(10), np.log(share * FOLLOWING)) / np.log(10)
    return {
        "n_tokens": sizes, "n_known": np.add.reduceat((times > 0).astype(np.int64), first),
        "base_score": np.add.reduceat(np.log10(times + 1.0), first), "score": np.add.reduceat(score, first),
    }


def score_texts(docs: DataFrame, training: Column, ranks: dict[bytes, int], sample_texts: int = 4000) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text, ...) with what those for which ``training`` holds teach.

    All of these teach the attention model, whose first weights come from about
    ``sample_texts`` of them, dealt by hash; symbols are classed, and words, their
    spellings and what they follow are counted in all.  Texts are
    read in blocks: each asks once for every different word and pair in it, and
    gets back the counts that other blocks add to its own.  Returns
    doc_id, n_tokens, n_known (tokens that training has), train_tokens,
    base_score (the log10 probability by word counts alone, one added to each)
    and score (the model's).  Null texts are scored like empty ones.
    """
    marked = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("teaches"))
    taught = marked.where("teaches")
    counts = stored(word_counts(taught.select("text")), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    size, n_taught = marked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(F.col("teaches") & F.col("text").isNotNull())).first()
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 33) / float(1 << 31)
    texts = taught.where(F.col("text").isNotNull()).select("doc_id", "text")
    sample = texts.where(place < sample_texts / max(1, n_taught)).orderBy("doc_id", "text").select("text").toPandas()
    is_frequent = (F.col("word") == "") | ((F.col("n") * FREQUENT_SHARE >= total) & (F.col("n") >= FREQUENT_AT_LEAST))
    spelled = symbol_counts(counts.where(~is_frequent), ranks).toPandas()
    frequent = counts.where(is_frequent).toPandas()
    state = describe(ranks, {w.encode(): int(n) for w, n in zip(frequent["word"], frequent["n"])}, spelled)
    described, ready = docs.sparkSession.sparkContext.broadcast(state), []

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(described.value["ranks"], described.value["frequent"], described.value["starts"])
        for some in _portions(batches):
            yield pa.RecordBatch.from_arrays([pa.array([encode(some, words, described.value["symbol"]).tobytes()])], ["symbols"])

    symbols = stored(taught.select("text").mapInArrow(encode_all, "symbols binary"), "text-symbols")
    learned = classify(state, neighbours_in_all(symbols, len(state["known"])))
    start = encode(pa.array(list(sample["text"]) or [""], pa.string()), Vocabulary(ranks, state["frequent"], state["starts"]), state["symbol"])
    learned["weights"] = learn_from_all(symbols, begin(start, state | learned), learned["class"])
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    blocks = 1 + size // BLOCK_BYTES
    buckets = 1 + blocks // BLOCKS_A_BUCKET

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not ready:
            ready.append(LanguageModel(described.value | shared.value))
        found = _score(ready[0], texts, answers, buckets)
        return pa.table([texts["doc_id"], *found.values()], ["doc_id", *found])

    dealt = marked.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(lambda texts: _ask(texts, buckets), ASKED_TYPES)
    answers = asked.groupBy("bucket").applyInArrow(_answer, ASKED_TYPES)
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, StructType([docs.schema["doc_id"], *StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    )
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"), "score",
    )
