"""Language identification by prediction by partial matching.

One byte-context tree per language predicts each byte from up to three before
it.  A context that has not seen the byte escapes to the next shorter one,
with method C's escape probability, and excludes there what it has seen, so
the probabilities of every context add up to one.  The statistics are frozen
after training; a text's language is the one whose tree gives it the shortest
code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townstamp.llm.common import stored

UNKNOWN = "und"
BYTES_AT_ONCE = 1 << 20
DEPTH = 3  # bytes of the longest context
PAD = b"\n" * DEPTH


@dataclass
class LanguageModel:
    """Frozen statistics of all languages, as far as training has seen them.

    ``strings`` are all strings of up to four bytes in the trees, ascending;
    ``first`` says where the entries of each begin.  An entry is a ``language``
    and the ``bits`` that the string adds to the code length of a text.
    """

    languages: list[str]
    strings: np.ndarray
    first: np.ndarray
    language: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text and its end."""
        data = _framed([text])
        total = np.zeros(len(self.languages))
        for at in range(0, len(data) - DEPTH, BYTES_AT_ONCE):
            strings, n = np.unique(_endings(_grams(data[at : at + BYTES_AT_ONCE + DEPTH])), return_counts=True)
            place = np.searchsorted(self.strings, strings)
            known = self.strings[np.minimum(place, len(self.strings) - 1)] == strings
            place, n = place[known], n[known]
            entries = self.first[place + 1] - self.first[place]
            chosen = np.repeat(self.first[place] - np.cumsum(entries) + entries, entries) + np.arange(entries.sum())
            total += np.bincount(self.language[chosen], self.bits[chosen] * np.repeat(n, entries), len(total))
        return total


def _framed(texts: Iterable[str]) -> np.ndarray:
    """The lower-cased bytes of all texts, with line ends before, between and after them."""
    return np.frombuffer(PAD + b"".join(t.lower().encode("utf-8", "replace") + PAD for t in texts), np.uint8)


def _grams(data: np.ndarray) -> np.ndarray:
    """Every four bytes in a row, as an integer."""
    data = data.astype(np.int64)
    return (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]


def _endings(grams: np.ndarray) -> np.ndarray:
    """The last 0 to 4 bytes of each gram, with their number above them."""
    return np.concatenate([(size << 32) | (grams & ((1 << 8 * size) - 1)) for size in range(DEPTH + 2)])


def tree_bits(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One language's tree: its strings, and the bits that each adds to a code length.

    The code length of a byte is that in its longest context that has seen it,
    and the escapes from the longer ones.  It is written as a sum over all
    strings that end with the byte, so only strings that occur need an entry:
    each puts right what the shorter ones say of its last byte, and adds the
    escape from itself as a context.  In framed texts every string is both.
    """
    strings, codes, added = np.zeros(1, np.int64), np.full(1, 8.0), np.full(1, 8.0)
    found = []
    for size in range(1, DEPTH + 2):
        longer, at = np.unique(grams & ((1 << 8 * size) - 1), return_inverse=True)
        n = np.bincount(at, counts)
        context = np.searchsorted(strings, longer >> 8)
        shorter = codes[np.searchsorted(strings, longer & ((1 << 8 * (size - 1)) - 1))]
        total = np.bincount(context, n) + np.bincount(context)
        unseen = np.maximum(1 - np.bincount(context, np.exp2(-shorter)), 1e-9)
        escape = np.log2(total * unseen / np.bincount(context))
        found.append((((size - 1) << 32) | strings, added + escape))
        strings, codes = longer, np.log2(total[context] / n)
        added = codes - escape[context] - shorter
    found.append((((DEPTH + 1) << 32) | strings, added))
    return np.concatenate([s for s, _ in found]), np.concatenate([b for _, b in found])


def train(labelled: DataFrame, texts_per_language: int = 1500) -> LanguageModel:
    """Learns from a sample of about ``texts_per_language`` texts of each language.

    ``labelled``: (doc_id, text, lang, ...).  Rows with a null text or lang are
    left out.  The sample is by hash, so the same rows give the same model.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    rates = stored(labelled.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count(F.lit(1))).alias("rate")), "language-rates")
    languages = sorted(r.lang for r in rates.select("lang").collect())
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 33) / float(1 << 31)
    sample = labelled.join(rates, "lang").where(place < F.col("rate")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(_grams(_framed(texts)), return_counts=True)
                yield pd.DataFrame({"language": languages.index(lang), "gram": grams, "n": n})

    def tree(counts: pd.DataFrame) -> pd.DataFrame:
        strings, bits = tree_bits(counts["gram"].to_numpy(), counts["n"].to_numpy())
        return pd.DataFrame({"language": counts["language"].iloc[0], "string": strings, "bits": bits})

    counts = sample.mapInPandas(count, "language short, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    trees = counts.groupBy("language").applyInPandas(tree, "language short, string long, bits float").toArrow()
    language, string, bits = (trees[c].to_numpy() for c in ("language", "string", "bits"))
    order = np.lexsort((language, string))
    strings, first = np.unique(string[order], return_index=True)
    return LanguageModel(languages, strings, np.append(first, len(order)), language[order], bits[order])


def identify(docs: DataFrame, model: LanguageModel) -> Column:
    """The language of ``docs``'s column text: a struct of lang, score and bits_per_byte.

    ``score`` is the language's share of the likelihood; ``bits_per_byte`` its
    code length over the length of the text.  A text that is null or has no
    letter is ``und`` with score 0, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    def of(texts: pd.Series) -> pd.DataFrame:
        model, rows = LanguageModel(**shared.value), []
        for text in texts:
            if text is None or not len(model.strings):
                rows.append((UNKNOWN, 0.0, None))
                continue
            bits = model.code_lengths(text)
            best = int(bits.argmin())
            rows.append((model.languages[best], float(1 / np.exp2(np.minimum(bits[best] - bits, 0)).sum()), bits[best] / len(text.encode("utf-8", "replace"))))
        return pd.DataFrame(rows, columns=["lang", "score", "bits_per_byte"])

    return of(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))


def keep_known_languages(docs: DataFrame, model: LanguageModel, max_bits_per_byte: float = 8.0) -> DataFrame:
    """``docs`` in a learned language.

    Rejects texts that are null or have no letter, and texts that no language
    codes in fewer than ``max_bits_per_byte`` bits a byte: at 8 its statistics
    say nothing about the text.
    """
    found = docs.select(F.struct("*").alias("doc"), identify(docs, model).alias("found"))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.bits_per_byte") < max_bits_per_byte)).select("doc.*")
