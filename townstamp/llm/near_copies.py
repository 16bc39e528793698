"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within ``max_distance`` bits differ in at most half as many
bits in one of their two 32-bit halves.  So every fingerprint emits, for each
half, all variants within half the radius; the variants are shuffled and meet
the plain halves, and colliding pairs are checked on all 64 bits.  Exact
copies share one fingerprint and take part once, however many they are.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townstamp.llm.common import stored
from townstamp.operators.graph import connected_components

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
HALF_BITS = 32
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z is lower-cased first.  A text of fewer words is one shingle.
    """
    words = WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """The SimHash of a text column, as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _half(fp: Column, half: int) -> Column:
    """One half of the bits, numbered so that equal halves of different sides stay apart."""
    bits = F.shiftrightunsigned(fp, HALF_BITS) if half else fp.bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    return bits.bitwiseOR(F.lit(half << HALF_BITS))


def near_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links between distinct fingerprints: (fp_a, fp_b) at most ``max_distance`` bits apart.

    ``fingerprints``: one row per distinct value of ``fp``.  Both sides are
    shuffled: variants take many times the room of the table that they are
    made from, by whose size Spark would judge whether to broadcast them.
    """
    flips = [sum(1 << b for b in bits) for n in range(1, max_distance // 2 + 1) for bits in combinations(range(HALF_BITS), n)]
    halves = fingerprints.select("fp", F.explode(F.array(_half(F.col("fp"), 0), _half(F.col("fp"), 1))).alias("half"))
    variants = F.array(F.lit(0).cast("long"), *[F.lit(f).cast("long") for f in flips])
    if max_distance // 2 == 1:  # of two halves one bit apart exactly one has odd parity, so the other need not emit
        variants = F.when(F.bit_count("half") % 2 == 1, variants).otherwise(F.array(F.lit(0).cast("long")))
    probes = halves.select(F.col("fp").alias("fp_a"), "half", F.explode(variants).alias("flip")).select(
        "fp_a", F.col("half").bitwiseXOR(F.col("flip")).alias("half")
    )
    apart = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b")))
    pairs = probes.join(halves.withColumnRenamed("fp", "fp_b").hint("merge"), "half").where(
        (F.col("fp_a") != F.col("fp_b")) & (apart <= max_distance)
    )
    return pairs.select(F.least("fp_a", "fp_b").alias("fp_a"), F.greatest("fp_a", "fp_b").alias("fp_b")).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints link, directly or through others.

    ``docs``: (doc_id, text, ...).  Returns one row per input row: doc_id,
    fp (long) and component_id, the least doc_id reachable.  Texts that are
    null, empty or blank share the fingerprint 0.  Rows without a doc_id take
    part; a group of such rows alone has no component_id.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")), "fingerprints")
    members = _first_of_groups(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), max_distance)
    return prints.join(members, "fp").select("doc_id", "fp", F.col("first_of_group").alias("component_id"))


def _first_of_groups(groups: DataFrame, max_distance: int) -> DataFrame:
    """``groups`` (fp, first_id), one row per fingerprint, as (fp, first_of_group): the least first_id reachable."""
    groups = stored(groups, "fingerprint-groups")
    pairs = stored(near_pairs(groups.select("fp"), max_distance), "fingerprint-pairs")
    linked = pairs.select(F.explode(F.array("fp_a", "fp_b")).alias("id")).distinct()
    components = connected_components(
        linked, pairs.select(F.col("fp_a").alias("src"), F.col("fp_b").alias("dst")), lambda df, _: stored(df, "components")
    )
    labelled = groups.join(components.withColumnRenamed("id", "fp").hint("merge"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    first = labelled.groupBy("component").agg(F.min("first_id").alias("first_of_group"))
    return labelled.join(first, "component").select("fp", "first_of_group")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-copies: the one with the least doc_id.

    Rows are told apart by a number of their own, so unlike texts all stay,
    also where they share a doc_id or have none.  A row without a doc_id stays
    only where no other row of its group has one.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
    prints = stored(rows.select("doc.doc_id", "row", fingerprint("doc.text", shingle_words).alias("fp")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    firsts = _first_of_groups(prints.groupBy("fp").agg(F.min(order).alias("first_id")), max_distance)
    kept = firsts.select(F.col("first_of_group.row").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")
