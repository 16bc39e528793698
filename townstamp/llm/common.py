"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townstamp.sources.workspace import materialize, new_run_dir

#: A word is a run of characters other than the space and the five ASCII white-space controls.
WORD = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: str | Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: str | Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work area and read back.

    Cuts the lineage, so a lost executor costs no earlier stage and a table
    that is read twice is computed once.
    """
    return materialize(df, new_run_dir(df.sparkSession, job), resume=False)


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True for the rows of one of ``folds`` parts, dealt by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == fold, F.lit(False))


def digests_in_order(rows: DataFrame, key: str, order: list[str], text: str = "text", between: str = "") -> DataFrame:
    """The SHA-256 of all texts of each key, joined by ``between`` in ``order``, and its number of characters.

    Texts stream past and are never gathered.  Returns key, sha256 (lower-case hex) and n_chars.
    """

    def digest(batches):
        current, sha, size = None, None, 0
        for batch in batches:
            done = []
            for name, value in zip(batch["name"], batch["text"]):
                if sha is None or name != current:
                    if sha is not None:
                        done.append((current, sha.hexdigest(), size))
                    current, sha, size = name, hashlib.sha256(), 0
                elif between:
                    value = between + value
                sha.update(value.encode("utf-8", "surrogatepass"))
                size += len(value)
            yield pd.DataFrame(done, columns=["name", "sha256", "n_chars"])
        if sha is not None:
            yield pd.DataFrame({"name": [current], "sha256": [sha.hexdigest()], "n_chars": [size]})

    # an empty name stands for a null key
    places = [f"order_{i}" for i in range(len(order))]
    named = rows.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.coalesce(text, F.lit("")).alias("text"),
        *[F.col(c).alias(p) for c, p in zip(order, places)],
    )
    found = named.repartition("name").sortWithinPartitions("name", *places).mapInPandas(digest, "name string, sha256 string, n_chars long")
    return found.select(F.nullif("name", F.lit("")).cast(rows.schema[key].dataType).alias(key), "sha256", "n_chars")
