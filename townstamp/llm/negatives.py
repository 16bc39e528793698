"""Hard negatives: for an anchor and a near row of its label, near rows of other labels.

Rows travel in blocks, and every block of anchors meets every block of rows.
From each meeting go only the pairs that can still matter: an anchor's best
positives, then its best negatives within each positive's window.  Their scores
are packed into keys (anchor, descending score, id); one shuffle sorts them, and
an iterator reads each anchor's pairs once, opening a window at a positive and
passing negatives on.  It holds the open windows and nothing else.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townstamp.llm.common import stored

SCALE = 256
LARGEST = 1 << 20  # of a scaled component, so that a hundred times the sum of 16,384 products fits 64 bits
NUMBERS_IN_BLOCK = 1 << 21
ANCHORS_AT_ONCE = 128
NONE = np.iinfo(np.int64).min
BLOCK = "part int, ids binary, labels binary, width int, vectors binary, wanted binary"
PAIR = "anchor_id long, vec_id long, score long"

KEY = ">QQBQ"  # unsigned, so that keys sort as their parts do
SIGN = 1 << 63
POSITIVE, NEGATIVE = 0, 1


def pack_key(anchor: int, score: int, kind: int, vec_id: int) -> bytes:
    """A key that sorts by anchor, descending score, positives before negatives, then id."""
    return struct.pack(KEY, anchor + SIGN, SIGN - 1 - score, kind, vec_id + SIGN)


def unpack_key(key: bytes) -> tuple[int, int, int, int]:
    anchor, score, kind, vec_id = struct.unpack(KEY, key)
    return anchor - SIGN, SIGN - 1 - score, kind, vec_id - SIGN


def negatives_in_windows(keys: Iterator[bytes], count: int, least: int, most: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Reads sorted keys and passes on the first ``count`` negatives of each positive's window.

    A window holds the scores from ``least`` to ``most`` percent of the positive's.
    """
    current, windows = None, []
    for key in keys:
        anchor, score, kind, vec_id = unpack_key(key)
        if anchor != current:
            current, windows = anchor, []
        if kind == POSITIVE:
            windows.append([vec_id, score, 0])
            continue
        windows = [w for w in windows if w[2] < count and 100 * score >= least * w[1]]
        for window in windows:
            if 100 * score <= most * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], vec_id, window[1], score


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    lengths = rows.map(len)
    out = np.zeros((len(rows), lengths.max() if len(rows) else 0))
    for length, same in rows.groupby(lengths):
        if length:
            out[np.flatnonzero(lengths == length), :length] = np.stack(same)
    return np.clip(np.floor(SCALE * out), -LARGEST, LARGEST).astype(np.int32)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows as blocks; ``wanted`` holds the scores of an anchor's positives, as many numbers in each row."""
    for batch in batches:
        at = 0
        while at < len(batch):
            size = max(1, NUMBERS_IN_BLOCK // max(1, len(batch["embedding"].iloc[at])))
            rows = batch.iloc[at : at + size].sort_values("vec_id")
            vectors = _matrix(rows["embedding"].reset_index(drop=True))
            yield pd.DataFrame({
                "part": [TaskContext.get().partitionId()], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                "labels": [rows["label"].to_numpy(np.int64).tobytes()], "width": [vectors.shape[1]], "vectors": [vectors.tobytes()],
                "wanted": [np.array(rows["wanted"].tolist(), np.int64).tobytes()],
            })
            at += size


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.array().cast("array<long>").alias("wanted"),
    )


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    exact = width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2.0**53
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if exact else a.astype(np.int64) @ b.T.astype(np.int64)


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest numbers in each row, ties to the first column; NONE is no number."""
    count = min(count, scores.shape[1])
    least = np.partition(scores, -count, axis=1)[:, -count]
    i, j = np.nonzero((scores >= least[:, None]) & (scores != NONE))
    order = np.lexsort((j, -scores[i, j], i))
    i, j = i[order], j[order]
    kept = np.arange(len(i)) - np.searchsorted(i, i) < count
    return i[kept], j[kept]


def _meet(choose: Callable[..., Iterator[tuple[np.ndarray, np.ndarray]]]) -> Callable:
    """Scores a block of anchors against a block of rows and keeps the pairs that ``choose`` names."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
            vectors = np.frombuffer(row.vectors, np.int32).reshape(len(ids), row.width)
            anchors, own = np.frombuffer(row.a_ids, np.int64), np.frombuffer(row.a_labels, np.int64)
            asked = np.frombuffer(row.a_vectors, np.int32).reshape(len(anchors), row.a_width)
            wanted = np.frombuffer(row.a_wanted, np.int64).reshape(len(anchors), -1)
            for at in range(0, len(anchors), ANCHORS_AT_ONCE):
                part = slice(at, at + ANCHORS_AT_ONCE)
                scores = _products(asked[part], vectors)
                alike = own[part, None] == labels
                for i, j in choose(scores, alike, anchors[part, None] != ids, wanted[part]):
                    yield pd.DataFrame({"anchor_id": anchors[part][i], "vec_id": ids[j], "score": scores[i, j]})

    return meet


def _meetings(anchors: DataFrame, blocks: DataFrame, parts: int) -> DataFrame:
    """Every block of anchors beside every block of rows."""
    asked = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns if c != "part"])
    return blocks.join(asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts)))), "part")


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for every anchor and each of its ``positives`` best rows of the same label.

    ``vectors`` and ``anchors``: (vec_id, label, embedding, ...), labels whole
    numbers.  A score is the inner product of the vectors, each component x
    taken as floor(256 * x).  Higher scores come first, ties by smaller vec_id.
    A positive gets the first ``negatives`` rows of other labels whose score
    is ``least`` to ``most`` percent of its own.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without a vec_id, a label or a vector, or with a null or non-finite
    component, take no part.  Rows that share an id stand for themselves, as
    anchors only one of them does; an anchor's own id is never its partner.  A
    shorter vector counts as ending in zeros, a component beyond +-4,096 as that.
    """
    if not 0 <= least < most <= 100:
        raise ValueError("a window lies between 0 and 100 percent of a positive's score")
    spark = vectors.sparkSession
    blocks = stored(_usable(vectors).mapInPandas(_pack, BLOCK), "vector-blocks")
    parts = blocks.agg(F.max("part")).first()[0] or 0
    asked = _usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "wanted")).alias("row"))
    asked = stored(asked.select("vec_id", "row.*"), "anchors")

    def best_alike(scores, alike, others, _):
        yield _best(np.where(alike & others, scores, NONE), positives)

    found = _meetings(asked.mapInPandas(_pack, BLOCK), blocks, parts).mapInPandas(_meet(best_alike), PAIR)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives), "positives")

    def best_in_windows(scores, alike, _, wanted):
        kept = [np.empty(0, np.int64)]
        for score in wanted.T[:, :, None]:
            inside = ~alike & (100 * scores >= least * score) & (100 * scores <= most * score)
            i, j = _best(np.where(inside, scores, NONE), negatives)
            kept.append(i * scores.shape[1] + j)
        yield np.divmod(np.unique(np.concatenate(kept)), scores.shape[1])  # once each, though windows overlap

    scores = F.collect_list("score")  # padded with -1, whose window is empty
    wanted = found.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.concat(scores, F.array_repeat(F.lit(-1).cast("long"), positives - F.size(scores))).alias("wanted")
    )
    near = asked.drop("wanted").join(wanted, "vec_id").mapInPandas(_pack, BLOCK)
    near = _meetings(near, blocks, parts).mapInPandas(_meet(best_in_windows), PAIR)
    pairs = found.select("anchor_id", "score", F.lit(POSITIVE).alias("kind"), "vec_id").unionByName(
        near.select("anchor_id", "score", F.lit(NEGATIVE).alias("kind"), "vec_id")
    )
    # a negative score has an empty window, as it is less than any part of itself
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = pairs.rdd.map(lambda r: (pack_key(*r), None)).repartitionAndSortWithinPartitions(tasks, lambda key: crc32(key[:8]))
    mined = keys.mapPartitions(lambda part: negatives_in_windows((key for key, _ in part), negatives, least, most))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(mined, columns, verifySchema=False)
