"""Approximate nearest neighbours by navigable small-world graphs.

Vectors are dealt to shards of bounded size.  Each shard has one hierarchical
graph, kept as flat neighbour arrays: every level holds a sixteenth of the one
below, and links lead to the nearest vectors in different directions.  A search
walks down the levels of every shard and merges what the shards find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townstamp.llm.common import stored

LINKS, MOST_LINKS = 16, 48
CANDIDATES = 48
ROWS_AT_ONCE = 1024
EXPANDED_AT_ONCE = 4


def _links(points: np.ndarray) -> np.ndarray:
    """Flat neighbour array of one level: a row per point, -1 where there are fewer.

    A candidate is linked unless it is nearer to a nearer link than to the
    point itself; links hold in both directions.
    """
    n, k = len(points), min(CANDIDATES, len(points) - 1)
    out = np.full((n, MOST_LINKS), -1, np.int32)
    if k < 1:
        return out
    pairs = []
    for at in range(0, n, ROWS_AT_ONCE):
        rows = np.arange(at, min(at + ROWS_AT_ONCE, n))
        near = points[rows] @ points.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, k - 1, axis=1)[:, :k]
        own = np.take_along_axis(near, found, 1)
        order = np.argsort(-own, axis=1)
        found, own = np.take_along_axis(found, order, 1), np.take_along_axis(own, order, 1)
        between = np.einsum("nid,njd->nij", points[found], points[found])
        kept = np.zeros(found.shape, bool)
        for j in range(k):
            kept[:, j] = ~((between[:, j, :j] > own[:, j, None]) & kept[:, :j]).any(axis=1) & (kept[:, :j].sum(axis=1) < LINKS)
        kept |= (np.cumsum(~kept, axis=1) <= LINKS - kept.sum(axis=1)[:, None]) & ~kept  # then the nearest of the rest
        i, j = np.nonzero(kept)
        pairs.append(np.stack([rows[i], found[i, j]]))
    a, b = np.concatenate(pairs, axis=1)
    edges, at = np.unique(np.concatenate([a * n + b, b * n + a]), return_index=True)
    own = at < len(a)  # a point's own links go first, then the nearest that link to it
    a, b = edges // n, edges % n
    order = np.lexsort((-np.einsum("ed,ed->e", points[a], points[b]), ~own, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    out[a[place < MOST_LINKS], place[place < MOST_LINKS]] = b[place < MOST_LINKS]
    return out


class Graph:
    """A shard's distinct vectors, ordered so that each level is a prefix of the one below."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors.astype(np.float32), levels

    @staticmethod
    def build(vectors: np.ndarray) -> list[np.ndarray]:
        """The neighbour arrays of all levels, the fullest first; ``vectors`` in random order."""
        norms = (vectors * vectors).sum(axis=1)  # one more dimension makes all equally long, so the nearest have the largest product
        points = np.hstack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]]).astype(np.float32)
        levels, n = [], len(points)
        while n > 1 or not levels:
            levels.append(_links(points[:n]))
            n //= LINKS
        return levels

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` best vectors found for each query, -1 where there are fewer."""
        queries = queries.astype(np.float32)
        beam = np.zeros((len(queries), 1), np.int64)
        for n, level in reversed(list(enumerate(self.levels))):
            beam = self._walk(level, queries, beam, width if n == 0 else 4)
        return beam

    def _walk(self, level: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(level) + 1), bool)  # the last column is for -1
        seen[:, -1] = True
        seen[rows, start] = True
        beam = np.full((len(queries), width), -1, np.int64)
        beam[:, : start.shape[1]] = start[:, :width]
        score = np.where(beam >= 0, np.einsum("qd,qwd->qw", queries, self.vectors[beam]), -np.inf)
        fresh = beam >= 0
        while fresh.any():
            rank = np.where(fresh, score, -np.inf)
            best = np.argsort(-rank, axis=1)[:, :EXPANDED_AT_ONCE]
            chosen = np.where(np.take_along_axis(fresh, best, 1), np.take_along_axis(beam, best, 1), -1)
            fresh[rows, best] = False
            near = np.where(chosen[:, :, None] >= 0, level[chosen], -1).reshape(len(queries), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            found = np.where(near >= 0, np.einsum("qd,qwd->qw", queries, self.vectors[near]), -np.inf)
            score, beam = np.hstack([score, found]), np.hstack([beam, near])
            fresh = np.hstack([fresh, near >= 0])
            top = np.argsort(-score, axis=1, kind="stable")[:, :width]
            score, beam, fresh = (np.take_along_axis(x, top, 1) for x in (score, beam, fresh))
        return beam


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


INDEX = "dimension int, shard int, ids binary, vectors binary, first binary, levels array<binary>"


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: equal vectors stand once, ``first`` says where the ids of each begin."""
    vectors, ids = np.stack(rows["embedding"]).astype(np.float64), rows["vec_id"].to_numpy(np.int64)
    distinct, which = np.unique(vectors, axis=0, return_inverse=True)
    mixed = np.random.default_rng(7).permutation(len(distinct))
    place = np.argsort(mixed)[which.ravel()]
    order = np.lexsort((ids, place))
    first = np.searchsorted(place[order], np.arange(len(distinct) + 1))
    levels = [x.tobytes() for x in Graph.build(distinct[mixed])]
    return pd.DataFrame({
        "dimension": [vectors.shape[1]], "shard": [rows["shard"].iloc[0]], "ids": [ids[order].tobytes()],
        "vectors": [distinct[mixed].tobytes()], "first": [first.astype(np.int64).tobytes()], "levels": [levels],
    })


def build_index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """A graph for each shard of about ``shard_rows`` rows of ``vectors`` (vec_id, embedding, ...), one row each."""
    usable = vectors.where(_usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>"), F.size("embedding").alias("dimension"))
    shards = -(-usable.count() // shard_rows) or 1
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("dimension", "shard").applyInPandas(_build_shard, INDEX), "vector-graphs")


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["embedding"]).astype(np.float64)
    ids = rows["vec_id"].to_numpy(np.int64)
    return pd.DataFrame({"dimension": [vectors.shape[1]], "query_ids": [ids.tobytes()], "queries": [vectors.tobytes()]})


def _search_shards(k: int, width: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            vectors = np.frombuffer(row.vectors).reshape(-1, row.dimension)
            ids, first = np.frombuffer(row.ids, np.int64), np.frombuffer(row.first, np.int64)
            graph = Graph(vectors, [np.frombuffer(x, np.int32).reshape(-1, MOST_LINKS) for x in row.levels])
            query_ids, queries = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.queries).reshape(-1, row.dimension)
            for at in range(0, len(queries), ROWS_AT_ONCE):
                own, asked = query_ids[at : at + ROWS_AT_ONCE], queries[at : at + ROWS_AT_ONCE]
                query, place = np.nonzero((found := graph.search(asked, width)) >= 0)
                node = found[query, place]
                score = np.einsum("ed,ed->e", asked[query], vectors[node])
                copies = np.minimum(first[node + 1] - first[node], k + 1)  # equal vectors: those with the least ids
                each = np.repeat(np.arange(len(node)), copies)
                nth = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
                hits = pd.DataFrame({"query_id": own[query[each]], "vec_id": ids[first[node[each]] + nth], "score": score[each]})
                hits = hits[hits["query_id"] != hits["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield hits.groupby("query_id").head(k)

    return search


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, width: int = 96, block_rows: int = 4096) -> DataFrame:
    """The ``k`` indexed vectors with the largest inner product with each query.

    ``index``: as :func:`build_index` returns; ``queries``: (vec_id, embedding,
    ...).  A query's own vec_id is no candidate.  Returns query_id, rank (from
    1), vec_id, score; equal scores go to the smaller vec_id.  Vectors that are
    null, zero, or hold a null or non-finite number take no part, neither does
    a query where no vector has its dimension.  ``width`` vectors are kept in
    view on the walk: more find more.
    """
    usable = queries.where(_usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>"), F.size("embedding").alias("dimension"))
    blocks = -(-usable.count() // block_rows) or 1
    packed = (
        usable.groupBy("dimension", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .applyInPandas(_pack, "dimension int, query_ids binary, queries binary")
    )
    shards = index.agg(F.max("shard")).first()[0] or 0
    asked = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards))))
    found = index.join(asked, ["dimension", "shard"]).mapInPandas(
        _search_shards(k, width), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
