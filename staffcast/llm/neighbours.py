"""Approximate nearest neighbours by inner product, over a neighbour graph built by NN-descent.

Distinct vectors are dealt into shards of bounded size. In each the graph starts from random links; joins of links with
links then give every vector the neighbours of its neighbours, of which it keeps the nearest. A tight group of vectors
may link to nothing outside, so searches start from so many vectors that every other one is linked from a start. A query
walks each shard's graph greedily, from the best vectors not yet followed to their neighbours, until none of its best is
left to follow, and the shards' finds are merged. Equal vectors are one node, so copies cost nothing and ties are told apart at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.session import stored

NEAREST, EVERY = 20, 20
#: Vectors in a shard, queries that search together, links kept for each vector, and joins of links with links.
SHARD_SIZE, QUERY_BLOCK, LINKS, DESCENTS = 16384, 4096, 16, 5
#: How many of the best vectors so far a query follows, and how many at once.
BEAM, STEP = 384, 16
_USABLE = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float32)


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``a[i]`` and ``b[j]``."""
    out = np.empty(len(i), np.float32)
    for k in range(0, len(i), 1 << 16):
        part = slice(k, k + (1 << 16))
        out[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]])
    return out


def _first_links(nodes: pd.DataFrame) -> pd.DataFrame:
    """Random links of every vector in a shard."""
    vectors, n = _matrix(nodes["embedding"]), len(nodes)
    node = np.repeat(np.arange(n), LINKS)
    other = np.random.default_rng(n).integers(0, n, len(node))
    return _nearest(nodes, vectors, node, other)


def _nearest(nodes: pd.DataFrame, vectors: np.ndarray, node: np.ndarray, other: np.ndarray) -> pd.DataFrame:
    """Of the candidate links, each vector's nearest."""
    node, other = np.divmod(np.unique(node * np.int64(len(nodes)) + other), len(nodes))
    node, other = node[node != other], other[node != other]
    near = _products(vectors, node, vectors, other)
    order = np.lexsort((-near, node))
    node, other, near = node[order], other[order], near[order]
    kept = np.arange(len(node)) - np.searchsorted(node, node) < LINKS
    ids = nodes["node"].to_numpy()
    return pd.DataFrame({"shard": nodes["shard"].iloc[0], "node": ids[node[kept]], "other": ids[other[kept]], "near": near[kept]})


def _follow(nodes: pd.DataFrame, hops: pd.DataFrame) -> pd.DataFrame:
    """The nearest of the vectors that links of links lead to."""
    nodes = nodes.sort_values("node", ignore_index=True)
    vectors, ids = _matrix(nodes["embedding"]), nodes["node"].to_numpy()
    hops = hops.sort_values("node", ignore_index=True)
    found = [pd.DataFrame({"shard": [], "node": [], "other": [], "near": []})]
    for start in range(0, len(hops), 1 << 14):
        # A vector's hops may lie in two parts; its links are chosen among both parts' at the next join.
        part = hops.iloc[start : start + (1 << 14)]
        lengths = part["others"].map(len).to_numpy()
        node = np.repeat(np.searchsorted(ids, part["node"].to_numpy()), lengths)
        found.append(_nearest(nodes, vectors, node, np.searchsorted(ids, np.concatenate(part["others"].to_numpy()))))
    return pd.concat(found)


def _lists(links: DataFrame) -> DataFrame:
    """For every vector those it links to and the nearest of those that link to it."""
    closest = Window.partitionBy("shard", "node").orderBy(F.desc("near"), "other")
    back = links.select("shard", F.col("other").alias("node"), F.col("node").alias("other"), "near")
    back = back.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= LINKS).drop("rank")
    return links.union(back).groupBy("shard", "node").agg(F.collect_set("other").alias("others"))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Links of every vector in ``nodes`` (shard, node, embedding) to near ones in its shard, as lists ``others``."""
    schema = "shard long, node long, other long, near float"
    links = stored(nodes.groupBy("shard").applyInPandas(_first_links, schema), "neighbours")
    for _ in range(DESCENTS):
        near = stored(_lists(links), "neighbours")
        middle = near.select("shard", "node", F.explode("others").alias("middle"))
        hops = middle.join(near.select("shard", F.col("node").alias("middle"), "others"), ["shard", "middle"]).select("shard", "node", "others")
        hops = hops.union(near)
        links = stored(nodes.groupBy("shard").cogroup(hops.groupBy("shard")).applyInPandas(_follow, schema), "neighbours")
    return _lists(links)


def _walk(graph: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k + 1`` vectors of one shard that each query's greedy search finds nearest."""
    columns = ["query_id", "node", "score"]
    if not len(graph) or not len(queries):
        return pd.DataFrame({"query_id": [], "node": [], "score": []}).astype({"query_id": int, "node": int})
    graph = graph.sort_values("node", ignore_index=True)
    vectors, ids, n = _matrix(graph["embedding"]), graph["node"].to_numpy(), len(graph)
    lists = [others if others is not None else [] for others in graph["others"]]
    links = np.full((n, max(1, *map(len, lists))), -1)
    for i, others in enumerate(lists):
        links[i, : len(others)] = np.searchsorted(ids, others)
    starts, found = _starts(links), []
    for first in range(0, len(queries), 512):
        own = queries.iloc[first : first + 512]
        wanted = _matrix(own["embedding"])
        near, node = _search(vectors, links, starts, wanted, max(BEAM, 2 * k + 2))
        first_ones = np.argsort(-near, 1, kind="stable")[:, : 2 * k + 2]
        near, best = np.take_along_axis(near, first_ones, 1), np.take_along_axis(node, first_ones, 1)
        exact = np.einsum("qd,qkd->qk", wanted.astype(float), vectors[best].astype(float))
        exact[~np.isfinite(near)] = -np.inf
        # Ties go to the smaller node, as in the result; one more than asked for, as the query may find itself.
        order = np.lexsort((ids[best], -exact))[:, : k + 1]
        best, exact = np.take_along_axis(best, order, 1), np.take_along_axis(exact, order, 1)
        q, i = np.nonzero(np.isfinite(exact))
        found.append(pd.DataFrame({"query_id": own["query_id"].to_numpy()[q], "node": ids[best[q, i]], "score": exact[q, i]}))
    return pd.concat(found)[columns]


def _starts(links: np.ndarray) -> np.ndarray:
    """Positions of vectors such that every vector is one of them or linked from one."""
    reached, starts = np.zeros(len(links) + 1, bool), []  # the last place stands for the missing links, numbered -1
    for i, others in enumerate(links):
        if not reached[i]:
            starts.append(i)
            reached[others] = True
    return np.array(starts)


def _search(vectors: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that each query's search met: inner products, minus infinity where fewer, and positions."""
    n, m = len(vectors), len(queries)
    seen = np.zeros((m, n + 1), bool)
    seen[:, starts] = seen[:, n] = True  # the last column stands for the missing links, numbered -1
    near, node = queries @ vectors[starts].T, np.tile(starts, (m, 1))
    followed, row = np.zeros(node.shape, bool), np.arange(m)[:, None]
    while True:
        open_ = np.where(followed, -np.inf, near)
        step = min(STEP, open_.shape[1])
        best = np.argpartition(-open_, step - 1, 1)[:, :step]
        going = np.take_along_axis(open_, best, 1) > -np.inf
        if not going.any():
            return near, node
        np.put_along_axis(followed, best, True, 1)
        met = links[np.take_along_axis(node, best, 1)]
        met[~going] = -1
        met = np.sort(met.reshape(m, -1), 1)
        new = ~seen[row, met]
        new[:, 1:] &= met[:, 1:] != met[:, :-1]
        query, place = np.nonzero(new)
        seen[query, met[query, place]] = True
        product = np.full(met.shape, -np.inf, np.float32)
        product[query, place] = _products(queries, query, vectors, met[query, place])
        near, node, followed = np.hstack([near, product]), np.hstack([node, met]), np.hstack([followed, ~new])
        if near.shape[1] > beam:
            kept = np.argpartition(-near, beam - 1, 1)[:, :beam]
            near, node, followed = (np.take_along_axis(x, kept, 1) for x in (near, node, followed))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """For each query its ``k`` nearest found: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``, all of one length. Nearness is the inner product; ties go
    to the smaller id, and a row with the query's own id is no candidate. Rows without an id and vectors that are null,
    zero or not finite take no part; a repeated row counts once.
    """
    rows = vectors.where("vec_id is not null").where(_USABLE).select("vec_id", "embedding").distinct()
    # Of equal vectors the smallest k + 1 ids are all that a result can hold.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    nodes = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")), "neighbours")
    shards = -(-nodes.count() // SHARD_SIZE) or 1
    nodes = stored(nodes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards))), "neighbours")
    asked = queries.where("vec_id is not null").where(_USABLE).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    asked = stored(asked, "neighbours")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    graph = nodes.select("shard", "node", "embedding").join(neighbour_graph(nodes.select("shard", "node", "embedding")), ["shard", "node"], "left")
    graph = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
    found = graph.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(lambda own, wanted: _walk(own, wanted, k), "query_id long, node long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    found = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place")
    named = found.join(nodes.select("node", "ids"), "node").select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id")
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
