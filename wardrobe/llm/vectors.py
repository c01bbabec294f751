"""Exact top-k search by inner product with M-trees.

Components are scaled to integers, so scores are exact. Vectors are dealt into blocks, and
each block is bulk-loaded into an M-tree: pages of entries around a routing vector, with a
covering radius and every entry's distance to its parent. All queries of a block go down the
tree together, so that a page is compared with all that need it in one matrix product. Each
query first visits the leaf nearest to it, which gives it a close bound for the rest.

Inner products become distances by one more component, ``sqrt(M*M - |x|*|x|)`` with M the
largest length in the block: all vectors then have length M, so the nearest vector is the
one with the highest score. A page is skipped when its covering ball lies beyond the k-th
best so far, and an entry is skipped without computing its distance when the stored distance
to its parent proves, by the triangle inequality, that it cannot be closer for any query there.

Vectors that are null or hold a null, NaN or infinite component take no part. Shorter vectors
are padded with zeros. Of equal vectors only the k + 1 smallest ids can ever be returned, so
one very common vector costs no more than that. Equal scores go to the smaller id. Repeated
rows of an id with the same vector count once; different vectors of one id are ranked each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.session import materialize

SCALE = 256
TOP = 5
QUERY_STEP = 50
PAGE = 128
FAN_OUT = 16
BLOCK_ROWS = 20_000  # vectors a block holds on average at most


class Node:
    """A page: its routing vector, covering radius, distance to the parent's routing vector,
    and either child nodes or the rows of a leaf with their distances to the routing vector."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray, to_parent: float):
        self.centre, self.to_parent = centre, to_parent
        reach = np.linalg.norm(points[rows] - centre, axis=1)
        self.radius, self.rows, self.reach, self.children = reach.max(), rows, reach, []
        if len(rows) > PAGE:
            pivots = points[rows[np.linspace(0, len(rows) - 1, FAN_OUT).astype(int)]]
            gaps = (pivots ** 2).sum(1) - 2 * points[rows] @ pivots.T
            nearest = gaps.argmin(axis=1)
            self.children = [Node(points, rows[nearest == i], pivots[i],
                                  float(np.linalg.norm(pivots[i] - centre)))
                             for i in np.unique(nearest)]


class Search:
    """The ``k`` best rows of one tree for each of many queries."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray,
                 query_ids: np.ndarray, k: int):
        norms = (vectors.astype(float) ** 2).sum(axis=1)
        own = (queries.astype(float) ** 2).sum(axis=1)
        # Sums of whole numbers are exact as doubles up to 2**53, and their products far faster.
        kind = float if (norms.max() * own.max()) ** 0.5 < 2 ** 52 else np.int64
        self.vectors, self.queries = vectors.astype(kind), queries.astype(kind)
        self.ids, self.query_ids, self.k = ids, query_ids, k
        points = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
        self.root = Node(points, np.arange(len(ids)), points.mean(axis=0), 0.0)
        self.places = np.column_stack([queries, np.zeros(len(queries))])
        self.base = own + norms.max()
        self.slack = 1e-6 * (1.0 + self.base ** 0.5)  # far above rounding, far below a step of one
        self.floor = np.full(len(queries), -np.inf)  # k-th best score so far
        self.home = np.zeros(len(queries), np.int64)  # the leaf each query searched first
        # Best first; places not filled yet hold row -1.
        self.best_scores = np.full((len(queries), k), -np.iinfo(np.int64).max)
        self.best_rows = np.full((len(queries), k), -1)

    def run(self) -> pd.DataFrame:
        """(query_id, vec_id, score) of the best rows."""
        active = np.arange(len(self.queries))
        gaps = self._gaps(active, [self.root])[:, 0]
        self._settle(self.root, active, gaps)
        self._visit(self.root, active, gaps)
        query, place = np.nonzero(self.best_rows >= 0)
        return pd.DataFrame({"query_id": self.query_ids[query],
                             "vec_id": self.ids[self.best_rows[query, place]],
                             "score": self.best_scores[query, place]})

    def _gaps(self, active: np.ndarray, nodes: list[Node]) -> np.ndarray:
        """Distances of queries to the nodes' routing vectors."""
        centres, places = np.array([node.centre for node in nodes]), self.places[active]
        squares = (places ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * places @ centres.T
        return np.sqrt(np.maximum(squares, 0.0))

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """How far a row may be from each query and still be among its best."""
        return np.sqrt(np.maximum(0.0, self.base[active] - 2 * self.floor[active])) + self.slack[active]

    def _settle(self, node: Node, active: np.ndarray, gaps: np.ndarray) -> None:
        """Search the leaf that each query comes to by the nearest routing vectors."""
        if not node.children:
            self.home[active] = id(node)
            self._score(node, active, gaps)
            return
        own = self._gaps(active, node.children)
        nearest = own.argmin(axis=1)
        for i in np.unique(nearest):
            here = nearest == i
            self._settle(node.children[i], active[here], own[here, i])

    def _visit(self, node: Node, active: np.ndarray, gaps: np.ndarray) -> None:
        """Search all other leaves that may hold better rows."""
        if not node.children:
            away = self.home[active] != id(node)
            self._score(node, active[away], gaps[away])
            return
        reach = self._reach(active)
        children = [child for child in node.children
                    if (np.abs(gaps - child.to_parent) - child.radius <= reach).any()]
        if not children:
            return
        own = self._gaps(active, children)
        for i, child in enumerate(children):
            near = own[:, i] - child.radius <= self._reach(active)
            if near.any():
                self._visit(child, active[near], own[near, i])

    def _score(self, leaf: Node, active: np.ndarray, gaps: np.ndarray) -> None:
        near = np.abs(gaps[:, None] - leaf.reach) <= self._reach(active)[:, None]
        rows = leaf.rows[near.any(axis=0)]
        scores = self.queries[active] @ self.vectors[rows].T
        query, row = np.nonzero(scores >= self.floor[active][:, None])
        other = self.ids[rows[row]] != self.query_ids[active[query]]
        query, row = query[other], row[other]
        if len(query):
            self._keep(active[query], scores[query, row].astype(np.int64), rows[row])

    def _keep(self, query: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        """Merge rows found into the best of their queries."""
        known = np.unique(query)
        query = np.concatenate([np.repeat(known, self.k), query])
        scores = np.concatenate([self.best_scores[known].ravel(), scores])
        rows = np.concatenate([self.best_rows[known].ravel(), rows])
        order = np.lexsort((self.ids[rows], -scores, query))
        start = np.searchsorted(query[order], known)
        best = order[start[:, None] + np.arange(self.k)]
        self.best_scores[known], self.best_rows[known] = scores[best], rows[best]
        self.floor[known] = np.where(rows[best[:, -1]] < 0, -np.inf, scores[best[:, -1]])
def _padded(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def search_block(queries: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query_id, vec_id, score) of the k best stored vectors per query."""
    width = max(stored.vec.map(len).max(), queries.vec.map(len).max())
    return Search(_padded(stored.vec, width), stored.vec_id.to_numpy(),
                  _padded(queries.vec, width), queries.vec_id.to_numpy(), k).run()


def scaled(vector: Column) -> Column:
    """Integer components, or null for a vector that takes no part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each row (vec_id,
    embedding) that ``is_query`` selects, against every row but those of its own id."""
    rows = materialize(vectors.select("vec_id", is_query.alias("query"), scaled(F.col("embedding")).alias("vec"))
                       .where("vec is not null and vec_id is not null")
                       .groupBy("vec_id", "vec").agg(F.max("query").alias("query")), "vectors")
    queries = rows.where("query").select("vec_id", "vec")
    copy = F.row_number().over(Window.partitionBy("vec").orderBy("vec_id"))
    stored = rows.select("vec_id", "vec", copy.alias("copy")).where(F.col("copy") <= k + 1).drop("copy")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_stored = max(1 + rows.count() // BLOCK_ROWS, tasks)
    n_queries = 1 + queries.count() // BLOCK_ROWS
    # Both sides need block numbers of one type, or equal ones would hash to different partitions.
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", block(n_queries).alias("q")).select("*", every(n_stored).alias("s"))
    right = stored.select("*", block(n_stored).alias("s")).select("*", every(n_queries).alias("q"))

    def search(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if len(queries) and len(stored):
            return search_block(queries, stored, k)
        return pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype="int64")

    # With a stated number of partitions, Spark doesn't put small blocks into one task. Searching
    # a block takes far longer than its size suggests.
    spread = lambda side: side.repartition(max(tasks, n_stored * n_queries), "q", "s").groupBy("q", "s")
    found = spread(left).cogroup(spread(right)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return top_matches(table, F.col("vec_id") % QUERY_STEP == 0)
