"""Exact top-k search by inner product over an M-tree.

Inner products become distances by one more coordinate: with ``M`` the largest
norm, a vector ``v`` is stored as ``(v, sqrt(M^2 - |v|^2))`` and a query as
``(q, 0)``, so the nearest vectors have the largest products.  Vectors lie in
pages around a routing vector.  Pages keep their covering radius and their
distance to the node's own routing vector, entries their distance to the
page's.  A best-first search leaves out every distance that these bounds and
the triangle inequality decide.

The tree is a saved table of nodes of bounded size, with all these bounds.  Its
upper level holds only the routing vector and the covering radius of each node.
A query first searches the node it lies in.  The score found there tells which
other nodes can still hold an answer, and only those are visited.  Each node is
read once and meets its visitors in a stream.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table, saved
from .session import prepare

TOP = 5
#: Vectors in a page and pages in a node.
PAGE = 512
PAGES = 32
#: Vectors that order the others for loading: so many per node, and at most so many in all.
PIVOTS = 4, 4096
#: Neighbouring parts of the tree whose nodes share a row of the upper level.
UPPER = 256
#: Stands for a missing bound: every score is larger.
NO_BOUND = -(1 << 62)
#: Squared norms up to which doubles hold every product exactly.
EXACT = float(1 << 53)
#: Relative and absolute room for rounding in distance bounds.  Products are exact.
#: Where squares are rounded too, the absolute room grows with the largest norm.
ROOM = 1e-9, 1e-6


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v = floor(256 * x)``, without rows that cannot take part.

    Those have a null id, a null vector, or a null or non-finite component.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of one matrix; missing components count as 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def lifted(v: np.ndarray, largest: float) -> np.ndarray:
    """Stored vectors with the coordinate that turns products into distances."""
    v = v.astype(float)
    return np.column_stack([v, np.sqrt(np.maximum(largest - (v * v).sum(axis=1), 0))])


def reach(norm: float, largest: float, least: int) -> float:
    """Distance from a query beyond which no vector has a product of ``least`` or more."""
    if least <= NO_BOUND:
        return float("inf")
    room = ROOM[1] if largest < EXACT else ROOM[1] * np.sqrt(largest)
    return np.sqrt(max(norm + largest - 2 * least, 0)) * (1 + ROOM[0]) + room


NODE = "ids binary, vectors binary, away binary, routing binary, parents binary, centre binary, radius double"


def stored_node(ids: np.ndarray, vectors: np.ndarray, largest: float) -> dict[str, object]:
    """A row of the tree: vectors in pages of ``PAGE``, each page ordered by distance to its routing vector."""
    points = lifted(vectors, largest)
    centre = points[len(points) // 2]
    order, away, routing = [], [], []
    for a in range(0, len(ids), PAGE):
        own = points[a:a + PAGE]
        routing.append(own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))])
        distance = np.sqrt(((own - routing[-1]) ** 2).sum(axis=1))
        order.append(a + np.argsort(distance, kind="stable"))
        away.append(np.sort(distance))
    order, routing = np.concatenate(order), np.array(routing)
    return {"ids": ids[order].tobytes(), "vectors": vectors[order].tobytes(), "away": np.concatenate(away).tobytes(),
            "routing": routing.tobytes(), "parents": np.sqrt(((routing - centre) ** 2).sum(axis=1)).tobytes(),
            "centre": centre.tobytes(), "radius": float(np.sqrt(((points - centre) ** 2).sum(axis=1)).max())}


class Node:
    """A node read from the tree.  ``row`` has the fields of ``NODE``."""

    def __init__(self, row: object, width: int, largest: float) -> None:
        self.largest, self.ids = largest, np.frombuffer(row.ids, np.int64)
        self.whole = np.frombuffer(row.vectors, np.int64).reshape(-1, width)
        vectors = self.whole.astype(float) if largest < EXACT else self.whole
        away, routing = np.frombuffer(row.away), np.frombuffer(row.routing).reshape(-1, width + 1)
        self.centre = np.frombuffer(row.centre)
        self.pages = [(r, away[a:a + PAGE], parent, self.ids[a:a + PAGE], a, vectors[a:a + PAGE])
                      for r, parent, a in zip(routing, np.frombuffer(row.parents), range(0, len(self.ids), PAGE))]

    def search(self, query: np.ndarray, own_row: int = -1, worst: int = NO_BOUND) -> list[tuple[int, int]]:
        """The best ``(score, -id)`` of this node, largest first, without the row ``own_row``.

        ``worst`` is a score that at least ``TOP`` vectors of the tree reach.
        """
        point = np.append(query.astype(float), 0.0)
        norm, best, least = float(point @ point), [], worst
        if self.largest < EXACT:
            query = query.astype(float)
        to_centre, limit = np.sqrt(((point - self.centre) ** 2).sum()), reach(norm, self.largest, least)
        queue = [(max(abs(to_centre - parent) - away[-1], 0), False, k)
                 for k, (_, away, parent, *_) in enumerate(self.pages)]
        heapq.heapify(queue)
        known: dict[int, float] = {}
        while queue:
            bound, measured, k = heapq.heappop(queue)
            if bound > limit:
                break
            routing, away, _, ids, start, vectors = self.pages[k]
            if not measured:
                known[k] = np.sqrt(((point - routing) ** 2).sum())
                heapq.heappush(queue, (max(known[k] - away[-1], bound), True, k))
                continue
            a, b = np.searchsorted(away, known[k] - limit), np.searchsorted(away, known[k] + limit, "right")
            scores = vectors[a:b] @ query
            fits = np.flatnonzero((scores >= least) & (np.arange(start + a, start + b) != own_row))
            if len(fits):
                if len(fits) > TOP:
                    fits = fits[np.lexsort((ids[a:b][fits], -scores[fits]))[:TOP]]
                best = sorted([*best, *((int(scores[i]), -int(ids[a + i])) for i in fits)], reverse=True)[:TOP]
                if len(best) == TOP:
                    least = max(worst, best[-1][0])
                    limit = reach(norm, self.largest, least)
        return best


def chained(points: np.ndarray) -> np.ndarray:
    """The points in an order in which each is followed by the nearest one left."""
    left, order = np.arange(1, len(points)), [0] * min(len(points), 1)
    while len(left):
        nearest = ((points[left] - points[order[-1]]) ** 2).sum(axis=1).argmin()
        order.append(left[nearest])
        left = np.delete(left, nearest)
    return points[order]


def build_nodes(spark: SparkSession, vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Bulk-load the tree: a table of nodes, the vector width and the largest squared norm.

    Vectors are ordered by the nearest of some chosen ones, which follow each
    other by nearness, and by their distance to it.  Range partitions cut anywhere in that order, so one very common vector
    fills several nodes instead of one task.
    """
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, width, largest = vectors.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(norm)).first()
    width, largest = width or 0, largest or 0.0
    parts = max(1, round(count / (PAGE * PAGES)))
    chosen = vectors.select("v").orderBy(F.xxhash64("vec_id", "v"), "v").limit(min(PIVOTS[0] * parts, PIVOTS[1])).toPandas()
    pivots = chained(lifted(padded(chosen["v"], width), largest))

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            points = lifted(padded(b["v"], width), largest)
            away = ((points ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * points @ pivots.T)
            yield b.assign(pivot=away.argmin(axis=1), away=away.min(axis=1))

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def made(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([stored_node(rows["vec_id"].to_numpy(np.int64), padded(rows["v"], width), largest)])

        for b in batches:
            held.append(b)
            if sum(map(len, held)) >= PAGE * PAGES:
                rows = pd.concat(held, ignore_index=True)
                whole = len(rows) // (PAGE * PAGES) * PAGE * PAGES
                for a in range(0, whole, PAGE * PAGES):
                    yield made(rows[a:a + PAGE * PAGES])
                held = [rows[whole:]]
        if sum(map(len, held)):
            yield made(pd.concat(held))

    table = (vectors.mapInPandas(near, "vec_id long, v array<long>, pivot int, away double")
             .repartitionByRange(parts, "pivot", "away", "vec_id").sortWithinPartitions("pivot", "away", "vec_id")
             .select("vec_id", "v").mapInPandas(nodes, NODE))
    numbered = saved(spark, table.withColumn("node", F.monotonically_increasing_id()), "tree-nodes")
    return numbered, width, largest


def visits(spark: SparkSession, nodes: DataFrame, width: int, largest: float, every: int) -> DataFrame:
    """Which queries visit which nodes: ``node, home, rows, queries, vectors, bounds`` in blocks.

    ``home`` and ``rows`` say where the queries lie, and ``bounds`` which score
    their own node guarantees.  Nodes that this score excludes are not visited.
    """
    block = "home long, rows array<long>, queries array<long>, vectors binary, bounds array<long>"

    def at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                tree = Node(r, width, largest)
                asked = np.flatnonzero(tree.ids % every == 0)
                if len(asked):
                    found = [tree.search(tree.whole[i], i) for i in asked]
                    yield pd.DataFrame({"home": [r.node], "rows": [asked], "queries": [tree.ids[asked]],
                                        "vectors": [tree.whole[asked].tobytes()],
                                        "bounds": [[f[-1][0] if len(f) == TOP else NO_BOUND for f in found]]})

    def away(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                queries = np.frombuffer(r.vectors, np.int64).reshape(-1, width)
                points = np.column_stack([queries.astype(float), np.zeros(len(queries))])
                limits = np.array([reach(float(p @ p), largest, int(least)) for p, least in zip(points, r.bounds)])
                for n in r.upper:
                    distance = np.sqrt(((points - np.frombuffer(n["centre"])) ** 2).sum(axis=1))
                    go = np.flatnonzero(distance - n["radius"] * (1 + ROOM[0]) <= limits)
                    if len(go):
                        yield pd.DataFrame({"node": [n["node"]], "home": [r.home], "rows": [r.rows[go]], "queries": [r.queries[go]],
                                            "vectors": [queries[go].tobytes()], "bounds": [r.bounds[go]]})

    blocks = saved(spark, nodes.mapInPandas(at_home, block), "query-blocks")
    # Node numbers carry their partition in the upper bits, and a partition holds one or two nodes.
    upper = (nodes.groupBy(F.floor(F.shiftright("node", 33) / UPPER).alias("part"))
             .agg(F.collect_list(F.struct("node", "centre", "radius")).alias("upper")).drop("part"))
    # The stated queries in blocks against rows of the upper level, not against vectors.
    return blocks.crossJoin(upper).mapInPandas(away, f"node long, {block}")


def top_products(spark: SparkSession, vectors: DataFrame, every: int) -> DataFrame:
    """The ``TOP`` largest inner products of each query with every other row.

    ``vectors`` has ``vec_id`` and integer ``v``.  Queries are the rows whose id
    is divisible by ``every``.  Ties go to the smaller ``vec_id``; repeated rows
    are rows of their own, as queries and as answers.  Products must fit a long.
    Returns ``query_id, rank, vec_id, score``.
    """
    prepare(spark)
    nodes, width, largest = build_nodes(spark, vectors)
    asked = saved(spark, visits(spark, nodes, width, largest, every), "visits")

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each node comes just before its visitors."""
        tree = None
        for b in batches:
            for r in b.itertuples():
                if r.ids is not None:
                    tree = Node(r, width, largest)
                    continue
                points = np.frombuffer(r.visitors, np.int64).reshape(-1, width)
                out = [(r.home, row, q, -i, s) for row, q, point, bound in zip(r.rows, r.queries, points, r.bounds)
                       for s, i in tree.search(point, row if r.home == r.node else -1, int(bound))]
                yield pd.DataFrame(out, columns=["home", "row", "query_id", "vec_id", "score"])

    met = (nodes.unionByName(asked.withColumnRenamed("vectors", "visitors"), allowMissingColumns=True)
           .repartition(max(1, nodes.count()), "node").sortWithinPartitions("node", F.col("ids").isNull()))
    best = Window.partitionBy("home", "row").orderBy(F.desc("score"), "vec_id")
    return (met.mapInPandas(answers, "home long, row long, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(spark, integer_vectors(read_table(spark, folder, "embeddings")), 50)
