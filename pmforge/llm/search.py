"""Approximate nearest neighbours in learned partitions.

A sample of the vectors is joined to a graph of nearest neighbours, and the
graph is cut into parts of equal size so that neighbours stay together as far as
possible. A small classifier learns in which parts the neighbours of a vector
lie. It files every vector in its most probable part and sends each query to
the several parts that are most probable for it, as many as the wanted recall
took on held-out vectors of the sample. Distances to all vectors filed there
are then computed in double precision.

A part that holds many vectors is divided again in the same way, by a graph and a
classifier of its own. So what a query is compared with does not grow with the
table where vectors cluster.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmforge.llm.storage import stored

NEIGHBOURS = 10
TARGET_RECALL = 0.95
# Vectors that a graph and its classifier are fitted on; every vector is indexed.
SAMPLE = 8_192
# Vectors of the sample in a part, and the most rows of either side that one task compares.
PART = 256
BLOCK = 4_096
PARTS = SAMPLE // PART
# A part with more vectors is divided again.
ROOM = 100_000
HIDDEN = 128
STEPS = 100
LEARNING_RATE = 0.01
HELD_OUT = 4  # one in so many vectors of the sample measures the recall
GROUP = ["width", "part"]


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` nearest ``vectors`` other than the query itself, in no order."""
    found = []
    for at in range(0, len(queries), 512):
        distance = _squared_distances(queries[at : at + 512], vectors)
        distance[distance < 1e-9] = np.inf
        found.append(distance.argpartition(k - 1, 1)[:, :k])
    return np.concatenate(found)


def _filled(wishes: np.ndarray, room: int) -> np.ndarray:
    """A column for each row, those it wishes most first, with at most ``room`` rows for each."""
    wishes, chosen = wishes.copy(), np.full(len(wishes), -1)
    while (open_rows := np.flatnonzero(chosen < 0)).size:
        best = wishes[open_rows].argmax(1)
        strength = wishes[open_rows, best]
        for column in np.unique(best):
            rows = open_rows[best == column][np.argsort(-strength[best == column], kind="stable")]
            left = room - (chosen == column).sum()
            chosen[rows[:left]] = column
            if len(rows) >= left:
                wishes[:, column] = -np.inf
    return chosen


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the graph of ``near`` neighbours into parts of equal size that few of its links leave.

    The parts grow around random vectors. Then vectors move to the part of most of their neighbours, as
    far as it has room.
    """
    room = -(-len(vectors) // parts)
    part = _filled(-_squared_distances(vectors, vectors[rng.choice(len(vectors), parts, replace=False)]), room)
    for _ in range(10):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.arange(len(vectors))[:, None], part[near]), 1)
        np.add.at(votes, (near, part[:, None]), 1)
        votes[np.arange(len(vectors)), part] += 0.5
        part = _filled(votes, room)
    return part


@dataclass
class Router:
    """Classifier with one hidden layer that tells in which parts the neighbours of vectors lie."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)
    probes: int = 1

    def hidden(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.column_stack([(vectors - self.centre) / self.scale, np.ones(len(vectors))])
        return inputs, np.column_stack([np.maximum(inputs @ self.layers[0], 0), np.ones(len(vectors))])

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, most probable first."""
        return (-self.hidden(vectors)[1] @ self.layers[1]).argsort(1, kind="stable")

    def searched(self, vectors: np.ndarray, sizes: np.ndarray, k: int) -> list[np.ndarray]:
        """The parts to search for each vector, most probable first.

        As many as the recall needs, and more if they hold no more than ``k`` vectors, by the ``sizes`` of all parts.
        """
        order = self.parts(vectors).astype(np.int32)
        enough = np.maximum((sizes[order].cumsum(1) <= k).sum(1) + 1, self.probes)
        return [parts[:n] for parts, n in zip(order, enough)]

    def learn(self, vectors: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> None:
        """Fit the layers to the share of each vector's neighbours in each part (Adam, cross-entropy)."""
        width = vectors.shape[1] + 1
        self.layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros((HIDDEN + 1, shares.shape[1]))]
        mean, square = ([np.zeros_like(layer) for layer in self.layers] for _ in range(2))
        for step in range(1, STEPS + 1):
            inputs, hidden = self.hidden(vectors)
            score = hidden @ self.layers[1]
            share = np.exp(score - score.max(1, keepdims=True))
            error = (share / share.sum(1, keepdims=True) - shares) / len(vectors)
            back = (error @ self.layers[1].T)[:, :-1] * (hidden[:, :-1] > 0)
            for i, gradient in enumerate((inputs.T @ back, hidden.T @ error)):
                mean[i] = 0.9 * mean[i] + 0.1 * gradient
                square[i] = 0.999 * square[i] + 0.001 * gradient**2
                change = (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-9)
                self.layers[i] -= LEARNING_RATE * change

    @staticmethod
    def fit(sample: np.ndarray, k: int, recall: float, seed: int = 0) -> Router:
        """Partition the sample, learn the parts, and find how many of them hold ``recall`` of the neighbours."""
        rng = np.random.default_rng(seed)
        router = Router(sample.mean(0), np.maximum(sample.std(), 1e-12) * np.ones(sample.shape[1]))
        tried, known = sample[::HELD_OUT], np.delete(sample, np.s_[::HELD_OUT], 0)
        parts = len(sample) // PART
        near = _nearest(known, known, k)
        part = balanced_parts(known, near, parts, rng)
        shares = np.zeros((len(known), parts))
        np.add.at(shares, (np.arange(len(known))[:, None], part[np.column_stack([near, np.arange(len(known))])]), 1 / (k + 1))
        router.learn(known, shares, rng)
        filed = router.parts(known)[:, 0]
        rank = router.parts(tried).argsort(1)
        places = np.take_along_axis(rank, filed[_nearest(tried, known, k)], 1)
        found = [(places < probes).mean() for probes in range(1, parts + 1)]
        router.probes = int(np.argmax(np.array(found) >= recall)) + 1
        return router


def _usable(vectors: DataFrame) -> DataFrame:
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where(finite & some & F.col("vec_id").isNotNull()).select("vec_id", "embedding")


def _matrix(embeddings: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in embeddings])


def _closest(seekers: pd.DataFrame, filed: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of the filed vectors for each seeker, nearest first, ties to the smaller id."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(seekers) and len(filed):
        queries, vectors, ids = _matrix(seekers["embedding"]), _matrix(filed["embedding"]), filed["vec_id"].to_numpy()
        # The quick formula errs by rounding, so what it puts a little beyond the last place is measured too.
        squares = (vectors**2).sum(1)
        for query, query_id in zip(queries, seekers["vec_id"]):
            rough = squares - 2 * vectors @ query
            rough[ids == query_id] = np.inf
            last = np.partition(rough, min(k, len(ids)) - 1)[min(k, len(ids)) - 1]
            margin = 1e-9 * (squares.max() + query @ query)
            near = np.flatnonzero((rough <= last + margin) & (ids != query_id))
            score = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], score))[:k]
            out["query_id"].append(np.full(len(best), query_id))
            out["vec_id"].append(ids[near][best])
            out["score"].append(score[best])
    return pd.DataFrame({name: np.concatenate(v) if v else [] for name, v in out.items()})


def _part_finder(router: Router | None, width: int, sizes: np.ndarray, k: int) -> Column:
    """All parts to search for a vector, the one it is filed in first."""
    def search(embeddings: pd.Series) -> pd.Series:
        found = pd.Series([np.zeros(1, np.int32)] * len(embeddings), embeddings.index)
        known = embeddings[embeddings.map(len) == width]
        if router is not None and len(known):
            found[known.index] = pd.Series(router.searched(_matrix(known), sizes, k), known.index)
        return found

    return F.pandas_udf(search, "array<int>")("embedding")


def _draw() -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")


def _learnt(sample: pd.DataFrame, k: int, recall: float) -> pd.DataFrame:
    """The router of one part, fitted on a sample of its vectors."""
    router = Router.fit(_matrix(sample.sort_values("vec_id")["embedding"][:SAMPLE]), k, recall)
    return sample[["width", "part"]][:1].assign(router=pickle.dumps(vars(router)))


def _with_children(rows: pd.DataFrame, routers: pd.DataFrame, k: int) -> pd.DataFrame:
    if not len(rows):
        return rows.assign(children=None)
    router = Router(**pickle.loads(routers["router"][0]))
    return rows.assign(children=router.searched(_matrix(rows["embedding"]), np.asarray(routers["sizes"][0]), k))


def _routed(rows: DataFrame, routers: DataFrame, k: int) -> DataFrame:
    """``rows`` of the parts that ``routers`` divide, with the ``children`` to search for each; block by block."""
    blocks = rows.groupBy(*GROUP).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    plan = routers.join(blocks, GROUP)
    block = [*GROUP, "block"]
    schema = T.StructType([*rows.schema.fields, T.StructField("children", T.ArrayType(T.IntegerType()))])
    return (
        rows.join(plan.select(*GROUP, "blocks"), GROUP).select(*rows.columns, _block("blocks").alias("block"))
        .groupBy(*block)
        .cogroup(plan.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy(*block))
        .applyInPandas(lambda r, own: _with_children(r.drop(columns="block"), own, k), schema)
    )


def divide_parts(indexed: DataFrame, routes: DataFrame, k: int, recall: float) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries with every part of more than :data:`ROOM` vectors divided into up to :data:`PARTS`.

    Both have ``vec_id``, ``embedding``, ``width`` and ``part``. The parts made of part ``p`` are numbered from
    ``(p + 1) * PARTS``, so no number is used twice.
    """
    crowded = indexed.groupBy(*GROUP).agg(F.count("*").alias("n")).where(F.col("n") > ROOM)
    routers = stored(
        indexed.join(crowded, GROUP).where(_draw() < (1 << 30) * 1.2 * SAMPLE / F.col("n"))
        .select(*GROUP, "vec_id", "embedding").groupBy(*GROUP)
        .applyInPandas(lambda sample: _learnt(sample, k, recall), "width int, part long, router binary"),
        "part-routers",
    )
    numbered = lambda child: ((F.col("part") + 1) * PARTS + child).alias("part")
    others = [c for c in indexed.columns if c != "part"]
    rest = lambda rows: rows.join(routers.select(*GROUP), GROUP, "left_anti").select(*others, "part")

    # Filing takes the most probable part, whatever the parts hold.
    first = _routed(indexed, routers.withColumn("sizes", F.array_repeat(F.lit(k + 1).cast("long"), PARTS)), k)
    filed = stored(rest(indexed).union(first.select(*others, numbered(F.get("children", F.lit(0))))), "search-index")
    parent, child = F.floor(F.col("part") / PARTS) - 1, (F.col("part") % PARTS).cast("int")
    held = (
        filed.groupBy("width", parent.alias("part"), child.alias("child")).agg(F.count("*").alias("n"))
        .groupBy(*GROUP).agg(F.map_from_entries(F.collect_list(F.struct("child", "n"))).alias("held"))
    )
    size = lambda i: F.coalesce(F.try_element_at("held", i), F.lit(0))
    sized = routers.join(held, GROUP).select(
        *GROUP, "router", F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), size).alias("sizes")
    )
    sought = _routed(routes, sized, k).select(*others, F.explode("children").alias("child"), "part")
    return filed, stored(rest(routes).union(sought.select(*others, numbered(F.col("child")))), "search-routes")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = TARGET_RECALL
) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A query never finds vectors of
    its own id. About ``recall`` or more of the true neighbours are found, and all vectors if there are no
    more than ``k``. Ties go to the smaller id.

    Null ids and vectors that are null, empty or zero, or hold null or non-finite components take no part.
    Vectors of another width than the query's are not compared with it. A query id given more than once
    counts once, with its smallest vector; repeated vectors are found as often as they are there.
    """
    rows = _usable(vectors)
    n = rows.count()
    sample = (
        rows.where(_draw() < int((1 << 30) * min(1.0, 1.2 * SAMPLE / max(n, 1)))).orderBy(_draw(), "vec_id").limit(SAMPLE)
        .select("embedding").toPandas()["embedding"]
    )
    widths = sample.map(len)
    width = int(widths.mode()[0]) if n else 0
    sample = sample[widths == width]
    # Parts are divided until they have room for their share; each division may miss some neighbours.
    divisions = max(0, math.ceil(math.log(max(n, 1) / ROOM, PARTS)))
    recall **= 1 / (1 + divisions)
    router = Router.fit(_matrix(sample), k, recall) if len(sample) >= 2 * PART else None

    def in_parts(vectors: DataFrame, part: Column) -> DataFrame:
        return vectors.select("vec_id", "embedding", F.size("embedding").alias("width"), part.alias("part")).withColumn(
            "part", F.col("part").cast("long")
        )

    filing = F.get(_part_finder(router, width, np.full(PARTS, k + 1), k), F.lit(0))
    indexed = stored(in_parts(rows, filing), "search-index")
    sizes = np.zeros(PARTS, np.int64)
    for row in indexed.where(F.col("width") == width).groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    asked = _usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    routes = stored(in_parts(asked, F.explode(_part_finder(router, width, sizes, k))), "search-routes")
    for _ in range(divisions):
        indexed, routes = divide_parts(indexed, routes, k, recall)

    # Full parts and parts that many queries search are compared block by block, in as many tasks.
    blocks = lambda side, name: side.groupBy(*GROUP).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    load = blocks(indexed, "blocks").join(blocks(routes, "query_blocks"), GROUP)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    cell = [*GROUP, "row", "column"]
    seeking = routes.join(load, GROUP).select(
        *GROUP, "vec_id", "embedding", every("blocks").alias("row"), _block("query_blocks").alias("column")
    )
    held = indexed.join(load, GROUP).select(
        *GROUP, "vec_id", "embedding", _block("blocks").alias("row"), every("query_blocks").alias("column")
    )
    found = (
        seeking.groupBy(*cell).cogroup(held.groupBy(*cell))
        .applyInPandas(partial(_closest, k=k), "query_id long, vec_id long, score double")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
