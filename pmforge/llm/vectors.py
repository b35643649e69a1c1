"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut into halves. Each half has its own
small codebook, and the pairs of their entries form a fine grid of cells for
little training. A vector is filed in its nearest cell and looks for
neighbours in the cells nearest to it, in order of distance (a multi-sequence
traversal of the two sorted codebooks). How many it has to visit follows from
the wanted recall: sample vectors are turned away by exactly the angle of the
threshold, and the cells before the one they land in are counted. Of two vectors,
only the one filed in the earlier cell looks for the other. Pairs that meet in a
cell are verified by their cosine in double precision.

Comparing vectors is cheap next to copying them into the cells they visit. So the
cells are large, and only their number grows with the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge.llm.components import connected_components
from pmforge.llm.storage import stored

THRESHOLD = 0.93
TARGET_RECALL = 0.99
# Vectors the codebooks are fitted on, and the fewest for each of their entries; every vector is indexed.
SAMPLE = 8_192
SAMPLE_PER_CODE = 16
# Vectors of one label in a cell on average, and the largest side of a block of vectors compared with each other.
CELL = 512
BLOCK = 2_048


def _distances(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant per vector, which order the codes alike."""
    return (codes**2).sum(1) - 2 * vectors @ codes.T


def _codebook(vectors: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres."""
    codes = vectors[rng.choice(len(vectors), size, replace=len(vectors) < size)]
    for _ in range(15):
        nearest = _distances(vectors, codes).argmin(1)
        members = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, vectors)
        codes = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], codes)
    return codes


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two halves, and the number of cells to visit."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def nearest_cells(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest cells of each vector, nearest first.

        The cell at place (i, j) of the sorted halves comes after all
        (i + 1) * (j + 1) - 1 cells at smaller places, so only places with a
        product of at most ``n`` can be among the first ``n``.
        """
        size = len(self.right)
        near = self._code_distances(vectors)
        order = [d.argsort(1, kind="stable") for d in near]
        near = [np.take_along_axis(d, o, 1) for d, o in zip(near, order)]
        places = [(i, j) for i in range(min(n, len(self.left))) for j in range(min(n // (i + 1), size))]
        i, j = np.array(places).T
        first = (near[0][:, i] + near[1][:, j]).argsort(1, kind="stable")[:, :n]
        return np.take_along_axis(order[0], i[first], 1) * size + np.take_along_axis(order[1], j[first], 1)

    def _code_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        half = self.left.shape[1]
        return [_distances(v, codes) for v, codes in ((vectors[:, :half], self.left), (vectors[:, half:], self.right))]

    def _nearer_cells(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Number of cells that are nearer to each vector than the given one."""
        left, right = self._code_distances(vectors)
        rows = np.arange(len(vectors))
        limit = left[rows, cells // len(self.right)] + right[rows, cells % len(self.right)]
        right.sort(1)
        return np.array([near.searchsorted(rest).sum() for near, rest in zip(right, limit[:, None] - left - 1e-12)])

    @staticmethod
    def fit(sample: np.ndarray, size: int, threshold: float, recall: float, seed: int = 0) -> MultiIndex:
        """Codebooks of ``size`` entries, and the visits that find ``recall`` of neighbours at the threshold."""
        rng = np.random.default_rng(seed)
        half = (sample.shape[1] + 1) // 2
        index = MultiIndex(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng))
        tried = sample[: 1 << 10]
        aside = rng.normal(size=tried.shape)
        aside -= (aside * tried).sum(1, keepdims=True) * tried
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        turned = threshold * tried + math.sqrt(max(0.0, 1 - threshold**2)) * aside
        rank = index._nearer_cells(tried, index.nearest_cells(turned, 1)[:, 0])
        return MultiIndex(index.left, index.right, int(np.quantile(rank, recall, method="higher")) + 1)


def _units(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack([np.asarray(v, np.float64) for v in embeddings])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fitted(embeddings: pd.Series, width: int) -> np.ndarray:
    """Vectors of length one for choosing a cell, cut or filled up to the width of the codebooks."""
    fitted = np.zeros((len(embeddings), width))
    for row, vector in zip(fitted, embeddings):
        vector = np.asarray(vector, np.float64)
        row[: len(vector)] = (vector / math.sqrt(vector @ vector))[:width]
    return fitted


def _linked(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component of each row and column of a boolean link matrix, as the number of a column (or its width)."""
    none = left.shape[1]
    columns = np.arange(none)
    while True:
        rows = np.where(left, columns, none).min(1, initial=none)
        new = np.minimum(columns, np.where(left, rows[:, None], none).min(0, initial=none))
        if (new == columns).all():
            return rows, columns
        columns = new


def _verify(seekers: pd.DataFrame, filed: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the vectors that visit a cell and those filed in it.

    Gives each vector the number of copies it is linked to, and links that join
    the same vectors together as all pairs would, but no more than one for each
    vector. Vectors filed in the cell seek each other; those that only visit it are
    not sought in turn, so the filed ones count them, too.
    """
    out = {"id": [], "n": [], "other": []}
    if len(seekers) and len(filed):
        a, b = _units(seekers["embedding"]), _units(filed["embedding"])
        ids_a, ids_b = seekers["id"].to_numpy(), filed["id"].to_numpy()
        near = (a @ b.T >= threshold) & (ids_a[:, None] != ids_b)
        n_a = near @ filed["copies"].to_numpy(np.float64)
        n_b = np.where(seekers["visiting"], seekers["copies"], 0).astype(np.float64) @ near
        group_a, group_b = _linked(near)
        hubs = np.append(ids_b, -1)
        for ids, n, group in ((ids_a, n_a, group_a), (ids_b, n_b, group_b)):
            some = near.any(1) if ids is ids_a else near.any(0)
            out["id"].append(ids[some])
            out["n"].append(n[some].astype(np.int64))
            out["other"].append(hubs[group[some]])
    return pd.DataFrame({k: np.concatenate(v) if v else np.array([], np.int64) for k, v in out.items()})


def _blocks(rows: str) -> Column:
    return F.ceil(F.col(rows) / BLOCK).cast("int")


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL
) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links lead to) and ``kept`` (whether that
    is its own). No pair below the threshold is linked; of those above it, about
    ``recall`` or more are found.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    and rows without label link with nothing, nor do vectors of different
    widths. Equal vectors are one entry of the index, so copies add no work.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(finite & some & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    # Two hashes, so that no two vectors of a corpus share a key by chance.
    key = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    rows = embeddings.select("vec_id", "label", "embedding", key.alias("key"), usable.alias("usable"))
    vectors = stored(
        rows.where("usable").groupBy("label", "key").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("embedding").alias("embedding")
        ),
        "distinct-vectors",
    )
    n, labels = vectors.agg(F.count("*"), F.count_distinct("label")).first()
    alone = F.col("vec_id").alias("component_id")
    if n == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))

    size = max(2, math.isqrt(n // (CELL * labels)))
    wanted = max(SAMPLE, SAMPLE_PER_CODE * size)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    sample = (
        vectors.where(draw < int((1 << 30) * min(1.0, 1.2 * wanted / n))).orderBy(draw, "id").limit(wanted)
        .select("embedding").toPandas()["embedding"]
    )
    width = max(map(len, sample))
    index = MultiIndex.fit(_fitted(sample, width), size, threshold, recall)

    @F.pandas_udf("array<int>")
    def cells(batch: pd.Series) -> pd.Series:
        return pd.Series(list(index.nearest_cells(_fitted(batch, width), index.visits).astype(np.int32)), batch.index)

    home = F.get("cells", F.lit(0))
    indexed = stored(
        vectors.withColumn("cells", cells("embedding"))
        .select("*", F.size("embedding").alias("width"), home.alias("home"))
        .withColumn("cells", F.filter("cells", lambda cell: cell >= F.col("home"))),
        "indexed-vectors",
    )
    # Cells that many vectors share are compared block by block, in as many tasks.
    group = ["label", "width", "cell"]
    visits = indexed.select("label", "width", F.explode("cells").alias("cell"), F.col("home"))
    load = visits.groupBy(*group).agg(
        F.count("*").alias("seekers"), F.count_if(F.col("home") == F.col("cell")).alias("filed")
    ).where("filed > 0")
    part = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["id", "copies", "embedding"]
    filed = (
        indexed.withColumn("cell", F.col("home")).join(load, group)
        .select(*group, *columns, part(_blocks("filed")).alias("row"), every(_blocks("seekers")).alias("column"))
    )
    visiting = (F.col("home") != F.col("cell")).alias("visiting")
    seekers = (
        indexed.select("label", "width", *columns, "home", F.explode("cells").alias("cell")).join(load, group)
        .select(*group, *columns, visiting, every(_blocks("filed")).alias("row"), part(_blocks("seekers")).alias("column"))
    )
    by = [*group, "row", "column"]
    seekers = seekers.toDF(*seekers.columns)  # columns of its own, as both sides come from one table
    found = stored(
        seekers.groupBy(*by).cogroup(filed.groupBy(*by))
        .applyInPandas(partial(_verify, threshold=threshold), "id long, n long, other long"),
        "vector-links",
    )
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    resolved = vectors.join(linked, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("label").alias("_label"),
        F.col("key").alias("_key"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    same = F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("key") == F.col("_key"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(resolved, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
