"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in halves, each with its own codebook; a pair of centroids is a cell of the
product grid. A search visits cells by growing distance (the multi-sequence order) until the
target recall, and every vector met is verified by its cosine. All vectors are indexed and all
search; those of one cell are compared in blocks, and groups of linked vectors are sent on as
one link per vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.components import connected_components
from canopy.session import fresh_dir

#: Vectors that the codebooks are fitted on, about.
TRAINING_VECTORS = 8_000

#: Vectors in a cell on average that the size of the codebooks aims at.
CELL_VECTORS = 64

#: Vectors of a cell, and again of those that search it, that one task compares at a time.
BLOCK_VECTORS = 4_000


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack(rows.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def fit_codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, started from evenly spaced rows."""
    centroids = x[np.linspace(0, len(x) - 1, min(size, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def visit_order(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], cells: int) -> np.ndarray:
    """The ``cells`` nearest cells of each vector, nearest first.

    With both codebooks sorted by distance, the place (i, j) can only be among the first ``n``
    if (i + 1) * (j + 1) <= n, so no others are looked at.
    """
    half = x.shape[1] // 2
    first, second = _distances(x[:, :half], books[0]), _distances(x[:, half:], books[1])
    near_first, near_second = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    places = np.array([(i, j) for i in range(len(books[0])) for j in range(len(books[1])) if (i + 1) * (j + 1) <= cells])
    sums = np.take_along_axis(first, near_first, 1)[:, places[:, 0]] + np.take_along_axis(second, near_second, 1)[:, places[:, 1]]
    chosen = places[sums.argsort(1, kind="stable")[:, :cells]]
    return np.take_along_axis(near_first, chosen[..., 0], 1) * len(books[1]) + np.take_along_axis(near_second, chosen[..., 1], 1)


def cells_for_recall(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """How many cells to visit so that vectors just similar enough are met with the target recall.

    Measured on random partners at exactly the least cosine, the hardest ones to meet.
    """
    rng = np.random.default_rng(5)
    x = x[:1_000]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    partners = cosine * x + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    half = x.shape[1] // 2
    first, second = _distances(x[:, :half], books[0]), _distances(x[:, half:], books[1])
    home = visit_order(partners, books, 1)[:, 0]
    # One vector at a time, so only one distance per cell is in memory, and nothing is sorted.
    rank = [np.count_nonzero(a[:, None] + b < a[h // len(b)] + b[h % len(b)]) for a, b, h in zip(first, second, home)]
    return int(np.quantile(rank, recall)) + 1


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, the least place that links lead to from each place, after the links ``i`` to ``j`` are added."""
    i, j = np.append(i, np.arange(len(root))), np.append(j, root)
    while True:
        before, least = root, np.minimum(root[i], root[j])
        root = before.copy()
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        if (before == root).all():
            return root


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between a block of searching and a block of indexed vectors of one cell."""
    asks, held = rows[rows["asks"]], rows[~rows["asks"]]
    if not len(asks) or not len(held):
        return pd.DataFrame({"node": [], "root": [], "links": []}).astype("int64")
    x, y = _unit(asks["vector"]), _unit(held["vector"])
    names = np.concatenate([asks["node"], held["node"]])
    copies_x, copies_y = asks["copies"].to_numpy(), held["copies"].to_numpy()
    other_way = {home: np.array([home not in c for c in held["visits"]]) for home in asks["home"].unique()}
    root, links, linked = np.arange(len(names)), np.zeros(len(names), np.int64), np.zeros(len(names), bool)
    for at in range(0, len(x), 512):
        near = (x[at:at + 512] @ y.T >= cosine) & (asks["node"].to_numpy()[at:at + 512, None] != held["node"].to_numpy())
        links[at:at + 512][:len(near)] += near @ copies_y
        # A vector whose own search does not come by here learns of the link from this side.
        unseen = np.stack([other_way[h] for h in asks["home"].iloc[at:at + 512]])
        links[len(x):] += copies_x[at:at + 512] @ (near & unseen)
        i, j = np.nonzero(near)
        i, j = i + at, j + len(x)
        linked[i] = linked[j] = True
        root = _merge(root, i, j)
    return pd.DataFrame({"node": names[linked], "root": names[root[linked]], "links": links[linked]})


def link_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.998, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Vectors of equal label linked by a cosine of at least ``cosine``: one row per vector.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id that links lead to, its own included) and ``kept`` (whether it is that one). No label, a
    null or zero vector, and one with null or non-finite components mean no links. Equal vectors
    are one node of the index. Vectors of different length are never linked.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "embedding-dedup")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) \
        & F.exists(vector, lambda v: v != 0)
    usable = F.coalesce(finite & F.col(label_col).isNotNull(), F.lit(False))
    rows = kept(vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"),
                               F.when(usable, F.xxhash64(F.col(label_col).cast("string"), vector)).alias("node")), "rows")
    nodes = kept(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies")), "nodes")

    found = []
    for size, count in nodes.groupBy(F.size("vector")).count().collect():
        found.append(_search(nodes.where(F.size("vector") == size), size, count, cosine, recall))
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = kept(links, "links")

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left").join(totals, "node", "left") \
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return placed.join(smallest, "component", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _search(nodes: DataFrame, size: int, count: int, cosine: float, recall: float) -> DataFrame:
    share = min(1.0, TRAINING_VECTORS / count)
    sample = nodes.where(F.pmod("node", F.lit(1_000_003)) <= share * 1_000_003).select("vector").toPandas()
    x = _unit(sample["vector"]) if len(sample) else np.eye(1, size)
    half = size // 2
    labels = nodes.select("label").distinct().count()
    book = int(np.clip(round((count / labels / CELL_VECTORS) ** 0.5), 1, 1 << 10))
    books = fit_codebook(x[:, :half], book), fit_codebook(x[:, half:], book)
    cells = cells_for_recall(x, books, cosine, recall)

    def visit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                order = visit_order(_unit(part["vector"]), books, cells) if len(part) else np.zeros((0, cells), int)
                yield part.assign(home=order[:, 0], visits=list(order))

    placed = nodes.mapInPandas(visit, "node long, label string, vector array<double>, copies long, home int, visits array<int>")
    return compared_blocks(placed).groupBy("label", "cell", "block", "asking") \
        .applyInPandas(lambda rows: _compare(rows, cosine), "node long, root long, links long")


def compared_blocks(placed: DataFrame) -> DataFrame:
    """The vectors that are compared with each other, by ``label``, ``cell``, ``block`` and ``asking``.

    Both the vectors that a cell holds and those that search it are cut into blocks, and each block
    of the one meets each of the other, so no group grows with its cell.
    """
    visits = placed.select("label", "home", F.explode("visits").alias("cell"))
    full = visits.groupBy("label", "cell").agg(F.count_if(F.col("cell") == F.col("home")).alias("held"), F.count("*").alias("asked")) \
        .where("held > 0").select("label", "cell", *[(F.floor(F.col(c) / BLOCK_VECTORS) + 1).alias(f"{c}_blocks") for c in ("held", "asked")])
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    held = placed.withColumn("cell", F.col("home")).join(full, ["label", "cell"]) \
        .select("label", "cell", F.pmod("node", "held_blocks").alias("block"), every("asked_blocks").alias("asking"),
                "node", "copies", "home", "vector", "visits", F.lit(False).alias("asks"))
    asks = placed.withColumn("cell", F.explode("visits")).join(full, ["label", "cell"]) \
        .withColumn("block", every("held_blocks")) \
        .select("label", "cell", "block", F.pmod("node", "asked_blocks").alias("asking"),
                "node", "copies", "home", "vector", F.lit(None).cast("array<int>").alias("visits"), F.lit(True).alias("asks"))
    return held.union(asks)
