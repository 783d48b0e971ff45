"""Nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own, to ``CENTROIDS`` centroids. A pair of
centroids names a cell, so a few hundred centroids cut the space into many thousand cells.
A query visits cells by ascending summed distance to their two centroids, found with a
heap, until they hold the wanted share of all vectors, and ranks those vectors by
exact distance.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillspark.llm.text import stage

CENTROIDS = 32
FIT_ROWS = 10_000
COVERAGE = 0.6
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024


def _centroids(points: np.ndarray, count: int, turns: int = 15) -> np.ndarray:
    """Plain k-means from evenly spread starting points; no more centroids than distinct points."""
    distinct = np.unique(points, axis=0)
    centers = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(turns):
        near = _nearest(points, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, near, points)
        n = np.bincount(near, minlength=len(centers))[:, None]
        centers = np.where(n > 0, sums / np.maximum(n, 1), centers)
    return centers


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers ** 2).sum(1) - 2 * points @ centers.T).argmin(1)


def visited_cells(left: np.ndarray, right: np.ndarray, held: np.ndarray, wanted: float) -> np.ndarray:
    """Mask of the cells a query visits, nearest first, until they hold ``wanted`` vectors.

    ``left`` and ``right`` are its squared distances to the centroids of each half, ``held`` the vectors per cell.
    """
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    mask, heap, total = np.zeros(held.shape, bool), [(left[a[0]] + right[b[0]], 0, 0)], 0
    while heap and total < wanted:
        _, i, j = heapq.heappop(heap)
        mask[a[i], b[j]] = True
        total += held[a[i], b[j]]
        if i + 1 < len(a):
            heapq.heappush(heap, (left[a[i + 1]] + right[b[j]], i + 1, j))
        if i == 0 and j + 1 < len(b):
            heapq.heappush(heap, (left[a[0]] + right[b[j + 1]], 0, j + 1))
    return mask


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, coverage: float = COVERAGE) -> DataFrame:
    """The ``k`` nearest vectors of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on them. The score is the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``. A query is no neighbour of its own. Vectors that
    are NULL, all zero, of another length than most, or hold NULL or non-finite values take no part, nor do rows without
    an id. Of equal vectors, only the ``k`` + 1 with the smallest ids can be results, so the others are set aside.
    """
    spark = vectors.sparkSession
    good = ("vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> "
            "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    usable = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False))).where(good).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "_query").withColumn(
        "_same", F.xxhash64("embedding"))
    schema = "query_id long, rank int, vec_id long, score double"
    lengths = usable.groupBy(F.size("embedding").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    width = common["width"]
    usable = usable.where(F.size("embedding") == width)
    # The hashes alone decide first, so that tasks send no vectors that are not used.
    last = usable.select(F.xxhash64("vec_id").alias("_h")).orderBy("_h").limit(FIT_ROWS).agg(F.max("_h")).first()[0]
    fit = usable.where(F.xxhash64("vec_id") <= F.lit(last)).select("embedding").limit(FIT_ROWS).toPandas()["embedding"]
    points = np.stack(fit)
    half = width // 2
    centers = [_centroids(points[:, :half], CENTROIDS), _centroids(points[:, half:], CENTROIDS)]

    @F.pandas_udf("int")
    def cell(embedding: pd.Series) -> pd.Series:
        x = np.stack(embedding)
        return pd.Series((_nearest(x[:, :half], centers[0]) * len(centers[1]) + _nearest(x[:, half:], centers[1])).astype(np.int32))

    # Equal vectors share a hash. The smallest ids are found within salted parts first, then over all.
    salted = Window.partitionBy("_same", "embedding", "_salt").orderBy("vec_id")
    equal = Window.partitionBy("_same", "embedding").orderBy("vec_id")
    listed = (usable.withColumn("_salt", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
              .withColumn("_n", F.row_number().over(salted)).where(F.col("_n") <= k + 1)
              .withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1))
    indexed = stage(listed.select("vec_id", "embedding", cell("embedding").alias("cell")), "vector-index")
    cells = indexed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).toPandas()  # CENTROIDS squared rows at most
    held = np.zeros((len(centers[0]), len(centers[1])), np.int64)
    held.flat[cells["cell"].to_numpy(np.int64)] = cells["n"]
    queries = usable.where("_query").select("vec_id", "embedding")
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    # Vectors with the same left centroid lie in the same lists, which are split into blocks of bounded size.
    parts = np.maximum(1, -(-held.sum(1) // VECTOR_BLOCK))

    def route(batches):
        for pdf in batches:
            x = np.stack(pdf["embedding"])
            left = ((x[:, None, :half] - centers[0][None]) ** 2).sum(2)
            right = ((x[:, None, half:] - centers[1][None]) ** 2).sum(2)
            for key, vector, a, b in zip(pdf["vec_id"], pdf["embedding"], left, right):
                mask = visited_cells(a, b, held, max(coverage * held.sum(), 10 * k))
                rows = [(key % query_blocks, i, p, key, vector, np.flatnonzero(mask[i]).tolist())
                        for i in np.flatnonzero(mask.any(1)) for p in range(parts[i])]
                yield pd.DataFrame(rows, columns=["_block", "_list", "_part", "vec_id", "embedding", "visits"])

    key = "_block long, _list int, _part int, vec_id long, embedding array<double>, visits array<int>"
    routed = queries.mapInPandas(route, key)
    split = F.element_at(F.array(*[F.lit(int(p)) for p in parts]), F.col("_list") + 1)
    lists = (indexed.withColumn("_list", F.expr(f"cell div {len(centers[1])}").cast("int"))
             .withColumn("_part", F.pmod(F.xxhash64("vec_id"), split).cast("int"))
             .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))))
    lists = lists.select("_block", "_list", "_part", "vec_id", "embedding", (F.col("cell") % len(centers[1])).alias("cell"))

    def rank(asked: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(listed):
            listed = listed.sort_values("cell")
            x, ids, places = np.stack(listed["embedding"]), listed["vec_id"].to_numpy(), listed["cell"].to_numpy()
            norms = (x ** 2).sum(1)
            for key, vector, visits in zip(asked["vec_id"], asked["embedding"], asked["visits"]):
                rows = np.flatnonzero(np.isin(places, visits) & (ids != key))
                rough = norms[rows] - 2 * x[rows] @ vector
                if len(rows) > k:  # keep what can be among the nearest, with room for rounding
                    limit = np.partition(rough, k - 1)[k - 1]
                    rows = rows[rough <= limit + 1e-9 * (1 + abs(limit) + norms[rows] + vector @ vector)]
                exact = np.sqrt(((x[rows] - vector) ** 2).sum(1))
                best = np.lexsort((ids[rows], exact))[:k]
                out.append(pd.DataFrame({"query_id": key, "vec_id": ids[rows][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["_block", "_list", "_part"]
    found = routed.groupBy(*keys).cogroup(lists.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
