"""Nearest neighbours by an adaptive dimension scan.

Vectors are turned by a random rotation and filed under their nearest cluster centre.
A query scans the lists of the centres nearest to it. Within a list it adds up squared
distances one block of columns after another; after each block, a hypothesis test
gives up the candidates whose distance so far already makes them unlikely to come
among the nearest. How many lists a query scans is set on a sample, by brute force.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweek.llm.storage import staged
from wattweek.llm.vectors import matrix, sample, usable

COLUMN_BLOCK = 16
#: Width of the hypothesis test; at 2.1, less than one true neighbour in a hundred is given up.
CONFIDENCE = 2.1
VECTORS_PER_LIST = 4096
MOST_LISTS = 4096
#: Share of a sample's true neighbours that the scanned lists must hold, and the queries to set it with.
SAMPLE_RECALL = 0.98
SAMPLE_QUERIES = 256
#: Rows of a list, and queries, that meet in one task.
CHUNK_ROWS, CHUNK_QUERIES = 8192, 2048
#: Vectors whose distances to all centres are held at once.
FILED_AT_ONCE = 512


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector, from distances of a few vectors at a time."""
    parts = [vectors[s : s + FILED_AT_ONCE] for s in range(0, len(vectors), FILED_AT_ONCE)]
    return np.concatenate([_squares(part, centres).argmin(1) for part in parts])


def fit_lists(vectors: np.ndarray, lists: int, k: int, seed: int = 5) -> tuple[np.ndarray, int]:
    """Cluster centres of a sample, and how many lists a query should scan."""
    random = np.random.default_rng(seed)
    centres = vectors[random.choice(len(vectors), min(lists, len(vectors)), replace=False)]
    for _ in range(8):
        nearest = _nearest(vectors, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    filed = _nearest(vectors, centres)
    queries = vectors[random.choice(len(vectors), min(SAMPLE_QUERIES, len(vectors)), replace=False)]
    true = np.argsort(_squares(queries, vectors), axis=1)[:, 1 : k + 1]
    places = np.argsort(np.argsort(_squares(queries, centres), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(places, filed[true], axis=1).ravel())
    scanned = needed[min(len(needed) - 1, int(SAMPLE_RECALL * len(needed)))] + 1 if len(needed) else len(centres)
    return centres, int(scanned)


def _file(batches: Iterator[pd.DataFrame], rotation, centres, scanned: int, sizes=None, enough: int = 0) -> Iterator[pd.DataFrame]:
    """Adds the list of each row, or the lists that each query scans, nearest first.

    With the ``sizes`` of the lists, a query goes on to further ones until they hold ``enough`` rows.
    """
    for whole in batches:
        for start in range(0, len(whole), FILED_AT_ONCE):
            batch = whole.iloc[start : start + FILED_AT_ONCE]
            distances = _squares(matrix(batch["embedding"]) @ rotation, centres)
            lists = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
            needed = np.zeros(len(lists), int) if sizes is None else (np.cumsum(sizes[lists], axis=1) < enough).sum(1) + 1
            yield batch.assign(lists=[order[:n] for order, n in zip(lists, np.maximum(needed, scanned))])


def _scan(rows: pd.DataFrame, queries: pd.DataFrame, rotation: np.ndarray, k: int) -> pd.DataFrame:
    """The nearest rows of one part of a list for each query that scans it."""
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    rows = rows.sort_values("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"])
    turned = vectors @ rotation
    blocks = [np.ascontiguousarray(turned[:, s : s + COLUMN_BLOCK]) for s in range(0, turned.shape[1], COLUMN_BLOCK)]
    own = matrix(queries["embedding"])
    found = []
    for query_id, query, moved in zip(queries["vec_id"], own, own @ rotation, strict=True):
        others = np.flatnonzero(ids != query_id)
        # Exact distances to a first few rows give the tests a bound to start from.
        near = ((vectors[others[: 8 * k]] - query) ** 2).sum(1)
        certain = np.isin(np.arange(len(others)), np.argsort(near)[:k])  # the tests may err, but never on these
        bound = near[certain[: len(near)]].max() if len(near) >= k else np.inf
        # The rotation rounds a query and its copies differently, by far less than this.
        rounding = np.finfo(float).eps * (query @ query)
        partial_sum, width = np.zeros(len(others)), 0
        for block in blocks:
            partial_sum += ((block[others] - moved[width : width + block.shape[1]]) ** 2).sum(1)
            width += block.shape[1]
            if width < turned.shape[1]:
                limit = bound * width / turned.shape[1] * (1 + CONFIDENCE / np.sqrt(width)) ** 2 + rounding
                stays = (partial_sum <= limit) | certain
                others, partial_sum, certain = others[stays], partial_sum[stays], certain[stays]
        score = np.sqrt(((vectors[others] - query) ** 2).sum(1))
        best = np.lexsort((ids[others], score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[others[best]], "score": score[best]}))
    return pd.concat(found, ignore_index=True)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query.

    Both tables have (vec_id, embedding) with vectors of one length. ``score`` is the
    Euclidean distance in double precision; of equal distances the smaller vec_id comes
    first. A query never finds rows with its own id. Rows and queries that have a null id
    or a vector that is null, zero or holds null or non-finite components take no part.
    Repeated rows are found once each; a repeated query counts once. With fewer than
    ``k`` other rows, all that are found are returned. Other columns are ignored.
    """
    rows = vectors.where(usable() & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    asked = queries.where(usable() & F.col("vec_id").isNotNull()).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    total = rows.count()
    fitted = sample(rows, "vec_id", total) if total else np.eye(1)
    random = np.random.default_rng(3).normal(size=(fitted.shape[1],) * 2)
    rotation = np.linalg.qr(random)[0]
    centres, scanned = fit_lists(fitted @ rotation, min(MOST_LISTS, total // VECTORS_PER_LIST + 1), k)

    schema = "vec_id long, embedding array<double>, lists array<int>"
    file = partial(_file, rotation=rotation, centres=centres)
    filed = staged(rows.mapInPandas(partial(file, scanned=1), schema).select("vec_id", "embedding", F.col("lists")[0].alias("list")))
    sizes = np.zeros(len(centres), np.int64)
    for row in filed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    probe = partial(file, scanned=scanned, sizes=sizes, enough=k + 1)  # the query itself may be one of them
    probes = staged(asked.mapInPandas(probe, schema).select("vec_id", "embedding", F.explode("lists").alias("list")))

    # Long lists and crowds of queries are cut up; every part of a list meets every part of its queries.
    parts = filed.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("row_parts"))
    crowds = probes.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_QUERIES).cast("int").alias("query_parts"))
    cut = parts.join(crowds, "list")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    chunk = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    row_side = filed.join(cut, "list").withColumn("i", chunk("row_parts")).withColumn("j", every("query_parts"))
    query_side = probes.join(cut, "list").withColumn("i", every("row_parts")).withColumn("j", chunk("query_parts"))
    columns = ["list", "i", "j", "vec_id", "embedding"]
    found = (
        row_side.select(*columns)
        .groupBy("list", "i", "j")
        .cogroup(query_side.select(*columns).groupBy("list", "i", "j"))
        .applyInPandas(lambda a, b: _scan(a, b, rotation, k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
