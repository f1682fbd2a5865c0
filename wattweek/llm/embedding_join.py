"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are turned to their principal axes and sorted by the cells of a grid as
wide as the largest distance of a link. Stretches of that order whose bounds are
further apart than that distance cannot hold a link and never meet. The others meet
in pairs, each pair in one task, which halves them again and again by the same test
before it compares vectors. Tasks read the stretches that they compare from shared
storage, so no vector is written once for every stretch that it meets. They return
counts and the links that connect something, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweek.llm.components import connected_components
from wattweek.llm.storage import staged
from wattweek.llm.vectors import matrix, sample, usable

#: Vectors in a stretch of the order, and in the smallest part that is still halved.
STRETCH = 2048
LEAF = 256
#: Principal axes that the sort goes by.
SORT_AXES = 8
#: Products in single precision are off by less than this.
ROUNDING = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(batches: Iterator[pd.DataFrame], axes: np.ndarray, width: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            turned = _unit(matrix(batch["embedding"])) @ axes[:, :SORT_AXES]
            yield batch.assign(cells=np.floor(turned / width).astype(np.int32).tolist())


def _stretches(batches: Iterator[pd.DataFrame], axes: np.ndarray, kind: str) -> Iterator[pd.DataFrame]:
    """Packs a sorted partition into stretches with their bounds along every axis."""
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True)
        while len(held) >= STRETCH:
            yield _packed(held.iloc[:STRETCH], axes, kind)
            held = held.iloc[STRETCH:]
    if len(held):
        yield _packed(held, axes, kind)


def _packed(rows: pd.DataFrame, axes: np.ndarray, kind: str) -> pd.DataFrame:
    vectors = matrix(rows["embedding"])
    turned = _unit(vectors) @ axes
    return pd.DataFrame(
        {
            "stretch": [int(rows["node"].iloc[0])],
            "nodes": [rows["node"].tolist()],
            "copies": [rows["copies"].tolist()],
            "least_ids": [[None if pd.isna(i) else int(i) for i in rows["least_id"]]],
            "contents": [rows["content"].tolist()],
            "vectors": [vectors.astype(kind).tobytes()],
            "low": [turned.min(0).tolist()],
            "high": [turned.max(0).tolist()],
        }
    )


def _near(a: np.ndarray, b: np.ndarray, width: float) -> bool:
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return gap @ gap <= width * width


def _join(a: np.ndarray, b: np.ndarray, i: int, j: int, width: float) -> Iterator[tuple[int, int, int, int]]:
    """Parts of two sorted sequences that may hold a link, as (start, end, start, end)."""
    if not _near(a, b, width):
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        yield i, i + len(a), j, j + len(b)
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from _join(a[:half], b, i, j, width)
        yield from _join(a[half:], b, i + half, j, width)
    else:
        half = len(b) // 2
        yield from _join(a, b[:half], i, j, width)
        yield from _join(a, b[half:], i, j + half, width)


def _unite(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Joins the trees of positions ``x`` and ``y``, pair by pair, under the smaller root."""
    while len(x):
        x, y = _roots(parent, x), _roots(parent, y)
        apart = x != y
        x, y = x[apart], y[apart]
        parent[np.maximum(x, y)] = np.minimum(x, y)  # of several links to one root, the next pass joins the others


def _roots(parent: np.ndarray, x: np.ndarray) -> np.ndarray:
    root = parent[x]
    while (parent[root] != root).any():
        root = parent[root]
    parent[x] = root
    return root


def _link(batches: Iterator[pd.DataFrame], axes: np.ndarray, kind: str, least: float, width: float) -> Iterator[pd.DataFrame]:
    """For each pair of stretches: (node, other, n), links counted per node, and links that connect."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            same = row.stretch == row.other_stretch
            nodes = [np.asarray(x, np.int64) for x in (row.nodes, row.other_nodes)]
            copies = [np.asarray(x, np.int64) for x in (row.copies, row.other_copies)]
            packed = zip((row.vectors, row.other_vectors), nodes)
            a, b = (_unit(np.frombuffer(x, kind).astype(np.float64).reshape(len(n), -1)) @ axes for x, n in packed)
            fast_a, fast_b = a.astype(np.float32), b.astype(np.float32)
            counts = [np.zeros(len(n), np.int64) for n in nodes]
            parent = np.arange(len(a) + len(b))
            for a0, a1, b0, b1 in _join(a, b, 0, 0, width):
                if same and a0 > b0:
                    continue  # the mirror image of a part that is compared anyway
                x, y = np.divmod(np.flatnonzero(fast_a[a0:a1] @ fast_b[b0:b1].T >= least - ROUNDING), b1 - b0)
                x, y = x + a0, y + b0
                if same:
                    x, y = x[x < y], y[x < y]
                exact = np.einsum("ij,ij->i", a[x], b[y]) >= least
                x, y = x[exact], y[exact]
                np.add.at(counts[0], x, copies[1][y])
                np.add.at(counts[1], y, copies[0][x])
                _unite(parent, x, y if same else y + len(a))
            names = np.concatenate(nodes)
            root = _roots(parent, np.arange(len(parent)))
            tied = np.flatnonzero(root != np.arange(len(parent)))
            total = np.concatenate(counts)
            yield pd.DataFrame(
                {
                    "node": np.concatenate([names[total > 0], names[tied]]),
                    "other": pd.array([None] * int((total > 0).sum()) + names[root[tied]].tolist(), "Int64"),
                    "n": np.concatenate([total[total > 0], np.zeros(len(tied), np.int64)]),
                }
            )


def _meeting(stretches: DataFrame, width: float) -> DataFrame:
    """Pairs of stretches that may hold a link.

    Without a key to join on, Spark reads every pair of partitions where they lie and shuffles none.
    """
    packed = stretches.select("stretch", "nodes", "copies", "vectors", "low", "high")
    other = packed.select(*[F.col(c).alias(f"other_{c}") for c in packed.columns])
    gap = F.zip_with(
        F.zip_with("low", "other_high", lambda x, y: x - y),
        F.zip_with("other_low", "high", lambda x, y: x - y),
        lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), 2),
    )
    near = F.aggregate(gap, F.lit(0.0), lambda s, x: s + x) <= width * width
    pairs = packed.join(other, (F.col("stretch") <= F.col("other_stretch")) & near)
    return pairs.drop("low", "high", "other_low", "other_high")


def link_embeddings(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Rows are linked if the cosine of their vectors, in double precision, is at least
    ``least``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id that links reach, itself included, and ``kept`` marks it. Vectors
    that are null, zero or hold null or non-finite components are linked with nothing.
    All usable vectors have the same length. Repeated rows count as rows of their own;
    a null id never becomes a component id while others exist. Other columns are ignored.
    """
    # Equal vectors are compared once. Their digest stands for them wherever the numbers are not needed.
    content = F.unhex(F.sha2(F.array_join(F.col("embedding").cast("array<string>"), " "), 256))
    rows = vectors.select("vec_id", "embedding", F.when(usable(), content).alias("content"))
    width = float(np.sqrt(2 - 2 * least)) + 1e-9
    valid = rows.where("content is not null")
    total = valid.count()
    fitted = sample(valid, "vec_id", total)
    axes = np.linalg.eigh(np.cov(fitted.T).reshape(fitted.shape[1], -1) if len(fitted) > 1 else np.eye(fitted.shape[1]))[1]
    axes = axes[:, ::-1].copy()
    array = rows.schema["embedding"].dataType.simpleString()
    kind = "float32" if array == "array<float>" else "float64"

    distinct = valid.groupBy("content").agg(
        F.count("*").alias("copies"), F.min("vec_id").cast("long").alias("least_id"), F.first("embedding").alias("embedding")
    )
    celled = distinct.mapInPandas(
        partial(_cells, axes=axes, width=width), f"content binary, copies long, least_id long, embedding {array}, cells array<int>"
    )
    ordered = celled.repartitionByRange(max(1, total // (8 * STRETCH)), "cells", "content").sortWithinPartitions("cells", "content")
    stretches = staged(
        ordered.drop("cells").withColumn("node", F.monotonically_increasing_id()).mapInPandas(
            partial(_stretches, axes=axes, kind=kind),
            "stretch long, nodes array<long>, copies array<long>, least_ids array<long>, contents array<binary>, "
            "vectors binary, low array<double>, high array<double>",
        )
    )
    link = partial(_link, axes=axes, kind=kind, least=least, width=width)
    found = staged(_meeting(stretches, width).mapInPandas(link, "node long, other long, n long"))

    counts = found.where("other is null").groupBy("node").agg(F.sum("n").alias("n"))
    linked = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    distinct = stretches.select(F.inline(F.arrays_zip("nodes", "copies", "least_ids", "contents"))).toDF(
        "node", "copies", "least_id", "content"
    )
    members = distinct.join(counts, "node", "left").join(linked, "node", "left")
    members = staged(members.select("content", "copies", "n", F.coalesce("root", "node").alias("root"), "least_id"))
    smallest = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    described = members.join(smallest, "root").select(
        "content", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "content").join(described, "content", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
