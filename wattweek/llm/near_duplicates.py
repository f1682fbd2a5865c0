"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

Documents with equal shingle sets become one node. Bands of the nodes' SuperMinHash
signatures put likely pairs in common buckets, and pairs there whose signatures agree
well enough connect candidate groups. Within a group, pairs that no link connects yet
are compared on their full sets. Only links that connect something leave a task, so
a group of thousands of copies never becomes millions of pairs; groups and buckets
above a size are cut into chunks, and every two chunks meet in a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweek.llm.bloom import possibly_listed
from wattweek.llm.components import Forest, connected_components
from wattweek.llm.minhash import SIZE, shingles, superminhash
from wattweek.llm.storage import staged

#: With 25 bands of 5 places, a pair of similarity 0.85 shares no bucket once in two million times.
BANDS, PLACES = 25, 5
#: Signatures may agree less than the sets by this much, four standard deviations at 0.85.
MARGIN = 0.12
CHUNK_NODES = 2048
CHUNK_BYTES = 8 << 20
#: Rows, or bytes of text, that one task's groups hold together, about.
TASK_NODES = 8192
TASK_BYTES = 16 << 20


def _description(words: int) -> Callable[[str], Column]:
    """A function of a text column: its number of shingles, a digest of their set, and its signature."""

    @F.pandas_udf("n_shingles long, node binary, signature binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, words)
            if len(found):
                bits = superminhash(found).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((len(found), digest, bits.astype("<u2").tobytes()))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "node", "signature"])

    return describe


def _chunk_pairs(df: DataFrame, chunks: str) -> DataFrame:
    """Copies each row to the tasks in which its chunk meets the others; columns i and j name them."""
    own = F.pmod(F.xxhash64("node"), F.col(chunks)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col(chunks).cast("int") - 1))
    return df.withColumn("own", own).withColumn("met", met).select(
        *[c for c in df.columns if c != chunks], F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j")
    )


def _connect_similar(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links that connect a bucket's nodes through signatures that agree at ``least`` of their places."""
    a, b = [], []
    for _, members in rows.groupby(["bucket", "i", "j"], sort=False):
        nodes = members["node"].tolist()
        signatures = np.frombuffer(b"".join(members["signature"]), "<u2").reshape(len(nodes), SIZE)
        waiting = np.arange(len(nodes))
        while len(waiting):
            root, waiting, reached = waiting[0], waiting[1:], [waiting[0]]
            while reached and len(waiting):
                alike = (signatures[waiting] == signatures[reached.pop()]).mean(1) >= least
                reached += waiting[alike].tolist()
                a += [nodes[k] for k in waiting[alike]]
                b += [nodes[root]] * int(alike.sum())
                waiting = waiting[~alike]
    return pd.DataFrame({"a": a, "b": b}, columns=["a", "b"])


def _confirm(rows: pd.DataFrame, words: int, percent: int, least: float) -> pd.DataFrame:
    """Links of a group's nodes whose full sets are similar, as far as they connect anything."""
    a, b = [], []
    for _, members in rows.groupby(["root", "i", "j"], sort=False):
        members = members.sort_values("node")
        nodes = members["node"].tolist()
        sets = [shingles(t, words) for t in members["text"]]
        sizes = np.array([len(s) for s in sets])
        signatures = np.frombuffer(b"".join(members["signature"]), "<u2").reshape(len(nodes), SIZE)
        forest = Forest(len(nodes))
        for certain in (True, False):  # likely links first: they spare most of the others
            tree = np.array([forest.find(k) for k in range(len(nodes))])
            for k in range(len(nodes) - 1):
                rest = np.flatnonzero(tree[k + 1 :] != tree[k]) + k + 1
                near = (100 * np.minimum(sizes[rest], sizes[k]) >= percent * np.maximum(sizes[rest], sizes[k]))
                rest = rest[near]
                agree = (signatures[rest] == signatures[k]).mean(1)
                rest = rest[agree >= (percent / 100 if certain else least)]
                for other in rest.tolist():
                    if forest.find(k) == forest.find(other):
                        continue
                    common = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                    if 100 * common >= percent * (len(sets[k]) + len(sets[other]) - common):
                        forest.union(k, other)
        for node, root in forest.edges():
            a.append(nodes[node])
            b.append(nodes[root])
    return pd.DataFrame({"a": a, "b": b}, columns=["a", "b"])


def candidate_groups(nodes: DataFrame, least: float) -> DataFrame:
    """(node, root) of nodes (node, signature) that a chain of similar signatures connects."""
    width = 2 * PLACES
    keys = [F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)]
    banded = nodes.select("node", F.explode(F.array(*keys)).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(shared.select("bucket", F.ceil(F.col("n") / CHUNK_NODES).alias("chunks")))
    likely = possibly_listed(banded, shared, "bucket", shared.count())
    members = staged(_chunk_pairs(likely.join(shared, "bucket"), "chunks").join(nodes, "node"))
    tasks = max(1, members.count() // TASK_NODES)
    links = members.groupBy(F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(tasks)).alias("task")).applyInPandas(
        lambda rows: _connect_similar(rows, least), "a binary, b binary"
    )
    return connected_components(links)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Two documents are linked if their sets of distinct shingles of ``words`` words have
    a Jaccard similarity of at least ``percent`` hundredths. ``component_id`` is the
    smallest doc_id that links reach, itself included, and ``kept`` marks that document.
    A text with fewer words is one shingle; null texts and texts without words are linked
    with nothing. Repeated rows are linked like any equal texts, so all rows with the
    smallest id are kept; a null id never becomes a component id while others exist.
    Other columns are ignored.
    """
    described = documents.select("doc_id", "text", _description(words)("text").alias("found"))
    described = staged(described.select("doc_id", "text", "found.*"))
    least = percent / 100 - MARGIN
    filled = described.where("node is not null")
    nodes = filled.groupBy("node").agg(F.first("signature").alias("signature"), F.min("doc_id").alias("least_id"))
    nodes = staged(nodes)
    groups = staged(candidate_groups(nodes.select("node", "signature"), least))

    likely = possibly_listed(filled.select("node", "text", "signature"), groups, "node", groups.count())
    texts = likely.join(groups, "node").groupBy("root", "node").agg(
        F.first("text").alias("text"), F.first("signature").alias("signature")
    )
    texts = staged(texts)
    sizes = texts.groupBy("root").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    chunks = F.greatest(F.ceil(F.col("n") / CHUNK_NODES), F.ceil(F.col("bytes") / CHUNK_BYTES))
    total = sizes.agg(F.sum(F.col("bytes") * chunks)).first()[0] or 0
    spread = _chunk_pairs(texts.join(sizes.select("root", chunks.alias("chunks")), "root"), "chunks")
    links = spread.groupBy(F.pmod(F.xxhash64("root", "i", "j"), F.lit(total // TASK_BYTES + 1)).alias("task")).applyInPandas(
        lambda rows: _confirm(rows, words, percent, least), "a binary, b binary"
    )
    linked = staged(connected_components(links))
    members = nodes.join(linked, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least_id")
    smallest = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = members.join(smallest, "root").select("node", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return described.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
