"""The prefixes that conversations share, as a trie of turns.

A turn's role and text become an id of fixed width, and a conversation the sequence of
its turns' ids. Equal conversations are merged. The others are sorted and split into
ranges; each task builds an adaptive radix tree of its range and returns the nodes at
whole turns. Only prefixes of a range's first and last conversation can also occur in
other ranges, so however many conversations share a beginning, few nodes have to be
merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweek.llm.radix_tree import Node, insert
from wattweek.llm.skew import join_counted
from wattweek.llm.storage import staged

#: Bytes of a turn's id, its MD5 digest.
WIDTH = 16
TURNS_PER_TASK = 1 << 16
NO_ENDS = hashlib.sha256().hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Nodes that other tasks may hold too have an ``own`` digest of their prefix, and the number of characters of their turn.
PART = f"{NODE}, own binary, above binary, chars long"
COLUMNS = [c.split()[0] for c in NODE.split(", ")]


def _ended_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For rows sorted by path and conversation: each path's conversations, hashed as they pass."""
    last, digest, n, least = None, None, 0, 0
    for batch in batches:
        rows = []
        for path, conv_id in zip(batch["path"], batch["conv_id"]):
            if path == last:
                digest.update(b",%d" % conv_id)
                n += 1
                continue
            if last is not None:
                rows.append((last, n, least, digest.hexdigest()))
            last, digest, n, least = path, hashlib.sha256(b"%d" % conv_id), 1, conv_id
        yield pd.DataFrame(rows, columns=["path", "n", "conv_id", "ends_sha256"])
    if last is not None:
        yield pd.DataFrame([(last, n, least, digest.hexdigest())], columns=["path", "n", "conv_id", "ends_sha256"])


def distinct_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(key, chars, n, conv_id, ends_sha256) of every distinct sequence of turns.

    ``key`` joins the turns' ids and ``chars`` lists their lengths; ``n`` counts the
    conversations, ``conv_id`` is the smallest and ``ends_sha256`` the digest of all.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), turn_id.alias("id"), F.length(text).alias("chars"))
    held = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    every = conversations.select("conv_id").where("conv_id is not null").distinct().join(held, "conv_id", "full")
    none = F.array().cast("array<struct<turn:long,role:string,id:string,chars:int>>")
    listed = every.select("conv_id", F.coalesce("turns", none).alias("turns"))
    key = F.unhex(F.array_join("turns.id", ""))
    keyed = staged(listed.select("conv_id", key.alias("key"), F.unhex(F.md5(key)).alias("path"), F.col("turns.chars").alias("chars")))
    ordered = keyed.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    ends = ordered.mapInPandas(_ended_conversations, "path binary, n long, conv_id long, ends_sha256 string")
    paths = keyed.groupBy("path").agg(F.first("key").alias("key"), F.first("chars").alias("chars"))
    return paths.join(ends, "path").drop("path")


def _turn_nodes(paths: pd.DataFrame) -> pd.DataFrame:
    """Nodes at whole turns of the radix tree of sorted distinct paths, parents before children."""
    keys, lengths = paths["key"].tolist(), paths["chars"].tolist()
    convs, counts, ends = paths["conv_id"].tolist(), paths["n"].tolist(), paths["ends_sha256"].tolist()
    root = Node(b"")
    for i, key in enumerate(keys):
        insert(root, key, i)
    above, depth, sample, ending = [-1], [0], [0], [None]
    stack = [(root, 0, 0)]
    while stack:
        node, start, at = stack.pop()
        some = node
        while some.value is None:  # any conversation below has this node's turns
            some = next(some.below())
        end = start + len(node.path) + (node is not root)
        for turn in range(start // WIDTH + 1, end // WIDTH + 1):
            above.append(at)
            depth.append(turn)
            sample.append(some.value)
            ending.append(None)
            at = len(above) - 1
        if node.value is not None:
            ending[at] = node.value
        stack += [(child, end, at) for child in node.below()]

    size = len(above)
    shared = [False] * size
    for last in (0, len(keys) - 1):
        at = ending.index(last)
        while at >= 0 and not shared[at]:
            shared[at], at = True, above[at]
    chars = [lengths[s][d - 1] if d else 0 for s, d in zip(sample, depth)]
    n = [counts[e] if e is not None else 0 for e in ending]
    least = [convs[e] if e is not None else None for e in ending]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for i in range(size - 1, -1, -1):
        if not shared[i]:
            leaves[i] = leaves[i] or 1
            saved[i] += (n[i] - 1) * chars[i]
        up = above[i]
        if up >= 0:
            n[up] += n[i]
            least[up] = least[i] if least[up] is None else min(least[i], least[up])
            if not shared[i]:
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]

    def prefix(i: int) -> bytes | None:
        return hashlib.md5(keys[sample[i]][: WIDTH * depth[i]]).digest() if i >= 0 and shared[i] else None

    return pd.DataFrame(
        {
            "conv_id": least,
            "depth": depth,
            "parent_conv_id": pd.array([least[up] if up >= 0 and not shared[up] else None for up in above], "Int64"),
            "n_convs": n,
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved,
            "ends_sha256": [NO_ENDS if e is None else ends[e] for e in ending],
            "own": [prefix(i) for i in range(size)],
            "above": [prefix(up) for up in above],
            "chars": chars,
        }
    )


def _range_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    paths = [b for b in batches if len(b)]
    if paths:
        yield _turn_nodes(pd.concat(paths, ignore_index=True).sort_values("key", ignore_index=True))


def _merged(parts: pd.DataFrame) -> pd.DataFrame:
    """Nodes that several tasks hold, from their parts; ``chars`` becomes the number of children that one task holds."""
    parts["ends"] = parts["ends_sha256"].where(parts["ends_sha256"] != NO_ENDS)
    nodes = parts.groupby("own", as_index=False).agg(
        {"conv_id": "min", "n_convs": "sum", "n_children": "sum", "n_leaves": "sum", "saved_tokens": "sum"}
        | {"ends": "first", "depth": "first", "chars": "first", "above": "first"}
    )
    nodes = nodes.sort_values("depth", ignore_index=True)
    place = {own: i for i, own in enumerate(nodes["own"])}
    above = [place.get(a, -1) for a in nodes["above"]]
    children, leaves, saved = (nodes[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    own_saved = ((nodes["n_convs"] - 1) * nodes["chars"]).tolist()
    for i in range(len(nodes) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        saved[i] += own_saved[i]
        if above[i] >= 0:
            children[above[i]] += 1
            leaves[above[i]] += leaves[i]
            saved[above[i]] += saved[i]
    parents = pd.array([nodes["conv_id"][a] if a >= 0 else None for a in above], "Int64")
    held = nodes["n_children"]
    nodes = nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=parents, chars=held)
    return nodes.assign(ends_sha256=nodes["ends"].fillna(NO_ENDS))[[*COLUMNS, "own", "above", "chars"]]


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    Takes turns (conv_id, turn, role, text) and conversations (conv_id); one without
    turns is a member of the root only. Turns stand in the order of ``turn``, null first,
    then of role. Null roles and texts count as empty; turns without a conv_id are left
    out, repeated rows are turns of their own and extra columns are ignored. Without any
    conversation there is no row.

    A node has its smallest conversation ``conv_id``, its ``depth`` in turns, its parent's
    smallest conversation, the numbers of its conversations, children and leaves below,
    ``saved_tokens`` (characters that storing each turn of its subtree once saves) and
    ``ends_sha256``, a digest of the ascending ids of the conversations that end there.

    One row holds 16 bytes for each turn of a conversation. The ids that end at one node
    pass through one task, since their digest is sequential, but are never held there.
    """
    paths = staged(distinct_conversations(turns, conversations))
    turns_held = paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = paths.repartitionByRange(turns_held // TURNS_PER_TASK + 1, "key")
    nodes = staged(ranges.mapInPandas(_range_nodes, PART))
    # At most two nodes of each depth come from a task.
    merged = staged(nodes.where("own is not null").groupBy().applyInPandas(_merged, PART))
    inner = nodes.where("own is null")
    top = inner.where("above is not null").drop("parent_conv_id")
    parents = merged.select(F.col("own").alias("above"), F.col("conv_id").alias("parent_conv_id"), F.col("chars").alias("n_rows"))
    attached = join_counted(top, parents, "above", "n_rows").select(COLUMNS)
    return inner.where("above is null").select(COLUMNS).unionByName(attached).unionByName(merged.select(COLUMNS))
