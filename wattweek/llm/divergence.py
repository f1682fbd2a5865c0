"""How far the sources of a corpus diverge in their use of terms, language by language.

Smoothed term frequencies of two sources differ in every term that either of them has,
but most terms occur in few sources. So the sum over all terms starts from sources
that have none of them, is corrected for each source's own terms, and then for terms
that two sources share. For the last step, every term becomes a row of its sources and
frequencies in source order, and the rows form a frequent-pattern tree, in which rows
with a common beginning share nodes. A node and each of its ancestors are one pair of
frequencies, corrected once for all terms that pass through the node. All sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweek.llm.storage import staged

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Smoothing adds this to every count; frequencies are in parts of ``SCALE``.
ADDED = 2
SCALE = 1_000_000_000
#: Rows of one frequent-pattern tree, about.
ROWS_PER_TREE = 1 << 17
#: Text that a task splits and counts at once; this takes many times the text's own memory.
PART_BYTES = 1 << 22

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _counts(texts: list[bytes], groups: list[tuple[str, str]]) -> pa.RecordBatch:
    """(lang, source, term, n, docs) of documents: occurrences, and documents that hold the term."""
    words = pc.split_pattern(pa.array(texts, pa.binary()), pattern=b" ")
    coded = words.flatten().dictionary_encode()
    known = len(coded.dictionary)
    document = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    in_document, n = np.unique(document * known + coded.indices.to_numpy(), return_counts=True)
    names = sorted(set(groups))
    number = {name: i for i, name in enumerate(names)}
    group = np.array([number[g] for g in groups])
    found, at, docs = np.unique(group[in_document // known] * known + in_document % known, return_inverse=True, return_counts=True)
    lang, source = (pa.array(column, pa.string()).take(pa.array(found // known)) for column in zip(*names))
    terms = coded.dictionary.take(pa.array(found % known)).cast(pa.string())
    columns = [lang, source, terms, pa.array(np.bincount(at, n).astype(np.int64)), pa.array(docs)]
    rows = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
    return rows.filter(pc.not_equal(terms, ""))


def _long_text_counts(text: bytes, group: tuple[str, str]) -> pa.RecordBatch:
    """The same for one document that is too long to split at once."""
    found, start = Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = end if end >= 0 else len(text)
        found.update(text[start:end].split())
        start = end
    n = len(found)
    columns = [pa.repeat(group[0], n), pa.repeat(group[1], n), pa.array(found.keys(), pa.binary()).cast(pa.string())]
    columns += [pa.array(found.values(), pa.int64()), pa.repeat(pa.scalar(1, pa.int64()), n)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all documents, in parts that hold about ``PART_BYTES`` of text."""
    texts, groups, held = [], [], 0
    for batch in batches:
        for *group, text in zip(*(batch[name] for name in ("lang", "source", "text"))):
            content = text.as_py().encode("utf-8", "replace").translate(LETTERS)
            group = tuple(name.as_py() for name in group)
            if len(content) > PART_BYTES:
                yield _long_text_counts(content, group)
                continue
            texts.append(content)
            groups.append(group)
            held += len(content)
            if held > PART_BYTES:
                yield _counts(texts, groups)
                texts, groups, held = [], [], 0
    if texts:
        yield _counts(texts, groups)


def _frequency(n: Column, total: str) -> Column:
    """Smoothed frequency of a term with ``n`` of ``total`` occurrences, in whole parts of ``SCALE``."""
    wide = "decimal(19,0)"
    share = F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + ADDED).cast(wide), (F.col(total) + ADDED * F.col("terms")).cast(wide))
    return share + 1


def _gap(p, q):
    """Whole part of the squared difference over the sum; for columns of longs and arrays alike."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def _prefix_tree(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes (parent, place, freq, count) of the tree of ``rows``, whose common beginnings share nodes.

    Nodes are numbered from 0 as they stand, level by level; those at the top have parent -1.
    """
    length, count = rows["places"].map(len).to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    places, freqs = (np.concatenate([np.empty(0, np.int64), *rows[name]]) for name in ("places", "freqs"))
    end = np.cumsum(length)
    item, node = end - length, np.full(len(rows), -1)
    levels, known = [pd.DataFrame(columns=["parent", "place", "freq", "count"], dtype=np.int64)], 0
    while (longer := item < end).any():
        item, end, node, count = item[longer], end[longer], node[longer], count[longer]
        level = pd.DataFrame({"parent": node, "place": places[item], "freq": freqs[item], "count": count})
        steps = level.groupby(["parent", "place", "freq"], sort=False)
        levels.append(steps["count"].sum().reset_index())
        node, item = known + steps.ngroup().to_numpy(), item + 1
        known += len(levels[-1])
    return pd.concat(levels, ignore_index=True)


def pair_sums(rows: pd.DataFrame, base: np.ndarray, terms: int) -> np.ndarray:
    """Sum of gaps for every two sources over ``terms`` terms, of which ``rows`` lists the ones that occur.

    ``rows`` has lists ``places`` and ``freqs`` of sources and their frequencies, in
    source order, and the number ``n`` of terms with these; ``base`` has each source's
    frequency of a term that it lacks. Only places above the diagonal are complete.
    """
    tree = _prefix_tree(rows)
    parent, place, freq, count = (tree[name].to_numpy() for name in ("parent", "place", "freq", "count"))
    none = _gap(base[:, None], base[None, :])
    sums = none * terms
    for a in range(len(base)):
        own = place == a
        known, at = np.unique(freq[own], return_inverse=True)
        times = np.zeros(len(known), np.int64)
        np.add.at(times, at, count[own])
        change = ((_gap(known[:, None], base[None, :]) - none[a]) * times[:, None]).sum(0)
        sums[a] += change
        sums[:, a] += change
    node, above = np.arange(len(place)), parent
    while len(node):
        node, above = node[above >= 0], above[above >= 0]
        a, b, p, q = place[above], place[node], freq[above], freq[node]
        both = _gap(p, q) - _gap(p, base[b]) - _gap(base[a], q) + none[a, b]
        np.add.at(sums, (a, b), both * count[node])
        above = parent[above]
    return sums


def _tree_sums(key: tuple, rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    sources = sources.sort_values("place")
    terms = int(sources["terms"].iloc[0]) if key[1] == 0 else 0
    sums = pair_sums(rows, sources["base"].to_numpy(np.int64), terms)
    a, b = np.triu_indices(len(sums), 1)
    return pd.DataFrame({"lang": key[0], "a": a, "b": b, "value": sums[a, b]})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Takes rows (text, lang, source), null read as empty. Part ``pair`` ranks the language's
    other sources by their divergence, part ``term`` the ``top`` terms that a source
    uses more than its language does. Terms are runs of letters and of characters beyond
    ASCII, A-Z in lower case; those in fewer than ``min_documents`` of the language's
    documents don't count. Ties go to the smaller name. Repeated rows are documents of
    their own, extra columns are ignored, and an empty table gives an empty result.
    """
    filled = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = filled.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    found = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    held = F.collect_list(F.struct("source", "n")).alias("held")
    kept = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"), held)
    kept = staged(kept.where(F.col("docs") >= min_documents).drop("docs"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    uses = kept.select("lang", "term", "all", F.inline("held"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_order = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.na.fill(0, ["total", "terms", "lang_total"]).withColumn("place", in_order.cast("long"))
    # Without any kept term there is nothing to sum, so any base will do.
    base = F.when(F.col("terms") > 0, _frequency(F.lit(0).cast("long"), "total")).otherwise(F.lit(1))
    sources = staged(sources.withColumn("base", base))

    placed = uses.join(sources, ["lang", "source"])
    freqs = placed.withColumns({"p": _frequency(F.col("n"), "total"), "q": _frequency(F.col("all"), "lang_total")})
    freqs = staged(freqs.select("lang", "source", "term", "place", "p", "q", "base"))

    row = F.sort_array(F.collect_list(F.struct("place", "p")))
    rows = freqs.where("p <> base").groupBy("lang", "term").agg(row.alias("row")).groupBy("lang", "row").agg(F.count("*").alias("n"))
    rows = staged(rows.select("lang", F.col("row.place").alias("places"), F.col("row.p").alias("freqs"), "n"))
    trees = rows.count() // ROWS_PER_TREE + 1
    rows = rows.withColumn("tree", F.pmod(F.xxhash64("places", "freqs"), F.lit(trees)))
    every_tree = F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))
    bases = sources.select("lang", "place", "base", "terms", F.explode(every_tree).alias("tree"))
    sums = rows.groupBy("lang", "tree").cogroup(bases.groupBy("lang", "tree")).applyInPandas(
        _tree_sums, "lang string, a long, b long, value long"
    )
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.select("lang", "value", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    names = sources.select("lang", "place", "source")
    named = both.join(names.withColumnRenamed("place", "a"), ["lang", "a"])
    named = named.join(names.select("lang", F.col("place").alias("b"), F.col("source").alias("item")), ["lang", "b"])
    pairs = named.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = freqs.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
