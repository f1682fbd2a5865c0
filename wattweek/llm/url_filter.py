"""Filtering urls by a list of sites and directories.

A listed entry is a canonical url without scheme, ``host/path/``; it covers the
host, its subdomains and every path below. A page's possible entries are few: its
host's last labels with its path's first directories. A blocked Bloom filter, whose
size is bounded however long the list grows, passes those that may be listed; an
exact join with the list then removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweek.llm.bloom import possibly_listed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def possible_entries(host: Column, path: Column, labels: int, directories: int) -> Column:
    """Every entry that would cover this host and path, within the list's own depth."""
    parts = F.split(host, r"\.", -1)
    lengths = F.slice(F.sequence(F.lit(1), F.lit(labels)), F.lit(1), F.size(parts))
    sites = F.transform(lengths, lambda n: F.array_join(F.slice(parts, -n, n), "."))
    folders = F.split(path, "/", -1)
    depths = F.slice(F.sequence(F.lit(1), F.lit(directories)), F.lit(1), F.size(folders) - 1)
    starts = F.transform(depths, lambda n: F.concat(F.array_join(F.slice(folders, F.lit(1), n), "/"), F.lit("/")))
    return F.flatten(F.transform(sites, lambda s: F.transform(starts, lambda p: F.concat(s, p))))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has ``rule`` (``host/path/``, lower-case host, ending in ``/``) and
    ``verdict`` (``allow`` or ``block``). The longest covering rule decides, of equal
    lengths the one with the longer host; a rule listed with both verdicts blocks.
    Pages that no rule covers get ``default`` and a null rule. A url that is null or
    has no ``://`` has an empty host and path, so no rule covers it. Repeated rows
    and null ids are kept; other columns are ignored.
    """
    rules = rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    listed = rules.agg(
        F.count("*").alias("n"),
        F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))).alias("labels"),
        F.max(F.size(F.split("rule", "/")) - 1).alias("directories"),
        F.count_if(~F.col("rule").rlike(r"(?s)^[^/]+/(.*/)?$")).alias("malformed"),
    ).first()
    if listed.malformed:
        raise ValueError(f"{listed.malformed} rules do not have the form host/ or host/path/")
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not listed.n:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    entries = possible_entries(F.col("host"), F.col("path"), listed.labels, listed.directories)
    possible = judged.select("host", "path", F.explode(entries).alias("rule"))
    hits = possibly_listed(possible, rules, "rule", listed.n)
    site_length = F.length(F.substring_index("rule", "/", 1))
    decided = hits.join(rules, "rule").groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), site_length)).alias("decision")
    )
    return judged.join(decided, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("decision.rule").alias("rule"),
        F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
    )
