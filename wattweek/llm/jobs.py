"""The operators applied to the tables of a corpus folder, with production parameters.

Each job is a function of (spark, folder holding the Parquet tables) and covers its
whole table. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweek.llm import (
    byte_bpe,
    divergence,
    embedding_join,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    nearest,
    quality,
    sharding,
    token_counts,
    url_filter,
)
from wattweek.llm.storage import bound_batches, in_training_fold, read_table

#: Sites and directories to block or allow; the longest one that covers a url decides.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> bytes:
    """Content of a file in the tokenizer folder."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links to others with a cosine of at least 0.95, and its group."""
    return embedding_join.link_embeddings(read_table(spark, root, "embeddings"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every one whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def filtered_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its host, path and the verdict of the url rules."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.filter_urls(read_table(spark, root, "pages"), rules)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and class, and whether its fold was held out of training."""
    documents = read_table(spark, root, "documents")
    model = quality.fit(documents, read_table(spark, root, "labels"))
    scored = quality.score_documents(documents, model)
    return scored.select(
        "doc_id", (~in_training_fold()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, and whether its fold was held out of training."""
    documents = read_table(spark, root, "documents")
    found = language_id.identify_documents(documents, language_id.fit(documents))
    return found.select("doc_id", (~in_training_fold()).alias("held_out"), "lang_pred", "score", "rejected")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size and the words that the source mix takes from it."""
    return mixing.mix_sources(read_table(spark, root, "documents"))[0]


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document with all its licence notices, the licence that covers most of it, and its best notice."""
    found = licenses.scan_licenses(read_table(spark, root, "documents")).withColumn("license", licenses.main_license("found"))
    own = F.filter("found", lambda f: f.license == F.col("license"))
    best = F.array_max(F.transform(own, lambda f: F.struct(f.score, f.passage)))
    return found.select(
        "doc_id",
        "license",
        best["score"].alias("score"),
        best["passage"].alias("passage"),
        F.size("found").alias("n_notices"),
        "found",
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies: 85 % of their three-word shingles in common."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.digest_encoded(byte_bpe.encode_documents(read_table(spark, root, "documents"), ranks), ranks)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of eight, which have equal sizes and keep equal texts together."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    sharded = sharding.shard_documents(read_table(spark, root, "documents"), F.array(text))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every source's divergence from the others of its language, and the terms that set it apart."""
    bound_batches(spark)
    return divergence.source_divergence(read_table(spark, root, "documents"))
