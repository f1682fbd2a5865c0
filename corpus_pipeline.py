"""A corpus made ready for training, stage by stage.

Every stage takes the documents that the one before it kept, written as Parquet and
read again, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweek.llm import byte_bpe, language_id, mixing, near_duplicates, quality
from wattweek.llm.jobs import tokenizer_file
from wattweek.llm.storage import bound_batches, numbered, read_table, staged, unused_name


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has.

    Null and empty texts, texts without letters and texts unlike any language go. Texts
    are read whole, repeated rows and null ids are kept, and all columns pass unchanged.
    """
    bound_batches(spark)
    language = language_id.text_language(language_id.fit(docs))
    return docs.where(~language("text")["rejected"])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A null or empty text gets the model's prior, 0.5 without any label, and stays from 0.5
    on. Texts are read whole, repeated rows and null ids are kept, and all columns pass unchanged.
    """
    bound_batches(spark)
    score = quality.quality_score(quality.fit(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(score("text") >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more.

    Of repeated rows one stays too. Null texts and texts without words are copies of
    nothing and all stay. Ids play no part, and all columns pass unchanged.
    """
    bound_batches(spark)
    number = unused_name(docs, "row_no")
    rows = numbered(docs, number)
    found = near_duplicates.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the source mix takes them.

    What the mix takes of a document beyond whole copies is its beginning, cut after a
    word. Texts without words have no part in the mix and go. A null source is a source of
    its own; repeated rows and null ids are documents of their own; other columns pass unchanged.
    """
    number = unused_name(docs, "row_no")
    rows = numbered(docs, number)
    parts = mixing.mix_sources(rows.select(F.col(number).alias("doc_id"), "text", "source"))[0]
    copies = F.expr("if(taken % size > 0, array_append(array_repeat(size, int(taken div size)), taken % size), array_repeat(size, int(taken div size)))")
    taken = parts.where("taken > 0").select(F.col("doc_id").alias("row"), "size", F.explode(copies).alias("words"))
    found = rows.join(taken.select(F.struct("*").alias(part := unused_name(rows, "part"))), rows[number] == F.col(f"{part}.row"))
    # Cut before each word, so that the white space between words stays as it is.
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    beginning = F.array_join(F.slice(words, F.lit(1), (F.col(f"{part}.words") + leading).cast("int")), "")
    text = F.when(F.col(f"{part}.words") < F.col(f"{part}.size"), beginning).otherwise(F.col("text"))
    return found.select([text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def encoded_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with digests of the ids and of what they decode to.

    A null or empty text has no tokens. Texts are read whole, and every row has its own
    result, repeated ones and null ids included; other columns are left out.
    """
    bound_batches(spark)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.digest_encoded(byte_bpe.encode_documents(docs, ranks), ranks, keep_ids=True)


STAGES = [
    ("language_id", identified_languages),
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("source_mix", mixed_sources),
    ("tokens", encoded_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
