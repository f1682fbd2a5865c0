"""The corpus pipeline over a small made-up corpus."""

import os

import corpus_pipeline
from tests.llm.test_models import corpus
from wattweek.llm import byte_bpe
from wattweek.llm.jobs import tokenizer_file


def test_stages(spark, scratch_dir):
    documents, labels = corpus(spark)
    good = documents.selectExpr("doc_id", "text", "lang", "concat('s', doc_id % 3) as source", "length(text) as n_chars")
    copies = good.where("doc_id % 10 = 1").selectExpr("doc_id + 5000 as doc_id", "text", "lang", "source", "n_chars")
    odd = good.limit(3).selectExpr("cast(null as long) as doc_id", "cast(null as string) as text", "lang", "source", "n_chars")
    good.unionByName(copies).unionByName(odd).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch_dir)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
        out.write.parquet(os.path.join(scratch_dir, name))
        docs = spark.read.parquet(os.path.join(scratch_dir, name))
        sizes.append(docs.count())
        if name == "near_duplicates":
            assert docs.select("text").distinct().count() == docs.count()
    assert 1315 <= sizes[1] <= 1320  # the three null texts are gone, nearly all others stay
    assert 1050 <= sizes[2] <= 1120  # a fifth of the first 1200 is bad
    assert sizes[3] < sizes[2] - 80 and sizes[4] == sizes[5]
    texts = spark.read.parquet(os.path.join(scratch_dir, corpus_pipeline.STAGES[-2][0]))
    bpe = byte_bpe.ByteBpe(byte_bpe.parse_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    assert sorted(bpe.decode(r.ids).decode() for r in docs.collect()) == sorted(r.text for r in texts.collect())
    assert corpus_pipeline.run(spark, scratch_dir).count() == sizes[-1]


def test_empty_corpus(spark, scratch_dir):
    documents, labels = corpus(spark, 5)
    empty = documents.selectExpr("doc_id", "text", "lang", "score as source", "1 as n_chars").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        labels.write.mode("ignore").parquet(os.path.join(scratch_dir, "labels.parquet"))
        assert stage(spark, empty, scratch_dir).count() == 0


def test_columns_with_the_names_of_helpers_pass_unchanged(spark, scratch_dir):
    documents, labels = corpus(spark, 200)
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    docs = documents.selectExpr("doc_id", "text", "lang", "'s' as source", "-doc_id as row_no", "'t' as time", "doc_id as part", "'w' as words", "'z' as size")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch_dir)
        assert out.columns == docs.columns, name
        assert out.where("row_no <> -doc_id or time <> 't' or part <> doc_id or words <> 'w' or size <> 'z'").count() == 0, name


def test_mix_keeps_the_beginning_of_a_document_taken_in_part(spark, scratch_dir):
    """A source of one long document, whose target is less than half of it."""
    long = "".join(f"w{i}\n  " for i in range(4000))
    rows = [(1, " " + long, "c")] + [(i, "a few words here", "a" if i % 2 else "b") for i in range(2, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = corpus_pipeline.mixed_sources(spark, docs, scratch_dir).where("doc_id = 1").collect()
    assert len(taken) == 1 and (" " + long).startswith(taken[0].text)
    assert 300 < len(taken[0].text.split()) < 2000
