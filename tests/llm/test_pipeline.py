"""The pipeline drops what its stages reject and keeps clean documents."""

import corpus_pipeline
from pyspark.sql import functions as F

from starling.llm import jobs


def test_stages_over_given_tables(spark, data_dir):
    for size in ("sf0.001", "sf0.01"):
        folder = f"{data_dir}/{size}"
        docs = given = spark.read.parquet(f"{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == given.columns, name
            assert 0.75 * docs.count() <= kept.count() <= docs.count(), name
            assert kept.exceptAll(docs).isEmpty(), name
            docs = kept
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_jobs_run_on_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "embeddings", "pages", "benchmark", "labels", "conversations"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.benchmark_passages, jobs.packed_sequences, jobs.page_archives, jobs.nearest_vectors, jobs.document_licenses,
                jobs.document_tokens, jobs.document_toxicity, jobs.document_quality, jobs.document_near_duplicates,
                corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0


def test_one_row_stays_of_copies_and_repeated_rows(spark):
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1, words, 0), (1, words, 0), (2, words, 0), (3, "something else entirely", 0), (None, None, 0)]
    rows += [(None, words, 0), (None, "one without a name", 0), (None, "one without a name", 1), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(repr, (r.doc_id for r in kept.collect()))) == ["1", "3", "None", "None"]


def test_rejected_rows_go_whatever_their_doc_id(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    given = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor, corpus_pipeline.drop_benchmark):
        kept = stage(spark, given, folder).select("doc_id")
        bad = given.join(kept, "doc_id", "left_anti").orderBy("doc_id").limit(1)
        good = given.join(kept, "doc_id").orderBy("doc_id").limit(1)
        # A rejected text without an id, and one that shares its id with a clean text.
        odd = bad.withColumn("doc_id", F.lit(None).cast("long")).union(bad.withColumn("doc_id", F.lit(-1).cast("long")))
        odd = odd.union(good.withColumn("doc_id", F.lit(-1).cast("long")))
        left = stage(spark, given.union(odd), folder).where("doc_id IS NULL OR doc_id = -1").collect()
        assert [(r.doc_id, r.text) for r in left] == [(-1, good.first().text)], stage.__name__
