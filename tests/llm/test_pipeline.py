import os

from pyspark.sql import functions as F

import corpus_pipeline
from mpilake.session import stored


def test_stages_keep_clean_documents_and_drop_the_rest(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = docs.columns
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        kept.append(docs.count())
        if name == "exact copies":
            assert docs.select("text").distinct().count() == kept[-1]
    assert kept[1] == kept[0] and kept[2] < kept[1] and kept[3] < kept[2]
    mixed = docs.groupBy("doc_id").count().agg({"count": "max"}).first()[0]
    assert mixed <= 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert pieces.where("piece = 0").count() == kept[-1]


def test_language_stage_keeps_every_text_with_a_letter(spark, data_dir, documents):
    real = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("text", "lang", "source").collect()
    short = ["ok", "a", "Hello, wie geht es dir? Très bien, gracias.", "7 km", "Ж"]  # made up for this test
    empty = [None, "", "12 + 3", "?!"]
    docs = documents([tuple(r) for r in real] + [(t, None, "web") for t in short + empty])
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()}
    assert kept == set(range(len(real) + len(short)))
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unnamed, "unused").count() == docs.count()


def test_empty_documents(spark, documents):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused")
        assert docs.count() == 0
        docs = documents([]) if "text" in docs.columns else docs
