"""The quality classifier on held-out documents, and all stages of the pipeline on small tables with odd rows.

Texts are made up for the tests.
"""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from concilia.llm import quality


def corpus(n=900, seed=4):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeiounrstl") for _ in range(draw.randint(2, 8)))
    docs, labels = [], []
    for i in range(n):
        words, good = [word() for _ in range(draw.randint(5, 120))], draw.random() < 0.8
        if not good:
            words = draw.choice([[w.upper() + "!!" for w in words], [f"{w} |" for w in words], [w + "$$$" for w in words]])
        docs.append((i, " ".join(words), "en", f"s{i % 4}", 0))
        if draw.random() < 0.5:
            labels.append((i, int(good), 0))
    return docs, labels, "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int"


def test_held_out_labels_are_predicted(spark):
    docs, labels, kinds, marks = corpus()
    docs, labels = spark.createDataFrame(docs, kinds), spark.createDataFrame(labels, marks)
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).join(labels, "doc_id").where(quality.held_out(F.col("doc_id")))
    right = scored.agg(F.avg(((F.col("score") >= quality.THRESHOLD).cast("int") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.93
    flipped = labels.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    again = quality.fit_quality(docs, flipped)
    assert (again[0] == model[0]).all() and again[1] == model[1]


def test_without_labels_every_text_gets_the_prior(spark):
    docs, _, kinds, marks = corpus(20)
    docs = spark.createDataFrame(docs + [(None, None, None, None, None)], kinds)
    model = quality.fit_quality(docs, spark.createDataFrame([], marks))
    assert len({r.score for r in quality.score_quality(docs, model).collect()}) == 1


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs, labels, kinds, marks = corpus(300)
    item = " ".join(f"item{k}" for k in range(30))
    docs += [(1000, docs[0][1] + " extra", "en", "s1", 0), docs[1], docs[1], (None, None, None, None, None), (2, "", None, None, None),
             (1001, f"some words before {item} and after", "en", "s2", 0)]
    spark.createDataFrame(docs, kinds).withColumn("copies", F.lit("own")).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, marks).write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for stage in [corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_leaked_benchmarks, corpus_pipeline.mix_by_source]:
        assert stage(spark, docs, data_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), data_dir).count() == 0
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir)
    assert kept.where("doc_id = 1").count() == 1 and kept.where("doc_id in (0, 1000)").count() == 1
    clean = corpus_pipeline.drop_leaked_benchmarks(spark, docs, data_dir)
    assert clean.where("doc_id = 1001").count() == 0 and clean.count() == docs.count() - 1


def test_run_gives_even_shards(spark, data_dir):
    out = corpus_pipeline.run(spark, data_dir)
    assert out.columns[-2:] == ["shard", "slot"]
    sizes = [r[1] for r in out.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1
