import math
import os
import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mpilake.llm import language_id, toxicity
from mpilake.llm.samples import fold

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = fold("doc_id", 4) == 2
    found = language_id.identify_language(docs, language_id.train(docs.where(~held_out)))
    right = docs.where(held_out & F.col("lang").isNotNull() & (F.length("text") > 40)).join(found, "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_only_documents_surely_in_an_unwanted_language_go(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language_id.train(docs)
    extra = docs.limit(1).withColumn("lang", F.lit("none"))
    docs = docs.unionByName(extra.withColumn("text", F.lit("12 + 3"))).unionByName(extra.withColumn("text", F.lit("ok")))
    kept = language_id.keep_languages(docs, model, ["en"])
    assert kept.columns == docs.columns
    counts = {r.lang: r["count"] for r in docs.where("length(text) > 40").groupBy("lang").count().collect()}
    left = {r.lang: r["count"] for r in kept.where("length(text) > 40").groupBy("lang").count().collect()}
    assert left["en"] > 0.99 * counts["en"] and left.get("fr", 0) < 0.1 * counts["fr"]
    assert [r.text for r in kept.where("lang = 'none'").collect()] == ["ok"]


def test_language_scores_equal_a_plain_sum(documents):
    rng = np.random.default_rng(4)
    model = language_id.Model(["de", "en"], rng.normal(size=(language_id.FEATURES, 2)).astype(np.float32), np.array([0.1, -0.2]))
    texts = ["Ab, c", "straße 12 X", "\U000323af", "\U0001f3f4\U000e0067\U000e0062", "12 + 3", None]

    def grams(text):
        letters = "".join(c.lower() if c.isalpha() else " " for c in text)
        letters = "".join(c for i, c in enumerate(letters) if c != " " or i == 0 or letters[i - 1] != " ")
        for n in range(3):
            for i in range(len(letters)):
                value = 0
                for c in letters[i : i + n + 1]:
                    value = (value + ord(c)) * 0x9E3779B1 % 2**32
                    value ^= value >> 15
                yield value >> 16 if i + n < len(letters) else 0
        yield len(letters)

    got = {r.doc_id: r for r in language_id.identify_language(documents(texts), model).collect()}
    assert [got[i].lang_pred for i in (3, 4, 5)] == ["und"] * 3 and [got[i].score for i in (3, 4, 5)] == [0.0] * 3
    for i in (0, 1, 2):
        *numbers, length = grams(texts[i])
        totals = [sum(float(model.weights[g, k]) for g in numbers) / length + model.bias[k] for k in (0, 1)]
        chances = [math.exp(t) / sum(map(math.exp, totals)) for t in totals]
        assert got[i].lang_pred == model.languages[int(np.argmax(chances))] and got[i].score == pytest.approx(max(chances), rel=1e-4)


def test_toxic_documents_of_a_held_out_third_score_higher(spark, documents):
    rng = random.Random(2)  # made-up words; "vile" ones stand for toxic language
    plain, vile = [f"word{i}" for i in range(300)], [f"vile{i}" for i in range(8)]
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [" ".join(rng.choices(plain, k=30) + [rng.choice(vile)] * t) for t in toxic]
    docs = documents(texts)
    labels = spark.createDataFrame(list(enumerate(map(int, toxic))), "doc_id long, toxic int")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model).where(held_out).collect()
    counts = Counter((toxic[r.doc_id], r.score >= 0.5) for r in scores)
    assert counts[True, True] / (counts[True, True] + counts[True, False]) > 0.9
    assert counts[False, False] / (counts[False, False] + counts[False, True]) > 0.95


def test_executors_need_no_copy_of_the_library(tmp_path):
    program = f"""
import sys
sys.path.insert(0, {ROOT!r})
from mpilake.llm import fingerprints, language_id, text_probability, toxicity
from mpilake.session import build_session
spark = build_session("local[2]", "elsewhere", 2)
docs = spark.createDataFrame([(i, "one two three %d" % i, "en") for i in range(9)], "doc_id long, text string, lang string")
labels = docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS toxic")
counts = [
    language_id.identify_language(docs, language_id.train(docs)).count(),
    toxicity.score_toxicity(docs, toxicity.train(docs, labels)).count(),
    text_probability.score_texts(docs, text_probability.train(docs)).count(),
    fingerprints.fingerprint_components(docs).count(),
]
assert counts == [9] * 4, counts
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
