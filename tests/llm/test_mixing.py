import pytest
from pyspark.sql import functions as F

from mpilake.llm.mixing import mixed_documents, mixture


def water_fill(sizes, weights, share):
    """Targets by sharing again what exceeds a limit, until nothing does."""
    named = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(named)}
    target, open_sources, left = {}, set(named), share * sum(sizes.values())
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_sources}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    return target


@pytest.fixture
def docs(documents):
    sources = ["b"] * 300 + ["a"] * 40 + [None] * 25 + ["é"] * 90 + ["empty"] * 3
    words = [(i * 7919) % 23 + 1 for i in range(len(sources))]
    return documents([("w\t" * n if s != "empty" else None, "en", s) for n, s in zip(words, sources)])


def test_targets_are_met(docs):
    rows = mixture(docs).collect()
    assert len(rows) == docs.count()
    sizes = {r.source: r.source_size for r in rows}
    wanted = water_fill(sizes, (3, 1, 2), 1.5)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert size == sum(r.size for r in own)
        assert own[0].target == pytest.approx(wanted[source])
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
    assert all(r.taken == r.copies * r.size and r.copies <= 2 and len(r.shards) == r.copies for r in rows)


def test_reruns_agree_and_shards_are_even(docs):
    first = {r.doc_id: r.shards for r in mixture(docs).collect()}
    assert first == {r.doc_id: r.shards for r in mixture(docs.repartition(7)).collect()}
    assert {s for shards in first.values() for s in shards} == set(range(16))


def test_mixture_repeats_rows(docs):
    plan = {r.doc_id: r.copies for r in mixture(docs).collect()}
    mixed = mixed_documents(docs.withColumn("shards", F.lit("own")))
    assert mixed.columns == [*docs.columns, "shards"]
    found = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in plan.items() if n}


def test_empty_table(documents):
    assert mixture(documents([])).count() == 0
    assert mixture(documents([None, ""])).count() == 2


def test_rows_that_share_an_id_are_taken_each_on_its_own(documents):
    docs = documents([(f"w{i} x", "en", "a") for i in range(60)])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 20, 7).when(F.col("doc_id") >= 30, F.col("doc_id")))
    taken = {r.text: r["count"] for r in mixed_documents(docs, share=2.0).groupBy("text").count().collect()}
    assert taken == {f"w{i} x": 2 for i in range(60)}
