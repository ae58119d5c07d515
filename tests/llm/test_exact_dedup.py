import hashlib

from pyspark.sql import functions as F

from mpilake.llm.exact_dedup import drop_exact_copies, exact_groups

TEXTS = ["a b", "a b ", None, "", "A b", "a b", "long " * 50_000, "long " * 50_000, "x", "y", "a b"]


def expected(texts, pick):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    return {i: (pick(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def test_groups_equal_texts(documents):
    for keep, pick in (("smallest", min), ("largest", max)):
        rows = exact_groups(documents(TEXTS), keep=keep).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == expected(TEXTS, pick)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in rows) and len(rows) == len(TEXTS)


def test_equal_hashes_of_different_texts_are_told_apart(documents):
    rows = exact_groups(documents(TEXTS), digest=F.length).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == expected(TEXTS, min)


def test_copies_go_and_columns_stay(documents):
    docs = documents(TEXTS).withColumn("keep_id", F.lit("own")).withColumn("digest", F.lit(1))
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {0, 1, 2, 4, 6, 8, 9}


def test_empty_table(documents):
    assert exact_groups(documents([])).count() == 0


def test_rows_that_share_an_id_are_decided_one_by_one(documents):
    docs = documents(["a", "a", "b", "a", "c", "c", "d"]).withColumn("doc_id", F.expr("element_at(array(1, 1, 1, 2, null, null, null), int(doc_id) + 1)"))
    for keep, id_of_a in (("smallest", 1), ("largest", 2)):
        left = [(r.doc_id, r.text) for r in drop_exact_copies(docs, keep=keep).collect()]
        assert sorted(left, key=lambda r: r[1]) == [(id_of_a, "a"), (1, "b"), (None, "c"), (None, "d")]
