import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mpilake.llm.components import connected_components
from mpilake.llm.near_dedup import drop_near_copies, near_duplicates


def similarity(one, two):
    runs = []
    for text in (one, two):
        words = text.split()
        runs.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    shared = (runs[0] & runs[1]).total()
    return shared / (runs[0] | runs[1]).total()


def brute_force(texts):
    group = list(range(len(texts)))
    for i, one in enumerate(texts):
        for j in range(i):
            if one and texts[j] and one.split() and texts[j].split() and similarity(one, texts[j]) >= 0.8:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for size in [1, 1, 1, 2, 2, 3, 5, 40]:
        base = draw.choices(words, k=120)
        texts.append(" ".join(base))
        for _ in range(size - 1):  # each copy changes its last one, so that groups are chains
            if draw.random() < 0.6:
                base = base.copy()
                base[draw.randrange(120)] = "changed%d" % draw.randrange(10**6)
            texts.append(" ".join(base))
    passage = " ".join(draw.choices(words, k=60))
    texts += [passage + " " + " ".join(draw.choices(words, k=60)) for _ in range(20)]
    draw.shuffle(texts)
    return texts + [None, "", " ", "a b", "a  b", "a c", "x " * 50, "x " * 50, "x " * 20]


def test_groups_equal_those_of_all_pairs(documents, texts):
    rows = near_duplicates(documents(texts)).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)
    sizes = Counter(found.values())
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.doc_id == r.class_id) for r in rows)


def test_one_of_each_group_stays(documents, texts):
    left = drop_near_copies(documents(texts))
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in left.collect()} == set(brute_force(texts))


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(300, 200), (200, 250)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.a: r.b for r in rows} == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 60)} | {250: 200, 300: 200}


def test_rows_that_share_an_id_are_decided_one_by_one(documents):
    one, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    docs = documents([one, one + " end", other, one, other + " end", "c"])
    docs = docs.withColumn("doc_id", F.expr("element_at(array(1, 1, 1, 2, null, null), int(doc_id) + 1)"))
    left = [r.text[0] for r in drop_near_copies(docs).collect()]
    assert sorted(left) == ["a", "b", "c"]


def test_every_row_is_reported_whatever_its_id(documents):
    one, other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    docs = documents([one, one + " end", other, one, other + " end", third, third])
    docs = docs.withColumn("doc_id", F.expr("element_at(array(4, 4, 1, 2, null, null, null), int(doc_id) + 1)"))
    found = [(r.doc_id, r.class_id, r.class_size) for r in near_duplicates(docs).collect()]
    assert Counter(found) == Counter([(4, 2, 3), (4, 2, 3), (2, 2, 3), (1, 1, 2), (None, 1, 2), (None, None, 2), (None, None, 2)])
    kept = [(r.doc_id, r.class_id) for r in near_duplicates(docs).where("kept").collect()]
    assert Counter(kept) == Counter([(2, 2), (1, 1), (None, None)])


def test_columns_named_like_helpers_survive(documents):
    docs = documents(["a b c", "a b c", "d"]).withColumn("__row", F.lit("x")).withColumn("__gone", F.lit("y"))
    assert {(r.doc_id, r["__row"], r["__gone"]) for r in drop_near_copies(docs).collect()} == {(0, "x", "y"), (2, "x", "y")}
