import numpy as np
import pytest
from pyspark.sql import functions as F

from mpilake.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_comparing_all(rows, positives=5, negatives=5):
    """Score every anchor with every row."""
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), y) for i, v, y, _ in rows if y is not None and v is not None and None not in v and np.isfinite(v).all()]
    width = max(len(v) for _, v, _ in usable)
    usable = [(i, np.pad(v, (0, width - len(v))), y) for i, v, y in usable]
    out = set()
    for a, q, label in usable:
        if a % 10:
            continue
        scored = sorted((-int(q @ v), i, y) for i, v, y in usable if i != a)
        for p, pos, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, i) for s, i, y in scored if y != label and -80 * p <= -100 * s <= -100 * p][:negatives]
            out |= {(a, pos, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


def found(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in H.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


def made_rows(seed, count, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(6, size=count)] + spread * rng.normal(size=(count, 8))) / 3
    return [(i, [float(x) for x in v], int(rng.integers(4)), "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("spread", [0.0, 0.1, 1.0])
def test_equals_comparing_all(spark, monkeypatch, spread):
    monkeypatch.setattr(H, "TREE", 150)
    monkeypatch.setattr(H, "LEAF", 8)
    monkeypatch.setattr(H, "ANCHORS", 17)
    rows = made_rows(4, 400, spread)
    want = by_comparing_all(rows)
    assert want and found(spark, rows) == want


def test_odd_rows(spark):
    rows = made_rows(9, 60, 0.5)
    rows += [(100, None, 1, "x"), (110, [1.0, None], 1, "x"), (120, [float("nan")] * 8, 1, "x"), (130, [float("inf")] * 8, 1, "x"), (140, [0.5] * 8, None, "x"),
             (150, [0.4, 0.3], 2, "x"), (160, [], 3, "x"), (170, [0.0] * 8, 0, "x")]
    assert found(spark, rows) == by_comparing_all(rows)
    assert found(spark, []) == set() and found(spark, rows[1:9]) == set()
    assert found(spark, [*rows, (180, [3e38] * 8, 1, "x"), (None, [0.1] * 8, 1, "x")]) == by_comparing_all(rows)


def test_every_row_lies_within_the_radius_of_its_cells():
    points = np.vstack([np.eye(300), np.zeros((200, 300)), np.random.default_rng(1).normal(size=(300, 300))])
    seen = []

    def check(cell, above):
        rows = cell.rows if not cell.cells else np.concatenate([check(c, [*above, cell]) for c in cell.cells])
        for outer in [*above, cell]:
            assert (np.linalg.norm(points[rows][:, :-1] - outer.centre, axis=1) <= outer.radius + 1e-9).all()
        seen.extend(cell.rows)
        return rows

    check(H.cover(points, np.arange(len(points))), [])
    assert sorted(seen) == list(range(len(points)))


def test_large_scores_are_exact():
    a, b = np.array([[2.0**30, 1.0]]), np.array([[2.0**30, 3.0]])
    assert H.exact_product(a, b, 2.0**60)[0, 0] == 2**60 + 3
