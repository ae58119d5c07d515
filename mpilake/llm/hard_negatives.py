"""Hard negatives: rows of another label that score nearly as high with an anchor as a row of its own label.

Scores are inner products of vectors of integers, so they are exact. Every task arranges its rows in cover trees:
centres that lie far apart, each with the rows nearest to it, down to small leaves. Rows are augmented by a coordinate
that gives all the same norm, so near rows score alike: a node's scores lie within the query's norm times the covering
radius of its centre's score. Nodes are taken by the highest score they may hold; those outside the wanted range, or
below what has been found, are skipped with all their rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mpilake.session import stored

#: Rows of a tree and of a leaf at most (a leaf of equal rows may be larger), and centres of a node.
TREE, LEAF, CENTRES = 16384, 96, 12

#: Anchors that are sent to all tasks at a time.
ANCHORS = 1 << 14

#: Scores must fit in 64 bits, so vectors beyond this norm take no part.
MAX_NORM = 2.0**31

_LEAST = np.iinfo(np.int64).min


class Cell(NamedTuple):
    """A node of the cover tree: its centre, the covering radius, and either cells within or rows."""

    centre: np.ndarray
    radius: float
    cells: list
    rows: np.ndarray


def cover(points: np.ndarray, rows: np.ndarray) -> Cell:
    """Arrange rows of the augmented points. Each centre is the row farthest from those before it."""
    distances = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    centre, radius = points[rows[0], :-1], float(distances.max())
    if len(rows) <= LEAF or radius == 0:
        return Cell(centre, radius, [], rows)
    first, nearest = distances.copy(), np.zeros(len(rows), int)
    for k in range(1, CENTRES):
        chosen = int(distances.argmax())
        if distances[chosen] == 0:
            break
        own = np.linalg.norm(points[rows] - points[rows[chosen]], axis=1)
        nearest[own < distances], distances = k, np.minimum(own, distances)
    parts = [rows[nearest == k] for k in range(CENTRES)]
    if max(map(len, parts)) > len(rows) / 2:  # no centre is nearer to most rows: deal them to leaves by distance
        parts = np.split(rows[np.argsort(first, kind="stable")], range(LEAF, len(rows), LEAF))
    return Cell(centre, radius, [cover(points, part) for part in parts if len(part)], rows[:0])


class Found(NamedTuple):
    """The best rows of each query, best first: scores and ids (missing ones have the least score)."""

    scores: np.ndarray
    ids: np.ndarray


class Queries(NamedTuple):
    """What to look for: vectors, whose (id) and which label, the same label or another one, and the range of scores."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    same: bool
    low: np.ndarray
    high: np.ndarray


def exact_product(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of integer vectors. ``bound`` limits their size; floating-point numbers are exact below 2**53."""
    return (a @ b.T).astype(np.int64) if bound < 2.0**53 else a.astype(np.int64) @ b.astype(np.int64).T


def search(tree: Cell, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, queries: Queries, found: Found) -> Found:
    """Add a tree's rows to the best of each query. Rows are sorted by id, so that of equal scores the first stay."""
    count, top = len(ids), found.scores.shape[1]
    norms = np.linalg.norm(queries.vectors, axis=1)
    largest = float(np.linalg.norm(vectors, axis=1).max(initial=0) * norms.max(initial=0))
    least = found.scores[:, -1].copy()  # a row below it can't be among the best any more
    scores, places = np.full((len(norms), top), _LEAST), np.full((len(norms), top), count)
    slack = 1e-9 * largest + 1e-6
    turn = 0

    def bounded(cell: Cell, who: np.ndarray) -> tuple:
        nonlocal turn
        middle, reach = queries.vectors[who] @ cell.centre, norms[who] * cell.radius + slack
        inside = (middle + reach >= np.maximum(queries.low[who], least[who])) & (middle - reach <= queries.high[who])
        turn += 1
        upper = middle[inside] + reach[inside]
        return -float(upper.max(initial=-np.inf)), turn, cell, who[inside], upper

    heap = [bounded(tree, np.arange(len(norms)))]
    while heap:
        _, _, cell, who, upper = heapq.heappop(heap)
        who = who[upper >= least[who]]
        if not len(who):
            continue
        if cell.cells:
            for inner in cell.cells:
                entry = bounded(inner, who)
                if len(entry[3]):
                    heapq.heappush(heap, entry)
            continue
        rows = np.sort(cell.rows)
        own = exact_product(queries.vectors[who], vectors[rows], largest)
        wanted = (labels[rows] == queries.labels[who][:, None]) == queries.same
        wanted &= (ids[rows] != queries.ids[who][:, None]) & (own >= np.maximum(queries.low[who], least[who])[:, None]) & (own <= queries.high[who][:, None])
        some = wanted.any(1)
        who, own = who[some], np.where(wanted, own, _LEAST)[some]
        every = np.concatenate([scores[who], own], 1)
        place = np.concatenate([places[who], np.broadcast_to(rows, own.shape)], 1)
        order = np.lexsort((place, ~every))[:, :top]
        scores[who], places[who] = np.take_along_axis(every, order, 1), np.take_along_axis(place, order, 1)
        least[who] = np.maximum(least[who], scores[who, -1])
    return merged(found, Found(scores, np.append(ids, 0)[places]))


def merged(one: Found, two: Found) -> Found:
    scores, ids = np.concatenate([one.scores, two.scores], 1), np.concatenate([one.ids, two.ids], 1)
    order = np.lexsort((ids, ~scores))[:, : one.scores.shape[1]]
    return Found(np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1))


def read_vectors(batch: pa.RecordBatch, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of the rows of (id, label, vector) that take part; shorter vectors end in zeros."""
    batch = batch.filter(pc.and_(batch.column(1).is_valid(), batch.column(2).is_valid()))
    lists = batch.column(2)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(int)
    values = np.floor(lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * scale)
    vectors = np.zeros((len(sizes), int(sizes.max(initial=0))))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = values
    with np.errstate(over="ignore", invalid="ignore"):
        fit = np.linalg.norm(vectors, axis=1) < MAX_NORM  # false for missing and infinite components too
    ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
    return ids[fit], labels[fit], vectors[fit]


def widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def best_rows(rows: DataFrame, queries: Queries, top: int, scale: float) -> DataFrame:
    """The best rows of each query over all tasks: (query, score, id, rank)."""
    shipped = rows.sparkSession.sparkContext.broadcast(tuple(queries))

    def add(held: list[tuple], queries: Queries, found: Found) -> Found:
        width = max(queries.vectors.shape[1], *(h[2].shape[1] for h in held))
        ids, labels = (np.concatenate([h[c] for h in held]) for c in (0, 1))
        vectors = np.concatenate([widened(h[2], width) for h in held])
        order = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        squares = (vectors**2).sum(1)
        points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        queries = queries._replace(vectors=widened(queries.vectors, width))
        return search(cover(points, np.arange(len(ids))), ids, labels, vectors, queries, found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(*shipped.value)
        found = Found(np.full((len(queries.ids), top), _LEAST), np.zeros((len(queries.ids), top), np.int64))
        held, number = [], 0
        for batch in batches:
            ids, labels, vectors = read_vectors(batch, scale)
            for at in range(0, len(ids), TREE):
                part = slice(at, at + TREE)
                if number + len(ids[part]) > TREE:
                    found, held, number = add(held, queries, found), [], 0
                held.append((ids[part], labels[part], vectors[part]))
                number += len(ids[part])
        if held:
            found = add(held, queries, found)
        query, place = np.nonzero(found.scores > _LEAST)
        yield pa.RecordBatch.from_pydict({"query": query, "score": found.scores[query, place], "id": found.ids[query, place]})

    best = rows.mapInArrow(run, "query long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top)


def packed_anchors(anchors: DataFrame, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The anchors' ids, labels and vectors, at most ANCHORS at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = read_vectors(batch, scale)
            yield pa.RecordBatch.from_pydict({"id": ids, "label": labels, "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})

    def arranged(held: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = [np.frombuffer(row["vector"]) for row in held]
        width = max(map(len, vectors))
        return np.array([r["id"] for r in held]), np.array([r["label"] for r in held]), np.stack([widened(v[None], width)[0] for v in vectors])

    held = []
    for row in anchors.mapInArrow(pack, "id long, label long, vector binary").toLocalIterator():
        held.append(row)
        if len(held) == ANCHORS:
            yield arranged(held)
            held = []
    if held:
        yield arranged(held)


def hard_negatives(
    rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score a little lower than the positive.

    ``anchor`` says which rows are anchors. Components are multiplied by ``scale`` and rounded down. An anchor's positives
    are the ``positives`` rows of its label with the highest scores; the negatives of a pair are the ``negatives`` rows of
    other labels with the highest scores from ``least_percent`` of the positive's score up to it. Ties go to smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Ids and labels are
    integers. Rows take no part if their id, label, vector or a component is null, a component is not finite, or the
    scaled vector is longer than 2**31. Shorter vectors end in zeros. Rows with one id count one by one, but none is matched
    with its own id. An empty table, or one without anchors, gives no rows; other columns are ignored.
    """
    spark = rows.sparkSession
    slim = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), anchor.alias("anchor"))
    slim = slim.where("id IS NOT NULL")
    found = []
    for ids, labels, vectors in packed_anchors(slim.where("anchor").drop("anchor"), scale):
        bounds = np.full(len(ids), _LEAST + 1), np.full(len(ids), np.iinfo(np.int64).max)
        best = best_rows(slim.drop("anchor"), Queries(vectors, ids, labels, True, *bounds), positives, scale).toPandas()
        best = best[best["score"] >= 0].sort_values(["query", "rank"])  # a share of a negative score lies above it
        which, score = best["query"].to_numpy(int), best["score"].to_numpy(np.int64)
        low = np.array([-(-least_percent * int(s) // 100) for s in score], np.int64)
        queries = Queries(vectors[which], ids[which], labels[which], False, low, score)
        pairs = spark.createDataFrame(
            pa.table({"query": np.arange(len(which)), "anchor_id": ids[which], "positive_id": best["id"].to_numpy(np.int64), "positive_score": score})
        )
        close = best_rows(slim.drop("anchor"), queries, negatives, scale)
        found.append(stored(close.join(pairs, "query"), "negatives"))
    schema = "query long, score long, id long, rank int, anchor_id long, positive_id long, positive_score long"
    every = reduce(DataFrame.unionByName, found, spark.createDataFrame([], schema))
    return every.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
