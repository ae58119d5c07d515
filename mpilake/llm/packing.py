"""Best-fit packing of tokenised documents into sequences of fixed length, after a dominance reduction.

Sequences depend on piece lengths only, so they are planned on the histogram of lengths (one entry for each
length up to the capacity). Pieces then find their place from their length and their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mpilake.llm.bpe import ByteLevelTokenizer
from mpilake.session import stored

#: Pieces of one length whose ranks are found together.
RANKED_TOGETHER = 50_000


class Run(NamedTuple):
    """Pieces of one length, from ``rank`` on, fill ``each`` places a sequence from ``sequence`` at ``offset``."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


class Plan:
    """Sequences planned so far, and how many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.ranks = np.zeros(capacity + 1, np.int64)
        self.runs: list[Run] = []
        self.sequences = 0

    def place(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        """Put the next ``count`` pieces of a length into sequences, ``each`` a sequence."""
        self.runs.append(Run(length, int(self.ranks[length]), each, sequence, offset))
        self.ranks[length] += count
        self.left[length] -= count

    def fix(self, lengths: list[int], count: int) -> None:
        """Close ``count`` new sequences that each hold one piece of each of these lengths."""
        offset = 0
        for length in lengths:
            self.place(length, count, 1, self.sequences, offset)
            offset += length
        self.sequences += count


def reduce_by_dominance(plan: Plan) -> None:
    """Fix the sets that some best packing contains, longest pieces first.

    For a piece j, let k be the longest other piece that fits beside it. The set {j, k} dominates all sets with
    j if k fills the sequence, if no two others fit beside j, or if no three fit and no two that fit are longer
    than k: whatever shared a sequence with j can change places with k. A piece beside which nothing fits stays
    alone.
    """
    for j in range(plan.capacity, 0, -1):
        while plan.left[j]:
            others = plan.left.copy()
            others[j] -= 1
            room = plan.capacity - j
            fitting = np.flatnonzero(others[: room + 1])
            if not len(fitting):
                plan.fix([j], int(plan.left[j]) if 2 * j > plan.capacity else 1)
                continue
            k = int(fitting[-1])
            smallest = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
            two_fit = len(smallest) > 1 and smallest[:2].sum() <= room
            three_fit = len(smallest) > 2 and smallest.sum() <= room
            if k < room and two_fit and (three_fit or _longest_pair(others, fitting, room) > k):
                break
            plan.fix([j, k], int(plan.left[j] // 2 if j == k else min(plan.left[j], plan.left[k])))


def _longest_pair(counts: np.ndarray, lengths: np.ndarray, room: int) -> int:
    """The greatest sum within ``room`` of two pieces."""
    best = 0
    for a in lengths:
        partner = lengths[: np.searchsorted(lengths, room - a, "right")]
        if len(partner) and partner[-1] == a and counts[a] < 2:
            partner = partner[:-1]
        if len(partner):
            best = max(best, int(a + partner[-1]))
    return best


def best_fit(plan: Plan) -> None:
    """Place the remaining pieces, longest first, each where the least room is left that holds it."""
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence, number of sequences
    for length in range(plan.capacity, 0, -1):
        while plan.left[length]:
            room = min((r for r in open_runs if r >= length), default=None)
            if room is None:
                room, count = plan.capacity, int(-(-plan.left[length] // (plan.capacity // length)))
                first = plan.sequences
                plan.sequences += count
            else:
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room]
            each = min(room // length, int(plan.left[length]))
            full = min(count, int(plan.left[length]) // each)
            plan.place(length, full * each, each, first, plan.capacity - room)
            for left, start, number in ((room - each * length, first, full), (room, first + full, count - full)):
                if number and left:
                    open_runs.setdefault(left, []).append((start, number))


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Plan as few sequences as the method finds for the given number of pieces of each length."""
    plan = Plan(counts, capacity)
    reduce_by_dominance(plan)
    best_fit(plan)
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenise whole texts, add the end id, and cut what exceeds ``capacity``; the first piece takes the odd length."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelTokenizer(shipped.value)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(encoder.encode(text.as_py() or "") + end)
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + capacity
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), piece.astype(np.int32), start, length, crc]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def ranked(pieces: DataFrame) -> DataFrame:
    """Add each piece's ``rank`` (from 0) among the pieces of its length, ordering at most a bounded share together."""
    parts = max(1, pieces.count() // RANKED_TOGETHER)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.groupBy("length", "part").count()
    bases = bases.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "part").orderBy("id", "piece")
    pieces = pieces.withColumn("inside", F.row_number().over(inside) - 1)
    return pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("inside")).drop("part", "base", "inside")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the text of a byte-level BPE tokenizer file. Returns one row per piece: the id, ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` (its place there, without gaps). Only documents
    longer than a sequence are cut. A null or empty text has the end id alone. Repeated rows are packed as often
    as they occur. An empty table gives no rows; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity).runs), np.int64).reshape(-1, 5)
    starts = (runs[:, 0] << 48) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            _, first, each, sequence, offset = runs[np.searchsorted(starts, (length << 48) + rank, "right") - 1].T
            turn = rank - first
            columns = [*(batch.column(n) for n in ("id", "piece", "start", "length", "ids_crc32"))]
            columns += [pa.array(sequence + turn // each), pa.array(offset + turn % each * length)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = pieces.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked(pieces).mapInArrow(place, schema).withColumnRenamed("id", id_col)
