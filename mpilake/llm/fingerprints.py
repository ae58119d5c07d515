"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A fingerprint has a bit for each position that most shingles' hashes set, so similar texts have close fingerprints. A
vantage-point tree divides fingerprints by their Hamming distance from one of them: near ones inside, others outside.
By the triangle inequality, two that differ in few bits lie at nearly the same distance from it, so only those near the
boundary also visit the other side, as guests. The top of the tree, built from a sample, deals fingerprints to shards;
each shard builds the rest and compares what shares a leaf. No pair is missed, wherever the boundaries lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.llm.components import connected_components
from mpilake.session import stored

#: Fingerprints of a shard, unless there are more than SHARDS times as many; and of a leaf within a shard.
SHARD, SHARDS, LEAF = 1 << 13, 1 << 12, 256

#: Fingerprints from which the top of the tree is built, for each shard.
SAMPLED = 32

#: Vantage points that are tried at a node; the one with the fewest fingerprints at its boundary is taken.
TRIED = 5

#: A fingerprint of more than this share of all rows is frequent: there are at most so many of them.
FREQUENT = 1000

_SEED = 42
_HASHES = 1 << 18


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a text: of all runs of ``width`` words (or of all words if fewer), each bit that most hashes set."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(width, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), _HASHES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans[at : at + _HASHES]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int((2 * ones > len(spans)) @ (np.uint64(1) << np.arange(64, dtype=np.uint64)))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """The fingerprint of each whole text, as a signed 64-bit number: (id, fingerprint). A text without words has 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", width) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(read, f"id {kind}, fingerprint long")


def distance(marks: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """In how many bits fingerprints differ."""
    return np.bitwise_count(marks ^ mark).astype(np.int8)


class Vantage(NamedTuple):
    """A node: fingerprints within ``radius`` of ``mark`` are inside. Sides are nodes, or numbers of shards."""

    mark: np.uint64
    radius: int
    inside: object
    outside: object


def choose(marks: np.ndarray, bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that divide the fingerprints well, or None if none of those tried does."""
    best = None
    for mark in marks[np.linspace(0, len(marks) - 1, TRIED).astype(int)]:
        apart = distance(marks, mark)
        radius = int(np.median(apart))
        share = float((apart <= radius).mean())
        if share > 0.9:  # many lie at the median distance itself
            radius -= 1
            share = float((apart <= radius).mean())
        if 0.1 <= share <= 0.9:
            crossing = float(((apart > radius - bits) & (apart <= radius)).mean())
            if best is None or crossing < best[0]:
                best = (crossing, mark, radius)
    return best and best[1:]


def divide(node: tuple, homes: np.ndarray, guests: np.ndarray, bits: int) -> tuple[tuple, tuple]:
    """Homes and guests of both sides. Homes have one side each; those inside near the boundary are guests outside."""
    mark, radius = node[:2]
    home, guest = distance(homes, mark), distance(guests, mark)
    inside = homes[home <= radius], guests[guest <= radius + bits]
    crossing = homes[(home <= radius) & (home > radius - bits)]
    return inside, (homes[home > radius], np.concatenate([guests[guest > radius - bits], crossing]))


def build_top(sample: np.ndarray, shards: int, bits: int) -> tuple[object, int]:
    """The top of the tree with about so many shards, and their number."""
    number = 0

    def build(marks: np.ndarray, wanted: int) -> object:
        nonlocal number
        node = choose(marks, bits) if wanted > 1 and len(marks) > 1 else None
        if node is None:
            number += 1
            return number - 1
        near = distance(marks, node[0]) <= node[1]
        return Vantage(*node, build(marks[near], wanted // 2), build(marks[~near], wanted - wanted // 2))

    return build(sample, shards), number


def deal(node: object, homes: np.ndarray, guests: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The homes and guests of every shard below a node."""
    if not len(homes) and not len(guests):
        return
    if isinstance(node, int):
        yield node, homes, guests
        return
    for side, part in zip(node[2:], divide(node, homes, guests, bits)):
        yield from deal(side, *part, bits)


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links (a, b) connect: each fingerprint with the least of its component."""
    marks, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(marks))
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        for side in (a, b, least[a], least[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == least).all():
            linked = np.flatnonzero(least != np.arange(len(marks)))
            return marks[linked], marks[least[linked]]
        least = new


def close_pairs(homes: np.ndarray, guests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all homes with the homes and guests that differ from them in at most ``bits`` bits."""
    links, open_parts = [(homes[:0], homes[:0])], [(homes, guests)]
    while open_parts:
        homes, guests = open_parts.pop()
        if not len(homes) or len(homes) + len(guests) < 2:
            continue
        node = choose(homes, bits) if len(homes) > LEAF else None
        if node is not None:
            open_parts += divide(node, homes, guests, bits)
            continue
        others = np.concatenate([homes, guests])
        step = max(1, (1 << 21) // len(others))
        for at in range(0, len(homes), step):
            one, two = np.nonzero(distance(homes[at : at + step, None], others[None, :]) <= bits)
            different = one + at != two
            if different.any():
                links.append(spanning(homes[one[different] + at], others[two[different]]))
        if len(links) > 200:
            links = [spanning(*map(np.concatenate, zip(*links)))]
    return spanning(*map(np.concatenate, zip(*links)))


def link_fingerprints(marks: DataFrame, number: int, bits: int) -> DataFrame:
    """Links (a, b) that connect all of the ``number`` distinct fingerprints that differ in at most ``bits`` bits."""
    shards = min(SHARDS, -(-number // SHARD))
    share = min(1.0, shards * SAMPLED / max(number, 1))
    sampled = marks.where(F.pmod(F.xxhash64(F.lit(7), "fingerprint"), F.lit(1 << 30)) < share * (1 << 30)) if shards > 1 else marks.limit(0)
    sample = np.sort(sampled.toPandas()["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    top, shards = build_top(sample, shards, bits)
    shipped = marks.sparkSession.sparkContext.broadcast(_plain(top))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, own, guests in deal(shipped.value, homes, homes[:0], bits):
                every = np.concatenate([own, guests]).view(np.int64)
                columns = {"shard": np.full(len(every), shard), "fingerprint": every, "guest": np.arange(len(every)) >= len(own)}
                yield pa.RecordBatch.from_pydict(columns)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        now = None

        def linked() -> pa.RecordBatch:
            every, guest = map(np.concatenate, zip(*held))
            a, b = close_pairs(every[~guest], every[guest], bits)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            shard, every, guest = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            edges = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1), len(shard)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if held and shard[start] != now:
                    yield linked()
                    held = []
                now = shard[start]
                held.append((every[start:end].view(np.uint64), guest[start:end]))
        if held:
            yield linked()

    placed = marks.select("fingerprint").mapInArrow(place, "shard long, fingerprint long, guest boolean")
    return placed.repartition("shard").sortWithinPartitions("shard").mapInArrow(link, "a long, b long")


def _plain(node: object) -> object:
    """A tree of plain tuples, which tasks can read without this module."""
    return node if isinstance(node, int) else (node.mark, node.radius, _plain(node.inside), _plain(node.outside))


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, bits: int = 2) -> DataFrame:
    """Group documents that are connected by fingerprints differing in at most ``bits`` bits.

    Returns one row per document: the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id of its
    group. Null texts count as empty; texts without words have the fingerprint 0 and are grouped like others. Ids may
    repeat; missing ones don't count as smallest, and a group without any id has none. An empty table gives no rows;
    other columns are ignored.
    """
    described = stored(fingerprint_documents(docs, id_col, text_col, width), "fingerprints")
    marks = stored(described.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows")), "fingerprints")
    number, rows = marks.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    groups = connected_components(link_fingerprints(marks, number, bits)).withColumnRenamed("a", "fingerprint")
    named = marks.join(groups, "fingerprint", "left").withColumn("b", F.coalesce("b", "fingerprint"))
    firsts = named.groupBy("b").agg(F.min("first").alias("component_id"))
    named = stored(named.join(firsts, "b").select("fingerprint", "component_id", (F.col("rows") * FREQUENT > rows).alias("frequent")), "groups")
    # The documents of a frequent fingerprint are not gathered in one task; there are few such fingerprints.
    frequent = F.broadcast(named.where("frequent").drop("frequent"))
    found = described.join(frequent, "fingerprint").unionByName(
        described.join(frequent, "fingerprint", "left_anti").join(named.where("NOT frequent").drop("frequent"), "fingerprint")
    )
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
