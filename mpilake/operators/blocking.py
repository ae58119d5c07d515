"""Comparison of records within blocks: all pairs of a block without a row for each pair.

Records that share a key value form a block. A placeholder birth date or a common name beginning makes blocks of very
many records, so a block is cut into tiles, and every two tiles meet in one group of bounded size: groups, not
blocks, are dealt to tasks. A task goes through the pairs of its groups as arrays. Where only pairs above a threshold are
wanted, the letters that two names share limit how similar they can be, and few names are compared letter by letter.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mpilake.functions.similarity import lcs_lengths, lcs_of_pairs

#: Records of a tile, on average, and pairs that a task handles at a time.
TILE, PAIRS = 2048, 1 << 19

#: What records are compared by, next to their names. Missing values are null.
FIELDS = ["birth_date", "strong", "city_key", "prefix", "fold"]


#: Kinds of blocks, as numbers and as names.
BLOCKS = ["prefix", "birth", "cin"]

#: Types of what a pair can give next to fields of its two ids.
PAIR_TYPES = {"block": "int", "block_name": "string", "similarity": "double", "score": "int"}


class Weights(NamedTuple):
    """Score of equal fields and of equal names in thousandths, and the least score wanted (none: all pairs)."""

    name: int
    birth: int
    strong: int
    city: int
    least: int | None


def name_scores(lcs: np.ndarray, total: np.ndarray, weight: int) -> np.ndarray:
    """``weight`` times 2 LCS / total length, rounded half up; two empty names are equal."""
    return np.where(total == 0, weight, (4 * weight * lcs + total) // (2 * np.maximum(total, 1)))


def letter_marks(names: list[str]) -> np.ndarray:
    """128 bits for each name. A letter sets a bit, and its second, third, ... occurrence another one each."""
    marks = np.zeros((len(names), 2), np.uint64)
    bits: dict[tuple[str, int], int] = {}
    for i, name in enumerate(names):
        found, seen = 0, {}
        for letter in name:
            seen[letter] = turn = seen.get(letter, 0) + 1
            key = (letter, turn)
            if key not in bits:
                bits[key] = 1 << zlib.crc32(f"{letter}{turn}".encode()) % 128
            found |= bits[key]
        marks[i] = found & 0xFFFFFFFFFFFFFFFF, found >> 64
    return marks


def most_shared(marks: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """No less than the LCS of two names: each bit that only one name sets stands for a letter the other one lacks."""
    one, two = marks[a], marks[b]
    lacking = [np.bitwise_count(x & ~y).sum(1, dtype=np.int64) for x, y in ((one, two), (two, one))]
    return np.minimum(lengths[a] - lacking[0], lengths[b] - lacking[1])


def codes(column: pa.ChunkedArray) -> np.ndarray:
    """Equal numbers for equal values, and -1 for missing ones."""
    return column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)


def ranks(ids: pa.Array) -> np.ndarray:
    """The place of each id in their order; ids of several fields are ordered by the first, then the second, ..."""
    columns = ids.flatten() if pa.types.is_struct(ids.type) else [ids]
    table = pa.table(columns, [str(i) for i in range(len(columns))])
    order = pc.sort_indices(table, sort_keys=[(name, "ascending") for name in table.column_names]).to_numpy()
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places


def partner_ranges(group: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the rows it is paired with: later ones of its group, but if the group has two tiles, all of the other."""
    at = np.arange(len(group))
    first = np.concatenate([[True], group[1:] != group[:-1]])
    number = np.cumsum(first) - 1
    ends = np.append(np.flatnonzero(first)[1:], len(group))
    second = np.full(len(ends), -1)
    other = np.flatnonzero(side == 2)
    second[number[other][::-1]] = other[::-1]  # where the second tile begins
    start = np.where(side == 0, at + 1, np.where(side == 1, second[number], ends[number]))
    start = np.where(start < 0, ends[number], start)  # the second tile is empty
    return start, ends[number]


#: Columns of pairs whose ids are plain values.
PLAIN_PAIRS = {"a": "a", "b": "b", "block": "block", "score": "score"}


def compare(rows: pa.Table, weights: Weights, kinds: int, columns: dict[str, str] = PLAIN_PAIRS) -> Iterator[pa.RecordBatch]:
    """The pairs of whole groups. A pair with several keys in common is given where the first of them is."""
    fields = {name: codes(rows[name]) for name in FIELDS}
    keys = np.stack([codes(rows[f"key{k}"]) for k in range(kinds)])
    kind = rows["kind"].to_numpy()
    names = np.array([*rows["lname"].to_pylist(), None], object)[:-1]
    lengths = np.array([len(name) for name in names])
    marks = letter_marks(names) if weights.least is not None else None
    start, end = partner_ranges(codes(rows["group"]), rows["side"].to_numpy())
    counts = np.maximum(end - start, 0)
    total = np.concatenate([[0], np.cumsum(counts)])
    ids = rows["id"].combine_chunks()
    rank = ranks(ids)

    def equal(name: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (fields[name][a] == fields[name][b]) & (fields[name][a] >= 0)

    for low in range(0, int(total[-1]), PAIRS):
        high = min(low + PAIRS, int(total[-1]))
        a = np.repeat(np.arange(len(counts)), np.diff(np.clip(total, low, high)))
        b = (start - total[:-1])[a] + np.arange(low, high)
        shared = (keys[:, a] == keys[:, b]) & (keys[:, a] >= 0)
        here = shared.argmax(0) == kind[a]
        here &= shared.any(0)
        a, b = a[here], b[here]
        birth, strong, city, prefix = (equal(name, a, b) for name in FIELDS[:4])
        other = weights.birth * birth + weights.strong * strong + weights.city * city
        both = lengths[a] + lengths[b]
        if weights.least is not None:
            # Equal in all three parts of the exact key, of which missing ones are equal too, unless all are missing.
            parts = [fields[name][a] == fields[name][b] for name in ("birth_date", "strong", "fold")]
            known = (fields["birth_date"][a] >= 0) | (fields["strong"][a] >= 0) | (fields["fold"][a] >= 0)
            exact = (birth & strong) | (parts[0] & parts[1] & parts[2] & known)
            open_pairs = np.flatnonzero(~exact & (birth | strong | prefix) & (other + name_scores(np.minimum(lengths[a], lengths[b]), both, weights.name) >= weights.least))
            bound = most_shared(marks, lengths, a[open_pairs], b[open_pairs])
            kept = open_pairs[other[open_pairs] + name_scores(bound, both[open_pairs], weights.name) >= weights.least]
            a, b, other, both, birth, prefix = (x[kept] for x in (a, b, other, both, birth, prefix))
            lcs = lcs_lengths(names[a], names[b])  # few pairs are left
        else:
            lcs = lcs_of_pairs(names, a, b)
        score = other + name_scores(lcs, both, weights.name)
        good = np.flatnonzero(score >= (weights.least or 0))
        early, late = (np.where((rank[a] < rank[b]) == way, a, b)[good] for way in (True, False))
        block = np.where(prefix, 0, np.where(birth, 1, 2))[good].astype(np.int32)

        def made(source: str) -> pa.Array:
            side, _, field = source.partition(".")
            if side in ("a", "b"):
                return (ids.field(field) if field else ids).take(pa.array(early if side == "a" else late))
            if source == "block_name":
                return pa.array(BLOCKS).take(pa.array(block))
            if source == "similarity":
                return pa.array(np.where(both == 0, 1.0, 2.0 * lcs / np.maximum(both, 1))[good])
            return pa.array(block if source == "block" else score[good].astype(np.int32))

        yield pa.RecordBatch.from_arrays([made(source) for source in columns.values()], list(columns))


def pair_groups(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """Deal the rows of every block to groups of at most two tiles, so that each pair of a block meets in one group."""
    named = [f"key{k}" for k in range(len(keys))]
    fields = ["id", "lname", *FIELDS, *named]
    missing = [F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c) for c in ("birth_date", "strong", "prefix", "fold")]
    slim = rows.select("id", "lname", "city_key", *missing, *(key.alias(name) for key, name in zip(keys, named)))
    entries = F.posexplode(F.array(*named)).alias("kind", "value")
    entered = slim.select(*fields, entries).where("value IS NOT NULL")
    # Only blocks of more than a tile are cut. They are few, so that rows need not be moved to learn of them. Blocks are counted
    # by a hash: if two share one, both are cut into more tiles than they need.
    entered = entered.withColumn("block", F.xxhash64("kind", "value"))
    large = entered.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > TILE)
    tiled = entered.join(F.broadcast(large), "block", "left").withColumn("tiles", F.coalesce(F.ceil(F.col("size") / TILE), F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    side = F.when(F.col("tile") == F.col("other"), 0).when(F.col("tile") < F.col("other"), 1).otherwise(2)
    # A digest names a group; its rows are still compared by the keys themselves.
    group = F.unhex(F.md5(F.concat_ws("\u0001", "kind", "value", low, high)))
    # A few rows make very many pairs, so the number of tasks must not follow from the size of the rows.
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    dealt = tiled.select(group.alias("group"), side.alias("side"), "kind", *fields).repartition(tasks, "group")
    # One record has no pairs. A group lies whole in its task, so that is seen there.
    return dealt.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("group"))).where("n > 1").drop("n")


def pairs_in_blocks(rows: DataFrame, keys: list[Column], weights: Weights, columns: dict[str, str] = PLAIN_PAIRS) -> DataFrame:
    """Pairs (a, b) of the ids of ``rows`` that share at least one key, each pair once and the lesser id first.

    ``rows`` has ``id``, ``lname`` and FIELDS; ``keys`` are text expressions over them, null where a row takes no part. With
    ``weights.least`` only pairs that score at least that much are given, and none that match exactly.

    ``columns`` says what each column of the result holds: ``a`` and ``b``, or fields of them such as ``a.source_system``;
    ``block`` (0: equal name prefix, else 1: equal birth date, else 2) or ``block_name``; ``similarity`` of the names;
    ``score``. Very many pairs are read fastest if they come with just the columns that are needed, none of them nested.
    """
    kinds = len(keys)
    types = {side: rows.schema["id"].dataType for side in "ab"}
    types |= {f"{side}.{f.name}": f.dataType for side in "ab" for f in getattr(types[side], "fields", [])}
    schema = ", ".join(f"`{name}` {PAIR_TYPES.get(source) or types[source].simpleString()}" for name, source in columns.items())
    placed = pair_groups(rows, keys).sortWithinPartitions("group", "side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(0)
            last = groups[-1].as_py()
            if held and held[0].column(0)[-1].as_py() != last or groups[0].as_py() != last:
                # All groups but the last one are complete.
                cut = int(np.flatnonzero(codes(pa.chunked_array([groups])) != codes(pa.chunked_array([groups]))[-1]).max(initial=-1)) + 1
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)]), weights, kinds, columns)
                held = [batch.slice(cut)]
            else:
                held.append(batch)
        if held:
            yield from compare(pa.Table.from_batches(held), weights, kinds, columns)

    return placed.mapInArrow(run, schema)


# Ship this module's code by value, so Python workers need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
