"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is the weighted set of its runs of five words; a run that occurs again counts as another element, so
weights are term frequency times inverse document frequency. Improved consistent weighted sampling draws the
same element from two documents with a probability equal to their weighted Jaccard similarity. Bands of draws
propose pairs, and every pair that can join two groups is verified by its similarity itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.llm.components import connected_components
from mpilake.llm.rows import has_clear_ids, with_row_key, without_rows
from mpilake.llm.textarrays import Texts, mix, reduce_rows, slices, span_hashes, split_words, window_hashes
from mpilake.session import stored

#: Draws in a band and bands: 0.9998 of the pairs at similarity 0.8 share a band, and more of those above it.
ROWS, BANDS = 4, 16

#: Hashed counts of document frequency, levels to which weights are rounded for sampling, random triples.
FREQUENCIES, LEVELS, DRAWS = 1 << 16, 32, 1 << 16


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 32-bit codes of each text's runs of words, and where texts begin.

    The second and later occurrences of a run get codes of their own. A shorter text has one run, all its words.
    """
    words = split_words(texts)
    runs, offset = window_hashes(span_hashes(texts.data, words.start, words.end), words.offset, width)
    row = np.repeat(np.arange(len(offset) - 1, dtype=np.uint64) << np.uint64(32), np.diff(offset))
    keys = np.sort(row | runs >> np.uint64(32))
    again = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    if len(again):
        place = np.arange(len(keys))
        new = np.ones(len(keys), bool)
        new[again] = False
        turn = (place - np.maximum.accumulate(np.where(new, place, 0)))[again]
        keys[again] = row[again] | mix(keys[again] << np.uint64(32) | turn.astype(np.uint64)) >> np.uint64(32)
        keys = np.sort(keys)
    return keys.astype(np.uint32), offset


def inverse_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """The weight of each hashed element: ln(1 + n / (df + n / 100)) for n texts, df of which hold it.

    Counted over all texts. An element of less than a hundredth of the texts has nearly full weight, so that
    large groups of near copies stay as similar as small ones; only what the corpus repeats everywhere fades.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, number = np.zeros(FREQUENCIES + 1, np.int64), 0
        for batch in batches:
            for part in slices(batch.column(0)):
                codes, offset = shingles(part, width)
                row = np.repeat(np.arange(len(offset) - 1, dtype=np.int64) * FREQUENCIES, np.diff(offset))
                own = np.sort(row + codes % FREQUENCIES)
                own = own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
                found[:-1] += np.bincount(own % FREQUENCIES, minlength=FREQUENCIES)
                number += len(offset) - 1
        found[-1] = number
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"slot": used, "count": found[used]})

    table = texts.mapInArrow(count, "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count")).toPandas()
    found = np.zeros(FREQUENCIES + 1)
    found[table["slot"].to_numpy(int)] = table["count"]
    number = max(found[-1], 1)
    return np.log1p(number / (found[:-1] + number / 100)).astype(np.float32)


def sampling_table(weights: np.ndarray, seed: int = 23) -> tuple[np.ndarray, np.ndarray]:
    """For each rounded weight and random triple (r, c, beta) the value whose minimum picks the sample; weights' levels.

    With t = floor(ln w / r + beta) and y = exp(r (t - beta)) the value is c / (y exp(r)). An element has the same
    weight in every document, so t need not be part of the sample. Values come as their bit patterns, which
    have the same order.
    """
    draw = np.random.default_rng(seed)
    r, c, beta = draw.gamma(2, 1, DRAWS), draw.gamma(2, 1, DRAWS), draw.random(DRAWS)
    low, high = np.log(weights.min()), np.log(weights.max()) + 1e-6
    levels = ((np.log(weights) - low) / (high - low) * LEVELS).astype(np.int32)
    logs = low + (np.arange(LEVELS)[:, None] + 0.5) * (high - low) / LEVELS
    values = np.log(c) - r * (np.floor(logs / r + beta) - beta) - r
    return np.exp(values).astype(np.float32).view(np.uint32).ravel(), levels * DRAWS


def describe(docs: DataFrame, weights: np.ndarray, width: int) -> DataFrame:
    """For each (id, text): the codes, a digest of them, and the hash of each band (none for texts without words)."""
    shipped = docs.sparkSession.sparkContext.broadcast(weights)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, levels = sampling_table(shipped.value)
        turns = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            for part in slices(batch.column(1)):
                codes, offset = shingles(part, width)
                level = levels[codes % FREQUENCIES]
                wide = codes.astype(np.uint64)
                bands = np.zeros((len(offset) - 1, BANDS), np.uint64)
                for k, turn in enumerate(turns):
                    drawn = codes ^ turn
                    drawn *= turn
                    drawn ^= drawn >> np.uint32(15)
                    drawn *= np.uint32(0x846CA68B)
                    value = values.take(level + (drawn >> np.uint32(16)).astype(np.int32)).astype(np.uint64)
                    chosen = reduce_rows(np.minimum, value << np.uint64(32) | wide, offset)
                    band = bands[:, k // ROWS]
                    band[:] = mix(band * np.uint64(3) + (chosen & np.uint64(0xFFFFFFFF)) + np.uint64(k))
                digest = mix(reduce_rows(np.add, mix(wide + np.uint64(1)), offset))
                full = np.diff(offset) > 0
                raw, ends = codes.tobytes(), (4 * offset).tolist()
                ids = batch.column(0).slice(part.first, len(full))
                listed = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32), bands[full].ravel().view(np.int64))
                packed = pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, pa.array(digest.view(np.int64)), pa.array(np.diff(offset)), packed, listed], ["id", "digest", "size", "codes", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sample, f"id {kind}, digest long, size long, codes binary, bands array<long>")


def similarities(pairs: DataFrame, described: DataFrame, weights: np.ndarray) -> DataFrame:
    """The weighted Jaccard similarity of each pair (a, b)."""
    shipped = pairs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shipped.value.astype(np.float64)
        for batch in batches:
            found = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = (np.frombuffer(x.as_buffer(), np.uint32) for x in (one, two))
                every = np.sort(np.concatenate([one, two]))
                shared = weight[every[1:][every[1:] == every[:-1]] % FREQUENCIES].sum()
                found.append(shared / (weight[every % FREQUENCIES].sum() - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    sets = described.select("id", "codes")
    first, second = (sets.select(F.col("id").alias(side), F.col("codes").alias(f"{side}_codes")) for side in "ab")
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "a_codes", "b_codes")
    return joined.mapInArrow(compare, f"a {kind}, b {kind}, similarity double")


def rare_parts(sets: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The elements of each (id, group, codes) of which two similar documents must share one.

    Elements are ordered from rare to common. If two documents are similar, the elements from the first one they
    share onwards weigh at least ``threshold`` of either, so it is enough to list those before that point. ``rest`` is the
    weight from the element onwards, ``total`` that of the document.
    """
    shipped = sets.sparkSession.sparkContext.broadcast(weights)

    def list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes = np.frombuffer(batch.column(2)[row].as_buffer(), np.uint32)
                weight = shipped.value[codes % FREQUENCIES].astype(np.float64)
                order = np.lexsort((codes, -weight))
                after = np.cumsum(weight[order][::-1])[::-1]
                rest = after[after >= after[0] * (threshold - 1e-6)]
                part = pa.array(codes[order][: len(rest)].astype(np.int64))
                same = [batch.column(c).take(pa.array(np.full(len(part), row))) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*same, part, pa.array(rest), pa.array(np.full(len(rest), after[0]))], ["id", "group", "element", "rest", "total"])

    kind = sets.schema["id"].dataType.simpleString()
    return sets.select("id", "group", "codes").mapInArrow(list_parts, f"id {kind}, group {kind}, element long, rest double, total double")


def similar_groups(bands: DataFrame, described: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Connect all documents that share a band and are similar, without comparing all pairs of a band.

    Returns (a, b) for every document a but the smallest of its group, which is b. First each member of a shared
    band is compared with the one that shares bands with the most documents, as the original of many altered copies
    does; this settles bands of near copies. Members of the other bands are then compared with those of other groups,
    but only where they share one of the rare elements that similar documents must share, and where the elements
    from there on weigh enough for that: a passage that many different documents quote does not.
    """
    bands = bands.select(F.posexplode("bands").alias("band", "bucket"), "id").select(F.xxhash64("band", "bucket").alias("bucket"), "id")
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = bands.join(shared, "bucket")
    members = stored(members.join(members.groupBy("id").agg(F.sum("size").alias("partners")), "id").drop("size"), "bands")
    firsts = members.groupBy("bucket").agg(F.max(F.struct("partners", "id"))["id"].alias("first"))
    members = members.join(firsts, "bucket").where("id <> first")
    pairs = members.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    measured = similarities(pairs, described, weights)
    groups = connected_components(measured.where(F.col("similarity") >= threshold).select("a", "b"))

    named = members.join(groups.withColumnRenamed("a", "id"), "id", "left").select("bucket", "id", F.coalesce("b", "id").alias("group"))
    mixed = named.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    still_open = named.join(mixed, "bucket", "left_semi").select("id", "group").distinct()
    parts = stored(rare_parts(described.join(still_open, "id"), weights, threshold), "elements")

    sizes = parts.groupBy("element", "group").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("element").agg(F.max(F.struct("size", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    parts = parts.join(largest.where("groups > 1").select("element", F.col("largest.group").alias("largest")), "element")
    others = parts.where("group <> largest").select("element", *(F.col(c).alias(f"other_{c}") for c in ("id", "group", "rest", "total")))
    close = F.least("rest", "other_rest") * (1 + threshold) >= (F.col("total") + F.col("other_total")) * (threshold - 1e-6)
    once = (F.col("group") == F.col("largest")) | (F.col("id") < F.col("other_id"))
    compared = parts.join(others, "element").where((F.col("group") != F.col("other_group")) & close & once)
    pairs = compared.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()
    similar = similarities(pairs, described, weights).where(F.col("similarity") >= threshold).select("a", "b")
    return connected_components(groups.unionByName(similar))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Group documents that are connected by pairs of at least the given similarity.

    Returns one row per document: the id, ``class_id`` (the smallest id of its group), ``class_size`` and ``kept``
    (true for one row of the group, one with that id). Texts without words, nulls among them, are like no other. Rows
    whose id repeats or is missing are compared one by one; a group without any id has a null ``class_id``. An empty
    table gives no rows; other columns are ignored. Documents with equal sets of runs are one from the start, so large
    groups of copies cost no comparisons.
    """
    if has_clear_ids(docs, id_col):
        return group_rows(docs, id_col, text_col, threshold, width)
    rows, key = with_row_key(docs.select(id_col, text_col), id_col)
    found = group_rows(rows, key, text_col, threshold, width).withColumnRenamed("class_id", "class")
    found = stored(found.join(rows.select(key, F.col(id_col).alias("id")), key), "classes")
    firsts = found.where("id IS NOT NULL").groupBy("class").agg(F.min(F.struct("id", key)).alias("first"))
    found = found.join(firsts, "class", "left")
    kept = F.col(key) == F.coalesce(F.col("first")[key], F.col("class"))
    return found.select(F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size", kept.alias("kept"))


def group_rows(docs: DataFrame, id_col: str, text_col: str, threshold: float, width: int) -> DataFrame:
    """``near_duplicates`` of a table in which every row has an id of its own."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weights = inverse_frequencies(slim.select("text"), width)
    described = stored(describe(slim, weights, width), "shingles")
    alone = F.when(F.col("size") == 0, F.col("id"))
    rows = described.select("id", "digest", "size", alone.alias("alone"))
    firsts = rows.where("size > 0").groupBy("digest", "size").agg(F.min("id").alias("first"))
    bands = described.select("id", "bands").join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    joined = similar_groups(bands, described, weights, threshold)
    classes = firsts.join(joined, F.col("first") == F.col("a"), "left")
    classes = classes.select("digest", "size", F.coalesce("b", "first").alias("class"))
    found = rows.where("size > 0").join(classes, ["digest", "size"]).select("id", F.col("class").alias("class_id"))
    found = stored(found.unionByName(rows.where("size = 0").select("id", F.col("alone").alias("class_id"))), "classes")
    sizes = found.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    found = found.join(sizes, "class_id")
    return found.select(F.col("id").alias(id_col), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Return one row of each group of near duplicates, with all its columns. Ids may repeat or be missing."""
    rows, key = with_row_key(docs, id_col)
    return without_rows(rows, key, group_rows(rows, key, text_col, threshold, width).where("NOT kept").select(key))
