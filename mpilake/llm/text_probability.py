"""Log-probabilities of texts from mixed contexts: a binary code for each word, predicted bit by bit.

Every word has an 8-bit code: the most frequent words have their own, others share one by their last two bytes.
Each bit of a code is predicted from the codes before it by several hashed contexts, whose counts cover all
training texts. A gated set of weights combines their log-odds and is refined after every bit while a text is
read. What tells words of one code apart is how often each occurs in the training texts. On top of this, each
word is predicted from the very word before it, by the counts of all pairs of words in the training texts.

Those counts grow with the texts, so no task holds them all. Words go to ranges of hashes, packed by the thousand; a
range counts its own pairs and answers what they add to the texts they came from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mpilake.llm.textarrays import Texts, lower_ascii, mix, row_sums, slices, span_hashes, split_words
from mpilake.session import stored

#: Words whose counts every task knows; the other words' counts are found with those of pairs.
COMMON = 1 << 18

#: Every task also knows pairs of words that are more than this share of all pairs. There are at most so many.
FREQUENT = 10_000

#: Bytes of text whose words share a range of hashes, on average.
RANGE_BYTES = 1 << 24

#: Steps in which the logarithm of a chance is sent, for a power of ten.
STEPS = 1000

#: Codes for single words; the last of them is the end of a text. The other codes are shared.
OWN_CODES = 128

#: Contexts: none, the code before, the two before, the two before the last. Each is hashed to one of ROWS rows of
#: counts for the 256 codes.
CONTEXTS, ROWS = 4, 512

#: Words to which weights are fitted at a time, and for which odds are looked up at a time.
FITTED = 1 << 16

#: Step of the refinement.
RATE = 0.02

#: After a word that occurred so often, what followed it counts as much as the mixed contexts do.
PRIOR = 100.0

#: The hash of the end of a text. Those of words are odd.
END = np.uint64(0)


def read_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (ASCII lower case), each text followed by END; their shared codes; where texts begin."""
    texts = texts._replace(data=lower_ascii(texts.data))
    words = split_words(texts)
    offset = words.offset + np.arange(len(words.offset))
    place = np.arange(len(words.start)) + words.row
    hashes, shared = np.full(offset[-1], END), np.zeros(offset[-1], np.uint8)
    hashes[place] = span_hashes(texts.data, words.start, words.end) | np.uint64(1)
    last = texts.data[words.end - 1].astype(np.uint32) * 31 + texts.data[np.maximum(words.end - 2, words.start)]
    shared[place] = OWN_CODES + last * np.uint32(0x9E3779B1) // np.uint32(1 << 25)
    return hashes, shared, offset


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the one before it; before a text stands an end. Even, so it is never that of a word."""
    before = np.concatenate([np.full(1, END), words])[:-1]
    return mix(before * np.uint64(3) + mix(words + np.uint64(1))) & ~np.uint64(1)


def find_sorted(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted array, and whether it is there at all."""
    if not len(known):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return place, known[place] == keys


class Vocabulary(NamedTuple):
    """Common words (sorted hashes) with counts and codes; all words' number, distinct words, and mass of each code."""

    words: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    tokens: int
    distinct: int
    mass: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word stands among the common ones, and whether it is there at all."""
        distinct, which = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), max(len(self.words) - 1, 0))
        there = self.words[at] == distinct if len(self.words) else np.zeros(len(distinct), bool)
        return at[which], there[which]

    def code(self, hashes: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """The code of each word."""
        at, there = self.find(hashes)
        own = self.codes[at] if len(self.words) else shared
        return np.where(there & (own > 0), own - 1, shared).astype(np.int64)


def count_keys(texts: DataFrame, read: Callable[[Texts], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """How often each key that ``read`` finds occurs in a one-column frame: (key, tag, count).

    ``read`` gives keys and their tags. Tasks add up their own first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, tags, counts = (np.concatenate(c) for c in zip(*held))
            distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
            return distinct, tags[first], np.bincount(which, counts, len(distinct)).astype(np.int64)

        for batch in batches:
            for part in slices(batch.column(0)):
                keys, tags = read(part)
                distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
                held.append((distinct, tags[first], counts))
                if len(held) > 8:
                    held = [merged()]
                    if len(held[0][0]) > 2_000_000:
                        yield as_batch(*held.pop())
        if held:
            yield as_batch(*merged())

    def as_batch(keys: np.ndarray, tags: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(tags.astype(np.int64)), pa.array(counts)], ["key", "tag", "count"])

    rows = texts.mapInArrow(count, "key long, tag long, count long")
    return rows.groupBy("key").agg(F.first("tag").alias("tag"), F.sum("count").alias("count"))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: (word, shared, count). Pairs that are frequent in some part of a task's texts come too.

    Such a pair has null as ``shared``, and its count misses the parts in which it is not frequent.
    """

    def read(part: Texts) -> tuple[np.ndarray, np.ndarray]:
        words, shared, _ = read_words(part)
        distinct, which, counts = np.unique(pair_hashes(words), return_inverse=True, return_counts=True)
        pairs = distinct[which[counts[which] * 2 * FREQUENT > len(words)]]
        return np.concatenate([words, pairs]), np.concatenate([shared.astype(np.int64), np.full(len(pairs), -1)])

    return count_keys(texts, read).select(F.col("key").alias("word"), F.when(F.col("tag") >= 0, F.col("tag")).alias("shared"), "count")


def most_frequent(counted: DataFrame) -> DataFrame:
    """The rows above a count that at most COMMON of them reach."""
    number, least = 0, None
    for row in counted.groupBy("count").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("count")).toLocalIterator():
        number += row["rows"]
        if number > COMMON:
            break
        least = row["count"]
    return counted.where(F.col("count") >= F.lit(least))


def build_vocabulary(counted: DataFrame) -> Vocabulary:
    """Gather the common words (those above a count that at most COMMON words reach) and the totals of all."""
    common = most_frequent(counted).orderBy(F.desc("count"), "word").toPandas()
    words, counts = common["word"].to_numpy(np.int64).view(np.uint64), common["count"].to_numpy(np.int64)
    codes = np.zeros(len(words), np.uint8)
    single = np.flatnonzero(words != END)[: OWN_CODES - 1]
    codes[single] = np.arange(1, len(single) + 1)
    codes[words == END] = OWN_CODES
    mass = np.full(256, 0.5)  # each code leaves room for one word never seen
    totals = counted.groupBy("shared").agg(F.sum(F.col("count") + 0.5).alias("mass"), F.sum("count").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    for row in totals:
        mass[row["shared"]] += row["mass"]
    own = codes > 0
    np.subtract.at(mass, common["shared"].to_numpy(int)[own], counts[own] + 0.5)
    mass[codes[own] - 1] = counts[own] + 0.5
    order = np.argsort(words)
    return Vocabulary(words[order], counts[order], codes[order], sum(r["n"] for r in totals), sum(r["words"] for r in totals), mass)


def context_rows(codes: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Where the row of counts of each context of each word begins (a line for each context). Texts begin after an end."""
    before = np.full((3, len(codes)), OWN_CODES - 1, np.uint32)
    for k in range(3):
        before[k, k + 1 :] = codes[: len(codes) - k - 1]
        for j in range(k + 1):  # no context reaches into the text before
            at = offset[:-1] + j
            before[k, at[at < offset[1:]]] = OWN_CODES - 1
    one, two, three = before
    hashed = [np.zeros_like(one), one]
    hashed += [(a * np.uint32(256) + b + np.uint32(1)) * np.uint32(0x9E3779B1) >> np.uint32(23) for a, b in ((one, two), (two, three))]
    return (np.stack(hashed).astype(np.int32) + np.arange(CONTEXTS, dtype=np.int32)[:, None] * ROWS) * 256


def count_bits(texts: DataFrame, vocabulary: Vocabulary, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of a set bit at every node of the code tree (1 to 255) in every row, and the counts of the given pairs.

    All texts are counted. The size of neither depends on the data.
    """
    shipped = texts.sparkSession.sparkContext.broadcast((tuple(vocabulary), pairs))
    slots = CONTEXTS * ROWS * 256

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pairs = Vocabulary(*shipped.value[0]), shipped.value[1]
        found = np.zeros(slots + len(pairs), np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                words, shared, offset = read_words(part)
                codes = vocabulary.code(words, shared)
                for row in context_rows(codes, offset):
                    found[:slots] += np.bincount(row + codes, minlength=slots)
                place, there = find_sorted(pairs, pair_hashes(words))
                found[slots:] += np.bincount(place[there], minlength=len(pairs))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"slot": used, "count": found[used]})

    table = texts.mapInArrow(count, "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count")).toPandas()
    found = np.zeros(slots + len(pairs))
    found[table["slot"].to_numpy(int)] = table["count"]
    below, odds = found[:slots].reshape(-1, 256), np.zeros((CONTEXTS * ROWS, 256), np.float32)
    for depth in range(7, -1, -1):
        odds[:, 1 << depth : 2 << depth] = np.log((below[:, 1::2] + 0.4) / (below[:, ::2] + 0.4))
        below = below[:, ::2] + below[:, 1::2]
    return odds.ravel(), found[slots:]


def signed_odds(codes: np.ndarray, rows: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """What each context says for each of the 8 bits of each code, as log-odds of its true value: (depth, context, word)."""
    code, depth = codes.astype(np.int32) | 256, np.arange(8, dtype=np.int32)[:, None]
    side = ((code >> (7 - depth) & 1) * 2 - 1).astype(np.float32)
    return odds.take(rows + (code >> (8 - depth))[:, None]) * side[:, None]


def mix_bits(codes: np.ndarray, offset: np.ndarray, odds: np.ndarray, weights: np.ndarray, rate: float) -> np.ndarray:
    """Log10 probability of each word's code.

    The gate picks the weights by the depth in the code. Every text starts with the given weights and refines its own
    after each word, to its end. Texts are read side by side, the longest to the last.
    """
    rows, length = context_rows(codes, offset), np.diff(offset)
    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    starts = np.concatenate([[0], np.cumsum(active)])
    text = np.repeat(np.argsort(order), length)
    turn = np.empty(len(codes), np.int64)  # all first words, then all second ones, and so on
    turn[starts[np.arange(len(codes)) - np.repeat(offset[:-1], length)] + text] = np.arange(len(codes))
    own = np.repeat(weights.astype(np.float32)[None], len(length), 0)  # text, depth, context
    chances, loaded, end = np.empty((len(codes), 8), np.float32), 0, 0
    for first, after in zip(starts.tolist(), starts[1:].tolist()):
        if after > end:
            loaded, end = first, max(after, int(starts[np.searchsorted(starts, first + FITTED, "right") - 1]))
            at = turn[loaded:end]
            inputs = np.ascontiguousarray(signed_odds(codes[at], rows[:, at], odds).transpose(2, 0, 1))
        one, gate = inputs[first - loaded : after - loaded], own[: after - first]
        total = np.einsum("tdc,tdc->td", gate, one)
        chance = 1 / (1 + np.exp(-total.clip(-9, 9, out=total)))
        chances[first:after] = chance
        gate += one * ((1 - chance) * np.float32(rate))[:, :, None]
    out = np.empty(len(codes), np.float32)
    out[turn] = np.log10(chances).sum(1)
    return out


def fit_weights(codes: np.ndarray, rows: np.ndarray, odds: np.ndarray, passes: int = 4) -> np.ndarray:
    """The weights under which the codes are likeliest, by Newton's method; few words leave them near the mean."""
    inputs = signed_odds(codes, rows, odds)
    start = np.full((8, CONTEXTS), 1 / CONTEXTS)
    weights = start
    for _ in range(passes):
        chance = 1 / (1 + np.exp(np.clip(-(weights.astype(np.float32)[:, None] @ inputs)[:, 0], -9, 9)))
        slope = (inputs @ (1 - chance)[:, :, None])[:, :, 0] - (weights - start)
        curve = (inputs * (chance * (1 - chance))[:, None]) @ inputs.transpose(0, 2, 1) + np.eye(CONTEXTS)
        weights = weights + np.linalg.solve(curve, slope[:, :, None])[:, :, 0]
    return weights


def first_weights(texts: DataFrame, vocabulary: Vocabulary, odds: np.ndarray) -> np.ndarray:
    """Weights fitted to every run of FITTED words of all texts, averaged by words."""
    shipped = texts.sparkSession.sparkContext.broadcast((tuple(vocabulary), odds))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, odds = Vocabulary(*shipped.value[0]), shipped.value[1]
        total, number = np.zeros((8, CONTEXTS)), 0
        for batch in batches:
            for part in slices(batch.column(0)):
                words, shared, offset = read_words(part)
                codes = vocabulary.code(words, shared)
                rows = context_rows(codes, offset)
                for at in range(0, len(codes), FITTED):
                    run = slice(at, at + FITTED)
                    total += fit_weights(codes[run], rows[:, run], odds) * len(codes[run])
                number += len(codes)
        yield pa.RecordBatch.from_pydict({"slot": np.arange(total.size + 1), "value": np.append(total, number)})

    sums = texts.mapInArrow(fit, "slot long, value double").groupBy("slot").agg(F.sum("value").alias("value")).orderBy("slot").toPandas()
    total = sums["value"].to_numpy(float)
    if not len(total) or not total[-1]:
        return np.full((8, CONTEXTS), 1 / CONTEXTS, np.float32)
    return (total[:-1] / total[-1]).reshape(8, CONTEXTS).astype(np.float32)


class TextModel(NamedTuple):
    """What every task needs for scoring, and the training texts, whose pairs of words are counted while scoring."""

    vocabulary: Vocabulary
    odds: np.ndarray
    weights: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    texts: DataFrame


def train(docs: DataFrame, text_col: str = "text") -> TextModel:
    """Count words and bits over all texts, and fit the first weights to all of them."""
    texts = docs.select(F.col(text_col).alias("text"))
    found = stored(count_words(texts), "words")
    vocabulary = build_vocabulary(found.where("shared IS NOT NULL"))
    pairs = found.where(F.col("shared").isNull() & (F.col("count") * FREQUENT > vocabulary.tokens)).select("word").toPandas()
    frequent = np.sort(pairs["word"].to_numpy(np.int64).view(np.uint64))
    odds, frequent_counts = count_bits(texts, vocabulary, frequent)
    return TextModel(vocabulary, odds, first_weights(texts, vocabulary, odds), frequent, frequent_counts, texts)


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes first, so that bytes that are mostly zero compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def steps(rows: np.ndarray) -> np.ndarray:
    """Ascending row numbers as the steps between them."""
    return np.diff(rows, prepend=0).astype(np.uint32)


class Asked(NamedTuple):
    """Words of some rows that are sent to a range, in the order of their rows.

    ``keys`` are 40 bits of each pair's hash, ``chances`` negative logarithms in STEPS with the highest bit set where the
    text is one to learn from. Words whose counts tasks don't know come with their hashes, in ``words``.
    """

    keys: np.ndarray
    rows: np.ndarray
    chances: np.ndarray
    words: np.ndarray

    def packed(self) -> tuple[bytes, ...]:
        low, high = (self.keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), (self.keys >> np.uint64(32)).astype(np.uint8)
        return low.tobytes() + high.tobytes(), pack(steps(self.rows)), self.chances.tobytes(), self.words.tobytes()

    @staticmethod
    def unpacked(keys: bytes, rows: bytes, chances: bytes, words: bytes) -> Asked:
        split = len(keys) // 5 * 4
        both = np.frombuffer(keys[:split], np.uint32).astype(np.uint64) | np.frombuffer(keys[split:], np.uint8).astype(np.uint64) << np.uint64(32)
        return Asked(both, np.cumsum(unpack(rows, np.uint32)), np.frombuffer(chances, np.uint16), np.frombuffer(words, np.uint64))


def answer(asked: Asked) -> np.ndarray:
    """What each word adds to its text: known (0 or 1), log10 of its count, and what is learned from the word before.

    With n the count of the word before and c that of the pair, a word's chance p becomes (c + PRIOR p) / (n + PRIOR).
    Each word is once the one before, so its n is dealt with at its own place.
    """
    learned = asked.chances >> 15
    chance = 10.0 ** ((asked.chances & 0x7FFF) / -STEPS)

    def counted(keys: np.ndarray) -> np.ndarray:
        _, which = np.unique(keys, return_inverse=True)
        return np.bincount(which, learned)[which] if len(keys) else np.zeros(0)

    known, base, own = np.zeros(len(chance)), np.zeros(len(chance)), np.zeros(len(chance))
    if len(asked.words):
        count = counted(asked.words)
        known, base, own = count > 0, np.log10(count + 0.5), -np.log10(1 + count / PRIOR)
        chance = chance * (count + 0.5)
    return np.stack([known, base, own + np.log10(1 + counted(asked.keys) / (PRIOR * chance))])


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows of batches that are sorted by their first column, for each of its values."""
    key, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            value = row[batch.schema.names[0]]
            if held and value != key:
                yield key, held
                held = []
            key = value
            held.append(row)
    if held:
        yield key, held


def score_texts(docs: DataFrame, model: TextModel, id_col: str = "doc_id", text_col: str = "text", learned: Column | None = None) -> DataFrame:
    """Score every whole text. One row per row of the table: the id and

    ``n_tokens`` (words and one end), ``n_known`` (those in the training texts), ``base_score`` (log10 probability
    from word counts alone), ``score`` (log10 probability by the model) and ``bits_per_byte`` (null without bytes).
    If ``docs`` hold the training texts, ``learned`` may say which they are, and they are not read once more.
    Null texts count as empty: they have the end alone. Ids may repeat or be missing. An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    one = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(True).alias("scored"), (F.lit(False) if learned is None else learned).alias("learned"))
    if learned is None:
        one = one.unionByName(model.texts.select(F.lit(None).cast(kind).alias("id"), "text", F.lit(False).alias("scored"), F.lit(True).alias("learned")))
    size = one.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    shipped = docs.sparkSession.sparkContext.broadcast((tuple(model.vocabulary), *model[1:5]))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, odds, weights, frequent, frequent_counts = shipped.value
        vocabulary = Vocabulary(*vocabulary)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch.column(1)):
                chunk += 1
                words, shared, offset = read_words(part)
                ids, scored, learn = (batch.column(c).slice(part.first, len(offset) - 1) for c in (0, 2, 3))
                row = np.repeat(np.arange(len(ids), dtype=np.int64), np.diff(offset))
                at, there = vocabulary.find(words)
                count = np.where(there, vocabulary.counts[at] if len(vocabulary.counts) else 0, 0)
                known = np.where(there, np.log10(count + 0.5), 0.0)
                codes, coded = vocabulary.code(words, shared), np.zeros(len(words))
                if scored.true_count:
                    coded = mix_bits(codes, offset, odds, weights, RATE) - np.log10(vocabulary.mass[codes])
                chance, pairs = coded + known, pair_hashes(words)
                place, usual = find_sorted(frequent, pairs)
                usual &= there
                coded = coded - np.log10(1 + count / PRIOR)
                coded[usual] += np.log10(1 + frequent_counts[place[usual]] / (PRIOR * 10.0 ** chance[usual]))
                sums = [np.diff(offset), row_sums(there, offset), row_sums(known, offset), row_sums(coded.astype(float), offset), np.diff(part.bounds)]
                records = [(chunk % ranges, chunk, ids.filter(scored).to_pylist(), np.stack(sums)[:, scored.to_numpy(zero_copy_only=False)].astype(float).tobytes(), pack(steps(np.flatnonzero(scored))), b"", b"")]
                sent = np.clip(-chance * STEPS, 0, 0x7FFF).astype(np.uint16) | learn.to_numpy(zero_copy_only=False)[row].astype(np.uint16) << np.uint16(15)
                for which, by, rare in ((np.flatnonzero(there & ~usual), pairs, False), (np.flatnonzero(~there), words, True)):
                    target = (by[which] >> np.uint64(1)) % np.uint64(ranges)
                    order = np.argsort(target.astype(np.uint16) if ranges <= 1 << 16 else target, kind="stable")
                    which, target = which[order], target[order]
                    edges = [0, *(np.flatnonzero(target[1:] != target[:-1]) + 1), len(which)] if len(which) else [0]
                    for a, b in zip(edges, edges[1:]):
                        own = which[a:b]
                        asked = Asked(pairs[own] >> np.uint64(24), row[own], sent[own], words[own] if rare else words[:0])
                        records.append((int(target[a]), chunk, None, *asked.packed()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)], names)

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, records in grouped(batches):
            made = [(r["chunk"], r["ids"], r["keys"], r["rows"]) for r in records if r["ids"] is not None]
            for rare in (False, True):
                own = [r for r in records if r["ids"] is None and bool(r["words"]) == rare]
                if not own:
                    continue
                parts = [Asked.unpacked(r["keys"], r["rows"], r["chances"], r["words"]) for r in own]
                added = answer(Asked(*map(np.concatenate, zip(*parts))))
                start = 0
                for r, part in zip(own, parts):
                    rows, first = np.unique(part.rows, return_index=True)
                    sums = np.add.reduceat(added[:, start : start + len(part.rows)], first, axis=1)
                    start += len(part.rows)
                    made.append((r["chunk"], None, (sums if rare else sums[2:]).astype(np.float64 if rare else np.float32).tobytes(), pack(steps(rows))))
            for at in range(0, len(made), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made[at : at + 1000]), types[1:])], names[1:5])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, records in grouped(batches):
            whole = next(r for r in records if r["ids"] is not None)
            rows = np.cumsum(unpack(whole["rows"], np.uint32))
            if not len(rows):
                continue
            sums = np.zeros((5, int(rows[-1]) + 1))
            sums[:, rows] = np.frombuffer(whole["keys"]).reshape(5, -1)
            for r in records:
                if r["ids"] is None:
                    at = np.cumsum(unpack(r["rows"], np.uint32))
                    rare = len(r["keys"]) == 24 * len(at)
                    added = np.frombuffer(r["keys"], np.float64 if rare else np.float32).reshape(-1, len(at))
                    inside = at < sums.shape[1]
                    sums[1 if rare else 3 : 4, at[inside]] += added[:, inside]
            sums = sums[:, rows]
            yield pa.RecordBatch.from_arrays([pa.array(whole["ids"], types[2].value_type), *(pa.array(s) for s in sums)], ["id", *totals])

    names = ["range", "chunk", "ids", "keys", "rows", "chances", "words"]
    asked = f"range long, chunk long, ids array<{kind}>, keys binary, rows binary, chances binary, words binary"
    types = [to_arrow_type(field.dataType) for field in StructType.fromDDL(asked)]
    totals = ["n_tokens", "n_known", "counts", "coded", "n_bytes"]
    questions = one.mapInArrow(ask, asked).repartition("range").sortWithinPartitions("range", "chunk")
    answers = questions.mapInArrow(reply, f"chunk long, ids array<{kind}>, keys binary, rows binary").repartition("chunk").sortWithinPartitions("chunk")
    sums = answers.mapInArrow(add_up, f"id {kind}, {', '.join(f'{name} double' for name in totals)}")
    whole = float(np.log10(model.vocabulary.tokens + 0.5 * (model.vocabulary.distinct + 1)))
    total = F.col("counts") + F.col("coded")
    return sums.select(
        F.col("id").alias(id_col),
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        (F.col("counts") - F.col("n_tokens") * whole).alias("base_score"),
        total.alias("score"),
        F.try_divide(-total * float(np.log2(10)), F.col("n_bytes")).alias("bits_per_byte"),
    )
