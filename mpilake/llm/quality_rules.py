"""Quality rules for documents: text statistics, and a decision list learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mpilake.llm.samples import labelled
from mpilake.llm.textarrays import Texts, byte_set, row_sums, slices, span_hashes, split_words, window_hashes

SYMBOLS = b"#*$%&|<>"

#: Statistics that are whole numbers, as returned; rules use them as shares of the words or characters.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines"]

#: What the rules may test: a statistic for each unit of another.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "dup_lines_per_line": ("n_dup_lines", "n_lines"),
    "upper_per_char": ("n_upper", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


def repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its text holds it more than once, and whether it stands there earlier already."""
    order = np.lexsort((hashes, row))  # stable: equal hashes stay in text order
    same = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
    later, shared = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later


def count_statistics(texts: Texts) -> list[np.ndarray]:
    """The statistics named in COUNTS for each text."""
    data, bounds = texts.data, texts.bounds
    words = split_words(texts)
    n_words = np.diff(words.offset)
    begins_char = (data & 0xC0) != 0x80
    white = byte_set(b" \t\n\v\f\r")[data]

    def each(flags: np.ndarray) -> np.ndarray:
        return row_sums(flags, bounds)

    lines = split_words(texts, byte_set(b"\n"))
    word_before = np.concatenate([[0], np.cumsum(~white)])
    full = word_before[lines.end] > word_before[lines.start]
    line_row = lines.row[full]
    _, later_line = repeats(span_hashes(data, lines.start[full], lines.end[full]), line_row)
    lines_of = np.bincount(line_row, minlength=len(n_words))
    windows, first = window_hashes(span_hashes(data, words.start, words.end), words.offset, 5)
    shared, _ = repeats(windows, np.repeat(np.arange(len(n_words)), np.diff(first)))
    shared &= np.repeat(n_words >= 5, np.diff(first))
    at = np.flatnonzero(shared)
    at += np.repeat(words.offset[:-1] - first[:-1], np.diff(first))[at]
    covered = np.zeros(len(words.start) + 5, bool)
    for k in range(5):
        covered[at + k] = True
    return [
        n_words,
        each(begins_char & ~white),
        each(byte_set(SYMBOLS)[data]),
        np.bincount(line_row[later_line], minlength=len(n_words)),
        row_sums(covered[: len(words.start)], words.offset),
        each((data >= 65) & (data <= 90)),
        each((data >= 48) & (data <= 57)),
        each(byte_set(b"!?")[data]),
        lines_of,
    ]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its statistics (long columns named in COUNTS); other columns stay.

    Words are runs of characters other than ASCII white space. ``n_symbols`` counts characters of ``SYMBOLS``,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` the words inside runs of
    five words that the text holds at least twice. Null texts count as empty.
    """
    others = [c for c in docs.columns if c != text_col]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [count_statistics(texts) for texts in slices(batch.column(0))] or [[np.zeros(0, np.int64)] * len(COUNTS)]
            counts = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *counts], [*batch.schema.names[1:], *COUNTS])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others), *(f"{c} long" for c in COUNTS)])
    return docs.select(text_col, *others).mapInArrow(measure, schema)


def ratio(name: str) -> Column:
    """A ratio of two statistics; 0 where there is nothing to divide by."""
    part, whole = RATIOS[name]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


class Test(NamedTuple):
    """One threshold: the statistic is above (or at most) a value."""

    statistic: str
    above: bool
    value: float


class Rule(NamedTuple):
    """A conjunction of thresholds and the share of low-quality documents among those it matched in testing."""

    tests: tuple[Test, ...]
    precision: float


def _matches(tests: tuple[Test, ...], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    found = np.ones(size, bool)
    for t in tests:
        found &= (values[t.statistic] > t.value) == t.above
    return found


def _grow(values: dict[str, np.ndarray], low: np.ndarray, left: np.ndarray) -> tuple[Test, ...]:
    """Add the threshold with the greatest information gain until only low-quality documents match."""
    tests: tuple[Test, ...] = ()
    while len(tests) < 4 and (~low[left]).any():
        good, bad = (~low & left).sum(), (low & left).sum()
        best, chosen = 1e-9, None
        for name, column in values.items():
            for value in np.unique(np.quantile(column[left], np.linspace(0.01, 0.99, 50), method="lower")):
                for above in (True, False):
                    hit = left & ((column > value) == above)
                    p = (hit & low).sum()
                    n = hit.sum() - p
                    gain = p * (np.log2((p + 1e-9) / (p + n + 1e-9)) - np.log2((bad + 1e-9) / (good + bad + 1e-9)))
                    if gain > best:
                        best, chosen = gain, Test(name, above, float(value))
        if chosen is None:
            break
        column = values[chosen.statistic][left]  # the threshold lies halfway to the next value
        chosen = chosen._replace(value=float(chosen.value + column[column > chosen.value].min()) / 2)
        tests += (chosen,)
        left = left & _matches((chosen,), values, len(low))
    return tests


def learn_rules(values: dict[str, np.ndarray], low: np.ndarray, least_precision: float = 0.9, seed: int = 3) -> list[Rule]:
    """Learn an ordered list of rules for low quality by sequential covering.

    Each rule is grown on two thirds of the documents that earlier rules left, then pruned on the others: its
    last thresholds go while that raises (matched low - matched good) / matched. It is kept if at least
    ``least_precision`` of what it matches there is low; otherwise learning ends.
    """
    rules: list[Rule] = []
    left = np.ones(len(low), bool)
    growing = np.random.default_rng(seed).random(len(low)) < 2 / 3
    while (low & left & growing).sum() >= 5 and len(rules) < 20:
        tests = _grow(values, low, left & growing)

        def worth(tests: tuple[Test, ...]) -> tuple[float, int]:
            hit = _matches(tests, values, len(low)) & left & ~growing
            return (float(low[hit].mean()) if hit.any() else 0.0, int(hit.sum()))

        options = [tests[:n] for n in range(1, len(tests) + 1)]
        if not options:
            break
        tests = max(options, key=worth)
        precision, matched = worth(tests)
        if precision < least_precision or matched < 3:
            break
        rules.append(Rule(tests, precision))
        left &= ~_matches(tests, values, len(low))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that a row of statistics meets, from 1; null if it meets none."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for t in rule.tests:
            met &= ratio(t.statistic) > t.value if t.above else ratio(t.statistic) <= t.value
        found = F.when(met, F.lit(number)).otherwise(found)
    return found


def filter_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", limit: int = 20_000
) -> DataFrame:
    """Judge every document by fixed base rules and by rules learned from labelled ones.

    Returns the id, the statistics in COUNTS, ``base_failed`` (under 10 words, or over a fifth of the words in
    repeated runs of five), ``rule`` (number of the learned rule that rejects it, else null) and ``kept``. Rules
    are learned from about ``limit`` labelled documents (label 0: low quality); without labels only the base
    rules hold. Null and empty texts fail the base rules. An empty table gives no rows.
    """
    slim = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    known = labelled(slim, labels, label_col, id_col, limit)
    known = text_statistics(known).select("label", *(ratio(name).alias(name) for name in RATIOS)).toPandas()
    values = {name: known[name].to_numpy(float) for name in RATIOS}
    rules = learn_rules(values, known["label"].to_numpy(int) == 0)
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = text_statistics(slim).withColumn("base_failed", failed).withColumn("rule", verdict(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
