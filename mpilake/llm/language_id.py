"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.llm.rows import with_row_key, without_rows
from mpilake.llm.samples import bounded_sample
from mpilake.llm.textarrays import Texts, reduce_rows, slices

#: Hashed n-grams; number 0 stands for none.
FEATURES = 1 << 16

#: Prediction for texts without a letter.
UNDETERMINED = "und"


def folded_letters() -> np.ndarray:
    """For each code point of the first planes: its lower-case letter, or a space for what is no letter."""
    table = np.full(0x40000, 32, np.uint32)
    for i in range(len(table)):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngrams(texts: Texts, folded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of 1 to 3 letters of all texts (one row for each length), where texts begin, and letter counts.

    Case is ignored, and runs of other characters count as one space.
    """
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.bounds]
    codes = folded[np.minimum(codes, len(folded) - 1)]
    stays = codes != 32
    stays[1:] |= codes[:-1] != 32
    stays[begins[:-1][begins[:-1] < len(codes)]] = True
    letters = np.concatenate([[0], np.cumsum(codes != 32)])[begins]
    offset = np.concatenate([[0], np.cumsum(stays)])[begins]
    codes = codes[stays]
    grams = np.zeros((3, len(codes)), np.uint16)
    hashed = np.zeros(len(codes), np.uint32)
    for n in range(3):
        hashed[: len(codes) - n] = (hashed[: len(codes) - n] + codes[n:]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        grams[n] = hashed >> np.uint32(16)
        for k in range(1, n + 1):  # no n-gram reaches into the next text
            grams[n, np.maximum(offset[1:] - k, 0)[offset[1:] >= k]] = 0
    return grams, offset, np.diff(letters)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each n-gram occurs, over all rows of a one-column frame."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded, found = folded_letters(), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                grams, offset, _ = ngrams(texts, folded)
                for first, after in zip(offset, offset[1:]):
                    there = np.zeros(FEATURES, bool)
                    there[grams[:, first:after]] = True
                    found += there
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"feature": used, "documents": found[used]})

    rows = docs.mapInArrow(count, "feature long, documents long").groupBy("feature").agg(F.sum("documents").alias("documents"))
    table = rows.toPandas()
    out = np.zeros(FEATURES)
    out[table["feature"].to_numpy(int)] = table["documents"]
    return out


class Model(NamedTuple):
    """Languages, the weight of each n-gram's share of a text for each language, and the languages' biases."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def follow_regularised_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, classes: int, passes: int = 3, rate: float = 0.3, l1: float = 0.02, l2: float = 0.01
) -> np.ndarray:
    """Train multinomial logistic weights on sparse rows (features, values), one row at a time.

    Per-coordinate steps follow the regularised leader; the elastic-net penalty (l1, l2) leaves rare features at 0.
    """
    pull, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def leader(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            features, values = rows[i]
            weights = leader(features)
            error = softmax(values @ weights)
            error[answers[i]] -= 1
            gradient = np.outer(values, error)
            grown = squares[features] + gradient**2
            pull[features] += gradient - (np.sqrt(grown) - np.sqrt(squares[features])) / rate * weights
            squares[features] = grown
    return leader(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", limit: int = 4000) -> Model:
    """Learn from documents with a language.

    Document frequencies cover all of them; weights and temperature are fitted on about ``limit``, a fifth of
    which is held back for the temperature.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    frequency = document_frequencies(known.select(text_col))
    idf = np.log((1 + known.count()) / (1 + frequency)) + 0.1
    idf[0] = 0

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded = folded_letters()
        for batch in batches:
            features, values = [], []
            for texts in slices(batch.column(1)):
                grams, offset, _ = ngrams(texts, folded)
                for first, after in zip(offset, offset[1:]):
                    used, count = np.unique(grams[:, first:after], return_counts=True)
                    features.append(used.tobytes())
                    values.append((count / max(1, after - first)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary()), pa.array(values, pa.binary())], ["lang", "features", "shares"])

    sample = bounded_sample(known.select(id_col, lang_col, text_col), id_col, limit).select(lang_col, text_col)
    table = sample.mapInArrow(describe, "lang string, features binary, shares binary").toPandas()
    languages = sorted(table["lang"].unique())
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    rows = []
    for features, shares in zip(table["features"], table["shares"]):
        used = np.frombuffer(features, np.uint16)
        # a constant last feature would need its own slot: number 0 serves, as it has no other use
        values = np.frombuffer(shares, np.float32) * idf[used]
        rows.append((np.append(used[used > 0], 0).astype(int), np.append(values[used > 0], 1.0)))
    # Shares of a text are small numbers; at a length of about 1 the first steps are as large as they should be.
    scale = 1 / max(np.mean([np.linalg.norm(values[:-1]) for _, values in rows]), 1e-9)
    rows = [(used, np.append(values[:-1] * scale, 1.0)) for used, values in rows]
    answers = np.array([languages.index(lang) for lang in table["lang"]])
    held = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
    weights = follow_regularised_leader([r for r, h in zip(rows, held) if not h], answers[~held], len(languages))
    scores = np.array([values @ weights[used] for (used, values), h in zip(rows, held) if h]).reshape(-1, len(languages))
    sharpness = np.geomspace(0.2, 20, 60)
    loss = [-np.log(softmax(scores * s)[np.arange(len(scores)), answers[held]] + 1e-12).sum() for s in sharpness]
    weights *= sharpness[int(np.argmin(loss))] if held.any() else 1.0
    bias = weights[0].copy()
    weights *= scale * idf[:, None]
    return Model(languages, weights.astype(np.float32), bias)


def identify_language(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict each whole text's language: the id, ``lang_pred``, ``score`` (probability of that language) and ``letters``.

    Null texts and texts without a letter give ``und`` and 0. Only the text is looked at. An empty table gives no rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, bias = shipped.value
        by_language = np.ascontiguousarray(weights.T)
        folded = folded_letters()
        for batch in batches:
            names, scores, found = [], [], []
            for texts in slices(batch.column(1)):
                grams, offset, letters = ngrams(texts, folded)
                found.append(letters)
                totals = np.zeros((len(letters), len(languages)))
                for k, own in enumerate(by_language):
                    totals[:, k] = reduce_rows(np.add, own[grams[0]] + own[grams[1]] + own[grams[2]], offset)
                if languages:
                    chances = softmax(totals / np.maximum(np.diff(offset), 1)[:, None] + bias)
                    names += [languages[k] if n else UNDETERMINED for k, n in zip(chances.argmax(1), letters)]
                    scores.append(np.where(letters > 0, chances.max(1), 0.0))
                else:
                    names += [UNDETERMINED] * len(letters)
                    scores.append(np.zeros(len(letters)))
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores])), pa.array(np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "letters"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(predict, f"id {kind}, lang_pred string, score double, letters long")
    return found.withColumnRenamed("id", id_col)


def keep_languages(
    docs: DataFrame,
    model: Model,
    languages: Collection[str] | None = None,
    sure: float = 0.9,
    least_letters: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop texts without a letter, and those that are in a language not wanted with a probability of at least ``sure``.

    All languages are wanted by default. Texts with fewer than ``least_letters`` letters tell too little to be sure, and
    stay. A model that has learned no language drops nothing. All columns are returned; ids may repeat or be missing.
    """
    if not model.languages:
        return docs
    rows, key = with_row_key(docs, id_col)
    found = identify_language(rows, model, key, text_col)
    gone = F.col("lang_pred") == UNDETERMINED
    if languages is not None:
        gone |= ~F.col("lang_pred").isin(list(languages)) & (F.col("score") >= sure) & (F.col("letters") >= least_letters)
    return without_rows(rows, key, found.where(gone).select(key))
