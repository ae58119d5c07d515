"""Toxicity scores from a small convolutional text classifier over hashed word embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.llm.samples import labelled
from mpilake.llm.textarrays import Texts, byte_set, lower_ascii, reduce_rows, slices, span_hashes, split_words

#: Hashed words and word beginnings (0 is the space after a text), size of their embeddings, filter widths in words,
#: filters of each width.
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 15, 8, (1, 2, 3), 8

#: Bytes of a word's beginning, which has an embedding of its own, so that inflected words resemble each other.
BEGINNING = 4

#: Words in fewer texts of the training sample keep a zero embedding, as do words never seen.
LEAST_TEXTS = 6

#: ASCII characters that are no letter or digit separate words.
SEPARATORS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets for each lower-case word of all texts (itself, its beginning), each text followed by two zeros,
    and where texts begin."""
    texts = texts._replace(data=lower_ascii(texts.data))
    words = split_words(texts, SEPARATORS)
    offset = words.offset + 2 * np.arange(len(words.offset))
    out = np.zeros((offset[-1], 2), np.uint16)
    place = np.arange(len(words.start)) + 2 * words.row
    for k, end in enumerate((words.end, np.minimum(words.end, words.start + BEGINNING))):
        out[place, k] = (span_hashes(texts.data, words.start, end) ^ np.uint64(k)) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return out, offset


class Network(NamedTuple):
    """Embeddings, one filter matrix for each width and place in it, output weights, bias, and the scores' calibration."""

    words: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def _windows() -> list[tuple[int, int]]:
    """Width (by number) and place of each filter matrix."""
    return [(i, k) for i, width in enumerate(WIDTHS) for k in range(width)]


def convolve(network: Network, words: np.ndarray) -> np.ndarray:
    """Filter responses at each word (all widths side by side); words past the end count as spaces."""
    out = np.zeros((len(words), len(WIDTHS) * FILTERS), np.float32)
    for (i, k), matrix in zip(_windows(), network.filters):
        own = out[: len(words) - k, i * FILTERS : (i + 1) * FILTERS]
        if len(words) > BUCKETS:
            responses = network.words @ matrix
            own += responses[words[k:, 0]]
            own += responses[words[k:, 1]]
        else:
            own += network.words[words[k:]].sum(1) @ matrix
    return out


def logits(network: Network, words: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Uncalibrated scores: the strongest response of each filter in a text, weighted."""
    return reduce_rows(np.maximum, convolve(network, words), offset) @ network.output + network.bias


def train_network(texts: list[np.ndarray], toxic: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.08, seed: int = 7) -> Network:
    """Train by gradient descent with steps scaled to each weight's past gradients.

    The first embedding dimension starts as the word's log-odds to be in a toxic text, the others at random;
    rare words stay at zero, so that single texts are not learned by heart.
    Of each filter only the strongest response in a text passes a gradient on.
    """
    draw = np.random.default_rng(seed)
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(texts, toxic):
        seen[int(label), np.unique(words)] += 1
    odds = np.log((seen[1] + 1) / (toxic.sum() + 2)) - np.log((seen[0] + 1) / ((~toxic).sum() + 2))
    known = seen.sum(0) >= LEAST_TEXTS
    known[0] = False
    net = Network(
        draw.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
        [draw.normal(0, 0.3, (SIZE, FILTERS)).astype(np.float32) for _ in _windows()],
        draw.uniform(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
        np.array([-2.0], np.float32),
    )
    net.words[:, 0] = odds / 2
    for matrix in net.filters:
        matrix[0] = np.abs(matrix[0])
    net.words[~known] = 0
    past = [np.full_like(a, 1e-3) for a in (net.words, *net.filters, net.output, net.bias)]
    for _ in range(passes):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            offset = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
            words = np.concatenate([texts[i] for i in chosen])
            responses = convolve(net, words)
            strongest = reduce_rows(np.maximum, responses, offset)
            error = 1 / (1 + np.exp(-(strongest @ net.output + net.bias))) - toxic[chosen]
            error = (error / len(chosen)).astype(np.float32)
            row = np.repeat(np.arange(len(chosen)), np.diff(offset))
            place, which = np.nonzero(responses == strongest[row])
            _, first = np.unique(row[place] * responses.shape[1] + which, return_index=True)
            place, which = place[first], which[first]
            back = error[row[place]] * net.output[which]
            gradients = [np.zeros_like(a) for a in (*net.filters, net.output, net.bias)]
            gradients[-2][:] = strongest.T @ error
            gradients[-1][:] = error.sum()
            touched, steps = [], []
            for n, ((i, k), matrix) in enumerate(zip(_windows(), net.filters)):
                own = (which // FILTERS == i) & (place + k < len(words))
                word, column, pulled = words[place[own] + k], which[own] % FILTERS, back[own]
                np.add.at(gradients[n].T, column, net.words[word].sum(1) * pulled[:, None])
                touched.append(word.ravel())
                steps.append(np.repeat(matrix.T[column] * pulled[:, None], 2, axis=0))
            used, where = np.unique(np.concatenate(touched), return_inverse=True)
            step = np.zeros((len(used), SIZE), np.float32)
            np.add.at(step, where, np.concatenate(steps))
            step[~known[used]] = 0
            past[0][used] += step**2
            net.words[used] -= rate * step / np.sqrt(past[0][used])
            for array, gradient, square in zip((*net.filters, net.output, net.bias), gradients, past[1:]):
                square += gradient**2
                array -= rate * gradient / np.sqrt(square)
    return net


def calibrate(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make logistic scores of held-back texts match how often they are toxic."""
    inputs, weights = np.stack([scores, np.ones(len(scores))], 1), np.array([1.0, 0.0])
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights -= np.clip(np.linalg.solve(curve, inputs.T @ (chance - target)), -1, 1)
    return float(max(weights[0], 1e-3)), float(weights[1])


class Classifier(NamedTuple):
    """A network and the score from which a text of each language counts as toxic."""

    network: Network
    thresholds: dict[str, float]


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score between two texts that splits them with the fewest errors; 0.5 without toxic texts."""
    if not toxic.any():
        return 0.5
    order = np.argsort(scores)
    errors = np.concatenate([[0], np.cumsum(toxic[order])]) + (~toxic).sum() - np.concatenate([[0], np.cumsum(~toxic[order])])
    edges = np.concatenate([[0.0], scores[order], [1.0]])
    best = np.flatnonzero(errors == errors.min())
    return float(np.median((edges[best] + edges[best + 1]) / 2))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic", limit: int = 12_000
) -> Classifier:
    """Learn from about ``limit`` labelled documents; a fifth is held back to calibrate scores and thresholds."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in slices(batch.column(0)):
                words, offset = word_buckets(texts)
                found += [words[a:b].tobytes() for a, b in zip(offset, offset[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *batch.columns[1:]], ["words", "lang", "label"])

    slim = docs.select(id_col, F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sample = labelled(slim, labels, label_col, id_col, limit).select("text", "lang", F.col("label").cast("int").alias("label"))
    table = sample.mapInArrow(describe, "words binary, lang string, label int").toPandas()
    texts = [np.frombuffer(w, np.uint16).reshape(-1, 2) for w in table["words"]]
    toxic = table["label"].to_numpy(int) == 1
    held = np.arange(len(texts)) % 5 == 0 if len(texts) >= 100 else np.zeros(len(texts), bool)
    network = train_network([t for t, h in zip(texts, held) if not h], toxic[~held])
    if not held.any():
        return Classifier(network, {})
    back = [t for t, h in zip(texts, held) if h]
    scores = np.array([float(logits(network, t, np.array([0, len(t)]))[0]) for t in back])
    slope, shift = calibrate(scores, toxic[held])
    chances = 1 / (1 + np.exp(-(slope * scores + shift)))
    languages = table["lang"][held].fillna("").to_numpy()
    thresholds = {lang: best_threshold(chances[languages == lang], toxic[held][languages == lang]) for lang in np.unique(languages)}
    return Classifier(network._replace(slope=slope, shift=shift), thresholds)


def score_toxicity(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Score whole texts: the id, ``score`` (0 to 1, higher: likelier toxic) and ``flagged``.

    ``flagged`` compares the score with the threshold of the document's language (0.5 for unknown ones); the score
    itself depends on the text only. Null and empty texts get the score of a text without words.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(classifier.network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(*shipped.value)
        for batch in batches:
            found = [np.zeros(0)]
            for texts in slices(batch.column(2)):
                raw = logits(network, *word_buckets(texts)).astype(float)
                found.append(1 / (1 + np.exp(-np.clip(network.slope * raw + network.shift, -50, 50))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(found))], ["id", "lang", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, F.col(lang_col).cast("string"), text_col).mapInArrow(score, f"id {kind}, lang string, score double")
    threshold = F.lit(0.5)
    for lang, value in classifier.thresholds.items():
        threshold = F.when(F.coalesce("lang", F.lit("")) == lang, F.lit(value)).otherwise(threshold)
    return rows.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).alias("flagged"))
